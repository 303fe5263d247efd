"""Property tests: window operators against brute force on generated day sets."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tempora.operators.windows import consecutive_periods, longest_runs

EPOCH = dt.date(1970, 1, 1)
BASE = dt.date(2016, 12, 20)

day_sets = st.dictionaries(st.sampled_from(["a", "b", "c"]),
                           st.sets(st.integers(min_value=0, max_value=40), min_size=1, max_size=25),
                           min_size=1, max_size=3)


def _rows(days):
    return [(k, BASE + dt.timedelta(days=d)) for k, ds in days.items() for d in ds]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(days=day_sets, length=st.integers(min_value=1, max_value=4))
def test_consecutive_periods_brute_force(spark, days, length):
    df = spark.createDataFrame(_rows(days), "k string, d date")
    got = sorted((r.k, r.first) for r in consecutive_periods(df, "k", "d", length, unit="day").collect())
    want = sorted((k, BASE + dt.timedelta(days=d)) for k, ds in days.items() for d in ds
                  if all(d + i in ds for i in range(length)))
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(days=day_sets)
def test_longest_runs_brute_force(spark, days):
    df = spark.createDataFrame(_rows(days), "k string, d date")
    got = {r.k: (r.longest_run, r.run_start, r.n_active_days) for r in longest_runs(df, "k", "d").collect()}
    want = {}
    for k, ds in days.items():
        best = (0, None)
        for d in sorted(ds):
            if d - 1 in ds:
                continue
            n = 0
            while d + n in ds:
                n += 1
            if n > best[0]:
                best = (n, d)
        want[k] = (best[0], BASE + dt.timedelta(days=best[1]), len(ds))
    assert got == want
