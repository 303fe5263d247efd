"""Operators against brute-force Python answers on small, deliberately awkward rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.dates import parse_date, parse_stamp, week_start
from tempora.operators import organize
from tempora.operators.aggregates import inverted_index, word_count
from tempora.operators.graph import connected_components
from tempora.operators.intervals import overlapping_pairs
from tempora.operators.organize import sample_rows, shuffle_rows
from tempora.operators.sets import subtract_rows
from tempora.operators.windows import (consecutive_periods, longest_runs, previous_in_order,
                                       sessionize)


def test_subtract_keeps_duplicates_of_unmatched_rows(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    right = spark.createDataFrame([(2,), (None,)], "x int")
    assert sorted(r.x for r in subtract_rows(left, right).collect()) == [1, 1]


def test_consecutive_periods_overlapping_and_gapped_runs(spark):
    days = ["2020-02-27", "2020-02-28", "2020-02-29", "2020-03-01",  # leap day, four days
            "2020-03-05", "2020-03-06",                              # run of two only
            "2020-12-30", "2020-12-31", "2021-01-01"]                # across a year end
    df = spark.createDataFrame([("k", dt.date.fromisoformat(x)) for x in days], "k string, d date")
    df = df.select("k", F.unix_date("d").alias("i"))
    got = sorted(r.first for r in consecutive_periods(df, "k", "i", 3).collect())
    want = sorted((dt.date.fromisoformat(x) - dt.date(1970, 1, 1)).days
                  for x in ["2020-02-27", "2020-02-28", "2020-12-30"])
    assert got == want


def test_week_start_monday_and_sunday(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2016, 1, 4),)], "d date")
    mon = [r[0] for r in df.select(week_start("d", "monday")).collect()]
    sun = [r[0] for r in df.select(week_start("d", "sunday")).collect()]
    assert mon == [dt.date(2015, 12, 28), dt.date(2016, 1, 4)]
    assert sun == [dt.date(2016, 1, 3), dt.date(2016, 1, 3)]


def test_strict_date_parsing(spark):
    df = spark.createDataFrame([("2018/02/28",), ("2018/02/30",), ("2018/2/28",), ("x",),
                                ("2016/02/29",)], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [dt.date(2018, 2, 28), None, None, None, dt.date(2016, 2, 29)]
    st = spark.createDataFrame([("2018/04/01_23:59",), ("2018/04/01_24:00",)], "t string")
    got = [r[0] for r in st.select(parse_stamp("t")).collect()]
    assert got == [dt.datetime(2018, 4, 1, 23, 59), None]


def _brute_sessions(rows, gap):
    by = defaultdict(list)
    for k, t in rows:
        by[k].append(t)
    out = {}
    for k, ts in by.items():
        ts.sort()
        start, prev = None, None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((k, t), start)
            prev = t
    return out


def test_sessionize_matches_brute_force_across_midnight(spark):
    rnd = random.Random(3)
    base = dt.datetime(2018, 1, 1, 22, 0)
    rows = []
    for k in ["a", "b", "c"]:
        t = base
        for _ in range(150):
            t += dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 90, 600]))
            rows.append((k, t))
            if rnd.random() < 0.1:
                rows.append((k, t))  # identical repeated purchase
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz").repartition(5)
    got = {(r.k, r.ts): r.session_start for r in sessionize(df, "k", "ts", 1800).collect()}
    assert got == _brute_sessions(rows, 1800)


def test_previous_in_order_matches_sorted_predecessor(spark):
    rnd = random.Random(5)
    rows = sorted({("r", dt.datetime(2015, 1, 1) + dt.timedelta(minutes=rnd.randrange(60 * 24 * 20)))
                   for _ in range(300)})
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = {r.t: r.previous for r in previous_in_order(df, "k", "t", F.to_date("t")).collect()}
    ts = [t for _, t in rows]
    assert got == {t: (ts[i - 1] if i else None) for i, t in enumerate(ts)}


def test_longest_runs_prefers_earliest_of_equal_runs(spark):
    days = ["2019-01-01", "2019-01-02", "2019-01-05", "2019-01-06", "2019-01-09"]
    df = spark.createDataFrame([("c", dt.date.fromisoformat(x)) for x in days], "c string, d date")
    r = longest_runs(df, "c", "d").collect()[0]
    assert (r.longest_run, r.run_start, r.n_active_days) == (2, dt.date(2019, 1, 1), 5)


def test_overlapping_pairs_match_all_pairs_check(spark):
    rnd = random.Random(11)
    rows = set()
    for _ in range(250):
        s = dt.datetime(2015, 3, 1) + dt.timedelta(minutes=rnd.randrange(60 * 24 * 3))
        d = rnd.choice([0, 1, 5, 59, 60, 61, 200, 700])
        rows.add((rnd.choice("xy"), s, s + dt.timedelta(minutes=d), rnd.choice(["A", "B"]), d))
    rows = list(rows)
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz, c string, d int")
    got = {(r.k, r.s_a, r.c_a, r.d_a, r.s_b, r.c_b, r.d_b)
           for r in overlapping_pairs(df, ["k"], "s", "e", ["c", "d"], 60).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and (a[1], a[3], a[4]) < (b[1], b[3], b[4]) and a[1] < b[2] and b[1] < a[2]:
                want.add((a[0], a[1], a[3], a[4], b[1], b[3], b[4]))
    assert got == want and len(want) > 0


def test_connected_components_match_union_find(spark):
    edges = [("m:A", "c:1"), ("m:B", "c:1"), ("m:C", "c:2"), ("m:D", "c:3"), ("m:D", "c:4"),
             ("m:E", "c:4"), ("m:E", "c:5"), ("m:F", "c:6")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_word_count_and_inverted_index(spark):
    texts = [("p1", "Fix  fix\tcrash\nFix"), ("p2", "crash café "), ("p3", ""), ("p4", "  ")]
    df = spark.createDataFrame(texts, "id string, text string")
    wc = {r.word: r.n for r in word_count(df, "text").collect()}
    assert wc == Counter(w for _, t in texts for w in t.split())
    idx = {r.word: (list(r.ids), r.n) for r in inverted_index(df, "id", "text").collect()}
    assert idx["crash"] == (["p1", "p2"], 2) and idx["Fix"] == (["p1"], 1) and "" not in idx


def test_shuffle_is_a_repeatable_numbering_of_all_rows(spark):
    rows = [(i % 7, f"v{i % 3}") for i in range(200)] + [(None, None)] * 5
    df = spark.createDataFrame(rows, "a int, b string")
    one = shuffle_rows(df, 42, buckets=16)
    two = shuffle_rows(df.repartition(9), 42, buckets=16)
    r1 = sorted((r.position, r.a, r.b) for r in one.collect())
    r2 = sorted((r.position, r.a, r.b) for r in two.collect())
    assert [p for p, _, _ in r1] == list(range(1, len(rows) + 1))
    assert Counter((a, b) for _, a, b in r1) == Counter(rows)
    assert r1 == r2
    other = sorted((r.position, r.a, r.b) for r in shuffle_rows(df, 7, buckets=16).collect())
    assert other != r1


def test_shuffle_keeps_its_order_in_crowded_blocks(spark, monkeypatch):
    """Rows repeated very often are counted and expanded, which must not move any row."""
    rows = [(i % 50, f"v{i % 3}") for i in range(300)] + [(None, None)] * 90 + [(1, None)] * 7
    df = spark.createDataFrame(rows, "a int, b string")
    numbered = lambda: sorted((r.position, r.a, r.b) for r in shuffle_rows(df, 42, buckets=64).collect())
    usual = numbered()
    monkeypatch.setattr(organize, "BLOCK_ROWS", 100)  # one of four blocks
    monkeypatch.setattr(organize, "POSITION_CHUNK", 40)
    assert numbered() == usual
    monkeypatch.setattr(organize, "BLOCK_ROWS", 0)  # all blocks
    assert numbered() == usual
    assert Counter((a, b) for _, a, b in usual) == Counter(rows) and usual[-1][0] == len(rows)
    assert not shuffle_rows(df.limit(0), 42).count()


def test_shuffle_moves_its_rows_once(spark):
    df = shuffle_rows(spark.range(1000).selectExpr("id", "id % 7 AS other"), 42)
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    moved = re.findall(r"Exchange hashpartitioning\((\w+)", ran)
    assert sorted(moved) == ["_block", "_offset"]


def test_sample_is_repeatable_and_near_its_fraction(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("id"))
    a = {r.id for r in sample_rows(df, "id", 0.1, 3).collect()}
    b = {r.id for r in sample_rows(df.repartition(7), "id", 0.1, 3).collect()}
    assert a == b
    n, p = 20000, 0.1
    assert abs(len(a) - n * p) <= 4 * (n * p * (1 - p)) ** 0.5 + 1


def test_typed_schema_of_tables():
    from tempora.sources.tables import SCHEMAS
    assert SCHEMAS["book_purchases"]["ts"].dataType == T.TimestampNTZType()
