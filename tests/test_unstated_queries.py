"""Queries without reference SQL: checked against brute force, exact bounds or round trips."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tempora.plans import bicycles, books, commits, monitoring, patches, robots, stocks
from tests.compare import data_dir
from tests.tables import make_tables


def _table(sf: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pandas()


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    """``got`` is a member whose ascending rank lies within 0.01 * n of q * n."""
    s = sorted(values)
    n = len(s)
    if got not in s:
        return False
    lo = s.index(got) + 1
    hi = n - s[::-1].index(got)
    return lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_stock_quantiles_within_rank_bound(spark):
    p = _table("sf0.01", "stock_prices").dropna(subset=["price"])
    p["year"] = pd.to_datetime(p["date"]).dt.year
    p["month"] = pd.to_datetime(p["date"]).dt.month
    groups = {k: list(g["price"]) for k, g in p.groupby(["stock_id", "year", "month"])}
    rows = stocks.approx_stock_monthly_quantiles(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.stock_id, r.year, r.month)]
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


def test_approx_fault_quantiles_within_rank_bound(spark):
    f = _table("odd", "robot_faults").dropna(subset=["duration"])
    r = _table("odd", "robots")
    j = f.merge(r, on="robot_id")
    groups = {k: list(g["duration"]) for k, g in j.groupby("plant_id")}
    for row in robots.approx_fault_duration_quantiles(spark, data_dir("odd")).collect():
        vals = groups[row.plant_id]
        assert row.n == len(vals)
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(vals, q, got)


def test_approx_distinct_customers_bounds(spark):
    p = _table("sf0.1", "book_purchases")
    exact = p.groupby("book_id")["customer_id"].nunique().to_dict()
    n_rows = p.groupby("book_id").size().to_dict()
    rows = books.approx_distinct_customers_per_book(spark, data_dir("sf0.1")).collect()
    close = 0
    for r in rows:
        e = exact[r.book_id]
        assert r.n_purchases == n_rows[r.book_id]
        close += abs(r.n_customers_approx - e) <= 0.05 * e
        if e > 100:
            assert abs(r.n_customers_approx - e) <= 0.15 * e
    assert close >= 0.95 * len(rows)


def test_approx_daily_contributors_bounds(spark):
    c = _table("sf0.1", "code_commits")
    c["date"] = pd.to_datetime(c["ts"]).dt.date
    exact = c.groupby(["project", "date"])["contributor"].nunique().to_dict()
    rows = commits.approx_daily_active_contributors(spark, data_dir("sf0.1")).collect()
    ok = sum(abs(r.n_contributors_approx - exact[(r.project, r.date)])
             <= max(1, 0.05 * exact[(r.project, r.date)]) for r in rows)
    assert len(rows) == len(exact) and ok >= 0.95 * len(rows)


def test_patch_index_matches_python(spark):
    p = _table("odd", "software_patches")
    want = defaultdict(set)
    for pid, text in zip(p["patch_id"], p["description"]):
        for w in text.split():
            want[w].add(pid)
    got = {r.word: (list(r.patch_ids), r.n_patches)
           for r in patches.patch_description_index(spark, data_dir("odd")).collect()}
    assert got == {w: (sorted(ids), len(ids)) for w, ids in want.items()}


def test_word_counts_match_python(spark):
    c = _table("odd", "code_commits")
    want = defaultdict(int)
    for text in c["description"]:
        for w in text.split():
            want[w] += 1
    got = {r.word: r.n for r in commits.commit_word_counts(spark, data_dir("odd")).collect()}
    assert got == dict(want)


def test_components_match_union_find(spark):
    b = _table("sf0.01", "bicycles")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for m, c in zip(b["manufacturer"], b["city"]):
        ra, rc = find("manufacturer:" + m), find("city:" + c)
        if ra != rc:
            parent[max(ra, rc)] = min(ra, rc)
    got = {(r.kind, r.name): r.component
           for r in bicycles.manufacturer_city_components(spark, data_dir("sf0.01")).collect()}
    nodes = {("manufacturer", m) for m in b["manufacturer"]} | {("city", c) for c in b["city"]}
    assert set(got) == nodes
    members = defaultdict(list)
    for kind, name in nodes:
        members[find(f"{kind}:{name}")].append(f"{kind}:{name}")
    for kind, name in nodes:
        assert got[(kind, name)] == min(members[find(f"{kind}:{name}")])


def test_shuffled_purchases_is_a_numbered_permutation(spark):
    src = _table("odd", "book_purchases")
    a = shuffled = books.shuffled_purchases(spark, data_dir("odd"), seed=5).toPandas()
    b = books.shuffled_purchases(spark, data_dir("odd"), seed=5).toPandas()
    assert sorted(a["position"]) == list(range(1, len(src) + 1))
    key = ["customer_id", "book_id", "ts", "price"]
    assert (a.sort_values("position")[key].reset_index(drop=True)
            .equals(b.sort_values("position")[key].reset_index(drop=True)))
    def as_rows(df):
        return sorted(map(tuple, df[key].astype(str).values.tolist()))
    assert as_rows(shuffled) == as_rows(src)


def test_sample_commits_repeatable_and_sized(spark):
    s1 = {r.commit_id for r in commits.sample_commits(spark, data_dir("sf0.1"), seed=9).collect()}
    s2 = {r.commit_id for r in commits.sample_commits(spark, data_dir("sf0.1"), seed=9).collect()}
    n = len(_table("sf0.1", "code_commits"))
    assert s1 == s2
    assert abs(len(s1) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_clusters_separate_windy_and_calm_sensors(spark):
    # Made-up sensor lines: three windy sensors and three calm ones.
    lines = []
    for s, wind in [("W1", 60.0), ("W2", 62.0), ("W3", 58.0), ("C1", 1.0), ("C2", 2.0), ("C3", 1.5)]:
        for h in range(24):
            lines.append(("climate", f"{s},2018/04/01,{h:02d}:10,0.5,{wind + h % 3}"))
    t = make_tables(spark, feed_lines=lines)
    got = {r.sensor_id: r.cluster for r in monitoring.sensor_profile_clusters(spark, t, k=2).collect()}
    assert {got["C1"], got["C2"], got["C3"]} == {0} and {got["W1"], got["W2"], got["W3"]} == {1}


def test_forecast_matches_least_squares(spark):
    p = _table("sf0.01", "book_purchases")
    m = pd.to_datetime(p["ts"])
    p["m"] = m.dt.year * 12 + m.dt.month - 1
    last = p["m"].max()
    recent = p[p["m"] > last - 12]
    counts = recent.groupby(["book_id", "m"]).size()
    got = {r.book_id: r.forecast for r in books.book_sales_forecast(spark, data_dir("sf0.01")).collect()}
    for book in list(got)[:200]:
        y = np.array([counts.get((book, last - 11 + x), 0) for x in range(12)], dtype=float)
        slope, intercept = np.polyfit(np.arange(12), y, 1)
        assert math.isclose(got[book], max(0.0, intercept + slope * 12), abs_tol=1e-9)
