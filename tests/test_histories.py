"""Queries over each entity's history, on small made-up tables."""

from __future__ import annotations

import itertools
import os
import random
import re
import tempfile

import pytest

from tempora.jobs import run_job
from tempora.operators import pairs
from tempora.operators.pairs import items_in_common
from tempora.operators.search import new_index_folder
from tempora.plans import books, feeds, monitoring, patches, robots, stocks
from tests.compare import data_dir
from tests.tables import d, make_tables, ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("least", [1, 2, 3, 80])
def test_items_in_common_match_all_pairs(spark, least):
    """One group holds every item, and others hold few or many."""
    draw = random.Random(4)
    held = [("all", f"i{i}") for i in range(40)]
    held += [(f"g{g}", f"i{draw.randrange(40)}") for g in range(90) for _ in range(draw.choice([1, 3, 25]))]
    held += held[:50] + [(None, "i1"), ("g1", None)]
    groups = {}
    for group, item in held:
        if group and item:
            groups.setdefault(group, set()).add(item)
    want = []
    for a, b in itertools.combinations(sorted({i for items in groups.values() for i in items}), 2):
        n = sum(a in items and b in items for items in groups.values())
        want += [(a, b, n)] if n >= least else []
    df = spark.createDataFrame(held, "group_id string, item string")
    assert _rows(items_in_common(df, "group_id", "item", least)) == sorted(want)


@pytest.mark.parametrize("step_rows", [200, 10_000_000])
def test_items_in_common_of_large_groups_never_shuffle_pairs(spark, monkeypatch, step_rows):
    """Ten groups of the same 200 items have 19,900 pairs; only their 2,000 rows are dealt anew."""
    monkeypatch.setattr(pairs, "STEP_ROWS", step_rows)
    df = spark.range(2000).selectExpr("id % 10 AS group_id", "id div 10 AS item")
    common = items_in_common(df, "group_id", "item", 5)
    plan = common._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange.*\bitem#.*\bitem#", plan)
    assert _rows(common) == [(a, b, 10) for a, b in itertools.combinations(range(200), 2)]


def test_items_in_common_are_counted_without_sorting_the_dealt_rows(spark):
    """A sort would hold all rows of a step in memory, or spill them."""
    df = spark.range(2000).selectExpr("id % 10 AS group_id", "id div 10 AS item")
    plan = items_in_common(df, "group_id", "item", 5)._jdf.queryExecution().executedPlan().toString()
    counting = plan[:plan.index("Exchange")]
    assert "InArrow" in counting and "Sort" not in counting


def test_nothing_has_no_items_in_common(spark):
    assert not items_in_common(spark.createDataFrame([], "group_id string, item string"), "group_id", "item", 1).count()


def test_volatility_needs_enough_returns_and_skips_bad_prices(spark):
    day = lambda n, price, time="10:00", stock="S": (stock, d(f"2016-01-{n:02}"), time, price)
    t = make_tables(spark, stock_prices=[
        day(1, 10.0), day(1, 9.0, "09:00"), day(4, 20.0, "11:00"), day(4, 30.0, "11:00"), day(4, 1.0, None),
        day(9, 10.0), day(9, 10.0), day(10, -1.0), day(11, 0.0), day(12, float("nan")), day(13, float("inf")), day(14, None),
        day(20, 20.0), *(day(n, float(2**n), stock="E") for n in range(1, 5))])
    got = _rows(stocks.stock_rolling_volatility(spark, t, width=2))
    closes = [(r[0], r[1].day, r[2], r[3]) for r in got if r[0] == "S"]
    assert closes == [("S", 1, 10.0, None), ("S", 4, 20.0, 1.0), ("S", 9, 10.0, -0.5), ("S", 20, 20.0, 1.0)]
    deviations = [r[4] for r in got]
    assert deviations[:4] == [None, None, 0.0, 0.0] and deviations[4:6] == [None, None]
    assert deviations[6] == pytest.approx(1.5 / 2**0.5) == deviations[7]


def test_retention_counts_customers_once_a_month(spark):
    buy = lambda who, when: (who, "b", ts(when), None)
    t = make_tables(spark, book_purchases=[
        buy("a", "2016-12-31T23:59"), buy("a", "2017-01-01T00:00"), buy("a", "2017-01-05T00:00"),
        buy("b", "2016-12-01T00:00"), buy("A", "2017-01-01T00:00")])
    assert _rows(books.customer_cohort_retention(spark, t)) == [
        (d("2016-12-01"), 0, 2, 1.0), (d("2016-12-01"), 1, 1, 0.5), (d("2017-01-01"), 0, 1, 1.0)]


def test_backlog_ignores_unknown_servers_and_patches(spark):
    patch = lambda i, day, app="X": (f"p{i}", d(day), app, "")
    t = make_tables(
        spark, servers=[("s", "m"), ("s ", "m")],
        software_patches=[patch(1, "2018-01-01"), patch(2, "2018-03-01"), patch(3, "2018-02-01"), patch(4, "2018-01-01", "Y")],
        server_patches=[("s", "p1", d("2018-05-01")), ("s", "p1", d("2018-06-01")), ("s", "p3", d("2018-04-01")),
                        ("s", "none", d("2019-01-01")), ("other", "p2", d("2018-04-01")), ("s ", "p2", d("2018-04-01"))])
    assert _rows(patches.server_patch_backlog(spark, t)) == [
        ("s", "X", 3, 2, 1, d("2018-06-01"), 28), ("s ", "X", 3, 1, 2, d("2018-04-01"), 0)]


def test_load_before_patch_takes_an_earlier_day(spark):
    line = lambda text: ("performance_log", text)
    t = make_tables(
        spark, server_patches=[("s", "p", d("2018-05-02")), ("s", "p", d("2018-05-02")), ("s", "q", d("2018-05-09")), ("s", "r", d("2018-05-01")), ("t", "p", d("2018-05-09"))],
        feed_lines=[line("2018/05/01,10:00,s,5,1"), line("2018/05/01,10:00,s,5,2"), line("2018/05/01,09:00,s,99,9"),
                    line("2018/05/02,00:00,s,7,7"), line("2018/05/08,25:00,s,8,8"), line("2018/05/03,00:00,s ,6,6")])
    got = sorted(patches.server_load_before_patch(spark, t).collect(), key=str)
    assert [(r.server_id, r.patch_id, r.reading_ts, r.cpu, r.ram) for r in got] == [
        ("s", "p", ts("2018-05-01T10:00"), 5.0, 2.0), ("s", "p", ts("2018-05-01T10:00"), 5.0, 2.0),
        ("s", "q", ts("2018-05-02T00:00"), 7.0, 7.0), ("s", "r", None, None, None), ("t", "p", None, None, None)]


def test_fault_risk_beats_a_constant_and_ignores_later_faults(spark):
    tables = data_dir("sf0.01")
    got = {r.robot_id: r for r in robots.robot_fault_risk(spark, tables).collect()}
    faults = [r for r in spark.read.parquet(f"{tables}/robot_faults.parquet").collect() if r.robot_id in got]
    faulty = {month: {r.robot_id for r in faults if r.date.month == month} for month in (11, 12)}
    assert {i for i, r in got.items() if r.faulted} == faulty[12]
    share = len(faulty[11]) / len(got)
    error = lambda risk: sum((risk(r) - r.faulted) ** 2 for r in got.values())
    assert error(lambda r: r.risk) < error(lambda r: share)

    early = [tuple(r) for r in faults if r.date.month < 12]
    catalogue = [tuple(r) for r in spark.read.parquet(f"{tables}/robots.parquet").collect()]
    again = robots.robot_fault_risk(spark, make_tables(spark, robots=catalogue, robot_faults=early)).collect()
    assert not any(r.faulted for r in again)
    assert {r.robot_id: r.risk for r in again} == pytest.approx({i: r.risk for i, r in got.items()}, abs=1e-6)


def test_fault_risk_without_history(spark):
    fault = lambda day: ("r1", "F", 1, d(day), "10:00:00")
    for faults in ([], [fault("2015-12-05")], [fault("2015-11-05")]):
        t = make_tables(spark, robots=[("r1", "p", "m"), ("r2", "p", "m")], robot_faults=faults)
        assert _rows(robots.robot_fault_risk(spark, t)) == [("r1", 0.5, bool(faults) and faults[0][3].month == 12), ("r2", 0.5, False)]


def test_feeds_from_text_folders(spark):
    """Made-up deliveries in all three layouts, with every kind of line ending and some bad lines."""
    root = tempfile.mkdtemp(prefix="tempora-feeds-")
    texts = {
        "temperatures": "2016/01/02,Åby,Sweden,3.5,-1\r\n2016/02/30,Åby,Sweden,3.5,-1\r\n",
        "climate": "s1,2018/03/01,10:00,0,2.5\rs1,2018/03/01,10:00,0,2.5\n\ns2;2018/03/01,10:00,0,2.5",
        "performance_log": "2018/04/01,23:59,srv ,50,60\n2018/04/01,24:00,srv,50,60\n",
    }
    for feed, text in texts.items():
        os.mkdir(f"{root}/{feed}")
        with open(f"{root}/{feed}/part-1.txt", "wb") as file:
            file.write(text.encode())
    want = [("temperatures", "Åby", "Sweden", d("2016-01-02"), None, "max_temp", 3.5), ("temperatures", "Åby", "Sweden", d("2016-01-02"), None, "min_temp", -1.0)]
    want += 2 * [("climate", "s1", None, d("2018-03-01"), "10:00", "precipitation", 0.0), ("climate", "s1", None, d("2018-03-01"), "10:00", "wind_speed", 2.5)]
    want += [("performance_log", "srv ", None, d("2018-04-01"), "23:59", "cpu", 50.0), ("performance_log", "srv ", None, d("2018-04-01"), "23:59", "ram", 60.0)]
    folders = {feed: f"{root}/{feed}" for feed in texts}
    assert sorted(map(str, map(tuple, feeds.feed_measurements(spark, folders).collect()))) == sorted(map(str, want))
    run_job(spark, "load_feed_folders", root, f"{root}/out", {"climate": f"{root}/climate"})
    assert spark.read.parquet(f"{root}/out").count() == len(want)
    with pytest.raises(ValueError, match="unknown feeds"):
        run_job(spark, "load_feed_folders", root, f"{root}/more", {"weather": root})


def test_versions_change_only_with_newer_releases(spark):
    t = make_tables(
        spark,
        software_patches=[("p1", d("2017-01-01"), "A", ""), ("p2", d("2017-05-01"), "A", ""), ("p3", d("2017-05-01"), "A", ""),
                          ("q", d("2017-01-01"), "B", "")],
        server_patches=[("s", "p1", d("2017-02-01")), ("s", "p1", d("2017-02-01")), ("s", "p3", d("2017-04-01")),
                        ("s", "p2", d("2017-06-01")), ("s", "p1", d("2017-07-01")), ("s", "p3", d("2017-08-01")),
                        ("s", "unknown", d("2017-03-01")), ("s ", "q", d("2017-03-01")),
                        ("t", "p1", d("2017-03-01")), ("t", "p2", d("2017-03-01"))])
    assert sorted(map(tuple, patches.server_version_history(spark, t).collect()), key=str) == [
        ("s ", "B", "q", d("2017-03-01"), None), ("s", "A", "p1", d("2017-02-01"), d("2017-04-01")),
        ("s", "A", "p3", d("2017-04-01"), None), ("t", "A", "p2", d("2017-03-01"), None)]


def test_hourly_series_fills_gaps_up_to_the_limit(spark):
    lines = ["s,2018/03/25,00:10,0,1", "s,2018/03/25,00:50,2,3", "s,2018/03/25,03:00,4,8", "s,2018/03/25,07:00,1,1",
             "s,2018/03/25,04:00 ,9,9", "t,2018/03/25,05:00,1,1"]
    t = make_tables(spark, feed_lines=[("climate", line) for line in lines])
    got = sorted((r[0], r[1].hour, *r[2:]) for r in monitoring.sensor_hourly_series(spark, t, max_gap=3).collect())
    assert got == [("s", 0, 2, 1.0, 2.0), ("s", 1, 0, 2.0, 4.0), ("s", 2, 0, 3.0, 6.0), ("s", 3, 1, 4.0, 8.0),
                   ("s", 7, 1, 1.0, 1.0), ("t", 5, 1, 1.0, 1.0)]


def test_search_reads_only_the_stored_index(spark):
    text = lambda i, words: (i, d("2017-01-01"), "A", words)
    t = make_tables(spark, software_patches=[
        text("a", "leak"), text("b", "leak"), text("c", "leak leak of memory"), text("d", ""), text("e", None), text("f", "Leak, memory.")])
    index = new_index_folder(spark)
    patches.index_patches(spark, t, index)
    found = patches.patch_search(spark, "no such folder", ["leak", "leak", "memory  leak leak", " ", "absent"], 2, index).collect()
    assert sorted((r.query, r["rank"], r.patch_id) for r in found) == [
        ("leak", 1, "a"), ("leak", 2, "b"), ("memory  leak leak", 1, "c"), ("memory  leak leak", 2, "a")]
    empty = make_tables(spark, software_patches=[])
    assert patches.patch_search(spark, empty).count() == 0 and patches.patch_search(spark, t, []).count() == 0
