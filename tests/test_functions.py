"""Column helpers and the smaller operators on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tempora.functions.dates import calendar_parts, format_date, month_index, shift_dates
from tempora.functions.measures import label_larger, measure_change
from tempora.functions.text import compose_key, match_text, split_fields
from tempora.operators.aggregates import (conditional_counts, rollup_mean, spread_by,
                                          summarize, uniform_groups)
from tempora.operators.filters import expand_windows, filter_hours, filter_period
from tempora.operators.joins import flag_membership, lookup_join, outer_join, theta_join
from tempora.operators.organize import bin_rows, route_rows
from tempora.operators.ranking import top_k, top_one
from tempora.operators.windows import above_parent_mean, next_period_delta


def test_split_fields_types_and_bad_numbers(spark):
    df = spark.createDataFrame([("a;1.5;x",), ("b;n/a;y",), ("c",)], "line string")
    out = split_fields(df, "line", ";", [(0, "k", "string"), (1, "v", "double")]).collect()
    assert [tuple(r) for r in out] == [("a", 1.5), ("b", None), ("c", None)]


def test_compose_and_match(spark):
    df = spark.createDataFrame([("Turin", "IT", "FX100")], "c string, n string, code string")
    r = df.select(compose_key(["c", "n"], "_").alias("k"),
                  match_text("code", prefix="FX", between=("FX1", "FX2")).alias("m"),
                  match_text("code", equals="fx100").alias("e")).collect()[0]
    assert (r.k, r.m, r.e) == ("Turin_IT", True, False)


def test_calendar_parts_and_shifts(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 2, 29, 23, 5),)], "ts timestamp_ntz")
    r = calendar_parts(df, "ts").collect()[0]
    assert (r.year, r.month, r.date, r.hour) == (2016, 2, dt.date(2016, 2, 29), 23)
    d = spark.createDataFrame([(dt.date(2016, 12, 31),)], "d date")
    assert shift_dates(d, "d", 1).collect()[0].d == dt.date(2017, 1, 1)
    assert d.select(month_index("d")).collect()[0][0] + 1 == \
        d.select(month_index(F.lit(dt.date(2017, 1, 1)))).collect()[0][0]
    assert d.select(format_date("d", "yyyyMMdd")).collect()[0][0] == "20161231"


def test_change_and_larger(spark):
    df = spark.createDataFrame([(0.0, 2.0), (4.0, 2.0), (3.0, 3.0)], "a double, b double")
    rows = label_larger(measure_change(df, "a", "b"), "a", "b", ("A", "B")).collect()
    assert [(r.diff, r.pct_change, r.larger) for r in rows] == [
        (2.0, None, "B"), (-2.0, -50.0, "A"), (0.0, 0.0, None)]


def test_filters(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 4, 1, h, 0),) for h in (7, 8, 11, 12)]
                               + [(dt.datetime(2018, 3, 31, 9, 0),)], "ts timestamp_ntz")
    kept = filter_hours(filter_period(df, "ts", "2018-04-01", "2018-04-30", timestamp=True),
                        F.hour("ts"), 8, 11)
    assert sorted(r.ts.hour for r in kept.collect()) == [8, 11]


def test_expand_windows_crosses_years(spark):
    df = spark.createDataFrame([("A", dt.date(2018, 1, 1), 3)], "app string, month date, n long")
    got = sorted(r.window_start for r in expand_windows(df, "month", 3).collect())
    assert got == [dt.date(2017, 11, 1), dt.date(2017, 12, 1), dt.date(2018, 1, 1)]


def test_aggregates(spark):
    df = spark.createDataFrame([("x", "m1", 1.0), ("x", "m1", 3.0), ("y", "m1", 2.0), ("y", "m2", 2.0),
                                ("z", None, None)], "k string, m string, v double")
    s = {r.k: (r.low, r.high, r.spread) for r in spread_by(df, "k", "v").collect()}
    assert s["x"] == (1.0, 3.0, 2.0) and s["z"] == (None, None, None)
    assert sorted(tuple(r) for r in uniform_groups(df, "k", "m").collect()) == [("x", "m1")]
    c = {r.k: (r.big, r.small) for r in conditional_counts(df, "k", big=F.col("v") > 1.5,
                                                             small=F.col("v") <= 1.5).collect()}
    assert c == {"x": (1, 1), "y": (2, 0), "z": (0, 0)}
    stats = df.groupBy("k").agg(F.sum("v").alias("sum"), F.count("v").alias("count"))
    assert rollup_mean(stats.withColumn("all", F.lit(1)), "all").collect()[0].mean == 2.0
    summ = {r.k: r for r in summarize(df, "k", "v").collect()}
    assert summ["x"].median == 2.0 and summ["z"].n == 0 and summ["z"].n_rows == 1


def test_parent_mean_weighs_readings(spark):
    # c1 has three readings averaging 6, c2 one reading of 12: the country mean is
    # 30 / 4 = 7.5 (a mean of the city means would be 9, and c2 would then miss).
    stats = spark.createDataFrame([("A", "c1", 18.0, 3), ("A", "c2", 12.0, 1), ("B", "c3", 5.0, 1)],
                                  "country string, city string, sum double, count long")
    got = [(r.city, r.parent_mean) for r in above_parent_mean(stats, "country", 4.0).collect()]
    assert got == [("c2", 7.5)]


def test_next_period_delta_needs_the_next_calendar_day(spark):
    df = spark.createDataFrame([("s", dt.date(2017, 3, 1), 1.0), ("s", dt.date(2017, 3, 2), 1.5),
                                ("s", dt.date(2017, 3, 4), 9.0)], "k string, d date, v double")
    assert [(r.d, r.delta) for r in next_period_delta(df, "k", "d", "v").collect()] == [
        (dt.date(2017, 3, 1), 0.5)]


def test_joins(spark):
    a = spark.createDataFrame([("k1", 1), ("k2", 2), ("k9", 9)], "k string, v int")
    b = spark.createDataFrame([("k1", "x"), ("k1", "y"), ("k3", "z")], "k string, w string")
    assert sorted(r.k for r in outer_join(a, b, "k", "full").collect()) == ["k1", "k1", "k2", "k3", "k9"]
    flagged = {r.k: r.matched for r in flag_membership(a, b, "k").collect()}
    assert flagged == {"k1": True, "k2": False, "k9": False}
    t = theta_join(a.alias("a"), b.alias("b"), (F.col("a.k") == F.col("b.k")) & (F.col("a.v") < 2))
    assert t.count() == 2
    small = spark.createDataFrame([("k1", "g")], "k string, genre string")
    assert lookup_join(a, small, "k").count() == 3


def test_bins_routes_and_top(spark):
    df = spark.createDataFrame([(None,), (300,), (61,), (11,), (1,)], "duration int")
    d = F.col("duration")
    bins = [r.bin for r in bin_rows(df, [("unknown", d.isNull()), ("big", d > 60)], "small").collect()]
    assert bins == ["unknown", "big", "big", "small", "small"]
    routed = route_rows(df, [("long", d > 10), ("odd", d % 2 == 1)])
    assert sorted((r.output, r.duration) for r in routed.collect()) == [
        ("long", 11), ("long", 61), ("long", 300), ("odd", 1), ("odd", 11), ("odd", 61)]
    scores = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "id string, s int")
    assert [r.id for r in top_one(scores, "s", ["id"]).collect()] == ["a"]
    assert [(r.rank, r.id) for r in top_k(scores, "s", 2, ["id"], rank="rank").collect()] == [
        (1, "a"), (2, "b")]


def test_parse_times_layouts(spark):
    from tempora.functions.dates import STAMP_COMPACT, TIME_SECONDS, parse_times
    df = spark.createDataFrame([("20180102_10:15", "23:59:59"), ("20180230_10:15", "24:00:00")],
                               "s string, t string")
    out = parse_times(parse_times(df, "s", STAMP_COMPACT), ["t"], TIME_SECONDS).collect()
    assert [tuple(r) for r in out] == [(dt.datetime(2018, 1, 2, 10, 15), "23:59:59"), (None, None)]


def test_consecutive_periods_in_calendar_units(spark):
    from tempora.operators.windows import consecutive_periods
    months = [dt.date(2017, 11, 5), dt.date(2017, 12, 1), dt.date(2018, 1, 31), dt.date(2018, 3, 1)]
    df = spark.createDataFrame([("p", m) for m in months], "k string, d date")
    got = [r.first for r in consecutive_periods(df, "k", "d", 3, unit="month").collect()]
    assert got == [dt.date(2017, 11, 1)]


def test_named_outputs_from_routes(spark):
    import os
    import tempfile

    from tempora.sources.text import write_named_outputs
    df = spark.createDataFrame([(5,), (50,), (500,)], "duration int")
    path = os.path.join(tempfile.mkdtemp(prefix="tempora-routes-"), "out")
    write_named_outputs(df, path, routes=[("long", F.col("duration") > 40),
                                          ("short", F.col("duration") < 60)])
    assert spark.read.parquet(os.path.join(path, "output=long")).count() == 2
    assert spark.read.parquet(os.path.join(path, "output=short")).count() == 2


def test_small_operators(spark):
    from tempora.functions.dates import week_bucket
    from tempora.functions.text import field_count, is_plain_decimal
    from tempora.operators.aggregates import mean_by
    from tempora.operators.filters import filter_rows, project
    from tempora.operators.ranking import sort_by_key
    from tempora.operators.sets import distinct_rows, union_all
    from tempora.sources.feeds import failed_check
    from tempora.sources.text import parse_lines

    df = spark.createDataFrame([("b", 2.0), ("a", 1.0), ("a", 3.0), ("a", 3.0)], "k string, v double")
    assert [tuple(r) for r in sort_by_key(distinct_rows(df), "k", "v").collect()] == [
        ("a", 1.0), ("a", 3.0), ("b", 2.0)]
    assert sorted(tuple(r) for r in mean_by(df, "k", "v").collect()) == [("a", 7.0 / 3), ("b", 2.0)]
    assert filter_rows(df, F.col("v") > 1.5).count() == 3
    assert project(df, "k", doubled=F.col("v") * 2).columns == ["k", "doubled"]
    assert union_all(df, df).count() == 8
    lines = spark.createDataFrame([("a,1,,",), ("-2.5,x",), ("",)], "line string")
    parsed = parse_lines(lines, ",", [(0, "a", "string"), (1, "b", "int")]).collect()
    assert [tuple(r) for r in parsed] == [("a", 1), ("-2.5", None), ("", None)]
    checks = lines.select(field_count("line").alias("n"), is_plain_decimal(F.split("line", ",")[0])
                          .alias("num")).collect()
    assert [tuple(r) for r in checks] == [(4, False), (2, True), (1, False)]
    days = spark.createDataFrame([(dt.date(2016, 1, 3),)], "d date")
    assert week_bucket(days, "d", "sunday").collect()[0].week == dt.date(2016, 1, 3)
    # Made-up feed lines for the single-expression validator.
    feed = spark.createDataFrame([("climate", "S1,2018/04/01,10:00,1.0,2.0"),
                                  ("climate", "S1,2018/04/31,10:00,1.0,2.0"),
                                  ("temperatures", "2015/07/01,Rome,Italy,30,x")], "feed string, line string")
    assert [r[0] for r in feed.select(failed_check("line")).collect()] == [None, "date", "number"]


def test_integer_stddev_is_exact(spark):
    import statistics
    from tempora.operators.aggregates import summarize
    xs = [3, 181, 20, 20, 7, 64, 90, 1, 1, 45]
    df = spark.createDataFrame([("k", x) for x in xs] + [("k", None), ("one", 5)], "k string, d int")
    got = {r.k: r.stddev for r in summarize(df, "k", "d").collect()}
    assert abs(got["k"] - statistics.stdev(xs)) < 1e-12 and got["one"] is None
