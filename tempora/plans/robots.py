"""Robot faults: monthly patterns, plant reports, coverage, gaps, overlaps and bins."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import at_time, month_index, month_range, period, year_range
from tempora.operators.aggregates import count_by, groups_with_all, summarize
from tempora.operators.intervals import overlapping_pairs
from tempora.operators.joins import outer_join, semi_join
from tempora.operators.organize import bin_rows, route_rows
from tempora.operators.windows import consecutive_periods
from tempora.sources.tables import read_table
from tempora.sources.text import tuple_line

FAULT_COLUMNS = ["robot_id", "fault_code", "duration", "date", "time"]


def _faults(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "robot_faults")


def _robots(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "robots")


def robots_faulty_in_both_months(spark: SparkSession, tables: str, code: str = "FX100",
                                 year: int = 2015, first_month: int = 1,
                                 second_month: int = 2) -> DataFrame:
    """Robots with fault ``code`` in both of two months (unknown robots count)."""
    f = _faults(spark, tables).where(
        (F.col("fault_code") == F.lit(code)) & month_range("date", year, first_month, second_month))
    return groups_with_all(f, "robot_id", F.month("date") == first_month,
                           F.month("date") == second_month)


ROBOTS_FAULTY_IN_BOTH_MONTHS_SQL = """
SELECT robot_id FROM robot_faults
WHERE fault_code = 'FX100' AND date >= DATE '2015-01-01' AND date < DATE '2015-03-01'
GROUP BY robot_id HAVING bool_or(month(date) = 1) AND bool_or(month(date) = 2)
"""


def _first_half(spark: SparkSession, tables: str, start: str, end: str) -> DataFrame:
    return _faults(spark, tables).where(period("date", start, end))


def plants_from_faults(faults: DataFrame, robots: DataFrame, min_faults: int = 180) -> DataFrame:
    """Plants with at least ``min_faults`` of the given faults (unknown robots drop out).

    Faults are counted per robot before the join, so the join sees one row per
    robot and a robot with a huge fault log adds one row, not millions.
    """
    per_robot = count_by(faults, "robot_id")
    joined = per_robot.join(robots.select("robot_id", "plant_id"), "robot_id")
    per_plant = joined.groupBy("plant_id").agg(F.sum("n").alias("n"))
    return per_plant.where(F.col("n") >= min_faults)


def plants_with_many_faults(spark: SparkSession, tables: str, min_faults: int = 180,
                            start: str = "2015-01-01", end: str = "2015-06-30") -> DataFrame:
    """Plants whose robots had at least ``min_faults`` faults in ``start..end``."""
    return plants_from_faults(_first_half(spark, tables, start, end), _robots(spark, tables),
                              min_faults)


PLANTS_WITH_MANY_FAULTS_SQL = """
SELECT r.plant_id, count(*)::BIGINT AS n FROM robot_faults f JOIN robots r ON f.robot_id = r.robot_id
WHERE f.date BETWEEN DATE '2015-01-01' AND DATE '2015-06-30'
GROUP BY r.plant_id HAVING count(*) >= 180
"""


def _months_between(start: str, end: str) -> list[tuple[int, int]]:
    """Calendar (year, month) pairs from the month of ``start`` to that of ``end``."""
    y, m = int(start[:4]), int(start[5:7])
    last = (int(end[:4]), int(end[5:7]))
    out = []
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def chronic_from_faults(faults: DataFrame, min_per_month: int = 5, min_duration: int = 120,
                        start: str = "2015-01-01", end: str = "2015-06-30") -> DataFrame:
    """Robots with at least ``min_per_month`` of the given faults in every calendar month
    from ``start`` to ``end`` and at least one fault longer than ``min_duration`` minutes.

    The months are known in advance, so one aggregation per robot counts each
    month separately: a single shuffle of partial counts.
    """
    months = _months_between(start, end)
    per_month = [F.count_if((F.year("date") == y) & (F.month("date") == m)).alias(f"_m{i}")
                 for i, (y, m) in enumerate(months)]
    robots = faults.groupBy("robot_id").agg(*per_month, F.max("duration").alias("longest"))
    busy = F.lit(True)
    for i in range(len(months)):
        busy = busy & (F.col(f"_m{i}") >= min_per_month)
    return robots.where(busy & (F.col("longest") > min_duration)).select("robot_id")


def chronically_faulty_robots(spark: SparkSession, tables: str, min_per_month: int = 5,
                              min_duration: int = 120, start: str = "2015-01-01",
                              end: str = "2015-06-30") -> DataFrame:
    """Robots with at least ``min_per_month`` faults in every month of the period and
    at least one fault longer than ``min_duration`` minutes (unknown robots count)."""
    return chronic_from_faults(_first_half(spark, tables, start, end), min_per_month,
                               min_duration, start, end)


CHRONICALLY_FAULTY_ROBOTS_SQL = """
WITH m AS (
  SELECT robot_id, month(date) AS month, count(*) AS n, max(duration) AS longest FROM robot_faults
  WHERE date BETWEEN DATE '2015-01-01' AND DATE '2015-06-30' GROUP BY 1, 2)
SELECT robot_id FROM m GROUP BY robot_id
HAVING count_if(n >= 5) = 6 AND max(longest) > 120
"""


def robots_with_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue robots with at least one recorded fault, each once."""
    return semi_join(_robots(spark, tables), _faults(spark, tables).select("robot_id").distinct(), "robot_id")


ROBOTS_WITH_FAULTS_SQL = """
SELECT * FROM robots r WHERE EXISTS (SELECT 1 FROM robot_faults f WHERE f.robot_id = r.robot_id)
"""


def robot_fault_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Every known robot and every faulting robot id with its fault count and whether
    the catalogue knows it. Faults are counted before the outer join."""
    counts = count_by(_faults(spark, tables), "robot_id", name="n_faults")
    robots = _robots(spark, tables).select("robot_id", "plant_id", F.lit(True).alias("known"))
    out = outer_join(robots, counts, "robot_id", "full")
    return out.select("robot_id", "plant_id",
                      F.coalesce("n_faults", F.lit(0)).cast("long").alias("n_faults"),
                      F.coalesce("known", F.lit(False)).alias("known"))


ROBOT_FAULT_COVERAGE_SQL = """
SELECT coalesce(r.robot_id, c.robot_id) AS robot_id, r.plant_id,
       coalesce(c.n, 0)::BIGINT AS n_faults, r.robot_id IS NOT NULL AS known
FROM robots r FULL OUTER JOIN (SELECT robot_id, count(*) AS n FROM robot_faults GROUP BY 1) c
  ON r.robot_id = c.robot_id
"""


def _plant_counts(spark: SparkSession, tables: str) -> DataFrame:
    per_robot = count_by(_faults(spark, tables), "robot_id")
    joined = per_robot.join(_robots(spark, tables).select("robot_id", "plant_id"), "robot_id")
    return joined.groupBy("plant_id").agg(F.sum("n").alias("n"))


def plant_fault_tuples(spark: SparkSession, tables: str) -> DataFrame:
    """Faults per plant as ``(plant_id,count)`` text lines."""
    return _plant_counts(spark, tables).select(tuple_line(["plant_id", "n"]).alias("line"))


PLANT_FAULT_TUPLES_SQL = """
SELECT '(' || r.plant_id || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM robot_faults f JOIN robots r ON f.robot_id = r.robot_id GROUP BY r.plant_id
"""


def fault_counts_as_text(spark: SparkSession, tables: str) -> DataFrame:
    """Faults per robot and month as ``robot_id<TAB>yyyy/MM<TAB>count`` text lines."""
    f = _faults(spark, tables)
    c = f.groupBy("robot_id", F.date_format("date", "yyyy/MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    return c.select(F.concat_ws("\t", "robot_id", "month", F.col("n").cast("string")).alias("line"))


FAULT_COUNTS_AS_TEXT_SQL = """
SELECT robot_id || chr(9) || strftime(date, '%Y/%m') || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM robot_faults GROUP BY robot_id, strftime(date, '%Y/%m')
"""


def plant_monthly_fault_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per plant and month: faults, faulting robots, total and mean downtime."""
    f = _faults(spark, tables)
    per_robot = f.groupBy("robot_id", F.year("date").alias("year"), F.month("date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("duration").alias("total"),
             F.count("duration").alias("n_timed"))
    joined = per_robot.join(_robots(spark, tables).select("robot_id", "plant_id"), "robot_id")
    out = joined.groupBy("plant_id", "year", "month").agg(
        F.sum("n").alias("n_faults"), F.count(F.lit(1)).alias("n_robots"),
        F.sum("total").alias("total_minutes"), F.sum("n_timed").alias("_timed"))
    return out.select("plant_id", "year", "month", "n_faults", "n_robots",
                      F.col("total_minutes").cast("long").alias("total_minutes"),
                      F.try_divide(F.col("total_minutes").cast("double"), F.col("_timed"))
                      .alias("mean_minutes"))


PLANT_MONTHLY_FAULT_REPORT_SQL = """
SELECT r.plant_id, CAST(year(f.date) AS INTEGER) AS year, CAST(month(f.date) AS INTEGER) AS month,
       count(*)::BIGINT AS n_faults, count(DISTINCT f.robot_id)::BIGINT AS n_robots,
       sum(f.duration)::BIGINT AS total_minutes, avg(f.duration) AS mean_minutes
FROM robot_faults f JOIN robots r ON f.robot_id = r.robot_id GROUP BY 1, 2, 3
"""


def fault_duration_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count, minimum, maximum, mean, median and sample deviation of duration per code."""
    return summarize(_faults(spark, tables), "fault_code", "duration").select(
        "fault_code", "n_rows", "n", "min", "max", "mean",
        F.col("median").cast("double").alias("median"), "stddev")


FAULT_DURATION_SUMMARY_SQL = """
SELECT fault_code, count(*)::BIGINT AS n_rows, count(duration)::BIGINT AS n,
       min(duration) AS min, max(duration) AS max, avg(duration) AS mean,
       CAST(median(duration) AS DOUBLE) AS median,
       sqrt(CAST(count(duration)::HUGEINT * sum(duration::HUGEINT * duration)
                 - sum(duration::HUGEINT) * sum(duration::HUGEINT) AS DOUBLE)
            / (count(duration) * (count(duration) - 1))) AS stddev
FROM robot_faults GROUP BY fault_code
"""


def _starts(f: DataFrame) -> DataFrame:
    return f.withColumn("start", at_time("date", "time"))


def robot_mean_time_between_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Per robot with two or more distinct fault starts: their number and the mean and
    longest gap in minutes between successive starts.

    Starts have one-second resolution, so one robot-day holds at most 86,400
    distinct starts: each robot-day's sorted seconds are collected (a bound set
    by the calendar, not by the data), in-day gaps come from array functions,
    and a window over the per-day summaries bridges consecutive active days.
    The mean gap is ``(last - first) / (n - 1)``.
    """
    f = _faults(spark, tables)
    start = at_time("date", "time")
    second = F.hour(start) * 3600 + F.minute(start) * 60 + F.second(start)
    days = (f.select("robot_id", F.to_date(start).alias("day"), second.alias("sec"))
            .where(F.col("day").isNotNull())
            .groupBy("robot_id", "day").agg(F.array_sort(F.collect_set("sec")).alias("secs")))
    n = F.size("secs")
    inner = F.array_max(F.zip_with(F.slice("secs", 2, n), F.slice("secs", 1, n - 1),
                                   lambda later, earlier: later - earlier))
    base = F.unix_date("day").cast("long") * 86400
    per_day = days.select("robot_id", "day", n.alias("n"), inner.alias("inner_gap"),
                          (base + F.get("secs", 0)).alias("first"),
                          (base + F.get("secs", n - 1)).alias("last"))
    w = Window.partitionBy("robot_id").orderBy("day")
    bridged = per_day.withColumn("cross_gap", F.col("first") - F.lag("last").over(w))
    per_robot = bridged.groupBy("robot_id").agg(
        F.sum("n").alias("n_starts"), F.min("first").alias("_first"), F.max("last").alias("_last"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("_max_gap"))
    return per_robot.where(F.col("n_starts") >= 2).select(
        "robot_id", "n_starts",
        ((F.col("_last") - F.col("_first")) / 60.0 / (F.col("n_starts") - 1)).alias("mean_gap_minutes"),
        (F.col("_max_gap") / 60.0).alias("max_gap_minutes"))


ROBOT_MEAN_TIME_BETWEEN_FAULTS_SQL = """
WITH s AS (SELECT DISTINCT robot_id, CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) AS st
           FROM robot_faults),
g AS (SELECT robot_id, st, epoch(st - lag(st) OVER (PARTITION BY robot_id ORDER BY st)) / 60.0 AS gap
      FROM s)
SELECT robot_id, count(*)::BIGINT AS n_starts,
       (epoch(max(st)) - epoch(min(st))) / 60.0 / (count(*) - 1) AS mean_gap_minutes,
       max(gap) AS max_gap_minutes
FROM g GROUP BY robot_id HAVING count(*) >= 2
"""


def fault_overlaps(spark: SparkSession, tables: str, bucket_minutes: int = 60) -> DataFrame:
    """Pairs of distinct faults of one robot whose time intervals overlap.

    An interval runs from the fault's start for ``duration`` minutes; touching
    ends do not overlap. Only faults sharing an hour bucket are compared.
    """
    f = _starts(_faults(spark, tables).where(F.col("duration").isNotNull()))
    f = f.withColumn("end", F.col("start") + F.make_dt_interval(mins=F.col("duration")))
    f = f.select("robot_id", "start", "end", F.col("fault_code").alias("code"), "duration")
    pairs = overlapping_pairs(f, ["robot_id"], "start", "end", ["code", "duration"], bucket_minutes)
    return pairs.select("robot_id", "start_a", "code_a", "duration_a",
                        "start_b", "code_b", "duration_b")


FAULT_OVERLAPS_SQL = """
WITH f AS (
  SELECT DISTINCT robot_id, CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) AS st,
         fault_code AS code, duration FROM robot_faults WHERE duration IS NOT NULL)
SELECT a.robot_id, a.st AS start_a, a.code AS code_a, a.duration AS duration_a,
       b.st AS start_b, b.code AS code_b, b.duration AS duration_b
FROM f a JOIN f b ON a.robot_id = b.robot_id
  AND a.st < b.st + b.duration * INTERVAL 1 MINUTE AND b.st < a.st + a.duration * INTERVAL 1 MINUTE
  AND (a.st, a.code, a.duration) < (b.st, b.code, b.duration)
"""


def severity_rules(critical: int = 240, major: int = 60, minor: int = 10):
    """(bin, rule) pairs in priority order; the first rule that holds wins."""
    d = F.col("duration")
    return (("unknown", d.isNull()), ("critical", d > critical), ("major", d > major),
            ("minor", d > minor))


def fault_severity_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Every fault with exactly one severity bin by duration (first match wins)."""
    return bin_rows(_faults(spark, tables).select(*FAULT_COLUMNS), severity_rules(), "trivial")


FAULT_SEVERITY_BINS_SQL = """
SELECT CASE WHEN duration IS NULL THEN 'unknown' WHEN duration > 240 THEN 'critical'
            WHEN duration > 60 THEN 'major' WHEN duration > 10 THEN 'minor' ELSE 'trivial' END AS bin,
       robot_id, fault_code, duration, date, time
FROM robot_faults
"""


def fault_routes(code: str = "FX100"):
    """Named outputs and the rule each fault must meet to be sent there."""
    return (
        ("long", F.col("duration") > 120),
        ("short", F.col("duration") <= 10),
        ("code100", F.col("fault_code") == F.lit(code)),
        ("night", F.col("time") < F.lit("06:00:00")),
    )


def route_faults_to_outputs(spark: SparkSession, tables: str, code: str = "FX100") -> DataFrame:
    """Each fault copied to every named output whose rule it meets."""
    return route_rows(_faults(spark, tables).select(*FAULT_COLUMNS), fault_routes(code))


ROUTE_FAULTS_TO_OUTPUTS_SQL = """
SELECT 'long' AS output, * FROM robot_faults WHERE duration > 120
UNION ALL SELECT 'short', * FROM robot_faults WHERE duration <= 10
UNION ALL SELECT 'code100', * FROM robot_faults WHERE fault_code = 'FX100'
UNION ALL SELECT 'night', * FROM robot_faults WHERE time < '06:00:00'
"""


def unified_device_events(spark: SparkSession, tables: str) -> DataFrame:
    """Robot faults and bicycle failures in one event schema."""
    f = _faults(spark, tables).select(
        F.lit("robot").alias("source"), F.col("robot_id").alias("device_id"),
        at_time("date", "time").alias("ts"), F.col("fault_code").alias("code"), "duration")
    b = read_table(spark, tables, "bicycle_failures").select(
        F.lit("bicycle").alias("source"), F.col("bicycle_id").alias("device_id"), "ts",
        F.col("component").alias("code"), F.lit(None).cast("int").alias("duration"))
    return f.unionByName(b)


UNIFIED_DEVICE_EVENTS_SQL = """
SELECT 'robot' AS source, robot_id AS device_id,
       CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) AS ts, fault_code AS code, duration
FROM robot_faults
UNION ALL
SELECT 'bicycle', bicycle_id, ts, component, CAST(NULL AS INTEGER) FROM bicycle_failures
"""


def approx_fault_duration_quantiles(spark: SparkSession, tables: str,
                                    accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate 50th, 95th and 99th percentile duration per plant."""
    f = _faults(spark, tables).where(F.col("duration").isNotNull()).select("robot_id", "duration")
    joined = f.join(_robots(spark, tables).select("robot_id", "plant_id"), "robot_id")
    q = joined.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return q.select("plant_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def robot_fault_day_streaks(spark: SparkSession, tables: str, days: int = 3,
                            year: int = 2015) -> DataFrame:
    """Starts of runs of ``days`` consecutive calendar days of ``year`` on which a robot
    faulted; overlapping runs each give a row.

    Faults collapse to distinct (robot, day) first, so the run window holds at
    most one row per calendar day of each robot.
    """
    f = _faults(spark, tables).where(year_range("date", year))
    active = f.select("robot_id", F.unix_date("date").alias("day")).distinct()
    runs = consecutive_periods(active, "robot_id", "day", days, name="day")
    return runs.select("robot_id", F.date_from_unix_date("day").alias("first_date"))


ROBOT_FAULT_DAY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT robot_id, date FROM robot_faults
           WHERE date >= DATE '2015-01-01' AND date < DATE '2016-01-01')
SELECT a.robot_id, a.date AS first_date FROM d a
JOIN d b ON a.robot_id = b.robot_id AND b.date = a.date + 1
JOIN d c ON a.robot_id = c.robot_id AND c.date = a.date + 2
"""


def robot_fault_concurrency(spark: SparkSession, tables: str) -> DataFrame:
    """Per robot and day, the most faults open at once and the seconds with any fault open.

    A fault is open from its start until its duration has passed, on every day it touches.
    Openings and closings are netted per second first, so the running count of a robot's day
    sees at most one row per second. Repeated rows are one fault; rows without a duration
    above 0 or without a valid start are left out.
    """
    day = 86_400
    start = at_time("date", "time")
    faults = _faults(spark, tables).where("duration > 0").distinct().where(start.isNotNull()).select(
        "robot_id", (F.unix_date("date").cast("long") * day + F.hour(start) * 3600 + F.minute(start) * 60
                     + F.second(start)).alias("opens"), (F.col("duration").cast("long") * 60).alias("lasts"))
    closes = F.col("opens") + F.col("lasts")
    days = faults.select("robot_id", "opens", closes.alias("closes"), F.explode(F.sequence(
        F.floor(F.col("opens") / day), F.floor((closes - 1) / day))).alias("day"))
    from_, to = F.greatest(F.col("opens") - F.col("day") * day, F.lit(0)), F.least(
        F.col("closes") - F.col("day") * day, F.lit(day))
    changes = days.select("robot_id", "day", F.inline(F.array(
        F.struct(from_.alias("second"), F.lit(1).alias("change")), F.struct(to.alias("second"), F.lit(-1).alias("change")))))
    netted = changes.groupBy("robot_id", "day", "second").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("robot_id", "day").orderBy("second")
    running = netted.select(
        "robot_id", "day", F.sum("change").over(order).alias("open"),
        (F.lead("second").over(order) - F.col("second")).alias("seconds"))
    return running.groupBy("robot_id", F.date_from_unix_date(F.col("day").cast("int")).alias("date")).agg(
        F.max("open").alias("max_open"), F.sum(F.when(F.col("open") > 0, F.col("seconds"))).alias("seconds_down"))


ROBOT_FAULT_CONCURRENCY_SQL = """
WITH f AS (
  SELECT robot_id, epoch(CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL))::BIGINT AS s, duration::BIGINT * 60 AS n
  FROM (SELECT DISTINCT * FROM robot_faults WHERE duration > 0)),
d AS (SELECT robot_id, s, s + n AS e, unnest(range(s // 86400, (s + n - 1) // 86400 + 1)) AS day FROM f),
c AS (SELECT robot_id, day, greatest(s, day * 86400) AS a, least(e, (day + 1) * 86400) AS b FROM d),
most AS (
  SELECT robot_id, day, max(n) AS max_open FROM (
    SELECT x.robot_id, x.day, x.a, count(*) AS n FROM (SELECT DISTINCT robot_id, day, a FROM c) x
    JOIN c y ON x.robot_id = y.robot_id AND x.day = y.day AND y.a <= x.a AND x.a < y.b GROUP BY ALL)
  GROUP BY ALL),
down AS (
  SELECT robot_id, day, sum(greatest(0, b - greatest(a, coalesce(seen, a)))) AS seconds_down FROM (
    SELECT *, max(b) OVER (PARTITION BY robot_id, day ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM c) GROUP BY ALL)
SELECT robot_id, DATE '1970-01-01' + day::INTEGER AS date, max_open::BIGINT AS max_open, seconds_down::BIGINT AS seconds_down
FROM most JOIN down USING (robot_id, day)
"""


def robot_fault_risk(spark: SparkSession, tables: str, month: str = "2015-12", history: int = 24) -> DataFrame:
    """The chance of each robot to fault in ``month``, learnt from earlier faults, and whether it did.

    A logistic regression learns from every robot and earlier month how the faults before that month
    tell whether the robot faults in it: the rates over all months before, over the last three and in
    the last one. At most ``history`` months before ``month`` count. While there are not two earlier
    months to learn from, every risk is 0.5. Returns ``robot_id, risk, faulted``.
    """
    target = dt.date.fromisoformat(f"{month}-01")
    ago = F.lit(target.year * 12 + target.month - 1) - month_index("date")
    counts = _faults(spark, tables).select("robot_id", ago.alias("ago")).where(
        F.col("ago").between(0, history)).groupBy("robot_id", "ago").agg(F.count(F.lit(1)).alias("n"))
    first = counts.where("ago > 0").agg(F.max("ago")).first()[0] or 0
    # A robot's history is one short array: at most one entry per month.
    past = counts.groupBy("robot_id").agg(F.collect_list(F.struct("ago", "n")).alias("past"))
    known = _robots(spark, tables).select("robot_id").join(past, "robot_id", "left") \
        .withColumn("past", F.coalesce("past", F.array().cast(past.schema["past"].dataType)))

    def rate(months: int) -> Column:
        """Faults a month in the ``months`` before the month ``at``, as a logarithm."""
        span = F.least(F.lit(months), F.lit(first) - F.col("at"))
        total = F.aggregate(
            F.filter("past", lambda x: (x["ago"] > F.col("at")) & (x["ago"] <= F.col("at") + span)),
            F.lit(0).cast("long"), lambda total, x: total + x["n"])
        return F.log(total / span + 0.1)

    faulted = F.exists("past", lambda x: x["ago"] == F.col("at"))
    rates = {"overall": rate(history), "recent": rate(3), "last": rate(1)}
    now = known.withColumn("at", F.lit(0))
    if first < 2:
        return now.select("robot_id", F.lit(0.5).alias("risk"), faulted.alias("faulted"))
    vector = VectorAssembler(inputCols=list(rates), outputCol="features")
    before = known.withColumn("at", F.explode(F.sequence(F.lit(1), F.lit(first - 1))))
    learnt = LogisticRegression(regParam=1e-3).fit(
        vector.transform(before.select(faulted.cast("double").alias("label"), *(c.alias(n) for n, c in rates.items()))))
    scored = learnt.transform(vector.transform(now.select("robot_id", faulted.alias("faulted"), *(c.alias(n) for n, c in rates.items()))))
    return scored.select("robot_id", F.get(vector_to_array("probability"), F.lit(1)).alias("risk"), "faulted")
