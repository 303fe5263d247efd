"""Loading the raw text feeds: typed tables, quarantined lines and quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tempora.sources.feeds import (LAYOUTS, checked_feed, classify_lines, parse_feed, quarantine,
                                   typed_columns)
from tempora.sources.tables import read_table
from tempora.sources.text import read_lines, write_lines, write_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_lines")


def load_temperature_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Valid temperature lines as typed rows (``date, city, country, max_temp, min_temp``)."""
    return parse_feed(_lines(spark, tables), "temperatures")


def load_climate_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Valid climate-sensor lines as typed rows with a zoneless ``ts``."""
    return parse_feed(_lines(spark, tables), "climate")


def load_performance_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Valid server-performance lines as typed rows with a zoneless ``ts``."""
    return parse_feed(_lines(spark, tables), "performance_log")


def feed_measurements(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Measurements of feeds delivered as folders of text files, one folder and layout per feed.

    ``folders`` maps a feed's name to its folder. Lines may end in LF, CRLF or CR. Each valid line
    gives one row per number: ``feed, source, country, date, time, measure, value``, where ``source``
    is the city, sensor or server; ``country`` and ``time`` are null in layouts without them.
    """
    out = None
    for feed, folder in folders.items():
        layout = LAYOUTS[feed]
        rows = parse_feed(read_lines(spark, folder).withColumn("feed", F.lit(feed)), feed)
        names = [name for name, _ in layout.columns]
        source = next(name for name in names if name in ("city", "sensor_id", "server_id"))
        optional = [(F.col(name) if name in names else F.lit(None).cast("string")).alias(name)
                    for name in ("country", "time")]
        numbers = [F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"))
                   for name, kind in layout.columns if kind == "double"]
        part = rows.select(F.lit(feed).alias("feed"), F.col(source).alias("source"), optional[0], "date",
                           optional[1], F.inline(F.array(*numbers)))
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every invalid feed line, unchanged, with the first rule it breaks."""
    return quarantine(_lines(spark, tables))


def _quality_aggs() -> list:
    r = F.col("reason")
    return [
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(r == "blank").alias("n_blank"),
        F.count_if(r == "fields").alias("n_bad_fields"),
        F.count_if(r.isin("date", "time", "number")).alias("n_bad_values"),
        F.count_if(r.isNull()).alias("n_valid"),
    ]


def _lines_where(cond: Column) -> Column:
    """Sum of the group sizes ``c`` of the grouped lines meeting ``cond``."""
    return F.sum(F.when(cond, F.col("c")).otherwise(F.lit(0)))


def feed_quality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per known feed: all, blank, malformed-field, bad-value and valid lines, and repeats.

    Identical lines are grouped first, so repeats need no table-wide distinct count.
    """
    c = classify_lines(_lines(spark, tables)).where(F.col("feed").isin(*LAYOUTS))
    g = c.groupBy("feed", "line", "reason").agg(F.count(F.lit(1)).alias("c"))
    r = F.col("reason")
    return g.groupBy("feed").agg(
        F.sum("c").alias("n_lines"),
        _lines_where(r == "blank").alias("n_blank"),
        _lines_where(r == "fields").alias("n_bad_fields"),
        _lines_where(r.isin("date", "time", "number")).alias("n_bad_values"),
        _lines_where(r.isNull()).alias("n_valid"),
        (F.sum("c") - F.count(F.lit(1))).alias("n_repeated"))


def load_feed_to_folders(spark: SparkSession, tables: str, feed: str, typed_out: str,
                         quarantine_out: str, partition_by: str | None = None) -> dict:
    """Write one feed's typed table and its quarantined lines; return its line counts.

    The counts are gathered by an observation on the typed write itself, so
    the feed is not scanned an extra time to count it. The typed table is
    partitioned by ``date`` (``year`` for temperatures) unless ``partition_by``
    is given; quarantined lines are written unchanged as text.
    """
    checked = checked_feed(_lines(spark, tables), feed)
    obs = Observation(f"feed_{feed}")
    typed = (checked.observe(obs, *_quality_aggs())
             .where(F.col("reason").isNull()).select(*typed_columns(LAYOUTS[feed])))
    part = partition_by or ("year" if feed == "temperatures" else "date")
    if part == "year":
        typed = typed.withColumn("year", F.year("date"))
    write_table(typed, typed_out, [part])
    write_lines(checked.where(F.col("reason").isNotNull()).select("line"), quarantine_out)
    return dict(obs.get)


# Validation of feed lines in SQL: the first failed check per line, null when valid.
FEED_CHECKS_CTE = r"""
WITH split AS (
  SELECT feed, line, string_split(line, ',') AS p FROM feed_lines),
fields AS (
  SELECT feed, line, p,
         CASE WHEN feed = 'climate' THEN p[2] ELSE p[1] END AS d_field,
         CASE WHEN feed = 'climate' THEN p[3] WHEN feed = 'performance_log' THEN p[2] END AS t_field
  FROM split),
checked AS (
  SELECT feed, line, p, CASE
    WHEN feed IS NULL OR feed NOT IN ('temperatures', 'climate', 'performance_log') THEN 'feed'
    WHEN line = '' THEN 'blank'
    WHEN len(p) <> 5 THEN 'fields'
    WHEN NOT (regexp_matches(d_field, '^\d{4}/\d{2}/\d{2}$')
              AND try_strptime(d_field, '%Y/%m/%d') IS NOT NULL) THEN 'date'
    WHEN feed <> 'temperatures' AND NOT regexp_matches(t_field, '^([01]\d|2[0-3]):[0-5]\d$') THEN 'time'
    WHEN NOT (regexp_matches(p[4], '^-?\d+(\.\d+)?$') AND regexp_matches(p[5], '^-?\d+(\.\d+)?$'))
      THEN 'number'
  END AS reason
  FROM fields)
"""

# Typed rows of the valid lines of each feed, as SQL views over FEED_CHECKS_CTE.
TEMPERATURES_CTE = FEED_CHECKS_CTE + r""",
temperatures AS (
  SELECT CAST(strptime(p[1], '%Y/%m/%d') AS DATE) AS date, p[2] AS city, p[3] AS country,
         CAST(p[4] AS DOUBLE) AS max_temp, CAST(p[5] AS DOUBLE) AS min_temp
  FROM checked WHERE feed = 'temperatures' AND reason IS NULL)
"""

CLIMATE_CTE = FEED_CHECKS_CTE + r""",
climate AS (
  SELECT p[1] AS sensor_id, CAST(strptime(p[2], '%Y/%m/%d') AS DATE) AS date, p[3] AS time,
         strptime(p[2] || ' ' || p[3], '%Y/%m/%d %H:%M') AS ts,
         CAST(p[4] AS DOUBLE) AS precipitation, CAST(p[5] AS DOUBLE) AS wind_speed,
         CAST(substr(p[3], 1, 2) AS INTEGER) AS hour
  FROM checked WHERE feed = 'climate' AND reason IS NULL)
"""

PERFORMANCE_CTE = FEED_CHECKS_CTE + r""",
performance_log AS (
  SELECT CAST(strptime(p[1], '%Y/%m/%d') AS DATE) AS date, p[2] AS time,
         strptime(p[1] || ' ' || p[2], '%Y/%m/%d %H:%M') AS ts, p[3] AS server_id,
         CAST(p[4] AS DOUBLE) AS cpu, CAST(p[5] AS DOUBLE) AS ram,
         CAST(substr(p[2], 1, 2) AS INTEGER) AS hour
  FROM checked WHERE feed = 'performance_log' AND reason IS NULL)
"""

LOAD_TEMPERATURE_FEED_SQL = TEMPERATURES_CTE + "SELECT * FROM temperatures"

LOAD_CLIMATE_FEED_SQL = CLIMATE_CTE + """
SELECT sensor_id, date, time, ts, precipitation, wind_speed FROM climate"""

LOAD_PERFORMANCE_FEED_SQL = PERFORMANCE_CTE + """
SELECT date, time, ts, server_id, cpu, ram FROM performance_log"""

QUARANTINE_FEED_LINES_SQL = FEED_CHECKS_CTE + """
SELECT feed, line, reason FROM checked WHERE reason IS NOT NULL"""

FEED_QUALITY_COUNTS_SQL = FEED_CHECKS_CTE + """
SELECT feed, count(*)::BIGINT AS n_lines, count_if(reason = 'blank')::BIGINT AS n_blank,
       count_if(reason = 'fields')::BIGINT AS n_bad_fields,
       count_if(reason IN ('date', 'time', 'number'))::BIGINT AS n_bad_values,
       count_if(reason IS NULL)::BIGINT AS n_valid,
       (count(*) - count(DISTINCT line))::BIGINT AS n_repeated
FROM checked WHERE feed IN ('temperatures', 'climate', 'performance_log') GROUP BY feed"""


def load_all_feeds(spark: SparkSession, tables: str, out: str) -> dict[str, dict]:
    """Load every known feed into ``<out>/<feed>/typed`` and ``<out>/<feed>/quarantine``.

    Returns, per feed, the line counts observed while its typed table was
    written, plus ``n_repeated`` (lines minus distinct lines), which needs a
    distinct count and so comes from one grouped pass over the lines.
    """
    counts = {}
    for feed in LAYOUTS:
        counts[feed] = load_feed_to_folders(spark, tables, feed, f"{out}/{feed}/typed",
                                            f"{out}/{feed}/quarantine")
    repeats = (_lines(spark, tables).where(F.col("feed").isin(*LAYOUTS))
               .groupBy("feed", "line").agg(F.count(F.lit(1)).alias("c"))
               .groupBy("feed").agg((F.sum("c") - F.count(F.lit(1))).alias("n_repeated")))
    for row in repeats.collect():  # one row per feed
        counts[row.feed]["n_repeated"] = row.n_repeated
    return counts
