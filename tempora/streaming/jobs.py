"""The streaming jobs: running daily sales, hourly plant faults, yearly server
patch counts, daily project commits and volatile stock-day alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.functions.dates import at_time
from tempora.sources.tables import read_table
from tempora.streaming.io import job_folders, latest_rows, run_to_output, stream_table


# --- running aggregates, one streaming DataFrame each -------------------------------------

def book_daily_sales_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running purchases and revenue per book and calendar day."""
    p = stream_table(spark, tables, "book_purchases")
    return p.groupBy("book_id", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))


def plant_hourly_faults_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running fault counts per plant and hour window (faults of unknown robots drop out)."""
    f = stream_table(spark, tables, "robot_faults").select(
        "robot_id", at_time("date", "time").alias("start"))
    robots = read_table(spark, tables, "robots").select("robot_id", "plant_id")
    joined = f.join(robots, "robot_id")
    agg = joined.groupBy("plant_id", F.window("start", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_faults"))
    return agg.select("plant_id", F.col("window.start").alias("window_start"), "n_faults")


def server_patch_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running applications and latest application date per server and year."""
    a = stream_table(spark, tables, "server_patches")
    return a.groupBy("server_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_applications"), F.max("date").alias("last_date"))


def project_contributor_daily_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running commits per project, day and contributor, each commit id counted once ever.

    Streaming aggregations cannot count distinct values, so the stream keeps one
    running count per contributor and day; :func:`project_daily_from_contributors`
    rolls those up to commits and distinct contributors per project and day.
    """
    c = stream_table(spark, tables, "code_commits").dropDuplicates(["commit_id"])
    return c.groupBy("project", F.to_date("ts").alias("date"), "contributor").agg(
        F.count(F.lit(1)).alias("n_commits"))


def project_daily_from_contributors(per_contributor: DataFrame) -> DataFrame:
    """Commits and distinct contributors per project and day from per-contributor counts."""
    return per_contributor.groupBy("project", "date").agg(
        F.sum("n_commits").alias("n_commits"), F.count(F.lit(1)).alias("n_contributors"))


def stock_day_ranges_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running high and low price per stock and day (null prices ignored)."""
    p = stream_table(spark, tables, "stock_prices").where(F.col("price").isNotNull())
    return p.groupBy("stock_id", "date").agg(F.max("price").alias("high"), F.min("price").alias("low"))


# --- starting the jobs ---------------------------------------------------------------------

def start_upsert_job(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                     transform=None) -> StreamingQuery:
    """Run a running aggregate into its upsert log; see :func:`run_to_output`."""
    return run_to_output(stream, out_dir, checkpoint, transform, available_now)


def volatile_alerts(min_range: float = 10.0):
    """Keep only the stock-days of a micro-batch whose range exceeds ``min_range``."""
    return lambda batch: batch.where(F.col("high") - F.col("low") > min_range)


def _run(spark: SparkSession, tables: str, job: str, stream: DataFrame, keys: list[str],
         transform=None) -> DataFrame:
    out_dir, checkpoint = job_folders(spark, job)
    start_upsert_job(stream, out_dir, checkpoint, True, transform).awaitTermination()
    return latest_rows(spark, out_dir, keys, stream.schema)


# --- the registered queries: run to the end of the available input, return the result ----

def stream_book_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Daily purchases and revenue per book, maintained by a restartable stream."""
    return _run(spark, tables, "book_daily_sales", book_daily_sales_stream(spark, tables),
                ["book_id", "date"])


def stream_plant_hourly_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly fault counts per plant, maintained by a restartable stream."""
    return _run(spark, tables, "plant_hourly_faults", plant_hourly_faults_stream(spark, tables),
                ["plant_id", "window_start"])


def stream_server_patch_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly applications and latest date per server, upserted by a restartable stream."""
    return _run(spark, tables, "server_patch_counts", server_patch_counts_stream(spark, tables),
                ["server_id", "year"])


def stream_commit_project_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Commits (each id once) and distinct contributors per project and day."""
    per_contributor = _run(spark, tables, "project_contributor_daily",
                           project_contributor_daily_stream(spark, tables),
                           ["project", "date", "contributor"])
    return project_daily_from_contributors(per_contributor)


def stream_stock_volatile_days(spark: SparkSession, tables: str, min_range: float = 10.0) -> DataFrame:
    """Stock-days whose price range exceeds ``min_range``, raised by a restartable stream.

    Each micro-batch appends an alert for every stock-day whose range crossed
    (or widened past) the limit; the newest alert per stock-day carries its
    final high and low.
    """
    return _run(spark, tables, f"stock_volatile_days_{min_range:g}",
                stock_day_ranges_stream(spark, tables), ["stock_id", "date"],
                volatile_alerts(min_range))


STREAM_BOOK_DAILY_SALES_SQL = """
SELECT book_id, CAST(ts AS DATE) AS date, count(*)::BIGINT AS n_purchases,
       coalesce(sum(price), 0.0) AS revenue
FROM book_purchases GROUP BY 1, 2
"""

STREAM_PLANT_HOURLY_FAULTS_SQL = """
SELECT r.plant_id, date_trunc('hour', CAST(f.date AS TIMESTAMP) + CAST(f.time AS INTERVAL))
         AS window_start, count(*)::BIGINT AS n_faults
FROM robot_faults f JOIN robots r ON f.robot_id = r.robot_id GROUP BY 1, 2
"""

STREAM_SERVER_PATCH_COUNTS_SQL = """
SELECT server_id, CAST(year(date) AS INTEGER) AS year, count(*)::BIGINT AS n_applications,
       max(date) AS last_date
FROM server_patches GROUP BY 1, 2
"""

STREAM_COMMIT_PROJECT_DAILY_SQL = """
SELECT project, CAST(ts AS DATE) AS date, count(DISTINCT commit_id)::BIGINT AS n_commits,
       count(DISTINCT contributor)::BIGINT AS n_contributors
FROM code_commits GROUP BY 1, 2
"""

STREAM_STOCK_VOLATILE_DAYS_SQL = """
SELECT stock_id, date, max(price) AS high, min(price) AS low FROM stock_prices
WHERE price IS NOT NULL GROUP BY 1, 2 HAVING max(price) - min(price) > 10
"""
