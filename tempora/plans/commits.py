"""Code commits: contributor and project activity, streaks, text search and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import month_index, month_range, year_range
from tempora.operators.aggregates import (compare_periods, count_by, count_distinct_values,
                                          head_to_head, word_count)
from tempora.operators.filters import grep
from tempora.operators.organize import sample_rows
from tempora.operators.ranking import top_k_per_group
from tempora.operators.windows import consecutive_periods, longest_runs
from tempora.sources.tables import read_table

COMMIT_COLUMNS = ["commit_id", "ts", "project", "contributor", "description"]


def _commits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "code_commits")


def contributors_with_more_commits(spark: SparkSession, tables: str, year: int = 2019,
                                   before_month: int = 5, after_month: int = 6) -> DataFrame:
    """Contributors with more commits in ``after_month`` than in ``before_month``."""
    c = _commits(spark, tables).where(
        month_range("ts", year, before_month, after_month, timestamp=True))
    return compare_periods(c, "contributor", F.month("ts") == before_month,
                           F.month("ts") == after_month, lambda a, b: b > a,
                           names=("n_may", "n_june"))


CONTRIBUTORS_WITH_MORE_COMMITS_SQL = """
SELECT contributor, count_if(month(ts) = 5)::BIGINT AS n_may, count_if(month(ts) = 6)::BIGINT AS n_june
FROM code_commits WHERE ts >= TIMESTAMP '2019-05-01' AND ts < TIMESTAMP '2019-07-01'
GROUP BY contributor HAVING count_if(month(ts) = 6) > count_if(month(ts) = 5)
"""


def daily_commit_leader(spark: SparkSession, tables: str, project_s: str = "Aster Stream",
                        project_f: str = "Alder Flow", year: int = 2019, month: int = 6,
                        labels: tuple[str, str] = ("AS", "AF")) -> DataFrame:
    """Per day of one month, which of two projects had more commits; ties give no row."""
    c = _commits(spark, tables).where(month_range("ts", year, month, timestamp=True)) \
        .withColumn("date", F.to_date("ts"))
    return head_to_head(c, "date", "project", project_s, project_f, labels)


DAILY_COMMIT_LEADER_SQL = """
SELECT CAST(ts AS DATE) AS date,
       CASE WHEN count_if(project = 'Aster Stream') > count_if(project = 'Alder Flow')
            THEN 'AS' ELSE 'AF' END AS leader
FROM code_commits
WHERE ts >= TIMESTAMP '2019-06-01' AND ts < TIMESTAMP '2019-07-01'
  AND project IN ('Aster Stream', 'Alder Flow')
GROUP BY 1 HAVING count_if(project = 'Aster Stream') <> count_if(project = 'Alder Flow')
"""


def commit_streaks(spark: SparkSession, tables: str, min_commits: int = 20, year: int = 2017,
                   months: int = 3) -> DataFrame:
    """Starts of ``months`` consecutive months of ``year`` each with at least
    ``min_commits`` commits, per project; overlapping runs each give a row."""
    c = _commits(spark, tables).where(year_range("ts", year, timestamp=True))
    monthly = c.groupBy("project", month_index("ts").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    runs = consecutive_periods(monthly.where(F.col("n") >= min_commits), "project", "m", months)
    return runs.select((F.col("first") % 12 + 1).cast("int").alias("first_month"), "project")


COMMIT_STREAKS_SQL = """
WITH m AS (
  SELECT project, CAST(month(ts) AS INTEGER) AS month FROM code_commits
  WHERE ts >= TIMESTAMP '2017-01-01' AND ts < TIMESTAMP '2018-01-01'
  GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT a.month AS first_month, a.project FROM m a
JOIN m b ON a.project = b.project AND b.month = a.month + 1
JOIN m c ON a.project = c.project AND c.month = a.month + 2
"""


def commit_streak_project_count(spark: SparkSession, tables: str, min_commits: int = 20,
                                year: int = 2017) -> DataFrame:
    """Number of distinct projects returned by :func:`commit_streaks`."""
    return count_distinct_values(commit_streaks(spark, tables, min_commits, year), "project")


COMMIT_STREAK_PROJECT_COUNT_SQL = """
WITH m AS (
  SELECT project, month(ts) AS month FROM code_commits
  WHERE ts >= TIMESTAMP '2017-01-01' AND ts < TIMESTAMP '2018-01-01'
  GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT count(DISTINCT a.project)::BIGINT AS n FROM m a
JOIN m b ON a.project = b.project AND b.month = a.month + 1
JOIN m c ON a.project = c.project AND c.month = a.month + 2
"""


def grep_commit_messages(spark: SparkSession, tables: str,
                         pattern: str = "(?i)(fix|crash)") -> DataFrame:
    """Commits whose description contains a match of ``pattern`` (Java regex syntax)."""
    return grep(_commits(spark, tables), "description", pattern).select(
        "commit_id", "ts", "project", "contributor")


GREP_COMMIT_MESSAGES_SQL = """
SELECT commit_id, ts, project, contributor FROM code_commits
WHERE regexp_matches(description, '(?i)(fix|crash)')
"""


def commit_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each white-space separated word over all commit descriptions."""
    return word_count(_commits(spark, tables), "description")


COMMIT_WORD_COUNTS_SQL = r"""
SELECT w AS word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(description, '[ \t\n\r\f\v]+')) AS w FROM code_commits)
WHERE w <> '' GROUP BY w
"""


def top_contributors_per_project(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` contributors with the most commits in each project, ranked 1..k.

    Commits are counted per (project, contributor) first, so the ranking window
    holds one row per contributor, not per commit.
    """
    counts = count_by(_commits(spark, tables), ["project", "contributor"], name="n_commits")
    top = top_k_per_group(counts, ["project"], "n_commits", k, ["contributor"])
    return top.select("project", "rank", "contributor", "n_commits")


TOP_CONTRIBUTORS_PER_PROJECT_SQL = """
SELECT project, rank, contributor, n_commits FROM (
  SELECT project, contributor, count(*)::BIGINT AS n_commits,
         CAST(row_number() OVER (PARTITION BY project ORDER BY count(*) DESC, contributor) AS INTEGER)
           AS rank
  FROM code_commits GROUP BY project, contributor)
WHERE rank <= 3
"""


def contributor_active_day_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Each contributor's longest run of consecutive days with commits (earliest on a
    tie), its start and the number of active days.

    Commits collapse to distinct (contributor, day) first, so the run window
    holds at most one row per calendar day.
    """
    days = _commits(spark, tables).select("contributor", F.to_date("ts").alias("day")).distinct()
    return longest_runs(days, "contributor", "day")


CONTRIBUTOR_ACTIVE_DAY_RUNS_SQL = """
WITH d AS (SELECT DISTINCT contributor, CAST(ts AS DATE) AS day FROM code_commits),
i AS (SELECT contributor, day,
             day - CAST(row_number() OVER (PARTITION BY contributor ORDER BY day) AS INTEGER) AS grp
      FROM d),
r AS (SELECT contributor, count(*) AS len, min(day) AS start FROM i GROUP BY contributor, grp)
SELECT contributor, CAST(max(len) AS INTEGER) AS longest_run,
       arg_min(start, (-len, start)) AS run_start, sum(len)::BIGINT AS n_active_days
FROM r GROUP BY contributor
"""


def sample_commits(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A repeatable sample of about ``fraction`` of the commits, chosen by a seeded hash
    of the commit id (the same for any partitioning)."""
    return sample_rows(_commits(spark, tables).select(*COMMIT_COLUMNS), "commit_id", fraction, seed)


def approx_daily_active_contributors(spark: SparkSession, tables: str,
                                     lg_k: int = 12) -> DataFrame:
    """Exact commits and approximate distinct contributors per project and day
    (a HyperLogLog sketch of ``2**lg_k`` buckets per group)."""
    return _commits(spark, tables).groupBy("project", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("contributor", lg_k)).alias("n_contributors_approx"))
