"""Software patches and their rollout to servers: counts, leaders, streaks and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import month_index, year_range
from tempora.functions.text import words
from tempora.operators.aggregates import (compare_periods, conditional_counts, count_by, count_distinct_values,
                                          head_to_head, inverted_index)
from tempora.operators.filters import expand_windows
from tempora.operators.joins import anti_join, lookup_join
from tempora.operators.search import new_index_folder, search, store_index
from tempora.operators.windows import consecutive_periods, latest_before, new_bests
from tempora.sources.feeds import parse_feed
from tempora.sources.tables import read_table


def _patches(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "software_patches")


def _applied(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "server_patches")


def _servers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "servers")


def apps_with_more_patches(spark: SparkSession, tables: str, before: int = 2017,
                           after: int = 2018) -> DataFrame:
    """Applications with more patches in ``after`` than in ``before`` (none counts 0)."""
    p = _patches(spark, tables).where(year_range("date", before, after))
    return compare_periods(p, "application", F.year("date") == before, F.year("date") == after,
                           lambda a, b: b > a, names=(f"n_{before}", f"n_{after}"))


APPS_WITH_MORE_PATCHES_SQL = """
SELECT application, count_if(year(date) = 2017)::BIGINT AS n_2017,
       count_if(year(date) = 2018)::BIGINT AS n_2018
FROM software_patches GROUP BY application
HAVING count_if(year(date) = 2018) > count_if(year(date) = 2017)
"""


def monthly_patch_leader(spark: SparkSession, tables: str, app_w: str = "Wavelet 10",
                         app_u: str = "Umbra 18.04", year: int = 2017,
                         labels: tuple[str, str] = ("W", "U")) -> DataFrame:
    """Per month of ``year``, which of two applications had more patches; ties give no row."""
    p = _patches(spark, tables).where(year_range("date", year)).withColumn("month", F.month("date"))
    return head_to_head(p, "month", "application", app_w, app_u, labels)


MONTHLY_PATCH_LEADER_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month,
       CASE WHEN count_if(application = 'Wavelet 10') > count_if(application = 'Umbra 18.04')
            THEN 'W' ELSE 'U' END AS leader
FROM software_patches
WHERE date >= DATE '2017-01-01' AND date < DATE '2018-01-01'
  AND application IN ('Wavelet 10', 'Umbra 18.04')
GROUP BY 1 HAVING count_if(application = 'Wavelet 10') <> count_if(application = 'Umbra 18.04')
"""


def patch_streaks(spark: SparkSession, tables: str, min_patches: int = 4, year: int = 2018,
                  months: int = 3) -> DataFrame:
    """Starts of ``months`` consecutive months of ``year``, each with at least
    ``min_patches`` patches, per application; overlapping runs each give a row."""
    p = _patches(spark, tables).where(year_range("date", year))
    monthly = p.groupBy("application", month_index("date").alias("m")).agg(
        F.count(F.lit(1)).alias("n"))
    runs = consecutive_periods(monthly.where(F.col("n") >= min_patches), "application", "m", months)
    return runs.select((F.col("first") % 12 + 1).cast("int").alias("first_month"), "application")


PATCH_STREAKS_SQL = """
WITH m AS (
  SELECT application, CAST(month(date) AS INTEGER) AS month FROM software_patches
  WHERE date >= DATE '2018-01-01' AND date < DATE '2019-01-01'
  GROUP BY 1, 2 HAVING count(*) >= 4)
SELECT a.month AS first_month, a.application FROM m a
JOIN m b ON a.application = b.application AND b.month = a.month + 1
JOIN m c ON a.application = c.application AND c.month = a.month + 2
"""


def patch_streak_app_count(spark: SparkSession, tables: str, min_patches: int = 4,
                           year: int = 2018) -> DataFrame:
    """Number of distinct applications returned by :func:`patch_streaks`."""
    return count_distinct_values(patch_streaks(spark, tables, min_patches, year), "application")


PATCH_STREAK_APP_COUNT_SQL = """
WITH m AS (
  SELECT application, month(date) AS month FROM software_patches
  WHERE date >= DATE '2018-01-01' AND date < DATE '2019-01-01'
  GROUP BY 1, 2 HAVING count(*) >= 4)
SELECT count(DISTINCT a.application)::BIGINT AS n FROM m a
JOIN m b ON a.application = b.application AND b.month = a.month + 1
JOIN m c ON a.application = c.application AND c.month = a.month + 2
"""


def patch_description_index(spark: SparkSession, tables: str) -> DataFrame:
    """Each word of the patch descriptions with the sorted ids of the patches holding it."""
    return inverted_index(_patches(spark, tables), "patch_id", "description",
                          list_name="patch_ids", count_name="n_patches")


def patch_word_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Search index of the descriptions: one row per word and patch, with the word's occurrences.

    No list is built per word, so words that most patches hold are as cheap as rare ones.
    """
    found = _patches(spark, tables).select(F.explode(words("description")).alias("word"), "patch_id")
    return count_by(found, ["word", "patch_id"])


PATCH_WORD_POSTINGS_SQL = r"""
SELECT word, patch_id, count(*)::BIGINT AS n
FROM (SELECT patch_id, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS word FROM software_patches)
WHERE word != '' GROUP BY 1, 2
"""


def patch_window_membership(spark: SparkSession, tables: str, width: int = 3) -> DataFrame:
    """Each application's monthly patch count copied into every ``width``-month window
    containing the month (windows may start in the previous year)."""
    p = _patches(spark, tables)
    monthly = p.groupBy("application", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    return expand_windows(monthly, "month", width, "month").select(
        "application", "window_start", "month", "n")


PATCH_WINDOW_MEMBERSHIP_SQL = """
WITH m AS (SELECT application, CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS n
           FROM software_patches GROUP BY 1, 2)
SELECT application, CAST(month - INTERVAL (k) MONTH AS DATE) AS window_start, month, n
FROM m, range(0, 3) t(k)
"""


def unknown_patch_applications(spark: SparkSession, tables: str) -> DataFrame:
    """Server patch applications whose patch id is not in the patch catalogue."""
    out = anti_join(_applied(spark, tables), _patches(spark, tables).select("patch_id"), "patch_id")
    return out.select("server_id", "patch_id", "date")


UNKNOWN_PATCH_APPLICATIONS_SQL = """
SELECT * FROM server_patches a
WHERE NOT EXISTS (SELECT 1 FROM software_patches p WHERE p.patch_id = a.patch_id)
"""


def server_patch_details(spark: SparkSession, tables: str) -> DataFrame:
    """Every application with its server's model, the patch's application and release date,
    and the lag in days from release to application (nulls for unknown ids)."""
    a = _applied(spark, tables)
    servers = _servers(spark, tables).select("server_id", "model")
    patches = _patches(spark, tables).select(
        "patch_id", "application", F.col("date").alias("release_date"))
    out = lookup_join(lookup_join(a, servers, "server_id"), patches, "patch_id")
    return out.select("server_id", "patch_id", "date", "model", "application", "release_date",
                      F.datediff("date", "release_date").alias("lag_days"))


SERVER_PATCH_DETAILS_SQL = """
SELECT a.server_id, a.patch_id, a.date, s.model, p.application, p.date AS release_date,
       CAST(a.date - p.date AS INTEGER) AS lag_days
FROM server_patches a LEFT JOIN servers s ON a.server_id = s.server_id
LEFT JOIN software_patches p ON a.patch_id = p.patch_id
"""


def patch_rollout_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """For each catalogue patch: servers reached, applications, first application date
    and the share of all known servers reached.

    Applications are reduced to one row per patch and server before the servers are looked up;
    the fleet size enters as a scalar subquery, not a join.
    """
    servers = _servers(spark, tables)
    per_pair = _applied(spark, tables).groupBy("patch_id", "server_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"))
    known = per_pair.join(servers.select("server_id"), "server_id", "left_semi")
    per_patch = known.groupBy("patch_id").agg(
        F.count(F.lit(1)).alias("n_servers"), F.sum("n").alias("n_applications"),
        F.min("first").alias("first_applied"))
    fleet = servers.select(F.count(F.lit(1))).scalar()
    out = _patches(spark, tables).select("patch_id", "application").join(per_patch, "patch_id", "left")
    n_servers = F.coalesce("n_servers", F.lit(0)).cast("long")
    return out.select("patch_id", "application", n_servers.alias("n_servers"),
                      F.coalesce("n_applications", F.lit(0)).cast("long").alias("n_applications"),
                      "first_applied", F.try_divide(n_servers.cast("double"), fleet).alias("share"))


PATCH_ROLLOUT_COVERAGE_SQL = """
WITH k AS (SELECT a.* FROM server_patches a WHERE a.server_id IN (SELECT server_id FROM servers)),
c AS (SELECT patch_id, count(DISTINCT server_id) AS n_servers, count(*) AS n_applications,
             min(date) AS first_applied FROM k GROUP BY 1)
SELECT p.patch_id, p.application, coalesce(c.n_servers, 0)::BIGINT AS n_servers,
       coalesce(c.n_applications, 0)::BIGINT AS n_applications, c.first_applied,
       coalesce(c.n_servers, 0) / (SELECT count(*) FROM servers) AS share
FROM software_patches p LEFT JOIN c ON p.patch_id = c.patch_id
"""


def model_monthly_patching(spark: SparkSession, tables: str) -> DataFrame:
    """Per server model and month: applications, servers patched and the share of the
    model's servers patched."""
    servers = _servers(spark, tables)
    per_server = _applied(spark, tables).groupBy(
        "server_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_server.join(servers, "server_id")
    fleet = servers.groupBy("model").agg(F.count(F.lit(1)).alias("n_fleet"))
    out = joined.groupBy("model", "year", "month").agg(
        F.sum("n").alias("n_applications"), F.count(F.lit(1)).alias("n_servers"))
    return out.join(fleet, "model").select(
        "model", "year", "month", "n_applications", "n_servers",
        (F.col("n_servers") / F.col("n_fleet")).alias("share"))


MODEL_MONTHLY_PATCHING_SQL = """
WITH fleet AS (SELECT model, count(*) AS n_fleet FROM servers GROUP BY 1)
SELECT s.model, CAST(year(a.date) AS INTEGER) AS year, CAST(month(a.date) AS INTEGER) AS month,
       count(*)::BIGINT AS n_applications, count(DISTINCT a.server_id)::BIGINT AS n_servers,
       count(DISTINCT a.server_id) / max(f.n_fleet) AS share
FROM server_patches a JOIN servers s ON a.server_id = s.server_id JOIN fleet f ON s.model = f.model
GROUP BY 1, 2, 3
"""


def heavily_patched_servers(spark: SparkSession, tables: str, min_count: int = 30,
                            years: tuple[int, int] = (2017, 2018)) -> DataFrame:
    """Servers with at least ``min_count`` applications in either year (years not added)."""
    a = _applied(spark, tables).where(year_range("date", years[0], years[1]))
    names = [f"n_{y}" for y in years]
    c = conditional_counts(a, "server_id", **{n: F.year("date") == y for n, y in zip(names, years)})
    return c.where((F.col(names[0]) >= min_count) | (F.col(names[1]) >= min_count))


HEAVILY_PATCHED_SERVERS_SQL = """
SELECT server_id, count_if(year(date) = 2017)::BIGINT AS n_2017,
       count_if(year(date) = 2018)::BIGINT AS n_2018
FROM server_patches GROUP BY server_id
HAVING count_if(year(date) = 2017) >= 30 OR count_if(year(date) = 2018) >= 30
"""


def servers_with_patch_drop(spark: SparkSession, tables: str, ratio: float = 0.5,
                            before: int = 2018, after: int = 2019) -> DataFrame:
    """Catalogue servers whose applications in ``after`` fell below ``ratio`` times
    their count in ``before``."""
    a = _applied(spark, tables).where(year_range("date", before, after))
    names = (f"n_{before}", f"n_{after}")
    c = compare_periods(a, "server_id", F.year("date") == before, F.year("date") == after,
                        lambda x, y: y < F.lit(ratio) * x, names=names)
    return c.join(_servers(spark, tables), "server_id").select("server_id", "model", *names)


SERVERS_WITH_PATCH_DROP_SQL = """
SELECT c.server_id, s.model, c.n_2018, c.n_2019 FROM (
  SELECT server_id, count_if(year(date) = 2018)::BIGINT AS n_2018,
         count_if(year(date) = 2019)::BIGINT AS n_2019
  FROM server_patches GROUP BY server_id) c JOIN servers s ON c.server_id = s.server_id
WHERE c.n_2019 < 0.5 * c.n_2018
"""


def servers_patched_once_a_day(spark: SparkSession, tables: str,
                               years: tuple[int, int] | None = (2018, 2019)) -> DataFrame:
    """Catalogue servers never patched twice on one date (within ``years``; all dates
    when ``None``); servers never patched qualify."""
    a = _applied(spark, tables)
    if years is not None:
        a = a.where(year_range("date", years[0], years[-1]))
    busy = a.groupBy("server_id", "date").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= 2).select("server_id")
    return anti_join(_servers(spark, tables), busy, "server_id").select("server_id", "model")


SERVERS_PATCHED_ONCE_A_DAY_SQL = """
SELECT server_id, model FROM servers s WHERE NOT EXISTS (
  SELECT 1 FROM server_patches a
  WHERE a.server_id = s.server_id AND a.date >= DATE '2018-01-01' AND a.date < DATE '2020-01-01'
  GROUP BY a.server_id, a.date HAVING count(*) >= 2)
"""


def once_a_day_model_count(spark: SparkSession, tables: str,
                           years: tuple[int, int] | None = (2018, 2019)) -> DataFrame:
    """Number of distinct models among :func:`servers_patched_once_a_day`."""
    return count_distinct_values(servers_patched_once_a_day(spark, tables, years), "model")


ONCE_A_DAY_MODEL_COUNT_SQL = """
SELECT count(DISTINCT model)::BIGINT AS n FROM servers s WHERE NOT EXISTS (
  SELECT 1 FROM server_patches a
  WHERE a.server_id = s.server_id AND a.date >= DATE '2018-01-01' AND a.date < DATE '2020-01-01'
  GROUP BY a.server_id, a.date HAVING count(*) >= 2)
"""


def server_patches_new_in_2019(spark: SparkSession, tables: str, year: int = 2019) -> DataFrame:
    """Applications of ``year`` whose (server, patch) pair never occurred the year before;
    identical rows are all kept."""
    a = _applied(spark, tables)
    current = a.where(year_range("date", year))
    before = a.where(year_range("date", year - 1)).select("server_id", "patch_id").distinct()
    return anti_join(current, before, ["server_id", "patch_id"]).select("server_id", "patch_id", "date")


SERVER_PATCHES_NEW_IN_2019_SQL = """
SELECT * FROM server_patches a
WHERE a.date >= DATE '2019-01-01' AND a.date < DATE '2020-01-01' AND NOT EXISTS (
  SELECT 1 FROM server_patches b
  WHERE b.server_id = a.server_id AND b.patch_id = a.patch_id
    AND b.date >= DATE '2018-01-01' AND b.date < DATE '2019-01-01')
"""


def application_patch_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per application: applications of its catalogue patches to known servers, and the
    mean and longest delay in days from the patch's release to each application.

    Applications are counted per server, patch and date before the servers are looked up, and
    per patch and date before the catalogue is.
    """
    counted = count_by(_applied(spark, tables), ["server_id", "patch_id", "date"])
    known = counted.join(_servers(spark, tables).select("server_id"), "server_id", "left_semi")
    patches = _patches(spark, tables).select("patch_id", "application",
                                             F.col("date").alias("release_date"))
    per_patch = known.groupBy("patch_id", "date").agg(F.sum("n").alias("n"))
    joined = per_patch.join(patches, "patch_id").withColumn(
        "lag", F.datediff("date", "release_date"))
    return joined.groupBy("application").agg(
        F.sum("n").alias("n_applications"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"))


APPLICATION_PATCH_LAG_SQL = """
SELECT p.application, count(*)::BIGINT AS n_applications,
       avg(a.date - p.date) AS mean_lag_days, CAST(max(a.date - p.date) AS INTEGER) AS max_lag_days
FROM server_patches a JOIN servers s ON a.server_id = s.server_id
JOIN software_patches p ON a.patch_id = p.patch_id
GROUP BY p.application
"""


def server_patch_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Per server and application it has a patch of: released, applied and missing patches, the date of
    the latest one applied, and the days by which its newest patch is behind the newest release.

    What is missing follows from counts, so no row is made for a patch that a server lacks.
    """
    patches = _patches(spark, tables).select("patch_id", "application", F.col("date").alias("released"))
    per_pair = _applied(spark, tables).groupBy("server_id", "patch_id").agg(F.max("date").alias("applied"))
    known = per_pair.join(_servers(spark, tables).select("server_id"), "server_id", "left_semi")
    has = known.join(patches, "patch_id").groupBy("server_id", "application").agg(
        F.count(F.lit(1)).alias("n_applied"), F.max("applied").alias("last_applied"), F.max("released").alias("newest"))
    releases = patches.groupBy("application").agg(
        F.count(F.lit(1)).alias("n_released"), F.max("released").alias("newest_release"))
    return has.join(releases, "application").select(
        "server_id", "application", "n_released", "n_applied",
        (F.col("n_released") - F.col("n_applied")).alias("n_missing"), "last_applied",
        F.datediff("newest_release", "newest").alias("days_behind"))


SERVER_PATCH_BACKLOG_SQL = """
WITH releases AS (SELECT application, count(*) AS n_released, max(date) AS newest FROM software_patches GROUP BY 1)
SELECT a.server_id, p.application, max(r.n_released)::BIGINT AS n_released,
       count(DISTINCT a.patch_id)::BIGINT AS n_applied,
       (max(r.n_released) - count(DISTINCT a.patch_id))::BIGINT AS n_missing,
       max(a.date) AS last_applied, (max(r.newest) - max(p.date))::INTEGER AS days_behind
FROM server_patches a JOIN software_patches p ON a.patch_id = p.patch_id
JOIN releases r ON r.application = p.application
WHERE a.server_id IN (SELECT server_id FROM servers)
GROUP BY 1, 2
"""


def server_load_before_patch(spark: SparkSession, tables: str) -> DataFrame:
    """Every patch application with the load its server last reported on an earlier day.

    Of several readings at the latest time the one with the highest cpu, then ram, counts.
    """
    loads = parse_feed(read_table(spark, tables, "feed_lines"), "performance_log")
    last = loads.groupBy("server_id", "date").agg(F.max(F.struct(F.col("ts").alias("reading_ts"), "cpu", "ram")).alias("load"))
    out = latest_before(_applied(spark, tables), last, "server_id", "date", "load")
    return out.select("server_id", "patch_id", "date", "load.reading_ts", "load.cpu", "load.ram")


SERVER_LOAD_BEFORE_PATCH_SQL = """
WITH parts AS (SELECT string_split(line, ',') AS p FROM feed_lines WHERE feed = 'performance_log'),
loads AS (
  SELECT p[3] AS server_id, try_strptime(p[1] || ' ' || p[2], '%Y/%m/%d %H:%M') AS ts,
         p[4]::DOUBLE AS cpu, p[5]::DOUBLE AS ram FROM parts
  WHERE len(p) = 5 AND regexp_full_match(p[1], '[0-9]{4}/[0-9]{2}/[0-9]{2}')
    AND try_strptime(p[1], '%Y/%m/%d') IS NOT NULL AND regexp_full_match(p[2], '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND regexp_full_match(p[4], '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(p[5], '-?[0-9]+(\\.[0-9]+)?')),
latest AS (
  SELECT a.server_id, a.date, max((l.ts, l.cpu, l.ram)) AS load
  FROM (SELECT DISTINCT server_id, date FROM server_patches) a
  JOIN loads l ON l.server_id = a.server_id AND l.ts < a.date GROUP BY 1, 2)
SELECT a.server_id, a.patch_id, a.date, l.load[1] AS reading_ts, l.load[2] AS cpu, l.load[3] AS ram
FROM server_patches a LEFT JOIN latest l ON a.server_id = l.server_id AND a.date = l.date
"""


def server_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """The patch version of each application on every server, as periods without gaps.

    A server's version is the patch released latest among those applied so far. Applications are
    reduced to each patch's first one and then to one row per day before they are put in order.
    """
    patches = _patches(spark, tables).select("patch_id", "application", F.col("date").alias("released"))
    first = _applied(spark, tables).groupBy("server_id", "patch_id").agg(F.min("date").alias("valid_from"))
    daily = first.join(patches, "patch_id").groupBy("server_id", "application", "valid_from").agg(
        F.max(F.struct("released", "patch_id")).alias("version"))
    periods = new_bests(daily, ["server_id", "application"], "valid_from", "version", "valid_to")
    return periods.select("server_id", "application", "version.patch_id", "valid_from", "valid_to")


SERVER_VERSION_HISTORY_SQL = """
WITH applied AS (
  SELECT a.server_id, p.application, a.date, p.date AS released, p.patch_id
  FROM server_patches a JOIN software_patches p ON a.patch_id = p.patch_id),
versions AS (
  SELECT d.server_id, d.application, d.date, max((a.released, a.patch_id)) AS version
  FROM (SELECT DISTINCT server_id, application, date FROM applied) d
  JOIN applied a ON a.server_id = d.server_id AND a.application = d.application AND a.date <= d.date GROUP BY 1, 2, 3),
periods AS (SELECT server_id, application, version[2] AS patch_id, min(date) AS valid_from FROM versions GROUP BY 1, 2, 3)
SELECT *, lead(valid_from) OVER (PARTITION BY server_id, application ORDER BY valid_from) AS valid_to FROM periods
"""


def patch_search(spark: SparkSession, tables: str, queries: Sequence[str] = ("security overflow", "memory leak"),
                 k: int = 10, index: str | None = None) -> DataFrame:
    """The ``k`` patches whose descriptions match each query best, best first.

    ``index`` is a folder that ``index_patches`` wrote; without one, a new index is stored first.
    """
    if index is None:
        index = new_index_folder(spark)
        index_patches(spark, tables, index)
    found = search(spark, index, queries, k)
    return found.select("query", "rank", F.col("id").alias("patch_id"), "score")


def index_patches(spark: SparkSession, tables: str, folder: str) -> None:
    """Store the search index of the patch descriptions in ``folder``, which must be new."""
    store_index(_patches(spark, tables), "patch_id", "description", folder)


PATCH_SEARCH_SQL = r"""
WITH texts AS (
  SELECT patch_id, list_filter(regexp_split_to_array(coalesce(description, ''), '[ \t\n\x0B\f\r]+'), lambda w: w != '') AS words
  FROM software_patches),
totals AS (SELECT count(*) AS n_texts, avg(len(words)) AS mean_length FROM texts),
asked(query, word) AS (VALUES ('security overflow', 'security'), ('security overflow', 'overflow'), ('memory leak', 'memory'), ('memory leak', 'leak')),
found AS (
  SELECT query, word, patch_id, len(words) AS length, len(list_filter(words, lambda w: w = word)) AS n
  FROM texts, asked WHERE list_contains(words, word)),
weighed AS (SELECT *, count(*) OVER (PARTITION BY query, word) AS d FROM found),
scored AS (
  SELECT query, patch_id, round(sum(ln(1 + (n_texts - d + 0.5) / (d + 0.5)) * 2.2 * n / (n + 0.3 + 0.9 * length / mean_length)), 6) AS score
  FROM weighed, totals GROUP BY 1, 2)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY score DESC, patch_id))::INTEGER AS rank, patch_id, score
FROM scored QUALIFY rank <= 10
"""
