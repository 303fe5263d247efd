"""Shared bicycles: manufacturers per city, wheel trouble, reliability and failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import year_range
from tempora.operators.aggregates import count_distinct_values, groups_without_violations, uniform_groups
from tempora.operators.graph import connected_components
from tempora.operators.windows import share_of_total
from tempora.sources.tables import read_table


def _bicycles(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bicycles")


def _failures(spark: SparkSession, tables: str, year: int | None = None) -> DataFrame:
    f = read_table(spark, tables, "bicycle_failures")
    return f if year is None else f.where(year_range("ts", year, timestamp=True))


def single_manufacturer_cities(spark: SparkSession, tables: str, country: str = "Italy") -> DataFrame:
    """Cities of ``country`` whose bicycles all come from one manufacturer, and that maker."""
    b = _bicycles(spark, tables).where(F.col("country") == F.lit(country))
    return uniform_groups(b, "city", "manufacturer")


SINGLE_MANUFACTURER_CITIES_SQL = """
SELECT city, min(manufacturer) AS manufacturer FROM bicycles WHERE country = 'Italy'
GROUP BY city HAVING count(DISTINCT manufacturer) = 1
"""


def bicycles_with_wheel_trouble(spark: SparkSession, tables: str, component: str = "Wheel",
                                min_failures: int = 2, year: int = 2018) -> DataFrame:
    """Bicycles with more than ``min_failures`` failures of ``component`` in some month."""
    f = _failures(spark, tables, year).where(F.col("component") == F.lit(component))
    monthly = f.groupBy("bicycle_id", F.month("ts").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return monthly.where(F.col("n") > min_failures).select("bicycle_id").distinct()


BICYCLES_WITH_WHEEL_TROUBLE_SQL = """
SELECT DISTINCT bicycle_id FROM (
  SELECT bicycle_id, month(ts) FROM bicycle_failures
  WHERE component = 'Wheel' AND ts >= TIMESTAMP '2018-01-01' AND ts < TIMESTAMP '2019-01-01'
  GROUP BY 1, 2 HAVING count(*) > 2)
"""


def reliable_cities(spark: SparkSession, tables: str, max_failures: int = 20,
                    year: int = 2018) -> DataFrame:
    """City names none of whose bicycles had more than ``max_failures`` failures in ``year``;
    cities without failures qualify, and equal names across countries are one city."""
    counts = _failures(spark, tables, year).groupBy("bicycle_id").agg(F.count(F.lit(1)).alias("n"))
    violators = counts.where(F.col("n") > max_failures).select("bicycle_id")
    return groups_without_violations(_bicycles(spark, tables).select("bicycle_id", "city"),
                                     violators, "bicycle_id", "city")


RELIABLE_CITIES_SQL = """
WITH bad AS (
  SELECT bicycle_id FROM bicycle_failures
  WHERE ts >= TIMESTAMP '2018-01-01' AND ts < TIMESTAMP '2019-01-01'
  GROUP BY bicycle_id HAVING count(*) > 20)
SELECT city FROM bicycles b LEFT JOIN bad USING (bicycle_id)
GROUP BY city HAVING count(bad.bicycle_id) = 0
"""


def reliable_city_count(spark: SparkSession, tables: str, max_failures: int = 20,
                        year: int = 2018) -> DataFrame:
    """Number of cities returned by :func:`reliable_cities` (one row, 0 when none)."""
    return count_distinct_values(reliable_cities(spark, tables, max_failures, year), "city")


RELIABLE_CITY_COUNT_SQL = """
WITH bad AS (
  SELECT bicycle_id FROM bicycle_failures
  WHERE ts >= TIMESTAMP '2018-01-01' AND ts < TIMESTAMP '2019-01-01'
  GROUP BY bicycle_id HAVING count(*) > 20),
ok AS (SELECT city FROM bicycles b LEFT JOIN bad USING (bicycle_id)
       GROUP BY city HAVING count(bad.bicycle_id) = 0)
SELECT count(*)::BIGINT AS n FROM ok
"""


def city_failure_rates(spark: SparkSession, tables: str, year: int = 2018) -> DataFrame:
    """Failures per bicycle for every city, country and month of ``year``.

    Every catalogue city gets all twelve months (a generated month list, not a
    join), with 0 failures where none were recorded.
    """
    b = _bicycles(spark, tables)
    fleet = b.groupBy("city", "country").agg(F.count(F.lit(1)).alias("n_bicycles"))
    months = fleet.select("city", "country", "n_bicycles",
                          F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    per_bike = _failures(spark, tables, year).groupBy("bicycle_id", F.month("ts").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n"))
    located = per_bike.join(b.select("bicycle_id", "city", "country"), "bicycle_id")
    per_city = located.groupBy("city", "country", "month").agg(F.sum("n").alias("n_failures"))
    out = months.join(per_city, ["city", "country", "month"], "left")
    n = F.coalesce("n_failures", F.lit(0)).cast("long")
    return out.select("city", "country", F.col("month").cast("int").alias("month"), "n_bicycles",
                      n.alias("n_failures"), (n / F.col("n_bicycles")).alias("rate"))


CITY_FAILURE_RATES_SQL = """
WITH fleet AS (SELECT city, country, count(*) AS n_bicycles FROM bicycles GROUP BY 1, 2),
months AS (SELECT city, country, n_bicycles, CAST(m AS INTEGER) AS month
           FROM fleet, range(1, 13) t(m)),
fails AS (
  SELECT b.city, b.country, month(f.ts) AS month, count(*) AS n
  FROM bicycle_failures f JOIN bicycles b ON f.bicycle_id = b.bicycle_id
  WHERE f.ts >= TIMESTAMP '2018-01-01' AND f.ts < TIMESTAMP '2019-01-01' GROUP BY 1, 2, 3)
SELECT m.city, m.country, m.month, m.n_bicycles::BIGINT AS n_bicycles,
       coalesce(f.n, 0)::BIGINT AS n_failures, coalesce(f.n, 0) / m.n_bicycles AS rate
FROM months m LEFT JOIN fails f ON m.city = f.city AND m.country = f.country AND m.month = f.month
"""


def manufacturer_city_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected groups of manufacturers and cities linked by shared bicycles.

    Nodes are written ``kind:name``; each node's component is the smallest such
    text in its group. Edges are de-duplicated first, so a manufacturer with
    millions of bicycles adds one edge per city it serves.
    """
    b = _bicycles(spark, tables)
    edges = b.select(F.concat(F.lit("manufacturer:"), "manufacturer").alias("src"),
                     F.concat(F.lit("city:"), "city").alias("dst")).distinct()
    comp = connected_components(edges)
    return comp.select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("name"),
        "component")


def city_component_failure_share(spark: SparkSession, tables: str, year: int = 2018) -> DataFrame:
    """Failures of ``year`` per city, country and component (exact text) and their share
    of the city's failures; failures of unknown bicycles drop out.

    Failures are counted per bicycle and component before the join, and the city
    total is a window over the (few) component rows of each city.
    """
    per_bike = _failures(spark, tables, year).groupBy("bicycle_id", "component").agg(
        F.count(F.lit(1)).alias("n"))
    located = per_bike.join(_bicycles(spark, tables).select("bicycle_id", "city", "country"),
                            "bicycle_id")
    per_city = located.groupBy("city", "country", "component").agg(F.sum("n").alias("n_failures"))
    shared = share_of_total(per_city, ["city", "country"], "n_failures", name="_total")
    return shared.select("city", "country", "component", "n_failures",
                         (F.col("n_failures") / F.col("_total")).alias("share"))


CITY_COMPONENT_FAILURE_SHARE_SQL = """
WITH c AS (
  SELECT b.city, b.country, f.component, count(*) AS n
  FROM bicycle_failures f JOIN bicycles b ON f.bicycle_id = b.bicycle_id
  WHERE f.ts >= TIMESTAMP '2018-01-01' AND f.ts < TIMESTAMP '2019-01-01' GROUP BY 1, 2, 3)
SELECT city, country, component, n::BIGINT AS n_failures,
       n / sum(n) OVER (PARTITION BY city, country) AS share
FROM c
"""
