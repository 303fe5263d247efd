"""City temperatures from the text feed: extremes, summer means and hot cities."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import period
from tempora.operators.aggregates import groups_with_all
from tempora.operators.windows import above_parent_mean
from tempora.plans.feeds import TEMPERATURES_CTE, load_temperature_feed

SUMMER_START = "2015-06-01"
SUMMER_END = "2015-08-31"


def cities_with_both_extremes(spark: SparkSession, tables: str, hot: float = 35.0,
                              cold: float = -20.0) -> DataFrame:
    """City names with some maximum above ``hot`` and some minimum below ``cold``.

    The two readings may come from different dates; a name shared by two
    countries is one city.
    """
    t = load_temperature_feed(spark, tables)
    return groups_with_all(t, "city", F.col("max_temp") > hot, F.col("min_temp") < cold)


CITIES_WITH_BOTH_EXTREMES_SQL = TEMPERATURES_CTE + """
SELECT city FROM temperatures GROUP BY city
HAVING bool_or(max_temp > 35) AND bool_or(min_temp < -20)"""


def _summer_stats(spark: SparkSession, tables: str, start: str | _dt.date,
                  end: str | _dt.date) -> DataFrame:
    t = load_temperature_feed(spark, tables).where(period("date", start, end))
    return t.groupBy("city", "country").agg(
        F.sum("max_temp").alias("sum"), F.count("max_temp").alias("count"))


def city_summer_means(spark: SparkSession, tables: str, start: str = SUMMER_START,
                      end: str = SUMMER_END) -> DataFrame:
    """Mean daily maximum per city and country over ``start..end`` (both included)."""
    t = load_temperature_feed(spark, tables).where(period("date", start, end))
    return t.groupBy("city", "country").agg(F.avg("max_temp").alias("mean_max"))


CITY_SUMMER_MEANS_SQL = TEMPERATURES_CTE + """
SELECT city, country, avg(max_temp) AS mean_max FROM temperatures
WHERE date BETWEEN DATE '2015-06-01' AND DATE '2015-08-31' GROUP BY city, country"""


def hot_cities(spark: SparkSession, tables: str, margin: float = 5.0, start: str = SUMMER_START,
               end: str = SUMMER_END) -> DataFrame:
    """Cities whose summer mean maximum exceeds their country's by more than ``margin``.

    The country mean weighs every reading once, so cities with more readings
    weigh more. It is a window over the per-city sums, one row per city.
    """
    stats = _summer_stats(spark, tables, start, end)
    out = above_parent_mean(stats, "country", margin)
    return out.select("city", "country", F.col("mean").alias("mean_max"),
                      F.col("parent_mean").alias("country_mean"))


HOT_CITIES_SQL = TEMPERATURES_CTE + """,
summer AS (SELECT * FROM temperatures WHERE date BETWEEN DATE '2015-06-01' AND DATE '2015-08-31'),
cities AS (SELECT city, country, avg(max_temp) AS mean_max FROM summer GROUP BY 1, 2),
countries AS (SELECT country, avg(max_temp) AS country_mean FROM summer GROUP BY 1)
SELECT c.city, c.country, c.mean_max, k.country_mean FROM cities c JOIN countries k USING (country)
WHERE c.mean_max > k.country_mean + 5"""
