"""Climate sensors and server load from the text feeds: calm, dry and unbalanced periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import hour_of, month_range, period
from tempora.operators.aggregates import unbalanced_days
from tempora.operators.windows import fill_short_gaps
from tempora.plans.feeds import CLIMATE_CTE, PERFORMANCE_CTE, load_climate_feed, load_performance_feed
from tempora.sources.storage import checkpoint_root
from tempora.sources.tables import read_table


def _climate(spark: SparkSession, tables: str) -> DataFrame:
    return load_climate_feed(spark, tables).withColumn("hour", hour_of("time"))


def _performance(spark: SparkSession, tables: str) -> DataFrame:
    return load_performance_feed(spark, tables).withColumn("hour", hour_of("time"))


def calm_morning_sensors(spark: SparkSession, tables: str, min_readings: int = 1000,
                         max_wind: float = 1.0, year: int = 2018, month: int = 4,
                         first_hour: int = 8, last_hour: int = 11) -> DataFrame:
    """Sensors with at least ``min_readings`` morning readings of wind below ``max_wind``."""
    c = _climate(spark, tables).where(
        month_range("date", year, month) & F.col("hour").between(first_hour, last_hour)
        & (F.col("wind_speed") < max_wind))
    n = c.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_readings"))
    return n.where(F.col("n_readings") >= min_readings)


CALM_MORNING_SENSORS_SQL = CLIMATE_CTE + """
SELECT sensor_id, count(*)::BIGINT AS n_readings FROM climate
WHERE date >= DATE '2018-04-01' AND date < DATE '2018-05-01' AND hour BETWEEN 8 AND 11
  AND wind_speed < 1.0
GROUP BY sensor_id HAVING count(*) >= 1000"""


def dry_calm_hours(spark: SparkSession, tables: str, max_rain: float = 11.0,
                   max_wind: float = 1.5, start: str = "2018-04-01",
                   end: str = "2018-05-31") -> DataFrame:
    """Sensor and hour-of-day pairs with mean rain below ``max_rain`` and mean wind
    below ``max_wind``, pooled over all days of ``start..end``."""
    c = _climate(spark, tables).where(period("date", start, end))
    m = c.groupBy("sensor_id", "hour").agg(
        F.avg("precipitation").alias("mean_precipitation"), F.avg("wind_speed").alias("mean_wind"))
    return m.where((F.col("mean_precipitation") < max_rain) & (F.col("mean_wind") < max_wind))


DRY_CALM_HOURS_SQL = CLIMATE_CTE + """
SELECT * FROM (
  SELECT sensor_id, hour, avg(precipitation) AS mean_precipitation,
         avg(wind_speed) AS mean_wind
  FROM climate WHERE date BETWEEN DATE '2018-04-01' AND DATE '2018-05-31' GROUP BY sensor_id, hour)
WHERE mean_precipitation < 11.0 AND mean_wind < 1.5"""


def unbalanced_wind_days(spark: SparkSession, tables: str, high: float = 40.0, low: float = 1.0,
                         min_hours: int = 5, start: str = "2018-04-01",
                         end: str = "2018-05-31") -> DataFrame:
    """Sensor-days with at least ``min_hours`` hours whose minimum wind is above
    ``high`` and at least ``min_hours`` whose minimum is below ``low``."""
    c = _climate(spark, tables).where(period("date", start, end))
    return unbalanced_days(c, "sensor_id", "date", "hour", "wind_speed", "min",
                           lambda v: v > high, lambda v: v < low, min_hours, min_hours)


UNBALANCED_WIND_DAYS_SQL = CLIMATE_CTE + """,
hourly AS (
  SELECT sensor_id, date, hour, min(wind_speed) AS w FROM climate
  WHERE date BETWEEN DATE '2018-04-01' AND DATE '2018-05-31' GROUP BY 1, 2, 3)
SELECT sensor_id, date, count_if(w > 40)::BIGINT AS n_high, count_if(w < 1)::BIGINT AS n_low
FROM hourly GROUP BY sensor_id, date HAVING count_if(w > 40) >= 5 AND count_if(w < 1) >= 5"""


def overloaded_server_hours(spark: SparkSession, tables: str, min_cpu: float = 50.0,
                            min_ram: float = 10.0, year: int = 2018, month: int = 5) -> DataFrame:
    """Server and hour-of-day pairs whose mean CPU and mean RAM both exceed their limits."""
    p = _performance(spark, tables).where(month_range("date", year, month))
    m = p.groupBy("server_id", "hour").agg(F.avg("cpu").alias("mean_cpu"),
                                           F.avg("ram").alias("mean_ram"))
    return m.where((F.col("mean_cpu") > min_cpu) & (F.col("mean_ram") > min_ram))


OVERLOADED_SERVER_HOURS_SQL = PERFORMANCE_CTE + """
SELECT * FROM (
  SELECT server_id, hour, avg(cpu) AS mean_cpu, avg(ram) AS mean_ram FROM performance_log
  WHERE date >= DATE '2018-05-01' AND date < DATE '2018-06-01' GROUP BY server_id, hour)
WHERE mean_cpu > 50 AND mean_ram > 10"""


def unbalanced_cpu_days(spark: SparkSession, tables: str, high: float = 90.0, low: float = 10.0,
                        min_hours: int = 9, year: int = 2018, month: int = 5) -> DataFrame:
    """Server-days with at least ``min_hours`` hours peaking above ``high`` CPU and at
    least ``min_hours`` peaking below ``low`` (more than eight of each by default)."""
    p = _performance(spark, tables).where(month_range("date", year, month))
    return unbalanced_days(p, "server_id", "date", "hour", "cpu", "max",
                           lambda v: v > high, lambda v: v < low, min_hours, min_hours)


UNBALANCED_CPU_DAYS_SQL = PERFORMANCE_CTE + """,
hourly AS (
  SELECT server_id, date, hour, max(cpu) AS c FROM performance_log
  WHERE date >= DATE '2018-05-01' AND date < DATE '2018-06-01' GROUP BY 1, 2, 3)
SELECT server_id, date, count_if(c > 90)::BIGINT AS n_high, count_if(c < 10)::BIGINT AS n_low
FROM hourly GROUP BY server_id, date HAVING count_if(c > 90) > 8 AND count_if(c < 10) > 8"""


def sensor_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Daily readings, wind minimum, maximum and mean, total rain and active hours per sensor."""
    c = _climate(spark, tables)
    return c.groupBy("sensor_id", "date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("wind_speed").alias("min_wind"), F.max("wind_speed").alias("max_wind"),
        F.avg("wind_speed").alias("mean_wind"), F.sum("precipitation").alias("total_rain"),
        F.count_distinct("hour").alias("n_hours"))


SENSOR_DAILY_SUMMARY_SQL = CLIMATE_CTE + """
SELECT sensor_id, date, count(*)::BIGINT AS n_readings, min(wind_speed) AS min_wind,
       max(wind_speed) AS max_wind, avg(wind_speed) AS mean_wind,
       sum(precipitation) AS total_rain,
       count(DISTINCT hour)::BIGINT AS n_hours
FROM climate GROUP BY sensor_id, date"""


def server_model_load(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, mean and peak CPU and mean RAM per server model and month.

    Loads are reduced per server and month before the join, so the join sees
    one row per server-month instead of one per line.
    """
    p = _performance(spark, tables)
    per_server = p.groupBy("server_id", F.year("date").alias("year"), F.month("date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("cpu").alias("s_cpu"),
             F.max("cpu").alias("m_cpu"), F.sum("ram").alias("s_ram"))
    servers = read_table(spark, tables, "servers").select("server_id", "model")
    joined = per_server.join(servers, "server_id")
    return joined.groupBy("model", "year", "month").agg(
        F.sum("n").alias("n_lines"), (F.sum("s_cpu") / F.sum("n")).alias("mean_cpu"),
        F.max("m_cpu").alias("max_cpu"), (F.sum("s_ram") / F.sum("n")).alias("mean_ram"))


SERVER_MODEL_LOAD_SQL = PERFORMANCE_CTE + """
SELECT s.model, CAST(year(p.date) AS INTEGER) AS year, CAST(month(p.date) AS INTEGER) AS month,
       count(*)::BIGINT AS n_lines, avg(p.cpu) AS mean_cpu, max(p.cpu) AS max_cpu,
       avg(p.ram) AS mean_ram
FROM performance_log p JOIN servers s ON p.server_id = s.server_id GROUP BY 1, 2, 3"""


def sensor_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor: readings, overall means and the mean wind and rain of each hour of day.

    Hours without readings take the sensor's overall mean. Readings are summed once per
    sensor and hour; the overall and the hourly means both come from those sums.
    """
    hourly = _climate(spark, tables).groupBy("sensor_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("wind_speed").alias("wind"), F.sum("precipitation").alias("rain"))
    slots = [(m, h) for m in ("wind", "rain") for h in range(24)]
    prof = hourly.groupBy("sensor_id").agg(
        F.sum("n").alias("n_readings"),
        *[(F.sum(m) / F.sum("n")).alias(f"mean_{m}") for m in ("wind", "rain")],
        *[F.max(F.when(F.col("hour") == h, F.col(m) / F.col("n"))).alias(f"{h}_{m}") for m, h in slots])
    filled = [F.coalesce(F.col(f"{h}_{m}"), F.col(f"mean_{m}")).alias(f"{m}_{h:02d}") for m, h in slots]
    return prof.select("sensor_id", "n_readings", "mean_wind", "mean_rain", *filled)


def sensor_profile_clusters(spark: SparkSession, tables: str, k: int = 3, seed: int = 11) -> DataFrame:
    """Group climate sensors into ``k`` clusters by their standardised 24-hour mean wind
    and rain profiles (MLlib k-means, distributed over the sensors).

    Returns ``sensor_id, cluster, n_readings, mean_wind, mean_rain``; clusters
    are numbered by ascending mean wind of their centre, so the numbering does
    not depend on the initialisation.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # One row per sensor, written once to the checkpoint folder: the scaler,
    # the k-means rounds and the labelling then reuse it instead of re-reading the feed.
    checkpoint_root(spark)
    prof = sensor_profiles(spark, tables).checkpoint()
    n = prof.count()
    if n == 0:
        return prof.select("sensor_id", F.lit(0).alias("cluster"), "n_readings", "mean_wind", "mean_rain")
    feats = [f"{m}_{h:02d}" for m in ("wind", "rain") for h in range(24)]
    vec = VectorAssembler(inputCols=feats, outputCol="raw").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="_c").fit(scaled)
    labelled = model.transform(scaled)
    order = labelled.groupBy("_c").agg(F.avg("mean_wind").alias("_w"), F.min("sensor_id").alias("_s"))
    # One row per cluster (k rows), so a single ordered window is cheap here.
    ranks = order.select("_c", (F.row_number().over(Window.orderBy("_w", "_s")) - 1)
                         .cast("int").alias("cluster"))
    return labelled.join(F.broadcast(ranks), "_c").select(
        "sensor_id", "cluster", "n_readings", "mean_wind", "mean_rain")


def sensor_hourly_series(spark: SparkSession, tables: str, max_gap: int = 24) -> DataFrame:
    """Readings and mean rain and wind per sensor and clock hour, as an even series.

    Hours without readings between two hours at most ``max_gap`` apart get values on the straight
    line between theirs; longer gaps stay empty. Hours are counted since 1970 without a time zone,
    and a sensor has at most one row an hour before its gaps are looked for.
    """
    number = F.datediff("date", F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.col("hour")
    hourly = _climate(spark, tables).groupBy("sensor_id", number.alias("number")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("precipitation").alias("precipitation"), F.avg("wind_speed").alias("wind_speed"))
    series = fill_short_gaps(hourly, "sensor_id", "number", ["precipitation", "wind_speed"], max_gap)
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("number").cast("int"))
    return series.select("sensor_id", start.alias("hour"), F.when(F.col("filled"), 0).otherwise(F.col("n")).alias("n_readings"),
                         "precipitation", "wind_speed")


SENSOR_HOURLY_SERIES_SQL = CLIMATE_CTE + """,
hourly AS (
  SELECT sensor_id, date_trunc('hour', ts) AS hour, count(*) AS n, avg(precipitation) AS rain, avg(wind_speed) AS wind
  FROM climate GROUP BY 1, 2),
gaps AS (
  SELECT a.*, b.hour AS later, b.rain AS later_rain, b.wind AS later_wind, date_diff('hour', a.hour, b.hour) AS gap
  FROM hourly a JOIN hourly b ON b.sensor_id = a.sensor_id
    AND b.hour = (SELECT min(c.hour) FROM hourly c WHERE c.sensor_id = a.sensor_id AND c.hour > a.hour))
SELECT sensor_id, hour, n::BIGINT AS n_readings, rain AS precipitation, wind AS wind_speed FROM hourly
UNION ALL
SELECT sensor_id, hour + to_hours(i::INTEGER), 0, rain + (later_rain - rain) * i / gap, wind + (later_wind - wind) * i / gap
FROM gaps, range(1, 24) t(i) WHERE gap <= 24 AND i < gap"""
