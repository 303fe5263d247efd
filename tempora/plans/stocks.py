"""Stock price ticks: daily and monthly ranges, weekly trends, peaks and bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import week_start, year_range
from tempora.operators.aggregates import first_last_by, spread_by, summarize
from tempora.operators.ranking import top_one
from tempora.operators.windows import change_since_previous, next_period_delta, rolling_deviation
from tempora.sources.tables import read_table


def _prices(spark: SparkSession, tables: str, year: int | None = None) -> DataFrame:
    p = read_table(spark, tables, "stock_prices")
    if year is not None:
        p = p.where(year_range("date", year))
    return p.where(F.col("price").isNotNull())


def stock_daily_lows(spark: SparkSession, tables: str, year: int = 2016) -> DataFrame:
    """Lowest price of each stock on each day of ``year``, ordered by stock then date."""
    lows = _prices(spark, tables, year).groupBy("stock_id", "date").agg(F.min("price").alias("low"))
    return lows.orderBy("stock_id", "date")


STOCK_DAILY_LOWS_SQL = """
SELECT stock_id, date, min(price) AS low FROM stock_prices
WHERE date >= DATE '2016-01-01' AND date < DATE '2017-01-01' AND price IS NOT NULL
GROUP BY stock_id, date ORDER BY stock_id, date
"""


def stock_monthly_swings(spark: SparkSession, tables: str, year: int = 2016,
                         min_pct: float = 5.0) -> DataFrame:
    """Stock-months of ``year`` whose price range exceeds ``min_pct``% of the month's low.

    A zero low with a positive high cannot be expressed as a percentage; the row
    is kept with a null ``spread_pct``.
    """
    p = _prices(spark, tables, year).withColumn("month", F.month("date"))
    s = spread_by(p, ["stock_id", "month"], "price")
    keep = (F.col("spread_pct") > min_pct) | ((F.col("low") == 0) & (F.col("high") > 0))
    return s.where(keep).select("stock_id", "month", "spread", "spread_pct")


STOCK_MONTHLY_SWINGS_SQL = """
SELECT stock_id, month, high - low AS spread,
       CASE WHEN low = 0 THEN NULL ELSE 100 * (high - low) / low END AS spread_pct
FROM (SELECT stock_id, CAST(month(date) AS INTEGER) AS month, min(price) AS low, max(price) AS high
      FROM stock_prices
      WHERE date >= DATE '2016-01-01' AND date < DATE '2017-01-01' AND price IS NOT NULL
      GROUP BY 1, 2)
WHERE (low <> 0 AND 100 * (high - low) / low > 5) OR (low = 0 AND high > 0)
"""


def stocks_with_positive_weeks(spark: SparkSession, tables: str, min_weeks: int = 2,
                               year: int = 2016, week_starts: str = "monday") -> DataFrame:
    """Stocks with at least ``min_weeks`` weeks of ``year`` whose last observed day's
    high beats the first observed day's high.

    Weeks are cut after the year filter, so an edge week holds only days of the year.
    """
    daily = _prices(spark, tables, year).groupBy("stock_id", "date").agg(F.max("price").alias("high"))
    weekly = first_last_by(daily.withColumn("week", week_start("date", week_starts)),
                           ["stock_id", "week"], "date", "high")
    positive = weekly.where(F.col("last") > F.col("first"))
    counted = positive.groupBy("stock_id").agg(F.count(F.lit(1)).alias("positive_weeks"))
    return counted.where(F.col("positive_weeks") >= min_weeks)


STOCKS_WITH_POSITIVE_WEEKS_SQL = """
WITH daily AS (
  SELECT stock_id, date, max(price) AS high FROM stock_prices
  WHERE date >= DATE '2016-01-01' AND date < DATE '2017-01-01' AND price IS NOT NULL
  GROUP BY 1, 2),
weekly AS (
  SELECT stock_id, date_trunc('week', date) AS wk,
         arg_min(high, date) AS first_high, arg_max(high, date) AS last_high
  FROM daily GROUP BY 1, 2)
SELECT stock_id, count(*)::BIGINT AS positive_weeks FROM weekly
WHERE last_high > first_high GROUP BY stock_id HAVING count(*) >= 2
"""


def stock_peak(spark: SparkSession, tables: str, stock: str = "NVQX", year: int = 2017) -> DataFrame:
    """Highest price of one stock in ``year`` and the earliest date and time it was seen."""
    p = _prices(spark, tables, year).where(
        (F.col("stock_id") == F.lit(stock)) & F.col("time").isNotNull())
    return top_one(p.select("price", "date", "time"), "price", ["date", "time"])


STOCK_PEAK_SQL = """
SELECT price, date, time FROM stock_prices
WHERE stock_id = 'NVQX' AND date >= DATE '2017-01-01' AND date < DATE '2018-01-01'
  AND price IS NOT NULL AND time IS NOT NULL
ORDER BY price DESC, date, time LIMIT 1
"""


def _daily_ranges(spark: SparkSession, tables: str, year: int) -> DataFrame:
    return _prices(spark, tables, year).groupBy("stock_id", "date").agg(
        (F.max("price") - F.min("price")).alias("range"))


def stock_volatile_day_counts(spark: SparkSession, tables: str, year: int = 2017,
                              min_range: float = 10.0) -> DataFrame:
    """Per stock, the number of days of ``year`` whose price range exceeds ``min_range``."""
    r = _daily_ranges(spark, tables, year).where(F.col("range") > min_range)
    return r.groupBy("stock_id").agg(F.count(F.lit(1)).alias("n_days"))


STOCK_VOLATILE_DAY_COUNTS_SQL = """
SELECT stock_id, count(*)::BIGINT AS n_days FROM (
  SELECT stock_id, date FROM stock_prices
  WHERE date >= DATE '2017-01-01' AND date < DATE '2018-01-01' AND price IS NOT NULL
  GROUP BY 1, 2 HAVING max(price) - min(price) > 10)
GROUP BY stock_id
"""


def stock_stable_trends(spark: SparkSession, tables: str, year: int = 2017,
                        max_change: float = 0.1) -> DataFrame:
    """Consecutive calendar days of ``year`` whose daily ranges differ by at most ``max_change``.

    Compared in double precision, as the ticks are stored.
    """
    pairs = next_period_delta(_daily_ranges(spark, tables, year), "stock_id", "date", "range")
    return pairs.where(F.abs("delta") <= max_change).select(
        "stock_id", F.col("date").alias("first_date"))


STOCK_STABLE_TRENDS_SQL = """
WITH r AS (
  SELECT stock_id, date, max(price) - min(price) AS rng FROM stock_prices
  WHERE date >= DATE '2017-01-01' AND date < DATE '2018-01-01' AND price IS NOT NULL
  GROUP BY 1, 2)
SELECT a.stock_id, a.date AS first_date FROM r a
JOIN r b ON a.stock_id = b.stock_id AND b.date = a.date + 1
WHERE abs(b.rng - a.rng) <= 0.1
"""


def stock_daily_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Open, high, low, close and tick count per stock and day over the whole table.

    Open is the price at the day's earliest time and close at its latest; when
    several ticks share that time the smallest price is used for both.
    """
    p = _prices(spark, tables).where(F.col("time").isNotNull())
    return p.groupBy("stock_id", "date").agg(
        F.min_by("price", F.struct("time", "price")).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.struct(F.col("time"), F.negative("price"))).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"))


STOCK_DAILY_BARS_SQL = """
SELECT stock_id, date,
       arg_min(price, (time, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, -price)) AS close, count(*)::BIGINT AS n_ticks
FROM stock_prices WHERE price IS NOT NULL AND time IS NOT NULL
GROUP BY stock_id, date
"""


def _rows_where(cond: Column) -> Column:
    """Sum of the group sizes ``c`` of the grouped rows meeting ``cond``."""
    return F.sum(F.when(cond, F.col("c")).otherwise(F.lit(0)))


def stock_price_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per stock, counts of suspicious rows: null, zero and negative prices, null
    times, Sunday dates and exact repeats.

    Identical rows are grouped first (nulls equal nulls), so repeats are counted
    without a distinct-count over the whole table.
    """
    p = read_table(spark, tables, "stock_prices")
    g = p.groupBy("stock_id", "date", "time", "price").agg(F.count(F.lit(1)).alias("c"))
    return g.groupBy("stock_id").agg(
        F.sum("c").alias("n_rows"),
        _rows_where(F.col("price").isNull()).alias("n_null_price"),
        _rows_where(F.col("price") == 0).alias("n_zero"),
        _rows_where(F.col("price") < 0).alias("n_negative"),
        _rows_where(F.col("time").isNull()).alias("n_null_time"),
        _rows_where(F.dayofweek("date") == 1).alias("n_sunday"),
        (F.sum("c") - F.count(F.lit(1))).alias("n_repeats"))


STOCK_PRICE_QUALITY_SQL = """
SELECT stock_id, count(*)::BIGINT AS n_rows,
       count_if(price IS NULL)::BIGINT AS n_null_price, count_if(price = 0)::BIGINT AS n_zero,
       count_if(price < 0)::BIGINT AS n_negative, count_if(time IS NULL)::BIGINT AS n_null_time,
       count_if(dayofweek(date) = 0)::BIGINT AS n_sunday,
       (count(*) - count(DISTINCT (date, time, price)))::BIGINT AS n_repeats
FROM stock_prices GROUP BY stock_id
"""


def approx_stock_monthly_quantiles(spark: SparkSession, tables: str,
                                   accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate median and 90th percentile price per stock and month.

    ``percentile_approx`` keeps a bounded sketch per group, so a stock with a
    huge number of ticks needs no more memory than a small one; its rank error
    is at most ``n / accuracy`` (0.1% of the group at the default).
    """
    p = _prices(spark, tables)
    q = p.groupBy("stock_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("stock_id", "year", "month", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def stock_monthly_price_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count, minimum, maximum, mean, median and sample deviation of prices per stock and month.

    ``n_rows`` counts all rows; null, NaN and infinite prices count nowhere else.
    """
    prices = read_table(spark, tables, "stock_prices").select(
        "stock_id", F.year("date").alias("year"), F.month("date").alias("month"),
        F.when(F.abs("price") < float("inf"), F.col("price")).alias("price"))
    return summarize(prices, ["stock_id", "year", "month"], "price")


STOCK_MONTHLY_PRICE_SUMMARY_SQL = """
SELECT stock_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*)::BIGINT AS n_rows, count(p)::BIGINT AS n, min(p) AS min, max(p) AS max, avg(p) AS mean,
       median(p) AS median, stddev_samp(p) AS stddev
FROM (SELECT *, CASE WHEN isfinite(price) THEN price END AS p FROM stock_prices) GROUP BY 1, 2, 3
"""


def stock_rolling_volatility(spark: SparkSession, tables: str, width: int = 20) -> DataFrame:
    """Each stock's daily close, its return since the previous close and the volatility of its
    ``width`` latest returns.

    The close is the price at the day's latest time, the smallest one if there are several. Only
    finite prices above zero count. Ticks are reduced to one row per day before any window.
    """
    p = _prices(spark, tables).where(
        F.col("time").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))
    closes = p.groupBy("stock_id", "date").agg(
        F.max_by("price", F.struct(F.col("time"), F.negative("price"))).alias("close"))
    returns = change_since_previous(closes, "stock_id", "date", "close", "daily_return")
    out = rolling_deviation(returns, "stock_id", "date", "daily_return", width, "volatility")
    # Equal returns differ from their mean by rounding only.
    return out.withColumn("volatility", F.when(F.col("volatility") < 1e-9, 0.0).otherwise(F.col("volatility")))


STOCK_ROLLING_VOLATILITY_SQL = """
WITH closes AS (
  SELECT stock_id, date, arg_max(price, (time, -price)) AS close FROM stock_prices
  WHERE time IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY 1, 2),
returns AS (
  SELECT *, close / lag(close) OVER (PARTITION BY stock_id ORDER BY date) - 1 AS daily_return FROM closes),
rolling AS (
  SELECT *, count(daily_return) OVER w AS n, stddev_samp(daily_return) OVER w AS v FROM returns
  WINDOW w AS (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT stock_id, date, close, daily_return, CASE WHEN n = 20 THEN CASE WHEN v < 1e-9 THEN 0 ELSE v END END AS volatility
FROM rolling
"""
