"""Book sales: best sellers, price anomalies, streaks, sessions and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import day_index, month_index, year_range
from tempora.operators.aggregates import count_by, frequent_groups, unmatched_share
from tempora.operators.joins import equi_join, lookup_join
from tempora.operators.organize import shuffle_rows
from tempora.operators.pairs import items_in_common
from tempora.operators.ranking import top_k, top_one
from tempora.operators.windows import consecutive_periods, periods_since_first, sessionize, share_of_total
from tempora.sources.tables import read_table


def _purchases(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "book_purchases")


def best_selling_book(spark: SparkSession, tables: str, year: int = 2016) -> DataFrame:
    """The most purchased book of ``year``; the smallest book_id wins a tie."""
    p = _purchases(spark, tables).where(year_range("ts", year, timestamp=True))
    counted = count_by(p, "book_id", name="n_purchases")
    return top_one(counted, "n_purchases", ["book_id"])


BEST_SELLING_BOOK_SQL = """
SELECT book_id, count(*)::BIGINT AS n_purchases
FROM book_purchases WHERE ts >= TIMESTAMP '2016-01-01' AND ts < TIMESTAMP '2017-01-01'
GROUP BY book_id ORDER BY n_purchases DESC, book_id LIMIT 1
"""


def book_price_anomalies(spark: SparkSession, tables: str, year: int = 2017,
                         min_spread: float = 15.0) -> DataFrame:
    """Books whose purchase prices in ``year`` span more than ``min_spread``."""
    p = _purchases(spark, tables).where(
        year_range("ts", year, timestamp=True) & F.col("price").isNotNull())
    out = p.groupBy("book_id").agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"))
    return out.where(F.col("max_price") - F.col("min_price") > min_spread)


BOOK_PRICE_ANOMALIES_SQL = """
SELECT book_id, max(price) AS max_price, min(price) AS min_price
FROM book_purchases
WHERE ts >= TIMESTAMP '2017-01-01' AND ts < TIMESTAMP '2018-01-01' AND price IS NOT NULL
GROUP BY book_id HAVING max(price) - min(price) > 15
"""


def unsold_share_by_genre(spark: SparkSession, tables: str, year: int = 2017) -> DataFrame:
    """Per genre, the percentage of catalogue books with no purchase in ``year``."""
    books = read_table(spark, tables, "books").select("book_id", "genre")
    sold = _purchases(spark, tables).where(year_range("ts", year, timestamp=True)).select("book_id")
    return unmatched_share(books, sold, "book_id", "genre")


UNSOLD_SHARE_BY_GENRE_SQL = """
SELECT b.genre, 100.0 * count_if(s.book_id IS NULL) / count(*) AS pct
FROM books b LEFT JOIN (
  SELECT DISTINCT book_id FROM book_purchases
  WHERE ts >= TIMESTAMP '2017-01-01' AND ts < TIMESTAMP '2018-01-01') s ON b.book_id = s.book_id
GROUP BY b.genre
"""


def repeat_purchases(spark: SparkSession, tables: str, year: int = 2018,
                     min_count: int = 2) -> DataFrame:
    """Customer and book pairs bought at least ``min_count`` times in ``year``."""
    p = _purchases(spark, tables).where(year_range("ts", year, timestamp=True))
    return frequent_groups(p, ["customer_id", "book_id"], min_count)


REPEAT_PURCHASES_SQL = """
SELECT customer_id, book_id, count(*)::BIGINT AS n FROM book_purchases
WHERE ts >= TIMESTAMP '2018-01-01' AND ts < TIMESTAMP '2019-01-01'
GROUP BY customer_id, book_id HAVING count(*) >= 2
"""


def _daily_counts(spark: SparkSession, tables: str, year: int) -> DataFrame:
    p = _purchases(spark, tables).where(year_range("ts", year, timestamp=True))
    return count_by(p.select("book_id", F.to_date("ts").alias("date")), ["book_id", "date"])


def book_peak_daily_sales(spark: SparkSession, tables: str, year: int = 2018) -> DataFrame:
    """Each book's largest number of purchases on a single day of ``year``."""
    return _daily_counts(spark, tables, year).groupBy("book_id").agg(F.max("n").alias("max_daily"))


BOOK_PEAK_DAILY_SALES_SQL = """
SELECT book_id, max(n)::BIGINT AS max_daily FROM (
  SELECT book_id, CAST(ts AS DATE) AS d, count(*) AS n FROM book_purchases
  WHERE ts >= TIMESTAMP '2018-01-01' AND ts < TIMESTAMP '2019-01-01' GROUP BY 1, 2)
GROUP BY book_id
"""


def book_hot_streaks(spark: SparkSession, tables: str, year: int = 2018, share_pct: int = 10,
                     days: int = 3) -> DataFrame:
    """Starts of ``days`` consecutive days each holding more than ``share_pct``% of a
    book's purchases of ``year``; overlapping runs each give a row.

    The daily counts are aggregated first, so the per-book window holds at most
    one row per calendar day.
    """
    daily = share_of_total(_daily_counts(spark, tables, year), "book_id", "n")
    hot = daily.where(F.col("n") * 100 > F.col("total") * share_pct) \
        .select("book_id", day_index("date").alias("day"))
    runs = consecutive_periods(hot, "book_id", "day", days, name="day")
    return runs.select("book_id", F.date_from_unix_date("day").alias("first_date"))


BOOK_HOT_STREAKS_SQL = """
WITH daily AS (
  SELECT book_id, CAST(ts AS DATE) AS d, count(*) AS n FROM book_purchases
  WHERE ts >= TIMESTAMP '2018-01-01' AND ts < TIMESTAMP '2019-01-01' GROUP BY 1, 2),
hot AS (
  SELECT d.book_id, d.d FROM daily d
  JOIN (SELECT book_id, sum(n) AS total FROM daily GROUP BY 1) t USING (book_id)
  WHERE d.n * 10 > t.total)
SELECT a.book_id, a.d AS first_date FROM hot a
JOIN hot b ON a.book_id = b.book_id AND b.d = a.d + 1
JOIN hot c ON a.book_id = c.book_id AND c.d = a.d + 2
"""


def purchases_with_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Every purchase with its book's genre and publisher (null for unknown books).

    The catalogue side is broadcast only after its size is checked, so the
    purchases are never shuffled.
    """
    books = read_table(spark, tables, "books").select("book_id", "genre", "publisher")
    return lookup_join(_purchases(spark, tables), books, "book_id", "left").select(
        "customer_id", "book_id", "ts", "price", "genre", "publisher")


PURCHASES_WITH_GENRE_SQL = """
SELECT p.customer_id, p.book_id, p.ts, p.price, b.genre, b.publisher
FROM book_purchases p LEFT JOIN books b ON p.book_id = b.book_id
"""


def top_books_by_revenue(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` books with the highest revenue over all purchases, ranked 1..k."""
    rev = _purchases(spark, tables).groupBy("book_id").agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    return top_k(rev, "revenue", k, ["book_id"], rank="rank").select("rank", "book_id", "revenue")


TOP_BOOKS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, book_id) AS INTEGER) AS rank, book_id, revenue
FROM (SELECT book_id, coalesce(sum(price), 0.0) AS revenue FROM book_purchases GROUP BY 1)
ORDER BY revenue DESC, book_id LIMIT 10
"""


def genre_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases, revenue and distinct customers per genre and calendar month."""
    books = read_table(spark, tables, "books").select("book_id", "genre")
    # One row per book, month and customer, so a popular book is small when it meets the catalogue.
    bought = _purchases(spark, tables).groupBy(
        "book_id", F.year("ts").alias("year"), F.month("ts").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"))
    return equi_join(bought, books, "book_id").groupBy("genre", "year", "month").agg(
        F.sum("n").alias("n_purchases"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("customer_id").alias("n_customers"))


GENRE_MONTHLY_REVENUE_SQL = """
SELECT b.genre, CAST(year(p.ts) AS INTEGER) AS year, CAST(month(p.ts) AS INTEGER) AS month,
       count(*)::BIGINT AS n_purchases, coalesce(sum(p.price), 0.0) AS revenue,
       count(DISTINCT p.customer_id)::BIGINT AS n_customers
FROM book_purchases p JOIN books b ON p.book_id = b.book_id
GROUP BY 1, 2, 3
"""


def customer_purchase_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's purchases split into sessions at gaps of more than ``gap_minutes``."""
    gap = int(gap_minutes * 60)
    # Purchases in one slot of the gap's length are never in different sessions. As one row each, they
    # bound the rows of a busy customer by the calendar. Without a gap, a slot is a single moment.
    slot = F.window("ts", f"{max(gap * 1_000_000, 1)} microseconds")["start"]
    p = _purchases(spark, tables).groupBy("customer_id", slot.alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("spent"))
    tagged = sessionize(p.drop("slot"), "customer_id", "first", gap, end="last")
    return tagged.groupBy("customer_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("n_purchases"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("amount"))


CUSTOMER_PURCHASE_SESSIONS_SQL = """
WITH ordered AS (
  SELECT customer_id, ts, price,
         lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS prev FROM book_purchases),
flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM ordered),
numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY customer_id ORDER BY ts
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*)::BIGINT AS n_purchases, coalesce(sum(price), 0.0) AS amount
FROM numbered GROUP BY customer_id, sid
"""


def approx_distinct_customers_per_book(spark: SparkSession, tables: str,
                                       lg_k: int = 12) -> DataFrame:
    """Exact purchases and approximate distinct customers per book.

    Uses a HyperLogLog sketch with ``2**lg_k`` buckets (about 1.6% relative
    error at the default); small groups stay in the sketch's exact sparse mode,
    and the per-group state is bounded however many purchases a book has.
    """
    return _purchases(spark, tables).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("n_customers_approx"))


def shuffled_purchases(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """All purchases in a random order, repeatable for a seed, numbered from 1."""
    p = _purchases(spark, tables).select("customer_id", "book_id", "ts", "price")
    return shuffle_rows(p, seed)


def book_sales_forecast(spark: SparkSession, tables: str, window_months: int = 12) -> DataFrame:
    """Forecast next month's purchases of every catalogue book.

    The history is the ``window_months`` calendar months up to the last month
    with any purchase. Each book's monthly counts (0 for months without
    purchases) get a least-squares line, extended one month ahead and floored at
    0. The fit needs only per-book sums of ``y`` and ``x*y``: the sums over
    ``x`` are constants of the window, so months without purchases need no rows.
    Returns ``book_id, genre, forecast_month, last_month_purchases, trend, forecast``.
    """
    w = int(window_months)
    p = _purchases(spark, tables).select("book_id", "ts")
    month = F.year("ts") * 12 + F.month("ts") - 1
    last = p.select(F.max(month)).scalar()
    # A range on the bare column, so older purchases are skipped in the scan.
    first = F.add_months(F.trunc(F.max("ts"), "month"), 1 - w).cast(p.schema["ts"].dataType)
    recent = p.where(F.col("ts") >= p.select(first).scalar()).select(
        "book_id", (month - (last - w + 1)).alias("x"))
    sums = recent.groupBy("book_id").agg(
        F.count(F.lit(1)).cast("double").alias("sy"),
        F.sum("x").cast("double").alias("sxy"),
        F.count_if(F.col("x") == w - 1).alias("last_month_purchases"))
    sx = w * (w - 1) / 2.0
    sxx = (w - 1) * w * (2 * w - 1) / 6.0
    books = read_table(spark, tables, "books").select("book_id", "genre")
    fit = books.join(sums, "book_id", "left").na.fill(0, ["sy", "sxy", "last_month_purchases"])
    slope = (F.lit(float(w)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(w * sxx - sx * sx) \
        if w > 1 else F.lit(0.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(float(w))
    next_month = last + 1
    return fit.select(
        "book_id", "genre",
        F.make_date(F.floor(next_month / 12).cast("int"), (next_month % 12 + 1).cast("int"), F.lit(1))
        .alias("forecast_month"),
        F.col("last_month_purchases").cast("long").alias("last_month_purchases"),
        slope.alias("trend"),
        F.greatest(F.lit(0.0), intercept + slope * F.lit(float(w))).alias("forecast"))


def book_pairs_bought_together_bounded(spark: SparkSession, tables: str, min_customers: int = 5) -> DataFrame:
    """Pairs of books that at least ``min_customers`` customers bought both of, with their number.

    Complete however many books a customer bought: the largest customers are counted without
    pairing their books.
    """
    return items_in_common(_purchases(spark, tables), "customer_id", "book_id", min_customers,
                           ("book_a", "book_b", "n_customers"))


BOOK_PAIRS_BOUGHT_TOGETHER_BOUNDED_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, book_id FROM book_purchases)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*)::BIGINT AS n_customers
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.book_id < b.book_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def customer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers of each month of first purchase bought again in each later month.

    Purchases are reduced to one row per customer and month, so a busy customer weighs no more
    than the months of the calendar.
    """
    months = _purchases(spark, tables).select("customer_id", month_index("ts").alias("month")).distinct()
    counts = periods_since_first(months, "customer_id", "month", "cohort", "months_later") \
        .groupBy("cohort", "months_later").agg(F.count(F.lit(1)).alias("n_customers"))
    # Everybody buys in their first month, which so has the size of the cohort.
    sized = share_of_total(counts.withColumn("first", F.when(F.col("months_later") == 0, F.col("n_customers"))),
                           "cohort", "first", "size")
    start = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return sized.select(start.alias("cohort_month"), "months_later", "n_customers",
                        (F.col("n_customers") / F.col("size")).alias("share"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT customer_id, date_trunc('month', ts)::DATE AS month FROM book_purchases),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY 1)
SELECT c.cohort AS cohort_month, date_diff('month', c.cohort, m.month)::INTEGER AS months_later,
       count(*)::BIGINT AS n_customers, count(*) / max(s.size) AS share
FROM months m JOIN cohorts c ON m.customer_id = c.customer_id JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2
"""
