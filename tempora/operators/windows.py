"""Window operators over calendar periods, runs and sessions.

Windows partition by entity key, so every operator here first reduces its
input to one row per entity and period (a day or a month). A window partition
then holds at most one row per calendar period however many records the
entity has, which keeps a hot entity from overloading one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def next_period_delta(df: DataFrame, keys: Keys, day: str, value: str) -> DataFrame:
    """Each day beside the next calendar day's value, where both days exist.

    ``df`` holds one row per key and day. Returns ``keys, day, value,
    next_value, delta`` with ``delta = next_value - value``.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy(day)
    nxt = df.select(*_keys(keys), day, value,
                    F.lead(day).over(w).alias("_next_day"),
                    F.lead(value).over(w).alias("next_value"))
    return (nxt.where(F.col("_next_day") == F.date_add(F.col(day), 1))
            .drop("_next_day")
            .withColumn("delta", F.col("next_value") - F.col(value)))


def consecutive_periods(df: DataFrame, keys: Keys, index: str, length: int,
                        name: str = "first", unit: str | None = None) -> DataFrame:
    """Start of every run of ``length`` consecutive qualifying periods.

    ``df`` holds the qualifying periods, one row per key and period. With
    ``unit=None`` the period column is an integer index (``unix_date`` for
    days, ``12 * year + month`` for months); with ``unit="day"`` or
    ``unit="month"`` it is a DATE and the run start is returned as a DATE (the
    first day of the month for months). Overlapping runs each give a row.
    """
    k = _keys(keys)
    if unit is not None:
        as_index = {"day": F.unix_date(F.col(index)),
                    "month": F.year(index) * 12 + F.month(index) - 1}[unit]
        indexed = df.select(*k, as_index.alias("_i")).distinct()
        runs = consecutive_periods(indexed, k, "_i", length, "_i")
        back = (F.date_from_unix_date("_i") if unit == "day"
                else F.make_date((F.col("_i") / 12).cast("int"), (F.col("_i") % 12 + 1).cast("int"),
                                 F.lit(1)))
        return runs.select(*k, back.alias(name))
    w = Window.partitionBy(*k).orderBy(index)
    ahead = F.lead(index, length - 1).over(w)
    marked = df.select(*k, index, ahead.alias("_ahead"))
    return (marked.where(F.col("_ahead") == F.col(index) + (length - 1))
            .select(*k, F.col(index).alias(name)))


def share_of_total(df: DataFrame, keys: Keys, value: str, name: str = "total") -> DataFrame:
    """Each row beside the total of ``value`` over its group."""
    return df.withColumn(name, F.sum(value).over(Window.partitionBy(*_keys(keys))))


def above_parent_mean(stats: DataFrame, parent_keys: Keys, margin: float,
                      total: str = "sum", count: str = "count") -> DataFrame:
    """Children whose mean exceeds the parent's reading-weighted mean by more than ``margin``.

    ``stats`` holds one row per child with its sum and count of readings.
    """
    w = Window.partitionBy(*_keys(parent_keys))
    out = stats.withColumns({
        "mean": F.col(total) / F.col(count),
        "parent_mean": F.sum(total).over(w) / F.sum(count).over(w),
    })
    return out.where(F.col("mean") > F.col("parent_mean") + F.lit(margin))


def longest_runs(days: DataFrame, keys: Keys, day: str) -> DataFrame:
    """Longest run of consecutive calendar days per key (gaps and islands).

    ``days`` holds one row per key and active date. Returns ``keys,
    longest_run, run_start, n_active_days``; equal runs resolve to the earliest.
    """
    k = _keys(keys)
    w = Window.partitionBy(*k).orderBy(day)
    islands = days.select(*k, day, (F.unix_date(F.col(day)) - F.row_number().over(w)).alias("_island"))
    runs = islands.groupBy(*k, "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min(day).alias("_start"))
    # The largest (length, -start) is the longest run, the earliest among equals.
    best = F.max(F.struct(F.col("_len"), F.negative(F.unix_date("_start")).alias("_neg"),
                          F.col("_start")))
    return runs.groupBy(*k).agg(best.alias("_best"), F.sum("_len").alias("n_active_days")).select(
        *k, F.col("_best._len").cast("int").alias("longest_run"),
        F.col("_best._start").alias("run_start"), "n_active_days")


def previous_in_order(df: DataFrame, keys: Keys, order: str, bucket: Column,
                      name: str = "previous") -> DataFrame:
    """The previous ``order`` value of the same key, for every row.

    Rows are ordered within (key, bucket) - a calendar day, say - and the first
    row of a bucket looks up the largest value of the key's preceding bucket
    from a per-bucket summary. A key with a huge number of rows is thus
    spread over many buckets instead of being sorted in a single task.
    """
    k = _keys(keys)
    tagged = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(*k, "_bucket").orderBy(order)
    inside = tagged.withColumn("_prev_in", F.lag(order).over(w_in))
    summary = tagged.groupBy(*k, "_bucket").agg(F.max(order).alias("_bmax"))
    w_b = Window.partitionBy(*k).orderBy("_bucket")
    summary = summary.select(*k, "_bucket", F.lag("_bmax").over(w_b).alias("_prev_bucket"))
    return (inside.join(summary, [*k, "_bucket"], "inner")
            .withColumn(name, F.coalesce("_prev_in", "_prev_bucket"))
            .drop("_prev_in", "_prev_bucket", "_bucket"))


def sessionize(df: DataFrame, keys: Keys, ts: str, gap_seconds: int,
               name: str = "session_start", end: str | None = None) -> DataFrame:
    """Tag each row with the start of its session.

    A session starts at a key's first row and whenever more than ``gap_seconds``
    passed since the key's previous row (a gap of exactly ``gap_seconds`` stays
    in the session). Work is split by (key, day): rows are ordered inside a day,
    and a small per-day summary carries the open session across midnight, so
    one very active key never lands in a single task.

    With ``end``, each row stands for all of its key's rows from ``ts`` to
    ``end`` in one slot of time no longer than the gap. The calendar bounds the
    slots of a key, so they are ordered in one window and need no split by day.
    """
    k = _keys(keys)
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    if end is not None:
        in_order = Window.partitionBy(*k).orderBy(ts)
        before = F.lag(end).over(in_order)
        opened = F.when(before.isNull() | (F.col(ts) > before + gap), F.col(ts))
        return (df.dropna(subset=[*k, ts]).withColumn("_opened", opened)
                .withColumn(name, F.max("_opened").over(in_order)).drop("_opened"))
    day = F.to_date(F.col(ts))
    tagged = df.withColumn("_day", day)
    w_in = Window.partitionBy(*k, "_day").orderBy(ts)
    prev_in = F.lag(ts).over(w_in)
    inside = tagged.withColumn(
        "_new_in", prev_in.isNotNull() & (F.col(ts) > prev_in + gap))
    summary = inside.groupBy(*k, "_day").agg(
        F.min(ts).alias("_dmin"), F.max(ts).alias("_dmax"),
        F.max(F.when(F.col("_new_in"), F.col(ts))).alias("_last_inner_start"))
    w_d = Window.partitionBy(*k).orderBy("_day")
    prev_max = F.lag("_dmax").over(w_d)
    summary = summary.withColumn(
        "_first_new", prev_max.isNull() | (F.col("_dmin") > prev_max + gap))
    summary = summary.withColumn(
        "_day_last_start",
        F.coalesce(F.col("_last_inner_start"), F.when(F.col("_first_new"), F.col("_dmin"))))
    carried = F.last("_day_last_start", ignorenulls=True).over(
        w_d.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(
        *k, "_day", F.when(F.col("_first_new"), F.col("_dmin")).otherwise(carried).alias("_entry"))
    w_run = w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inner_start = F.last(F.when(F.col("_new_in"), F.col(ts)), ignorenulls=True).over(w_run)
    return (inside.join(summary, [*k, "_day"], "inner")
            .withColumn(name, F.coalesce(inner_start, F.col("_entry")))
            .drop("_day", "_new_in", "_entry"))


def periods_since_first(df: DataFrame, keys: Keys, index: str, first: str = "first",
                        later: str = "later") -> DataFrame:
    """Each key's periods counted from its first one.

    ``df`` holds one row per key and period, the period as an integer index.
    Adds ``first``, the index of the key's earliest period, and ``later``, the
    periods from there (0 for the first itself).
    """
    start = F.min(index).over(Window.partitionBy(*_keys(keys)))
    return df.withColumn(first, start).withColumn(later, F.col(index) - F.col(first))


def change_since_previous(df: DataFrame, keys: Keys, order: str, value: str, name: str = "change") -> DataFrame:
    """Relative change of ``value`` since the key's previous row, however long ago; null on its first."""
    before = F.lag(value).over(Window.partitionBy(*_keys(keys)).orderBy(order))
    return df.withColumn(name, F.col(value) / before - 1)


def rolling_deviation(df: DataFrame, keys: Keys, order: str, value: str, width: int,
                      name: str = "deviation") -> DataFrame:
    """Sample deviation of the ``width`` latest non-null values up to each row, null while there are fewer.

    Nulls may only stand before a key's first value.
    """
    latest = Window.partitionBy(*_keys(keys)).orderBy(order).rowsBetween(1 - width, 0)
    return df.withColumn(name, F.when(F.count(value).over(latest) == width, F.stddev_samp(value).over(latest)))


def latest_before(events: DataFrame, readings: DataFrame, keys: Keys, day: str, value: str) -> DataFrame:
    """Each event with its key's ``value`` of the latest earlier day, null when there is none.

    ``readings`` holds one row per key and day. Both sides meet as one row per key and day, so a
    window partition is bounded by the calendar however many events a key has on a day.
    """
    k = _keys(keys)
    asked = events.select(*k, day).distinct().withColumn("_asked", F.lit(True))
    days = asked.join(readings.select(*k, day, value), [*k, day], "full_outer")
    before = Window.partitionBy(*k).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_before", F.last(value, ignorenulls=True).over(before)).where("_asked")
    return events.join(carried.select(*k, day, F.col("_before").alias(value)), [*k, day], "left")


def new_bests(df: DataFrame, keys: Keys, order: str, value: str, until: str = "until") -> DataFrame:
    """The rows whose ``value`` exceeds all earlier ones of their key, each with the ``order`` of the next such row.

    ``df`` holds one row per key and ``order``. ``until`` is null on a key's last row.
    """
    k = _keys(keys)
    in_order = Window.partitionBy(*k).orderBy(order)
    before = F.max(value).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rising = df.withColumn("_before", before).where(F.col("_before").isNull() | (F.col(value) > F.col("_before")))
    return rising.drop("_before").withColumn(until, F.lead(order).over(in_order))


def fill_short_gaps(df: DataFrame, keys: Keys, index: str, values: Sequence[str], max_gap: int,
                    filled: str = "filled") -> DataFrame:
    """Add the missing periods between two that are at most ``max_gap`` apart, with values on the line between theirs.

    ``df`` holds one row per key and period, the period as an integer index. ``filled`` tells the new rows.
    """
    k = _keys(keys)
    in_order = Window.partitionBy(*k).orderBy(index)
    following = F.lead(F.struct(index, *values)).over(in_order)
    gap = F.col("_next")[index] - F.col(index)
    steps = F.when(gap <= max_gap, gap).otherwise(1)
    spread = df.withColumn("_next", following).withColumn("_gap", gap) \
        .withColumn("_step", F.explode(F.sequence(F.lit(0).cast("long"), steps.cast("long") - 1)))
    on_line = {v: F.when(F.col("_step") == 0, F.col(v)).otherwise(
        F.col(v) + (F.col("_next")[v] - F.col(v)) * F.col("_step") / F.col("_gap")) for v in values}
    return spread.withColumns({**on_line, index: F.col(index) + F.col("_step"), filled: F.col("_step") > 0}) \
        .drop("_next", "_gap", "_step")
