"""Interval joins: overlapping time intervals of the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds(c: str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zoneless timestamp (no time zone applies)."""
    t = F.col(c)
    return (F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600
            + F.minute(t) * 60 + F.second(t))


def overlapping_pairs(df: DataFrame, keys: Sequence[str], start: str, end: str,
                      payload: Sequence[str] = (), bucket_minutes: int = 60) -> DataFrame:
    """Unordered pairs of intervals of the same key that overlap.

    Two intervals overlap when ``start_a < end_b`` and ``start_b < end_a``.
    Each interval is copied into the fixed time buckets it spans; its partner
    is looked up in the bucket where that partner starts, so the equi-join key
    is (key, bucket) and only intervals close in time are compared. Each pair
    is reported once, with side ``a`` the smaller of (start, payload...).
    Output columns: keys, then ``<col>_a`` and ``<col>_b`` for start, end and payload.
    """
    width = int(bucket_minutes) * 60
    k = list(keys)
    cols = [start, end, *payload]
    base = df.select(*k, *cols).distinct()
    first = F.floor(_seconds(start) / width)
    last = F.greatest(first, F.floor((_seconds(end) - 1) / width))
    # Every interval in every bucket it spans, flagged in the bucket where it starts.
    spans = base.select(*k, *cols, first.alias("_first"),
                        F.explode(F.sequence(first, last)).alias("_bucket"))
    spans = spans.withColumn("_starts_here", F.col("_bucket") == F.col("_first")).drop("_first")
    # Side a: every bucket it spans. Side b: only the bucket where it starts.
    a = spans.select(*k, "_bucket", *[F.col(c).alias(f"{c}_a") for c in cols])
    b = spans.where("_starts_here").select(*k, "_bucket", *[F.col(c).alias(f"{c}_b") for c in cols])
    order_a = F.struct(*[F.col(f"{c}_a") for c in [start, *payload]])
    order_b = F.struct(*[F.col(f"{c}_b") for c in [start, *payload]])
    cond = ((F.col(f"{start}_a") < F.col(f"{end}_b")) & (F.col(f"{start}_b") < F.col(f"{end}_a"))
            & (order_a < order_b))
    return a.join(b, [*k, "_bucket"]).where(cond).drop("_bucket")
