"""Sorting, top-one and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Total ascending order (a range-partitioned distributed sort)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, score: str | Column, k: int, tie_break: Sequence[str | Column] = (),
          rank: str | None = None) -> DataFrame:
    """The ``k`` best rows by ``score`` descending, ties by ascending ``tie_break``.

    Planned as a local top-k per partition followed by a global top-k, so only
    ``k`` rows per partition cross the network. ``rank`` adds positions 1..k.
    """
    s = F.col(score) if isinstance(score, str) else score
    order = [s.desc(), *[F.col(t) if isinstance(t, str) else t for t in tie_break]]
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # At most k rows remain, so one ordered window over them is cheap.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_one(df: DataFrame, score: str | Column, tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """The single highest-scoring row; the smallest tie-break wins; no row when empty."""
    return top_k(df, score, 1, tie_break)


def top_k_per_group(df: DataFrame, keys: Sequence[str], score: str, k: int,
                    tie_break: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The ``k`` best rows of every group, ranked 1..k."""
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), *[F.col(t) for t in tie_break])
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))
