"""Joins: equi, lookup (size-checked broadcast), anti, semi, outer, theta, membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | None = None) -> DataFrame:
    """Inner join; on the shared column names when ``on`` is not given."""
    if on is None:
        on = [c for c in left.columns if c in set(right.columns)]
    return left.join(right, on, "inner")


def lookup_join(fact: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Enrich a large table from a small one.

    Spark broadcasts the small side, and so leaves the large one in place, when
    its size in bytes is within the session's threshold; adaptive execution
    decides that again from the measured size.
    """
    return fact.join(small, on, how)


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows with no match on the right; left duplicates are all kept."""
    return left.join(right, on, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows with at least one match, each once."""
    return left.join(right, on, "left_semi")


def outer_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
               how: str = "full") -> DataFrame:
    """Keep unmatched rows too (``left``, ``right`` or ``full``)."""
    return left.join(right, on, how)


def theta_join(left: DataFrame, right: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join on an arbitrary condition; include an equality term so it can shuffle-join."""
    return left.join(right, condition, how)


def flag_membership(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                    name: str = "matched") -> DataFrame:
    """Mark whether each left row's key appears on the right; no row is lost or copied."""
    keys = [on] if isinstance(on, str) else list(on)
    marks = right.select(*keys).distinct().withColumn(name, F.lit(True))
    return left.join(marks, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
