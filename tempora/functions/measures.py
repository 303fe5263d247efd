"""Arithmetic on measures: changes, spreads and larger-of-two labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_of(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole``; null (not an error) when ``whole`` is 0."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole))


def measure_change(df: DataFrame, a: str, b: str, prefix: str = "") -> DataFrame:
    """Difference ``b - a``, its absolute value and the percentage change from ``a``."""
    diff = F.col(b) - F.col(a)
    return df.withColumns({
        f"{prefix}diff": diff,
        f"{prefix}abs_diff": F.abs(diff),
        f"{prefix}pct_change": pct_of(diff, a),
    })


def label_larger(df: DataFrame, a: str, b: str, labels: tuple[str, str] = ("a", "b"),
                 name: str = "larger") -> DataFrame:
    """Greatest and least of two columns and a label naming the larger (null on a tie)."""
    return df.withColumns({
        "greatest": F.greatest(a, b),
        "least": F.least(a, b),
        name: F.when(F.col(a) > F.col(b), F.lit(labels[0]))
               .when(F.col(b) > F.col(a), F.lit(labels[1])),
    })
