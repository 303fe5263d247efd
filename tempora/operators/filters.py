"""Projections, row filters and window expansion."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.dates import period


def project(df: DataFrame, *cols: str | Column, **derived: Column) -> DataFrame:
    """Pick, rename or derive columns in one projection.

    With no ``cols`` every column is kept and the ``derived`` ones are added;
    otherwise the result holds ``cols`` followed by the ``derived`` columns,
    which may be computed from any input column.
    """
    if not cols:
        return df.withColumns(derived) if derived else df
    return df.select(*cols, *[expr.alias(name) for name, expr in derived.items()])


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows meeting a boolean expression; null counts as false."""
    return df.where(predicate)


def filter_period(df: DataFrame, time: str, start: _dt.date | str, end: _dt.date | str,
                  timestamp: bool = False) -> DataFrame:
    """Keep rows with ``start <= time <= end`` (calendar days, both ends included).

    The test is a range on the bare column so the scan can skip row groups.
    """
    return df.where(period(time, start, end, timestamp))


def filter_hours(df: DataFrame, ts: str | Column, first: int, last: int) -> DataFrame:
    """Keep a daily band of hours, both ends included.

    ``ts`` is a timestamp column name, or any integer hour expression.
    """
    hour = F.hour(F.col(ts)) if isinstance(ts, str) else ts
    return df.where(hour.between(first, last))


def grep(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose text contains a match of a Java regular expression."""
    return df.where(F.col(col).rlike(pattern))


def expand_windows(df: DataFrame, period_col: str, width: int, unit: str = "month",
                   name: str = "window_start") -> DataFrame:
    """Copy each row once per sliding window of ``width`` periods that contains it.

    A row for period P lands in the windows starting at P-width+1 .. P. The copy
    is a generator (``explode``), not a join, so it never shuffles.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    out = df.select("*", offsets.alias("_offset"))
    if unit == "month":
        start = F.add_months(F.col(period_col), -F.col("_offset"))
    elif unit == "day":
        start = F.date_sub(F.col(period_col), F.col("_offset"))
    else:
        raise ValueError("unit must be 'month' or 'day'")
    return out.withColumn(name, start).drop("_offset")
