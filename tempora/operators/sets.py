"""Set operations with bag (duplicate-preserving) semantics where it matters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Remove duplicate rows (over ``cols`` when given)."""
    return (df.select(*cols) if cols else df).distinct()


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Drop every left row found on the right and keep all copies of the others.

    ``DataFrame.subtract`` would also collapse the kept duplicates and
    ``exceptAll`` would remove only one copy per right row; this is the
    anti-join, with nulls matching nulls.
    """
    r = right.distinct()
    cond = None
    for c in left.columns:
        term = left[c].eqNullSafe(r[c])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
