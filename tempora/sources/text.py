"""Headerless delimited text: reading lines and records, writing text outputs.

Writers need a new target folder, as nothing is overwritten, and turn nulls
into empty fields so columns never shift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.text import split_fields


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line (column ``line``) of a file or of every file in a folder."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_records(spark: SparkSession, path: str | Sequence[str], layout: T.StructType,
                 sep: str = ",", mode: str = "FAILFAST") -> DataFrame:
    """Delimited lines with no header and no quoting into typed columns.

    ``mode`` is Spark's CSV parse mode; ``FAILFAST`` stops on a malformed line.
    A tab separator reads key/value text written by :func:`write_delimited`.
    """
    return (spark.read.schema(layout).option("sep", sep).option("quote", "")
            .option("escape", "").option("header", "false").option("mode", mode)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("dateFormat", "yyyy/MM/dd").csv(path))


def read_many(spark: SparkSession, inputs: Sequence[tuple[str, T.StructType, Sequence[Column]]],
              sep: str = ",") -> DataFrame:
    """Read several paths with different layouts into one schema.

    Each input is ``(path, layout, projection)``; the projections must yield the
    same column names, and the results are concatenated by name.
    """
    out = None
    for path, layout, projection in inputs:
        part = read_records(spark, path, layout, sep).select(*projection)
        out = part if out is None else out.unionByName(part)
    return out


def parse_lines(lines: DataFrame, sep: str, fields: Sequence[tuple[int, str, str]],
                col: str = "line") -> DataFrame:
    """Typed fields from already loaded text lines (split by position)."""
    return split_fields(lines, col, sep, fields)


def _as_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def delimited_line(df: DataFrame, sep: str = ",", cols: Sequence[str] | None = None) -> Column:
    """One text line from the given columns; nulls become empty fields."""
    names = list(cols) if cols is not None else df.columns
    return F.concat_ws(sep, *[_as_text(c) for c in names])


def write_lines(df: DataFrame, path: str, col: str = "line", parts: int | None = None) -> None:
    """Write one text line per row to the new folder ``path``; ``parts`` fixes the file count."""
    out = df.select(col)
    if parts is not None:
        out = out.repartition(parts)
    out.write.text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", parts: int | None = None) -> None:
    """Write rows as ``sep``-separated lines (key-tab-value with ``sep='\\t'``)."""
    write_lines(df.select(delimited_line(df, sep).alias("line")), path, parts=parts)


def write_sorted(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows in the frame's total order; part files follow that order."""
    out = df.select(delimited_line(df, sep).alias("line"))
    out.write.text(path)


def tuple_line(cols: Sequence[str]) -> Column:
    """``(k,v)`` text of the given columns."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_as_text(c) for c in cols]), F.lit(")"))


def write_tuples(df: DataFrame, path: str, parts: int | None = None) -> None:
    """Write rows as ``(key,value)`` lines."""
    write_lines(df.select(tuple_line(df.columns).alias("line")), path, parts=parts)


def write_named_outputs(df: DataFrame, path: str, by: str = "output", fmt: str = "parquet",
                        routes: Sequence[tuple[str, Column]] | None = None) -> None:
    """Store rows in one sub-folder per value of ``by`` (``by=<value>/``).

    With ``routes`` (``(name, rule)`` pairs) each row is first copied to every
    named output whose rule it meets, and ``by`` names the output column.
    """
    if routes is not None:
        from tempora.operators.organize import route_rows
        df = route_rows(df, routes, name=by)
    df.write.partitionBy(by).format(fmt).save(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Store a result table in the new folder ``path``."""
    if partition_by:
        # Rows of a partition meet first (large ones in several tasks), or every task writes a file to each.
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
