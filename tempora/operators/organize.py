"""Data organisation: binning, repeatable shuffling and repeatable sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions of one group of identical rows are generated in chunks of this size,
# so even a row repeated billions of times is expanded by many tasks.
POSITION_CHUNK = 1_000_000
# Buckets of a shuffle that are ordered together as one block.
BLOCK = 16
# A block with more rows than this has its identical rows counted before they are ordered.
BLOCK_ROWS = 1 << 18


def bin_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str,
             name: str = "bin") -> DataFrame:
    """Put each unchanged row into exactly one bin: the first rule that holds wins."""
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.select(expr.alias(name), *df.columns)


def route_rows(df: DataFrame, routes: Sequence[tuple[str, Column]], name: str = "output") -> DataFrame:
    """Copy each row to every named output whose rule it meets (none: dropped)."""
    names = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in routes])
    return (df.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias(name), *df.columns))


def row_hash(seed: int, cols: Sequence[str]) -> Column:
    """A 64-bit pseudo-random key from a seed and the row's values."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def sample_rows(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Keep a row when the hash of (seed, id) falls below ``fraction``.

    The decision depends only on the seed and the id, so reruns and any
    repartitioning give the same sample; no sort and no shuffle.
    """
    scale = 1 << 30
    threshold = int(round(fraction * scale))
    return df.where(F.pmod(row_hash(seed, [id_col]), F.lit(scale)) < F.lit(threshold))


def shuffle_rows(df: DataFrame, seed: int, buckets: int = 1 << 20, position: str = "position") -> DataFrame:
    """All rows in a seeded random order, numbered 1..n.

    Rows are spread over ``buckets`` hash buckets. Blocks of buckets are ranked
    apart and offset by the sizes of the earlier blocks, a small table of fixed
    length. In a crowded block, which a row repeated very often makes, identical
    rows collapse into one row and a multiplicity, and their positions are
    expanded by many tasks. The order depends only on the seed and the row
    values, never on the input partitioning.
    """
    cols = df.columns
    h = row_hash(seed, cols)
    bucket = F.pmod(h, F.lit(buckets))
    order = [bucket, h, *[F.col(c).asc_nulls_first() for c in cols]]
    in_blocks = df.withColumn("_block", F.floor(bucket / BLOCK))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per block, so a single ordered window is cheap.
    blocks = in_blocks.groupBy("_block").agg(F.count(F.lit(1)).alias("_size")).withColumn(
        "_offset", F.coalesce(F.sum("_size").over(earlier.orderBy("_block")), F.lit(0)))

    def rows_of(some: Column) -> DataFrame:
        return in_blocks.join(F.broadcast(blocks.where(some)), "_block").select("_offset", *cols)

    # The hash is taken again after the rows have moved, which is cheaper than moving it.
    in_order = Window.partitionBy("_offset").orderBy(*order)
    usual = rows_of(F.col("_size") <= BLOCK_ROWS).repartition("_offset").select(
        (F.col("_offset") + F.row_number().over(in_order)).alias(position), *cols)

    counted = rows_of(F.col("_size") > BLOCK_ROWS).groupBy("_offset", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    before = F.sum("_copies").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    chunks = counted.withColumn("_first", F.col("_offset") + F.coalesce(before, F.lit(0)) + 1).select(
        *cols, "_first", "_copies",
        F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(POSITION_CHUNK))).alias("_chunk"))
    spread = chunks.repartition("_first", "_chunk")
    last = F.least(F.col("_chunk") + POSITION_CHUNK, F.col("_copies")) - 1
    return usual.union(spread.select(
        F.explode(F.sequence(F.col("_first") + F.col("_chunk"), F.col("_first") + last)).alias(position),
        *cols))
