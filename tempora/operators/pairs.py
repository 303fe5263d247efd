"""Pairs of items that many groups have in common."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Items are dealt into blocks, and every two blocks are compared in one step. A small input has few
# blocks, then one for every BLOCK_ROWS rows, up to BLOCKS, as every block adds a copy of each row.
LEAST_BLOCKS = 4
BLOCK_ROWS = 500_000
BLOCKS = 16
# Rows that one step may hold on average; more blocks keep larger inputs below it.
STEP_ROWS = 10_000_000
# Pairs that are counted at once, and cells of the table of their counts.
COUNTED = 1_000_000


def items_in_common(df: DataFrame, group: str, item: str, min_groups: int,
                    names: tuple[str, str, str] = ("item_a", "item_b", "n_groups")) -> DataFrame:
    """Pairs of different items that at least ``min_groups`` groups hold both of, with their number.

    Pairing the items of a group costs the square of its size, so pairs are never
    shuffled: the items are dealt into blocks, each row is sent once for every
    block that its item is compared with, and all groups of a pair meet where it
    is counted. Each step is a partition of its own, so its rows need no sorting.
    Items in too few groups are dropped before. Repeated rows and nulls do not count.
    """
    rows = df.count()
    blocks = max(LEAST_BLOCKS, min(BLOCKS, rows // BLOCK_ROWS), -(-2 * rows // STEP_ROWS))
    held = df.select(group, item).dropna().distinct()
    common = held.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_groups)
    held = held.join(common.select(item), item, "left_semi")
    block = F.pmod(F.xxhash64(item), F.lit(blocks)).cast("int")
    sent = held.select(F.col(group).alias("group"), F.col(item).alias("item"), block.alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    sent = sent.select("group", "item", (F.col("block") <= F.col("other")).alias("first"),
                       (F.col("block") >= F.col("other")).alias("second"),
                       (F.floor(high * (high + 1) / 2) + low).cast("int").alias("step"))
    kind = df.schema[item].dataType
    schema = StructType([StructField(names[0], kind), StructField(names[1], kind), StructField(names[2], LongType())])
    steps = sent.repartitionById(blocks * (blocks + 1) // 2, "step").drop("step")
    return steps.mapInArrow(_counter(min_groups, names), schema)


def _counter(min_groups: int, names: tuple[str, str, str]) -> Callable[[Iterator[pa.RecordBatch]],
                                                                       Iterator[pa.RecordBatch]]:
    """Counts the groups of all pairs of an item marked ``first`` and one marked ``second`` in a partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_batches = [*batches]
        if not held_batches:
            return
        rows = pa.Table.from_batches(held_batches)
        groups = rows["group"].dictionary_encode().combine_chunks()
        items = rows["item"].dictionary_encode().combine_chunks()
        # Items are numbered in their own order.
        order = pc.array_sort_indices(items.dictionary)
        known, n = items.dictionary.take(order), len(order)
        number = np.empty(n, np.int32)
        number[order.to_numpy()] = np.arange(n)
        held, of = number[items.indices.to_numpy()], groups.indices.to_numpy()
        first, second = (rows[side].to_numpy() for side in ("first", "second"))
        one_block = bool((first & second).any())

        # The second items of each group, side by side.
        at = np.flatnonzero(second)
        at = at[np.argsort(of[at], kind="stable")]
        partners, starts = held[at], np.searchsorted(of[at], np.arange(len(groups.dictionary) + 1))
        # The groups of each first item, side by side, and the pairs they give.
        at = np.flatnonzero(first)
        at = at[np.argsort(held[at], kind="stable")]
        item, start, size = held[at], starts[of[at]], np.diff(starts)[of[at]]
        rows_before = np.searchsorted(item, np.arange(n + 1))
        pairs_before = np.append(0, np.cumsum(size))[rows_before]

        low = 0
        while low < n:
            high = min(np.searchsorted(pairs_before, pairs_before[low] + COUNTED, "right") - 1, low + COUNTED // n, n)
            high = max(high, low + 1)
            part = slice(rows_before[low], rows_before[high])
            many = size[part]
            at = np.arange(many.sum()) + np.repeat(start[part] - np.cumsum(many) + many, many)
            counts = np.bincount(np.repeat((item[part] - low) * n, many) + partners[at])
            cells = np.flatnonzero(counts >= max(min_groups, 1))
            a, b = cells // n + low, cells % n
            if one_block:  # its pairs meet in both orders
                a, b, cells = a[a < b], b[a < b], cells[a < b]
            pair = known.take(pa.array(np.minimum(a, b))), known.take(pa.array(np.maximum(a, b)))
            yield pa.RecordBatch.from_arrays([*pair, pa.array(counts[cells])], names=list(names))
            low = high

    return count
