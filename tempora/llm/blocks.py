"""Comparing all rows of a group without bringing the group, or its pairs, together.

A group is dealt over blocks, and each two blocks of it meet in a task of their own. A task returns links
that connect what it found to be alike, fewer than it has rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def in_blocks(rows: DataFrame, group: list[str], size: int, blocks: Column | None = None) -> DataFrame:
    """Sends every two blocks of a group to a task (``one, two``) of their own.

    Blocks have about ``size`` rows; ``blocks``, an aggregate, can ask for more of them. ``block`` tells which
    of the two a row is in. ``node`` names the rows. A row is copied once for each block of its group, and
    groups of one row are left out.
    """
    wanted = 1 + F.greatest(F.count("*") / size, F.lit(0) if blocks is None else blocks)
    sizes = rows.groupBy(*group).agg(F.count("*").alias("count"), wanted.cast("int").alias("blocks")).where("count > 1")
    dealt = rows.join(sizes.drop("count"), group).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return meets.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("blocks", "other")


def halves(table: pa.Table) -> tuple[pa.Table, pa.Table] | None:
    """The rows of the two blocks of a task; one block that meets itself is given twice."""
    table = table.combine_chunks()
    block, one, two = (table[name].to_numpy() for name in ("block", "one", "two"))
    if one[0] == two[0]:
        return table, table
    first = block == one[0]
    return (table.filter(pa.array(first)), table.filter(pa.array(~first))) if first.any() and not first.all() else None


def whole(across: np.ndarray, same: bool) -> np.ndarray:
    """Links among all rows of a task, from those between its two blocks; ``same``: one block meets itself."""
    if same:
        across = across | across.T
        np.fill_diagonal(across, False)
        return across
    n, m = across.shape
    both = np.zeros((n + m, n + m), bool)
    both[:n, n:], both[n:, :n] = across, across.T
    return both


def spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links from the first row of each connected group to its other rows, given which pairs are linked."""
    unseen, links = np.ones(len(linked), bool), []
    for first in range(len(linked)):
        if unseen[first]:
            unseen[first], front = False, np.array([first])
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & unseen)
                unseen[front] = False
                links += [(first, i) for i in front.tolist()]
    return links


def link_table(left: pa.Table, right: pa.Table, across: np.ndarray) -> pa.Table:
    """``a, b``: links that connect the nodes of both blocks as the links between the blocks do."""
    nodes = left["node"].to_numpy()
    if left is not right:
        nodes = np.concatenate([nodes, right["node"].to_numpy()])
    links = spanning(whole(across, left is right))
    return pa.table({"a": pa.array([nodes[a] for a, _ in links], pa.int64()), "b": pa.array([nodes[b] for _, b in links], pa.int64())})


NO_LINKS = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
