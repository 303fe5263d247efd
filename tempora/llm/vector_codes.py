"""Short codes for vectors: product quantisation, with codebooks learnt where the members are.

Each vector is cut into parts. The parts that share a position and a codebook entry live together, dealt
over several owners by a salt. In each round the owners sum up their members for the new entry and look
for each member's nearest entry; only members whose entry changes are shuffled to another owner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tempora.llm.shared import kept
from tempora.llm.words import finite

#: An entry's members are dealt over one owner for each so many vectors of the table.
MEMBERS = 2_000
MEMBER = "row long, position int, part array<long>, entry int"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the first of the nearest entries, and the squared distance to it; exact for integers."""
    reach = int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max(initial=0))
    chosen, errors = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, len(parts), 5_000):
        some = parts[start : start + 5_000]
        if parts.shape[1] * reach**2 < 2**53:
            # Products of floating point numbers are faster, and exact up to that size.
            away = (entries**2).sum(1) - 2 * (some.astype(float) @ entries.T.astype(float)) + (some**2).sum(1)[:, None]
        else:
            away = np.stack([((some - entry) ** 2).sum(1) for entry in entries], 1)
        chosen.append(away.argmin(1))
        errors.append(away.min(1).astype(np.int64))
    return np.concatenate(chosen), np.concatenate(errors)


def assigner(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives each member its nearest entry; ``moved`` tells those that had another one."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            position, before = (batch.column(name).to_numpy() for name in ("position", "entry"))
            entry, error = np.empty(len(parts), np.int32), np.empty(len(parts), np.int64)
            for i in np.unique(position):
                at = position == i
                entry[at], error[at] = nearest(parts[at], books[i])
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "position": batch.column("position"), "part": batch.column("part"),
                "entry": entry, "error": error, "moved": entry != before,
            })

    return assign


def updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The books with each entry that has members at their mean, rounded down."""
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"sum{i}") for i in range(books.shape[2])]
    new = books.copy()
    for position, entry, count, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
        new[position, entry] = [x // count for x in total]
    return new


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``embedding`` and the codebooks they refer to, an array by part, entry and component.

    Components are turned into ``floor(scale * x)``; their size should stay under about 2 ** 29, for errors
    to fit a long. A codebook begins with the vectors of the smallest ``vec_id`` and is refined in
    ``rounds`` rounds. Returns ``vec_id, label, code, error`` for each row: the entry of each part from 0,
    and the squared distance to what they stand for.

    Rows whose vector is null or holds null, NaN or infinite components are dropped. Vectors must be as long
    as the one with the smallest id, and so long that ``parts`` divides it; others have a null code and
    error. Repeated rows count each. Only codebooks and the sums for them reach the driver.
    """
    exact = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(finite("embedding")).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label", exact.alias("vector"))
    rows = kept(rows)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    width = len(first[0]["vector"]) // parts if first else 0
    fitting = [r["vector"] for r in first if len(r["vector"]) == parts * width]
    if not width or not fitting:
        none = rows.select("vec_id", "label", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), np.int64)
    books = np.array(fitting, np.int64).reshape(len(fitting), parts, width).transpose(1, 0, 2)

    pieces = F.array(*(F.slice("vector", 1 + i * width, width) for i in range(parts)))
    members = rows.where(F.size("vector") == parts * width).select("row", F.posexplode(pieces).alias("position", "part"), F.lit(-1).alias("entry"))
    owner = F.pmod(F.xxhash64("row"), F.lit(1 + rows.count() // MEMBERS))
    for i in range(rounds + 1):
        assigned = kept(members.mapInArrow(assigner(books), f"{MEMBER}, error long, moved boolean"), by="moved")
        if i < rounds:
            names = ["row", "position", "part", "entry"]
            arrived = kept(assigned.where("moved").select(names).repartition("position", "entry", owner))
            members = assigned.where("not moved").select(names).unionByName(arrived)
            books = updated(members, books)
    chosen = F.array_sort(F.collect_list(F.struct("position", "entry")))
    codes = assigned.groupBy("row").agg(chosen.alias("chosen"), F.sum("error").alias("error"))
    return rows.join(codes, "row", "left").select("vec_id", "label", F.col("chosen.entry").alias("code"), "error"), books
