"""Near-duplicate documents by HyperMinHash signatures and exact confirmation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tempora.llm.blocks import NO_LINKS, halves, in_blocks, link_table
from tempora.llm.shared import kept
from tempora.llm.words import map_texts, mixed, spaced_words, word_hashes
from tempora.operators.graph import connected_components

#: Buckets of a signature (a power of two), and how many of them make a band. Two documents at a
#: similarity of 0.8 miss each other in all 32 bands with a probability under 1 in 10 million.
REGISTERS, BAND = 128, 4
#: Bits kept behind the first one of a bucket's smallest hash.
MANTISSA = 10
#: Documents, and hashes of their shingles, that a block holds when all of a group are compared.
BLOCK, HASHES_HELD = 500, 200_000
EMPTY = 0xFFFF


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; fewer words count as one run."""
    hashes = word_hashes(spaced_words(text))
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(runs)


def registers(hashes: np.ndarray) -> np.ndarray:
    """For each bucket the leading zeros and the next ``MANTISSA`` bits of its smallest hash.

    The high bits of a hash name its bucket, so in sorted order each bucket begins with its smallest.
    """
    shift = 64 - REGISTERS.bit_length() + 1
    buckets, first = np.unique(hashes >> np.uint64(shift), return_index=True)
    rest = (hashes[first] & np.uint64((1 << shift) - 1)).astype(np.float64)
    fraction, exponent = np.frexp(rest)
    mantissa = ((fraction - 0.5) * (2 << MANTISSA)).astype(np.int64)
    out = np.full(REGISTERS, EMPTY, "<u2")
    out[buckets.astype(np.int64)] = np.minimum((shift - exponent) << MANTISSA | np.maximum(mantissa, 0), EMPTY - 1)
    return out


#: For each bucket the order in which it looks for a filled one.
PRIORITY = np.random.default_rng(20).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


def band_keys(signature: np.ndarray) -> list[int]:
    """A key for each band of registers.

    An empty bucket takes the register of the filled bucket that comes first in its own random
    order, so that short texts too meet only if they agree in about ``BAND`` registers.
    """
    filled = np.flatnonzero(signature != EMPTY)
    source = np.where(signature != EMPTY, np.arange(REGISTERS), filled[PRIORITY[:, filled].argmin(1)])
    bands = signature[source].reshape(-1, BAND).view("<u8").ravel()
    return mixed(mixed(bands) + np.arange(len(bands), dtype=np.uint64)).view(np.int64).tolist()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, registers, keys``; the last three are null without words."""

    def sign(ids: list, texts: list) -> dict:
        sets = [shingles(text, size) for text in texts]
        signed = [registers(s) if len(s) else None for s in sets]
        return {
            "doc_id": pa.array(ids, pa.int64()),
            "n_shingles": [len(s) for s in sets],
            "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            "registers": pa.array([None if r is None else r.tobytes() for r in signed], pa.binary()),
            "keys": pa.array([None if r is None else band_keys(r) for r in signed], pa.list_(pa.int64())),
        }

    return map_texts(docs, sign, "doc_id long, n_shingles long, set_id binary, registers binary, keys array<long>")


def likely(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the similarity estimated from two signatures could be 0.8.

    Registers of unlike sets agree by chance about once in ``2 ** MANTISSA`` times; the estimate
    takes that off, and five standard errors are allowed for.
    """
    used = np.maximum(((a != EMPTY) | (b != EMPTY)).sum(1), 1)
    chance = 2.0**-MANTISSA
    estimate = (((a == b) & (a != EMPTY)).sum(1) / used - chance) / (1 - chance)
    return estimate + 5 * np.sqrt(0.16 / used) >= 0.8


def maybe_similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """``likely`` for columns of signatures."""
    return pa.array(likely(*(np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, REGISTERS) for x in (left, right))))


def similar(left: pa.Array, right: pa.Array, percent: int) -> pa.Array:
    """Whether two full shingle sets share at least ``percent`` per cent of their union."""
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        both = len(a) // 8 + len(b) // 8
        union = len(np.unique(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])))
        out.append(100 * (both - union) >= percent * union)
    return pa.array(out, pa.bool_())


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node, n, hashes``: the whole shingle sets of the documents whose ids are ``wanted``."""

    def full(ids: list, texts: list) -> dict:
        sets = [shingles(text, size) for text in texts]
        return {"node": pa.array(ids, pa.int64()), "n": [len(s) for s in sets], "hashes": pa.array([s.tobytes() for s in sets], pa.binary())}

    # Rows that share an id are one document, with a set for each text.
    texts = docs.join(wanted, "doc_id", "left_semi")
    return kept(map_texts(texts, full, "node long, n long, hashes binary").where("n > 0"))


def confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` (with signatures) that are similar, first by signature and then by the full sets."""
    estimate = F.arrow_udf(maybe_similar, "boolean")
    exact = F.arrow_udf(lambda left, right: similar(left, right, percent), "boolean")
    pairs = kept(pairs.where(estimate("a_registers", "b_registers")).select("a", "b"))
    hashes = sets.select("node", "hashes")
    found = pairs.join(hashes.toDF("a", "left"), "a").join(hashes.toDF("b", "right"), "b")
    return found.where(exact("left", "right")).select("a", "b")


def maybe_linked(rows: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all rows of a bucket (``key``) which may be similar, but are in different components."""

    def compare(table: pa.Table) -> pa.Table:
        if not (found := halves(table)):
            return NO_LINKS
        left, right = found
        a, b = (np.frombuffer(b"".join(t["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS) for t in found)
        near = np.stack([likely(row, b) for row in a])
        return link_table(left, right, near & (left["component"].to_numpy()[:, None] != right["component"].to_numpy()))

    return in_blocks(rows, ["key"], BLOCK).groupBy("key", "one", "two").applyInArrow(compare, "a long, b long").distinct()


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set on the left shares with each on the right."""
    counts = np.zeros((len(left), len(right)), np.float32)
    rows = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    a, b = np.concatenate(left), np.concatenate(right)
    both = np.intersect1d(a, b)
    for start in range(0, len(both), 4096):
        some = both[start : start + 4096]
        tables = []
        for sets, row, values in ((left, rows[0], a), (right, rows[1], b)):
            at = np.searchsorted(some, values).clip(max=len(some) - 1)
            there = some[at] == values
            table = np.zeros((len(sets), len(some)), np.float32)
            table[row[there], at[there]] = 1
            tables.append(table)
        counts += tables[0] @ tables[1].T
    return counts.astype(np.int64)


def links_between(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` that connect the similar ``members`` (``node, component, group``) of each group.

    Rows that are in one component already are not compared.
    """

    def compare(table: pa.Table) -> pa.Table:
        if not (found := halves(table)):
            return NO_LINKS
        left, right = found
        counts = shared_counts(*([np.frombuffer(s, np.uint64) for s in t["hashes"].to_pylist()] for t in found))
        union = left["n"].to_numpy()[:, None] + right["n"].to_numpy() - counts
        apart = left["component"].to_numpy()[:, None] != right["component"].to_numpy()
        return link_table(left, right, apart & (100 * counts >= percent * union))

    dealt = in_blocks(sets.join(members, "node"), ["group"], BLOCK, F.sum("n") / HASHES_HELD)
    return dealt.groupBy("group", "one", "two").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Documents are linked when their sets of ``size``-word shingles share at least ``percent`` (80 or
    more) per cent of their union. Returns ``doc_id, n_shingles, component_id, kept`` per row;
    ``component_id`` is the smallest linked ``doc_id`` and ``kept`` marks that document.

    Equal sets become one class first. Classes that agree in a band of registers are compared with
    one of them, twice, so a large group gives a few links per member. Classes that share a band but are
    still in different groups are then compared in blocks, first by signature. Links are confirmed on
    full sets.
    Texts without words, null or empty, are linked with nothing. Rows that share a ``doc_id`` are one
    document; rows without one can only be copies. Other columns are ignored.
    """
    signed = kept(signatures(docs, size))
    members = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.any_value("registers").alias("registers"),
        F.any_value("keys").alias("keys"),
    )
    classes = kept(members)
    bands = classes.where("id is not null").select("id", F.explode("keys").alias("key"))
    buckets = bands.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    shared = kept(bands.join(buckets.select("key"), "key"))
    sets = full_sets(docs, shared.select(F.col("id").alias("doc_id")).distinct(), size)

    def with_registers(pairs: DataFrame) -> DataFrame:
        held = classes.select("id", "registers")
        return pairs.join(held.toDF("a", "a_registers"), "a").join(held.toDF("b", "b_registers"), "b")

    same = signed.where("set_id is not null").join(classes.select("set_id", "id"), "set_id")
    same = same.where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    links, grouped = None, shared.withColumn("component", F.col("id"))
    # Every member of a band's bucket against one of them: the first, then another in each bucket.
    for order in (F.col("id"), F.xxhash64("id", "key")):
        hubs = grouped.groupBy("key").agg(
            F.min_by(F.struct("id", "component"), order).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        met = grouped.join(hubs.where("low != high").select("key", "hub"), "key").where("component != hub.component")
        pairs = met.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        found = confirmed(sets, with_registers(pairs), percent)
        links = kept(found if links is None else links.unionByName(found))
        groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")
        grouped = kept(shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    # What is left apart: members of buckets with several groups.
    buckets = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = kept(grouped.join(buckets.select("key"), "key").select("key", F.col("id").alias("node"), "component"))
    rows = left.join(classes.select(F.col("id").alias("node"), "registers"), "node")
    apart = connected_components(maybe_linked(rows), "a", "b").withColumnRenamed("component", "group")
    members = kept(left.select("node", "component").distinct().join(apart, "node"))
    links = links.unionByName(links_between(sets, members, percent))

    labels = kept(connected_components(links.unionByName(same), "a", "b"))
    # By their own ids, copies of one text are spread over all tasks.
    named = signed.where("doc_id is not null").join(labels, F.col("doc_id") == F.col("node"), "left")
    unnamed = signed.where("doc_id is null").join(classes.select("set_id", "id"), "set_id", "left")
    unnamed = unnamed.join(labels, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    names = ["doc_id", "n_shingles", "component"]
    found = named.select(names).unionByName(unnamed.select(names))
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
