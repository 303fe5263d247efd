"""Near-duplicate vectors by binary codes of randomly rotated vectors.

A code holds the signs of a rotated unit vector. With the sum of the absolute components as a correction
factor, the product of a code with another rotated vector estimates the cosine without bias, and the
estimate's error is bounded but for a tiny chance. Only pairs that the bound leaves open are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tempora.llm.blocks import NO_LINKS, halves, in_blocks, link_table, spanning, whole
from tempora.llm.shared import kept
from tempora.llm.words import finite
from tempora.operators.graph import connected_components

#: Vectors that share a band of signs, on average; vectors of a group that are compared in one task.
BUCKET, BLOCK = 256, 1_000
#: Chance to miss a link just at the limit in all bands; errors allowed for in estimates, in standard deviations.
MISSED, DEVIATIONS = 1e-5, 5.5
CODE = "code binary, factor double, levels binary, step double"


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    axes, triangle = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return axes * np.sign(np.diag(triangle))


def unit(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, from lists of equal length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def encoded(rows: np.ndarray) -> dict[str, object]:
    """Signs and correction factor of the rotated vectors, and the vectors themselves rounded to 8 bits.

    Components are rounded up or down at random, so that rounding adds no bias.
    """
    turned = rows @ rotation(rows.shape[1], 0)
    step = np.abs(turned).max(1) / 127
    levels = np.floor(turned / step[:, None] + np.random.default_rng(1).random(turned.shape)).clip(-127, 127)
    return {
        "code": [bits.tobytes() for bits in np.packbits(turned > 0, axis=1)], "factor": np.abs(turned).sum(1),
        "levels": [level.tobytes() for level in levels.astype(np.int8)], "step": step,
    }


def can_be(codes: pa.Table, others: pa.Table, least: float) -> np.ndarray:
    """For each code and each other vector, whether their cosine can be ``least`` or more by the estimate."""
    levels = np.frombuffer(b"".join(others["levels"].to_pylist()), np.int8).reshape(len(others), -1)
    size = levels.shape[1]
    packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(len(codes), -1)
    signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
    factor, step = codes["factor"].to_numpy()[:, None], others["step"].to_numpy()
    estimate = signs @ levels.T.astype(np.float32) * step / factor
    # What the signs leave out points in a random direction across the vector, and so does rounding.
    missing = np.sqrt(np.maximum(size / factor**2 - 1, 0)) * math.sqrt(1 - least**2)
    spread = min(1.0, DEVIATIONS / math.sqrt(max(size - 1, 1)))
    return estimate >= least - missing * spread - DEVIATIONS * step * math.sqrt(size) / factor - 1e-6


def open_pairs(left: pa.Table, right: pa.Table, least: float) -> np.ndarray:
    """Which pairs neither of the two estimates rules out."""
    return can_be(left, right, least) & can_be(right, left, least).T


def candidates(classes: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` that connect all vectors which may be similar, fewer than there are vectors in each band.

    Similar vectors agree in all signs of some band, but for a chance of ``MISSED``. The more vectors, the
    more signs make a band, so that buckets stay small.
    """
    most = classes.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(most, 1) / BUCKET)))
    agree = (1 - math.acos(least) / math.pi) ** bits
    bands = math.ceil(math.log(MISSED) / math.log(1 - agree)) if bits else 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                rows = unit(part.column("embedding"))
                turns = [rows @ rotation(width, 1 + i) > 0 for i in range(math.ceil(bands * bits / width))]
                signs = np.hstack(turns)[:, : bands * bits].reshape(len(rows), bands, bits) if bits else np.zeros((len(rows), 1, 0))
                keys = (signs * (1 << np.arange(bits))).sum(2).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "label": part.column("label"), "width": part.column("width"), "node": part.column("node"),
                    "keys": pa.array(list(keys), pa.list_(pa.int64())), **encoded(rows),
                })

    kind = classes.schema["label"].dataType.simpleString()
    signed = classes.select("label", "width", "node", "embedding").mapInArrow(
        sign, f"label {kind}, width int, node long, keys array<long>, {CODE}")
    placed = signed.select("label", "width", "node", F.posexplode("keys").alias("band", "key"), "code", "factor", "levels", "step")

    def compare(table: pa.Table) -> pa.Table:
        found = halves(table)
        return link_table(*found, open_pairs(*found, least)) if found else NO_LINKS

    group = ["label", "width", "band", "key"]
    return in_blocks(placed, group, BLOCK).groupBy(*group, "one", "two").applyInArrow(compare, "a long, b long").distinct()


def exact_links(groups: DataFrame, least: float) -> DataFrame:
    """``a, b, links``: for each vector the number of similar rows met in a task, and links that connect them.

    Rows with a count have no ``b``. ``groups`` has the vectors with their group in ``component``.
    """

    def compare(table: pa.Table) -> pa.Table:
        if not (found := halves(table)):
            return pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "links")})
        left, right = found
        rows, others = unit(left["embedding"].combine_chunks()), unit(right["embedding"].combine_chunks())
        left, right = (pa.table({"node": t["node"], "copies": t["copies"], **encoded(r)}) for t, r in ((left, rows), (right, others)))
        near = open_pairs(left, right, least)
        for i in np.flatnonzero(near.any(1)):
            at = np.flatnonzero(near[i])
            near[i, at] = others[at] @ rows[i] >= least
        nodes, copies = left["node"].to_numpy(), left["copies"].to_numpy()
        near = whole(near, found[0] is found[1])
        if found[0] is not found[1]:
            nodes, copies = np.concatenate([nodes, right["node"].to_numpy()]), np.concatenate([copies, right["copies"].to_numpy()])
        counts, links = near @ copies, spanning(near)
        return pa.table({
            "a": pa.array([*nodes, *(nodes[a] for a, _ in links)], pa.int64()),
            "b": pa.array([*[None] * len(nodes), *(nodes[b] for _, b in links)], pa.int64()),
            "links": pa.array([*counts, *[0] * len(links)], pa.int64()),
        })

    dealt = in_blocks(groups, ["component"], BLOCK)
    return dealt.groupBy("component", "one", "two").applyInArrow(compare, "a long, b long, links long")


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """The group of similar vectors that each row belongs to.

    Takes ``vec_id, embedding, label``. Rows with equal labels are linked when the cosine of their vectors is
    ``least`` or more. Returns ``vec_id, n_links, component_id, kept``: the number of other rows linked
    directly, the smallest ``vec_id`` reachable by links, and whether that is the row's own.

    Equal vectors are compared once. Null labels and ids, and vectors that are null, zero or hold null, NaN or
    infinite components link with nothing; so do vectors of different length. Rows that share an id are
    vectors of their own. Other columns are ignored.
    """

    def digests(rows: pa.Array) -> pa.Array:
        return pa.array([xxhash.xxh3_128_digest(np.array(row, float).tobytes()) if row else None for row in rows.to_pylist()], pa.binary())

    takes_part = finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    digest = F.arrow_udf(digests, "binary")(F.when(takes_part, F.col("embedding")))
    rows = vectors.select("vec_id", "label", "embedding", F.size("embedding").alias("width"), digest.alias("digest"))
    same = ["label", "width", "digest"]
    classes = rows.where("digest is not null").groupBy(*same).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    classes = kept(classes.withColumn("node", F.monotonically_increasing_id()))

    groups = classes.join(connected_components(candidates(classes, least), "a", "b"), "node").select("node", "component", "copies", "embedding")
    found = kept(exact_links(groups, least))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    reached = connected_components(found.where("b is not null"), "a", "b")
    labels = classes.select("node", "id").join(reached, "node")
    smallest = labels.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = labels.join(smallest, "component").select("node", "component_id")
    known = classes.join(counts, "node", "left").join(labels, "node", "left").select(
        *same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
