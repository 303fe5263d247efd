"""Exact top-k search by inner product as a Voronoi join.

With one more component, ``sqrt(M - |x|^2)`` for data (M: the largest squared length) and 0 for
queries, the largest inner products are the smallest distances, so the triangle inequality bounds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tempora.llm.shared import kept

#: Pivots of the Voronoi cells; queries and data rows that meet in one task.
PIVOTS, QUERIES, ROWS = 16, 2_000, 20_000


def distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From each vector, with its extra component, to each pivot (whose last component is its extra one)."""
    full = np.column_stack([vectors, extra])
    squares = (full**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * full @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def cells(rows: DataFrame, pivots: np.ndarray, longest: float, query: bool) -> DataFrame:
    """Adds the nearest pivot (``cell``) and the distance to it (``away``)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.array(batch.column("vector").to_pylist(), float)
            extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
            away = distances(vectors, extra, pivots)
            cell = away.argmin(1)
            columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(away[np.arange(len(cell)), cell])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cell", "away"])

    return rows.mapInArrow(assign, "vec_id long, vector array<long>, copies long, cell int, away double")


def reachable(queries: list, data: list, pivots: np.ndarray, k: int) -> list[tuple[int, int, float, float]]:
    """For each query cell the data cells, and the band of distances to their pivot, that can hold a top-k row.

    ``queries``: (cell, radius, count); ``data``: (cell, radius, distances of its nearest rows).
    """
    between = np.sqrt(np.maximum(((pivots[:, None] - pivots[None]) ** 2).sum(2), 0))
    out = []
    for i, radius, _ in queries:
        # The k-th nearest row of any query here is no farther than the k-th smallest of these; one more
        # than k, as a query's own row doesn't count.
        upper = sorted(radius + between[i, j] + away for j, _, nearest in data for away in nearest)
        bound = upper[k] if len(upper) > k else np.inf
        slack = 1e-6 * (1 + between.max() + radius)
        for j, widest, _ in data:
            low, high = between[i, j] - radius - bound - slack, between[i, j] + radius + bound + slack
            if low <= widest:
                out.append((i, j, float(max(low, 0)), float(min(high, 1e300))))
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is faster and exact below 2 ** 53."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, over ``floor(scale * x)``.

    Takes ``vec_id, embedding``; returns ``query_id, rank, vec_id, score``, ties by the smaller
    ``vec_id``. Candidates are all rows but the query's own; fewer give fewer results. Vectors that
    are null or hold null, NaN or infinite components take no part, nor do those whose length is not
    the most common one. Rows alike in id and vector are compared once and returned each. Only
    ``PIVOTS`` vectors and summaries of their cells reach the driver.
    """
    spark = vectors.sparkSession
    exact = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull()).where(finite & (F.size("embedding") > 0))
    rows = rows.select(F.col("vec_id").cast("long"), exact.alias("vector"))
    rows = kept(rows.groupBy("vec_id", "vector").agg(F.count("*").alias("copies")))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return empty
    rows = rows.where(F.size("vector") == size["size"])
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = rows.agg(F.max(square)).first()[0]
    chosen = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in chosen], float)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))])

    data = kept(cells(rows, pivots, longest, False))
    queries = kept(cells(rows.where(is_query), pivots, longest, True))
    query_cells = [tuple(r) for r in queries.groupBy("cell").agg(F.max("away"), F.count("*")).collect()]
    nearest = data.select("cell", "away", F.row_number().over(Window.partitionBy("cell").orderBy("away")).alias("place"))
    nearest = nearest.where(F.col("place") <= k + 1).groupBy("cell").agg(F.collect_list("away").alias("nearest"))
    data_cells = data.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).join(nearest, "cell").collect()
    counts = {r["cell"]: r["n"] for r in data_cells}
    routes = reachable(query_cells, [(r["cell"], r["radius"], r["nearest"]) for r in data_cells], pivots, k)
    if not routes:
        return empty

    # Large cells are dealt over several tasks: blocks of queries against blocks of data.
    blocks = {i: 1 + n // QUERIES for i, _, n in query_cells}
    parts = {i: 1 + sum(counts[j] for a, j, _, _ in routes if a == i) // ROWS for i in blocks}
    plan = spark.createDataFrame([(i, blocks[i], parts[i]) for i in blocks], "target int, blocks int, parts int")
    ways = spark.createDataFrame(routes, "target int, cell int, low double, high double").join(plan, "target")
    near = data.join(F.broadcast(ways), "cell").where("away between low and high").select(
        "target", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("vec_id", "vector"), "parts").cast("int").alias("part"), "vec_id", "vector", "copies",
    )
    asked = queries.withColumnRenamed("cell", "target").join(F.broadcast(plan), "target").select(
        "target", F.pmod(F.xxhash64("vec_id", "vector"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "vector", "copies",
    )

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "query", "times", "vec_id", "score", "copies"]
        if left.empty or right.empty:
            return pd.DataFrame(columns=names)
        right = right.sort_values("vec_id", kind="stable")
        ids, copies, known = right.vec_id.to_numpy(), right.copies.to_numpy(), np.stack(right.vector)
        out = []
        for start in range(0, len(left), 200):
            part = left.iloc[start : start + 200]
            for row, scores in zip(part.itertuples(), products(np.stack(part.vector), known)):
                own = ids == row.vec_id
                if own.any():
                    own &= (known == row.vector).all(1)
                others = copies - own
                scores = np.where(others > 0, scores, np.iinfo(np.int64).min)
                least = np.partition(scores, -k)[-k] if len(scores) > k else scores.min()
                best = np.flatnonzero((scores >= least) & (others > 0))
                best = best[np.argsort(-scores[best], kind="stable")][:k]
                text = row.vector.tobytes()
                out += [(row.vec_id, text, row.copies, ids[b], scores[b], others[b]) for b in best]
        return pd.DataFrame(out, columns=names)

    keys = ["target", "block", "part"]
    found = asked.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInPandas(
        solve, "query_id long, query binary, times long, vec_id long, score long, copies long"
    )
    order = Window.partitionBy("query_id", "query", "time").orderBy(F.desc("score"), "vec_id")
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k).cast("long")))))
    each = each.withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
