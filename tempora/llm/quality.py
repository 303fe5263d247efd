"""Text quality from document statistics: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tempora.llm.calibration import isotonic, labelled
from tempora.llm.words import use_only

#: Labelled documents to learn from; random features; width of the Gaussian kernel; ridge penalty.
SAMPLE, FEATURES, WIDTH, PENALTY = 20_000, 256, 0.5, 1e-3
#: Steps of the raw score in calibration.
STEPS = 500

LETTERS, CAPITALS, DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
MARKS, SYMBOLS = b".,;:'\"!?()-", b"#$%&*+/<=>@[\\]^_`{|}~"


def statistics(text: str | None) -> list[float]:
    """Shares and logarithms, each about 0 to 1, that describe how a text is written. Null is empty."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), raw.split(b"\n")
    size, n = max(len(raw), 1), max(len(words), 1)
    share = [1 - len(raw.translate(None, kind)) / size for kind in (LETTERS, CAPITALS, DIGITS, MARKS, SYMBOLS)]
    distinct = set(words)
    return [
        *(min(1.0, s * k) for s, k in zip(share[1:], (1, 3, 3, 3))),
        share[0],
        np.log1p(len(words)) / 10,
        min(1.0, len(raw) / n / 20),
        len(distinct) / n,
        len(distinct) / n**0.75 / 3,
        len(set(lines)) / len(lines),
        min(1.0, raw.count(b"!") / n),
        min(1.0, np.log1p(max(map(len, words), default=0)) / 6),
    ]


def fourier(rows: np.ndarray) -> np.ndarray:
    """Features whose products approximate a Gaussian kernel of the statistics, and a constant."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / WIDTH, (rows.shape[1], FEATURES))
    waves = np.cos(rows @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(rows), 1))])


def features(texts: pa.Array) -> np.ndarray:
    use_only({})
    return fourier(np.array([statistics(text) for text in texts.to_pylist()]).reshape(len(texts), -1))


def ridge(sample: DataFrame) -> np.ndarray:
    """Weights from the normal equations, summed within each partition and then over partitions."""
    size = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            waves = features(batch.column("text"))
            total += waves.T @ np.column_stack([waves, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = sample.select("text", "label").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    equations = np.zeros(size * (size + 1))
    for cell, value in cells.collect():  # a fixed number of cells
        equations[cell] = value
    equations = equations.reshape(size, size + 1)
    scale = PENALTY * max(equations[-1, -2], 1.0)
    return np.linalg.solve(equations[:, :-1] + scale / FEATURES * np.eye(size), equations[:, -1])


def quality(docs: DataFrame, labels: DataFrame, learn: Column) -> Callable[[str], Column]:
    """Learns from the labelled documents admitted by ``learn``; returns text column -> score from 0 to 1.

    The score is the share of good documents among the labelled ones with a like raw score (made
    monotonic). Null and empty texts are scored as texts without words; without labels every score
    is 0.5. At most ``SAMPLE`` labelled documents are used.
    """
    known = F.broadcast(labelled(labels, "quality", learn, SAMPLE))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(known, "doc_id").select("text", "label").persist()
    weights = ridge(sample)

    def raw(texts: pa.Array) -> np.ndarray:
        return np.clip(features(texts) @ weights, -0.5, 1.5)

    step = F.arrow_udf(lambda texts: pa.array(np.round(raw(texts) * STEPS) / STEPS), "double")
    rows = (
        sample.select("label", step("text").alias("step")).groupBy("step")
        .agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("step").collect()
    )
    sample.unpersist()
    steps, shares = isotonic(*map(list, zip(*rows))) if rows else isotonic([], [], [])
    score = F.arrow_udf(lambda texts: pa.array(np.interp(raw(texts), steps, shares)), "double")
    return lambda text: score(F.col(text))
