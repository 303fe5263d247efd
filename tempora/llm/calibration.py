"""Labelled samples, and isotonic calibration of raw scores to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def labelled(labels: DataFrame, label: str, learn: object, most: int) -> DataFrame:
    """``doc_id, label`` of at most ``most`` labelled documents that ``learn`` admits, in the order of a hash."""
    known = labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def isotonic(scores: list[float], totals: list[int], positives: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing share of positives over ascending scores, by pooling neighbours that are out of order.

    One positive and one negative at the overall share smooth the ends. No scores give a share of 0.5.
    """
    if not sum(totals):
        return np.zeros(1), np.full(1, 0.5)
    share = sum(positives) / sum(totals)
    blocks: list[list[float]] = []
    for total, positive in zip(totals, positives):
        blocks.append([positive, total, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            positive, total, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + positive, blocks[-1][1] + total, blocks[-1][2] + width]
    levels = [(positive + share) / (total + 1) for positive, total, width in blocks for _ in range(width)]
    return np.asarray(scores, float), np.maximum.accumulate(levels)
