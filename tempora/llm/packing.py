"""Packing tokenized documents into fixed windows with next to no padding."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tempora.llm.shared import kept
from tempora.llm.words import map_texts, use_only

END = b"\x01\x00\x00\x00"
#: Encoded words that a worker keeps.
WORDS_KEPT = 1_000_000
#: Rows of one length that are numbered in one task.
NUMBERED_TOGETHER = 20_000


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    The vocabulary's rules never join characters across ASCII white space, so each distinct word is
    encoded once and kept.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        texts = [text or "" for text in texts]
        # Special tokens are found in the text as written, so texts that may hold one go as a whole.
        split = [None if "<|" in text else text.encode("utf-8", "replace").lower().split() for text in texts]
        known = self.words
        use_only(known)
        new = list({word for words in split if words for word in words if word not in known})
        coded = dict(zip(new, self.encode([word.decode("utf-8", "replace") for word in new])))
        if len(known) + len(coded) <= WORDS_KEPT:
            known.update(coded)
            coded = known
        else:
            coded = Both(coded, known)
        return [
            self.encode([text])[0] if words is None else b"".join(map(coded.__getitem__, words))
            for text, words in zip(texts, split)
        ]


class Both(dict):
    """The words of a batch, and behind them those kept before."""

    def __init__(self, first: dict, second: dict):
        super().__init__(first)
        self.second = second

    def __missing__(self, word):
        return self.second[word]


@lru_cache(1)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def cuts(length: int, window: int, unit: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole windows, a multiple of ``unit``, and a tail under ``unit``."""
    full = length - length % window
    grid = length - length % unit
    pieces = [(start, window) for start in range(0, full, window)]
    return pieces + [(a, b - a) for a, b in ((full, grid), (grid, length)) if b > a]


def token_pieces(docs: DataFrame, vocabulary_path: str, window: int, unit: int) -> DataFrame:
    """The pieces of all documents: ``doc_id, start, length, ids_crc32, doc_tokens``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text())

    def cut(ids: list, texts: list) -> dict:
        rows = []
        for doc_id, coded in zip(ids, encoder(vocabulary.value).ids(texts)):
            coded += END
            total = len(coded) // 4
            rows += [
                (doc_id, start, length, zlib.crc32(coded[4 * start : 4 * (start + length)]), total)
                for start, length in cuts(total, window, unit)
            ]
        names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
        return {name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*rows))}

    return map_texts(docs, cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def non_negative_solution(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The non-negative x with the least ``|matrix @ x - target|``, by growing a set of free variables."""
    x, free = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(3 * matrix.shape[1]):
        gain = np.where(free, -np.inf, matrix.T @ (target - matrix @ x))
        if gain.max() <= tolerance:
            break
        free[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(matrix[:, free], target, rcond=None)[0]
            low = free & (trial <= 0)
            if not low.any():
                break
            # Go towards the trial until a free variable reaches zero, and fix it there.
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x += step * (trial - x)
            free &= x > tolerance
            x[~free] = 0
        x = trial
    return x


def window_patterns(histogram: dict[int, int], window: int, unit: int) -> list[tuple[dict[int, int], int]]:
    """How to fill windows with the pieces counted by length: ({length: pieces of it in a window}, windows)."""
    left = {length: count for length, count in histogram.items() if count}
    patterns = []

    def use(pattern: dict[int, int], repeats: int) -> None:
        if repeats := min([repeats, *(left.get(length, 0) // n for length, n in pattern.items())]):
            patterns.append((pattern, repeats))
            for length, n in pattern.items():
                left[length] -= n * repeats

    # One, two or three lengths on the grid that fill a window exactly.
    grid = range(unit, window + 1, unit)
    fills = [c for depth in (1, 2, 3) for c in combinations_with_replacement(grid, depth) if sum(c) == window]
    matrix = np.array([[fill.count(length) for fill in fills] for length in grid], float)
    repeats = non_negative_solution(matrix, np.array([left.get(length, 0) for length in grid], float))
    for i in np.argsort(-repeats, kind="stable"):
        use({length: fills[i].count(length) for length in set(fills[i])}, int(repeats[i] + 1e-6))
    # The rest: the longest pieces that still fit, as often as the counts allow.
    while lengths := sorted((length for length, count in left.items() if count), reverse=True):
        pattern, room = {}, window
        for length in lengths:
            if n := min(room // length, left[length]):
                pattern[length] = n
                room -= n * length
        use(pattern, max(left.values()))
    return patterns


def pack(docs: DataFrame, vocabulary_path: str, window: int = 2048, unit: int = 64) -> DataFrame:
    """Places every token of every document in one window-sized sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` per piece. Each
    document ends with id 1, so a null or empty text is one token. Documents are cut into whole
    windows, a part on a grid of ``unit`` tokens, and a tail; combinations of up to three grid
    lengths get their repeat counts by non-negative least squares against the histogram of lengths,
    and what is left is packed greedily. Only the histogram (at most ``window`` counts) reaches the
    driver. Repeated rows are packed each; other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    pieces = kept(token_pieces(docs, vocabulary_path, window, unit))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequences, taken = [], 0, dict.fromkeys(histogram, 0)
    for pattern, repeats in window_patterns(histogram, window, unit) if histogram else []:
        offset = 0
        for length, n in pattern.items():
            slots.append((length, taken[length], taken[length] + n * repeats, n, sequences, offset))
            taken[length] += n * repeats
            offset += n * length
        sequences += repeats
    slots = spark.createDataFrame(slots, "length long, first long, past long, n long, sequence long, at long")

    # A number for each piece among those of its length: within a bucket, after all earlier buckets.
    buckets = 16 + max(histogram.values(), default=0) // NUMBERED_TOGETHER
    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("length", "bucket").orderBy(*order)
    numbered = dealt.withColumn("number", F.row_number().over(within) - 1).join(offsets, ["length", "bucket"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("earlier"))
    place = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(slots), "length")
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("past")))
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.col("sequence") + F.floor(place / F.col("n"))).cast("long").alias("sequence_id"),
            (F.col("at") + place % F.col("n") * F.col("length")).alias("offset"),
        )
    )
