"""Token counts of texts under a byte-level BPE vocabulary, without making token ids."""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tempora.llm.words import Lookup, map_texts

#: How byte-level vocabularies of this family cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the adjacent pair of lowest rank (leftmost first) until none is known.

    The symbols form a linked list; a heap holds the known pairs. A popped pair whose symbols have
    changed since is stale and skipped.
    """
    size = left = len(symbols)
    if size < 2:
        return size
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= size or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        left -= 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (rank := ranks.get(right := (symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, right))
        if (h := before[i]) >= 0 and (rank := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h, pair))
    return left


class Counter:
    """Counts tokens as the vocabulary file's own library does by default (special strings are one token each)."""

    def __init__(self, vocabulary: str):
        held = json.loads(vocabulary)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in held["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        special = sorted((t["content"] for t in held["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        # Bytes stand in the file as printable characters: themselves, or characters from 256 up in byte order.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.characters = {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}
        self.pieces = Lookup(self.piece_length, 500_000)
        self.chunks = Lookup(lambda chunk: sum(map(self.pieces.__getitem__, PIECES.findall(chunk))), 500_000)

    def piece_length(self, piece: str) -> int:
        return merged_length([self.characters[b] for b in piece.encode("utf-8", "replace")], self.ranks)

    def segment_length(self, text: str) -> int:
        if "  " in text:  # runs of blanks are cut by what follows them
            return sum(map(self.pieces.__getitem__, PIECES.findall(text)))
        first, *rest = text.split(" ")
        return self.chunks[first] + sum(map(self.chunks.__getitem__, [" " + chunk for chunk in rest]))

    def count(self, text: str) -> int:
        if self.special is None or not self.special.search(text):
            return self.segment_length(text)
        segments = self.special.split(text)
        return len(segments) - 1 + sum(map(self.segment_length, segments))


@lru_cache(1)
def counter(vocabulary: str) -> Counter:
    return Counter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).

    Whole texts are counted; a null or empty text has no bytes and no tokens. Repeated rows each
    give a row, a null ``doc_id`` stays null, other columns are ignored, no rows give no rows. The
    vocabulary file (under 2 MB) is read where the job starts and travels with the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text())

    def count(ids: list, texts: list) -> dict:
        lengths = counter(vocabulary.value)
        return {
            "doc_id": pa.array(ids, pa.int64()),
            "n_bytes": [len((text or "").encode("utf-8", "replace")) for text in texts],
            "n_tokens": [lengths.count(text or "") for text in texts],
        }

    counted = map_texts(docs, count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
