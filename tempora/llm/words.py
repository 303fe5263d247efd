"""Words of texts as 64-bit hashes, and small helpers for Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

#: Entries that a worker keeps of a lookup by word; later words are computed each time.
CACHE_ENTRIES = 200_000

#: ASCII capitals to small letters; ASCII bytes other than letters and digits to blanks.
ALPHANUMERIC = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


class Lookup(dict):
    """A bounded cache of ``compute(word)``; the words met first, so mostly frequent ones, stay."""

    def __init__(self, compute: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) < self.entries:
            self[word] = value
        return value


HASHES = Lookup(xxhash.xxh3_64_intdigest)
#: The large cache that this worker used last.
IN_USE: list[dict] = [HASHES]


def use_only(cache: dict) -> None:
    """Empties the large cache used before, if it was another: a worker runs tasks of one operator after another."""
    if IN_USE[0] is not cache:
        IN_USE[0].clear()
        IN_USE[0] = cache


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "replace").lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "replace").translate(ALPHANUMERIC).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    use_only(HASHES)
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def map_texts(docs: DataFrame, function: Callable[[list, list], dict[str, object]], schema: str) -> DataFrame:
    """``function(ids, texts)`` gives the output columns for each Arrow batch of ``doc_id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few hundred texts at a time bound what the function holds.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                columns = function(part.column(0).to_pylist(), part.column(1).to_pylist())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def held_out(parts: int, remainder: int):
    """Whether crc32 of the document id as text leaves ``remainder`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def finite(vector: str) -> Column:
    """Whether an array column is there and holds numbers only, no null, NaN or infinite ones."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.col(vector).isNotNull() & ~odd
