"""Toxicity by compression distance: does a text compress better next to toxic or to ordinary text?"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from tempora.llm.calibration import isotonic, labelled
from tempora.llm.words import Lookup, map_texts, plain_words, use_only

#: Labelled documents to learn from, and words in a dictionary.
SAMPLE, DICTIONARY = 20_000, 5_000
#: A toxic window takes so many bytes less with the toxic dictionary.
SAVING = 3
#: Logarithm of how much likelier a word's counts are if toxic texts use it more than others do.
EVIDENCE = 8


def window(word: bytes) -> bytes:
    """A word three times over, so that the saving of a short one shows in whole bytes."""
    return b" " + b" ".join([word] * 3) + b" "


def compressor(words: tuple[bytes, ...]) -> zstandard.ZstdCompressor:
    """A compressor that has the windows of ``words`` as its dictionary and searches all of it."""
    # The compressor does not look for matches at the very ends of a dictionary, so blanks fill them.
    content = b" " * 32 + b"".join(map(window, words)) + b" " * 32
    parameters = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=17, hash_log=17, search_log=6, min_match=3, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


@lru_cache(1)
def toxic_windows(toxic: tuple[bytes, ...], ordinary: tuple[bytes, ...]) -> Lookup:
    """For each word whether its window saves enough with the toxic dictionary, which holds it whole.

    A window pieced together from parts of several toxic words takes more bytes than one of the dictionary.
    """
    near, far = compressor(toxic), compressor(ordinary)
    whole = max((len(near.compress(window(word))) for word in toxic), default=0)

    def saves(word: bytes) -> bool:
        size = len(near.compress(window(word)))
        return size <= whole and len(far.compress(window(word))) - size >= SAVING

    return Lookup(saves)


def evidence(toxic: Column, other: Column, toxic_documents: int, others: int) -> Column:
    """Log-likelihood ratio of two shares of documents against one share common to both."""

    def part(count: Column, of: Column) -> Column:
        return F.when(count > 0, count * F.log(count / of)).otherwise(0)

    def shares(count: Column, documents: int) -> Column:
        return part(count, F.lit(documents)) + part(documents - count, F.lit(documents))

    return shares(toxic, toxic_documents) + shares(other, others) - shares(toxic + other, toxic_documents + others)


def dictionaries(docs: DataFrame, sample: DataFrame) -> tuple[tuple[bytes, ...], tuple[bytes, ...]]:
    """Words typical of toxic documents, and the most usual words of the others.

    Typical: eight times as often in toxic documents as elsewhere, in three at least, and with clear
    evidence. The share of all toxic documents does not matter, so that rare languages have their words.
    Toxic documents with the same neighbours of a word count once: copies of a text are no evidence.
    """
    texts = docs.join(F.broadcast(sample), "doc_id")

    def words(labels: list, texts: list) -> dict:
        rows = []
        for label, text in zip(labels, texts):
            found = plain_words(text)
            if label:
                around = zip(reversed([b"", *found[:-1]]), reversed(found), reversed([*found[1:], b""]))
                first = {word: xxhash.xxh3_64_intdigest(before + b" " + after) >> 1 for before, word, after in around}
                rows += [(label, word, place) for word, place in first.items()]
            else:
                rows += [(label, word, None) for word in set(found)]
        label, word, place = zip(*rows) if rows else ((), (), ())
        return {"label": pa.array(label, pa.int64()), "word": pa.array(word, pa.binary()), "place": pa.array(place, pa.int64())}

    # The label takes the place of the id here.
    found = map_texts(texts.select(F.col("label").alias("doc_id"), "text"), words, "label long, word binary, place long")
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, others = size.get(1, 0), size.get(0, 0)
    # Both steps add up within each task first.
    counts = found.groupBy("word", "place").agg(F.sum(1 - F.col("label")).alias("other"))
    counts = counts.groupBy("word").agg(F.count("place").alias("toxic"), F.sum("other").alias("other"))
    counts = counts.where((F.col("toxic") >= 3) | (F.col("other") >= 3)).persist()
    often = (F.col("toxic") >= 3) & (F.col("toxic") * (others + 1) >= 8 * (F.col("other") + 0.5) * toxic)
    judged = counts.withColumn("evidence", F.when(often, evidence(F.col("toxic"), F.col("other"), toxic, others)).otherwise(0))
    near = judged.where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "word").limit(DICTIONARY).collect()
    # A typical word in both dictionaries would save nothing.
    far = judged.where((F.col("other") > 0) & (F.col("evidence") < EVIDENCE)).orderBy(F.desc("other"), "word").limit(DICTIONARY).collect()
    counts.unpersist()
    return tuple(bytes(r["word"]) for r in near), tuple(bytes(r["word"]) for r in far)


def surprise(found: np.ndarray, words: np.ndarray, rate: float) -> np.ndarray:
    """How unlikely so many toxic windows are by chance in a text of ``words`` windows, in steps of a quarter."""
    chance = rate * np.maximum(words, 1)
    more = np.maximum(found, chance)
    return np.round(4 * (more * np.log(more / chance) - more + chance)) / 4


def toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> Callable[[str], Column]:
    """Learns from the labelled documents admitted by ``learn``; returns text column -> score from 0 to 1.

    The distinct words of a text are its windows. Those that compress better with the toxic dictionary
    are counted and held against the number that an ordinary text of as many windows has by chance, so
    that long texts do not gather a score. The share of toxic documents among the labelled ones with as
    unlikely a count (made monotonic) is the score. Null and empty texts count as no window. Without
    labels every score is 0.5. At most ``SAMPLE`` labelled documents are used.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = labelled(labels, "toxic", learn, SAMPLE).persist()
    held = docs.sparkSession.sparkContext.broadcast(dictionaries(docs, sample))

    def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        toxic = toxic_windows(*held.value)
        use_only(toxic)
        counts = np.zeros((2, len(texts)), np.int64)
        for i, text in enumerate(texts):
            words = set(plain_words(text.as_py()))
            counts[:, i] = sum(map(toxic.__getitem__, words)), len(words)
        return counts[0], counts[1]

    count = F.arrow_udf(lambda texts: pa.StructArray.from_arrays([*map(pa.array, windows(texts))], ["found", "words"]), "found long, words long")
    counted = docs.join(F.broadcast(sample), "doc_id").select("label", count("text").alias("windows"))
    rows = counted.select("label", "windows.*").toArrow()  # at most one a labelled document
    sample.unpersist()
    label, found, words = (rows[name].to_numpy() for name in ("label", "found", "words"))
    rate = (found[label == 0].sum() + 1) / (words[label == 0].sum() + 1)
    values, at = np.unique(surprise(found, words, rate), return_inverse=True)
    steps, shares = isotonic(values.tolist(), np.bincount(at).tolist(), np.bincount(at, label).tolist())
    score = F.arrow_udf(lambda texts: pa.array(np.interp(surprise(*windows(texts), rate), steps, shares)), "double")
    return lambda text: score(F.col(text))
