"""Jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings`` of a folder.

Vocabulary files are looked for in the folder that TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempora.llm import decontamination, language_model, licenses, near_duplicates, near_vectors, nearest, packing, shared, token_counts
from tempora.llm.quality import quality
from tempora.llm.toxicity import toxicity
from tempora.llm.vector_codes import compress
from tempora.llm.words import held_out
from tempora.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.license_notices(read_table(spark, tables, "documents"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document, learnt from nine tenths of them."""
    test = held_out(10, 0)
    scored = language_model.score_texts(read_table(spark, tables, "documents"), ~test)
    return scored.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables, "documents"), vocabulary("word_bpe_49k.json", tokenizers))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), size=4)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with ten-word passages of benchmark items."""
    documents, items = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    return decontamination.contamination(documents, items).drop("spans")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    documents, test = read_table(spark, tables, "documents"), held_out(3, 1)
    score = toxicity(documents, read_table(spark, tables, "labels"), ~test)
    scored = documents.select("doc_id", test.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    documents, test = read_table(spark, tables, "documents"), held_out(5, 0)
    score = quality(documents, read_table(spark, tables, "labels"), ~test)
    scored = documents.select("doc_id", test.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    return nearest.search(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.93 or more."""
    return near_vectors.near_vectors(read_table(spark, tables, "embeddings"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """A code of four bytes for every vector, its error and that of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, tables, "embeddings"))
    codes = shared.kept(codes)
    total = codes.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    letters = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return codes.join(total, F.col("label").eqNullSafe(F.col("other"))).select(
        "vec_id", letters.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
