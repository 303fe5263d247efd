"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempora.llm import near_duplicates as copies
from tempora.llm.decontamination import without_passages
from tempora.llm.packing import pack
from tempora.llm.quality import quality
from tempora.llm.queries import vocabulary
from tempora.llm.shared import kept
from tempora.llm.toxicity import toxicity
from tempora.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is under 0.3."""
    score = quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(score("text") >= 0.3)


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score is 0.7 or more."""
    score = toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(score("text") < 0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, also where ids repeat or are null."""
    row = next(name for name in (f"row_{i}" for i in range(len(docs.columns) + 1)) if name not in docs.columns)
    numbered = kept(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = copies.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    first = kept(groups.where("kept").select(F.col("doc_id").alias(row)))
    return numbered.join(first, row, "left_semi").select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages of benchmark items."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2,048 tokens."""
    return pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir))
    return docs
