"""Ranked text search over a stored word index."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.text import words
from tempora.operators.ranking import top_k_per_group
from tempora.sources.storage import checkpoint_root

# How soon further occurrences of a word stop counting, and how much a text's length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def new_index_folder(spark: SparkSession) -> str:
    """A folder for one index that nothing else uses, where all executors can read it."""
    return f"{checkpoint_root(spark).rstrip('/')}/indexes/{uuid.uuid4().hex}"


def store_index(docs: DataFrame, id_col: str, text: str, folder: str) -> None:
    """Write the word index of ``docs`` into the new folder ``folder``.

    ``postings`` has one row per word and id with the word's occurrences and the text's length,
    sorted by word, so a search reads only the parts of the files that hold its words. A word of
    most texts spreads over many files. ``totals`` has the number of texts and of all their words.
    Ids must be unique; null and empty texts count as texts without words.
    """
    found = docs.select(F.col(id_col).alias("id"), words(text).alias("words"))
    found = found.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = found.groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("n"))
    postings.orderBy("word", "id").write.parquet(f"{folder}/postings")
    n_words = docs.sparkSession.read.parquet(f"{folder}/postings").select(F.sum("n")).scalar()
    docs.agg(F.count(F.lit(1)).alias("n_texts")).withColumn("n_words", n_words).write.parquet(f"{folder}/totals")


def search(spark: SparkSession, folder: str, queries: Sequence[str], k: int) -> DataFrame:
    """The ``k`` best texts for each query: ``query, rank, id, score``; repeated queries count once.

    The score is BM25: a word counts more the fewer texts hold it and the more often this text
    does, less so in long texts. Only texts with a word of the query appear; ties go to the smaller id.
    """
    asked = sorted({(query, word) for query in queries for word in re.split(r"[ \t\n\x0b\f\r]+", query) if word})
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(sorted({word for _, word in asked})))
    totals = spark.read.parquet(f"{folder}/totals")
    n_texts = totals.select("n_texts").scalar()
    mean_length = totals.select(F.col("n_words") / F.col("n_texts")).scalar()
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n_holding"))
    rarity = F.log(1 + (n_texts - F.col("n_holding") + 0.5) / (F.col("n_holding") + 0.5))
    # Both sides hold at most one row per word of the queries.
    weights = F.broadcast(spark.createDataFrame(asked, "query string, word string")).join(F.broadcast(holding), "word") \
        .select("query", "word", rarity.alias("rarity"))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    scored = postings.join(F.broadcast(weights), "word").groupBy("query", "id").agg(
        F.round(F.sum(F.col("rarity") * (SATURATION + 1) * F.col("n") / (F.col("n") + damping)), 6).alias("score"))
    return top_k_per_group(scored, ["query"], "score", k, ["id"]).select("query", "rank", "id", "score")
