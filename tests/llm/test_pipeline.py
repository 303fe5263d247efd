"""Each stage of the corpus pipeline on a small made-up corpus."""

import os
import tempfile

import pytest

import corpus_pipeline

GOOD = [" ".join(f"{word}{i}" for word in ("river", "stone", "meadow", "lantern", "harbour") for _ in range(4)) + "." for i in range(60)]
SCHEMA = "doc_id long, text string, n_chars long, _score string, label string, row_0 int"


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up benchmark and labels; good texts are in small letters, toxic ones hold invented insults."""
    root = tempfile.mkdtemp(prefix="tempora-corpus-")
    texts = [(i, text if i % 3 else text.upper() + "!!!") for i, text in enumerate(GOOD * 5)]
    texts = [(i, f"{text} glorf snarbly" if i % 4 == 1 else text) for i, text in texts]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 4 == 1)) for i, _ in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [(1, " ".join(f"exam{i}" for i in range(12)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "mine", "x", 7) for i, t in texts], SCHEMA)


def test_near_duplicates_keep_one_row_of_each_group(spark, folder):
    text = " ".join(f"w{i}" for i in range(50))
    docs = rows(spark, [(1, text), (1, text), (None, text), (2, text + " more"), (3, None), (3, None), (4, ""), (5, "alone")])
    left = corpus_pipeline.distinct_documents(spark, docs, folder)
    assert left.schema == docs.schema
    found = [r.text for r in left.collect()]
    assert sum(t in (text, text + " more") for t in found) == 1 and sorted(map(str, found))[:4] == ["", "None", "None", "alone"]


def test_benchmark_passages_go(spark, folder):
    exam = " ".join(f"exam{i}" for i in range(12))
    docs = rows(spark, [(1, f"before {exam} after " + "more words " * 9), (2, exam), (3, None), (4, "clean"), (4, "clean")])
    left = corpus_pipeline.clean_documents(spark, docs, folder).collect()
    assert sorted(str(r.text) for r in left) == ["None", "before  after " + "more words " * 9, "clean", "clean"]
    assert all(r.n_chars == len(r.text or "") and r._score == "mine" for r in left)


def test_filters_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).selectExpr("*", "'mine' AS _score", "'x' AS label")
    good = corpus_pipeline.good_documents(spark, docs, folder)
    assert good.columns == docs.columns and {r.doc_id % 3 for r in good.collect()} == {1, 2}
    harmless = corpus_pipeline.harmless_documents(spark, docs, folder)
    assert harmless.columns == docs.columns and {r.doc_id % 4 for r in harmless.collect()} == {0, 2, 3}


def test_every_token_left_is_packed(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.where("offset + length > 2048").count() == 0
