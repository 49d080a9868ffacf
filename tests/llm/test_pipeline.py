"""Stages of the corpus pipeline on small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from shardalign.llm import toxicity
from tests.llm.rows import sentence


def test_only_near_duplicates_are_dropped(spark):
    texts = [sentence(i, 40) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (9, texts[5]), (8, texts[5]), (None, texts[5]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5])]
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_all_that_counts_as_toxic_is_dropped(spark, monkeypatch):
    # The texts are their own scores.
    monkeypatch.setattr(toxicity, "learn_from_labels", lambda *_: None)
    monkeypatch.setattr(toxicity, "score_texts", lambda df, model, id_col: df.select(id_col, F.col("text").cast("double").alias("score")))
    docs = spark.createDataFrame([(1, "0.2"), (2, "0.4"), (3, "0.6")], "doc_id bigint, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()] == [1]


def test_documents_are_judged_by_themselves_whatever_their_id(spark):
    # Made-up prose in two languages, and rows of digits that have no language.
    good = [(i % 3 or None, sentence(i, 60), "en", "a") for i in range(30)]
    docs = spark.createDataFrame([*good, (1, "12 34 56 " * 20, "en", "a"), (None, "77 --- 88 " * 20, "en", "a")], "doc_id bigint, text string, lang string, source string")
    kept = corpus_pipeline.drop_unidentified(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(good, key=str)


def test_whole_pipeline_returns_pieces_of_kept_documents(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).toPandas()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert {*pieces["doc_id"]} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len({*pieces["doc_id"]}) > docs.count() / 2
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 4096
