"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm import languages, mixing, packing, similar_sets, toxicity
from shardalign.llm.tables import documents, stored, tokenizer_text


def keyed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a key of their own, written once.

    Stages decide by this key: documents without an id, or with the id of
    another, are judged each for themselves.
    """
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose key is not in ``dropped``."""
    return rows.join(stored(dropped.select("row"), "dropped"), "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with significant toxic passages; those without a text stay."""
    rows, model = keyed(docs), toxicity.learn_from_labels(spark, docs, folder)
    scores = toxicity.score_texts(rows.select("row", "doc.text"), model, id_col="row")
    return without(rows, scores.where(F.col("score") >= toxicity.TOXIC))


def drop_unidentified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not certain, such as those without letters."""
    rows = keyed(docs)
    found = languages.identify_documents(rows.select("row", "doc.text", "doc.lang", "doc.source"), id_col="row")
    return without(rows, found.where(~F.col("reliable")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of lowest id of each near-duplicate class; documents without an id come last."""
    rows = keyed(docs)
    classes = stored(similar_sets.similar_documents(rows.select("row", "doc.text"), id_col="row"), "classes")
    lowest = F.min(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row"))
    kept = classes.join(rows, "row").groupBy("class_id").agg(lowest.alias("lowest")).select("lowest.row")
    return without(rows, classes.join(stored(kept, "kept"), "row", "left_anti"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources stand in the proportions 5 : 2 : 1."""
    return mixing.repeat_to_mix(docs, [5, 2, 1])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack the documents into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; what each returns is written before the next reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
