"""Small tables that the text operator tests build.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id int, node string, tokens string, size string, score string"

WORDS = "river stone light under every morning people walked along narrow streets towards harbour where boats waited quiet water".split()


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) for _ in range(words))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, and columns named like the operators' own."""
    texts = [None, "", " \n\t", "a", "one two", "é漢字 😀 <|endoftext|> x", "x" * 50_000, sentence(1, 9_000)]
    texts += [sentence(i, 40) for i in range(8)] + [sentence(3, 40)] * 3
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or "") or None, 1, "n", "t", "z", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], rows[-1]], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
