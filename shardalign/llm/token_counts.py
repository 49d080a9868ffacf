"""Exact token counts of a byte-level BPE vocabulary, without building the tokens' strings.

The distinct pre-tokens of a batch are merged together as ragged arrays (see
``ragged_bpe``); a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm.ragged_bpe import Codes, RaggedBpe
from shardalign.llm.tables import documents, text_slices, tokenizer_text

# Where byte-level BPE cuts a text before merging: English contractions, words
# and numbers with the space before them, other signs, white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 500_000


class TokenCounter:
    """Counts the tokens of texts for one tokenizer definition."""

    def __init__(self, definition: str):
        self.bpe = RaggedBpe(definition)
        self.cut = regex.compile(PRE_TOKENS).findall
        specials = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self._forget()

    def _forget(self) -> None:
        self.codes, self.sizes = Codes(), np.zeros(0, np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        if len(self.codes) > REMEMBERED:
            self._forget()
        known, code = len(self.codes), self.codes.__getitem__
        totals, found = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and (marks := len(self.special.findall(text))):
                # A special token's own text is one token, and the texts around it are cut separately.
                parts, totals[i] = self.special.split(text), marks
            found.append(np.fromiter((code(p) for part in parts for p in self.cut(part)), np.int64))
        new = list(self.codes)[known:]
        if new:
            self.sizes = np.r_[self.sizes, self.bpe.encode([p.encode("utf-8") for p in new])[1]]
        return totals + np.array([self.sizes[codes].sum() for codes in found], np.int64)


def count_tokens(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """One row per row of ``df``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``definition`` is the content of a byte-level BPE ``tokenizers`` JSON file;
    the count is that of its ``encode(text, add_special_tokens=False)``, for the
    whole text.  Null and empty texts have no tokens.  Repeated rows are
    counted each; other columns of ``df`` are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition)
        for batch in batches:
            counts = [counter.count(texts) for _, texts in text_slices(batch, "text")]
            tokens = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), tokens], ["id", "n_bytes", "n_tokens"])

    rows = df.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    counts = rows.mapInArrow(counted, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counts.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(documents(spark, folder), tokenizer_text("byte_bpe_50k.json"))
