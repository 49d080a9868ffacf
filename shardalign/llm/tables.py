"""Small helpers that the text operators share: stored tables, samples, tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.session import new_scratch_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared scratch folder and return the written table.

    Later steps read the files: nothing is computed twice, a lost executor
    loses nothing, and the optimizer knows the table's size.
    """
    path = new_scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def sampled(df: DataFrame, key: Column, rows: int, salt: int = 0) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all rows if there are no more.

    The choice is the same in every run and needs no shuffle.
    """
    total = df.count()
    if total <= rows:
        return df
    grains = 1 << 24
    return df.where(F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(grains)) < int(grains * rows / total))


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, read once where the job is planned and sent to the tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """The same for a tokenizer file that is not text."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def text_slices(batch: pa.RecordBatch, column: str, size: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch in slices of about ``size`` characters, each with its first row number.

    Nulls come as empty texts.  A slice bounds what a task holds as Python
    objects, however long the texts of a batch are together.
    """
    begin, held, texts = 0, 0, []
    for value in batch.column(column):
        texts.append(value.as_py() or "")
        held += len(texts[-1])
        if held >= size:
            yield begin, texts
            begin, held, texts = begin + len(texts), 0, []
    if texts:
        yield begin, texts
