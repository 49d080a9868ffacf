"""Named queries that inspect the embedding vectors, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardalign.operators import vectors as V
from shardalign.tables import read_table

DIM = 64


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emb_vectors")


def _metadata(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emb_metadata")


def check_vector_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding file: rows, shortest and longest vector and rows not of dimension 64."""
    return V.check_vector_shapes(_vectors(spark, folder), DIM)


def nan_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with NaN or infinite elements, with their keys."""
    return V.nan_vectors(_vectors(spark, folder), _metadata(spark, folder))


def zero_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Real all-zero vectors, with their keys."""
    return V.zero_vectors(_vectors(spark, folder), _metadata(spark, folder))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Identical vectors stored under two or more distinct keys."""
    return V.duplicate_vectors(_vectors(spark, folder), _metadata(spark, folder))


def vector_norm_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate spread of vector lengths per embedding file."""
    return V.vector_norm_quantiles(_vectors(spark, folder))
