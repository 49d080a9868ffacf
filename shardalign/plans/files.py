"""Named queries over the listing and the row-aligned pairs of an inference output.

Each takes a Spark session and a table folder (see :mod:`shardalign.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.operators import pairs as P
from shardalign.plans.dataset import InferenceOutput


def _listed(data: InferenceOutput) -> DataFrame:
    return data.listed()


def list_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of both output folders with their shard numbers; markers and temporaries dropped."""
    return _listed(InferenceOutput.from_tables(spark, folder))


def pair_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding and metadata files matched by shard number, flagging unpaired and repeated numbers."""
    return P.pair_shards(_listed(InferenceOutput.from_tables(spark, folder)))


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows against vectors for every listed pair."""
    d = InferenceOutput.from_tables(spark, folder)
    return P.check_row_counts(d.metadata, d.vectors, _listed(d))


def reorder_pair_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the reorder accepts each pair, and the first reason it does not."""
    d = InferenceOutput.from_tables(spark, folder)
    return P.pair_status(d.metadata, d.vectors, _listed(d), index_width=4, dim=64)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs that pass and the sorted shard numbers of those that fail."""
    return P.run_summary(reorder_pair_status(spark, folder))


def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a pair with no partner at the same position on the other side."""
    d = InferenceOutput.from_tables(spark, folder)
    return P.unmatched_rows(d.metadata, d.vectors, _listed(d))


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows of the listed metadata files, tagged with shard number and position."""
    d = InferenceOutput.from_tables(spark, folder)
    m = P.listed_side(d.metadata, _listed(d), P.METADATA, paired=False)
    return m.select("src_shard", F.col("row_pos").alias("src_row"), "image_path", "caption", "url")


def read_vector_files(spark: SparkSession, folder: str) -> DataFrame:
    """Vector rows of the listed embedding files with shard number, position and length."""
    d = InferenceOutput.from_tables(spark, folder)
    v = P.listed_side(d.vectors, _listed(d), P.EMBEDDINGS, paired=False)
    return v.select(
        "src_shard", F.col("row_pos").alias("src_row"), F.size("embedding").cast("int").alias("dim"), "embedding"
    )


def attach_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each metadata row of a listed pair with the vector at the same position."""
    d = InferenceOutput.from_tables(spark, folder)
    return P.attach_embeddings(d.metadata, d.vectors, _listed(d))


def input_file_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Listed embedding files ranked by row count, with their share of all rows."""
    d = InferenceOutput.from_tables(spark, folder)
    listed = _listed(d).filter(F.col("folder") == P.EMBEDDINGS).select("file_name", "src_shard")
    counts = d.vectors.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    per_file = listed.join(counts, "file_name", "left").select(
        "src_shard", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy())
    ranked = per_file.select(
        "src_shard",
        "n_rows",
        F.when(total > 0, F.col("n_rows") / total).alias("share"),
        F.rank().over(Window.orderBy(F.desc("n_rows"))).cast("int").alias("rank"),
    )
    return ranked
