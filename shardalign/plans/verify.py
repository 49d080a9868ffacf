"""Verifying a reorder: the rows it must hold, and the check of written files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.paths import shard_id
from shardalign.operators import pairs as P
from shardalign.operators import verify as V
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import plan_reorder


def checked_rows(data: InferenceOutput, index_width: int = 4, dim: int = 64) -> DataFrame:
    """Metadata rows of the pairs a reorder accepts, each with its positional vector."""
    plan = plan_reorder(data, index_width, dim=dim, on_error="skip")
    valid = plan.status.filter("success").select("src_shard")
    m = P.listed_side(data.metadata, plan.listed, P.METADATA).join(valid, "src_shard", "left_semi")
    v = P.listed_side(data.vectors, plan.listed, P.EMBEDDINGS).select("src_shard", "row_pos", "embedding")
    # Files of keys in order are small enough to be broadcast; their rows are not.
    return m.select("src_shard", "row_pos", "image_path").hint("merge").join(v, ["src_shard", "row_pos"]).select(
        "src_shard", F.col("row_pos").alias("src_row"), "image_path", "embedding"
    )


def read_reordered(spark: SparkSession, folder: str, element: str = "float") -> DataFrame:
    """The slots of a reordered folder: ``img_shard, img_index, embedding`` from each ``img_emb_<shard>.npy``."""
    from shardalign.sources.npy import read_npy_folder

    rows = read_npy_folder(spark, folder, element)
    return rows.select(shard_id("file_name").alias("img_shard"), F.col("row_pos").alias("img_index"), "embedding")


def verify_folders(
    spark: SparkSession,
    embeddings_folder: str,
    metadata_folder: str,
    reordered_folder: str,
    index_width: int = 4,
    shard_width: int = 5,
) -> DataFrame:
    """Check a reordered folder against the inference output it came from; returns failing rows."""
    from shardalign.sources.inference_output import read_inference_output, vector_width

    data = read_inference_output(spark, embeddings_folder, metadata_folder)
    return V.verify_reorder(checked_rows(data, index_width, vector_width(data)), read_reordered(spark, reordered_folder), shard_width)
