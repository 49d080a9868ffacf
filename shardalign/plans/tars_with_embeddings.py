"""Image tars that carry each image's vector, made from the download log and an inference output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.keys import make_key
from shardalign.functions.paths import tar_file_name
from shardalign.operators.align import attach_vectors, keep_first
from shardalign.operators.samples import current_samples, nine_digit, successful
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import ReorderPlan, plan_reorder
from shardalign.session import new_scratch_folder, written_table
from shardalign.sources.tars import read_tar_shards, write_tar_shards
from shardalign.tables import read_table


@dataclass(frozen=True)
class PackedPairs:
    """``manifest``: one row per tar.  ``unpaired``: keys left out, ``key, missing`` (``vector`` or ``image``)."""

    manifest: DataFrame
    unpaired: DataFrame


def unpaired_keys(log: DataFrame, placed: DataFrame) -> DataFrame:
    """Downloaded images without a placed vector and placed vectors without an image, from keys alone."""
    images = successful(current_samples(log, image="digest")).where(nine_digit("key"))
    vectors = placed.select(make_key("img_shard", "img_index", 5, 4).alias("key")).distinct()
    sides = images.select("key", F.lit(True).alias("image")).unionByName(vectors.select("key", F.lit(False).alias("image")))
    alone = sides.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("image").alias("image")).where("n = 1")
    return alone.select("key", F.when(F.col("image"), "vector").otherwise("image").alias("missing"))


def pack_with_embeddings(log: DataFrame, plan: ReorderPlan, folder: str) -> PackedPairs:
    """Write one tar per image shard in which every image stands beside its caption and its vector.

    ``log`` is the download log, of which each key's latest attempt counts; ``plan``
    says which vector belongs to which slot.  Keys are nine digits, five of them the shard's.
    Images without a vector, and vectors without an image, are left out and reported.
    """
    images = successful(current_samples(log)).where(nine_digit("key")).select("key", "image", "caption", F.lit(None).cast("array<float>").alias("embedding"))
    vectors = attach_vectors(keep_first(plan.placed), plan.vectors, plan.listed).select(
        make_key("img_shard", "img_index", 5, 4).alias("key"),
        F.lit(None).cast("binary").alias("image"),
        F.lit(None).cast("string").alias("caption"),
        F.col("embedding").cast("array<float>").alias("embedding"),
    )
    # Both sides go straight to the task that writes their tar, so images are shuffled once; there a key has a row from each side.
    tar = tar_file_name(F.left("key", F.lit(5)).cast("bigint"), 5).alias("tar_name")
    sides = images.unionByName(vectors).select(tar, "*").repartition("tar_name")
    both = sides.groupBy("tar_name", "key").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("image", "caption", "embedding")])
    paired = both.where("image IS NOT NULL AND embedding IS NOT NULL")
    manifest = write_tar_shards(paired, folder, new_scratch_folder(log.sparkSession, "tar-manifest"), with_vector=True)
    return PackedPairs(manifest, written_table(unpaired_keys(log, plan.placed)))


def tars_with_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the images of the download log with their vectors, and read the tars back."""
    out = new_scratch_folder(spark, "tars-with-embeddings")
    plan = plan_reorder(InferenceOutput.from_tables(spark, folder), on_error="skip")
    pack_with_embeddings(read_table(spark, folder, "image_samples"), plan, out)
    return read_tar_shards(spark, out, with_vector=True).select("tar_name", "key", "caption", "image", "embedding")
