"""Named queries over the sample keys of the metadata files, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.operators import keys as K
from shardalign.operators import pairs as P
from shardalign.operators.samples import current_samples
from shardalign.operators.vectors import duplicate_keys as find_duplicate_keys
from shardalign.plans.dataset import InferenceOutput
from shardalign.session import new_scratch_folder
from shardalign.tables import read_table

INDEX_WIDTH = 4
SHARD_WIDTH = 5
PREVIEW_ROWS = 2
PREVIEW_SEED = 0


def _metadata(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emb_metadata")


def split_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every metadata key split into image shard and index (index width 4), with its source position."""
    return K.split_keys_with_source(_metadata(spark, folder), INDEX_WIDTH)


def split_keys_by_shard_width(spark: SparkSession, folder: str) -> DataFrame:
    """Every metadata key split after its first 5 characters, as the verifier does."""
    return K.split_keys_by_shard_width(_metadata(spark, folder), SHARD_WIDTH)


def validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows whose key cannot be split, with the reason.

    The rows are written to a quarantine table below the shared scratch folder
    and read back from it; the valid rows are passed on unchanged by
    :func:`~shardalign.operators.keys.quarantine_keys`.
    """
    _, invalid = K.quarantine_keys(_metadata(spark, folder), INDEX_WIDTH)
    out = new_scratch_folder(spark, "quarantine-keys")
    invalid.select("file_name", "row_pos", "image_path", "reason").write.parquet(out)
    return spark.read.parquet(out)


def key_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per file by length and by whether they are all digits."""
    return K.key_length_profile(_metadata(spark, folder))


def preview_example_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Up to two seeded random keys from every listed metadata file."""
    d = InferenceOutput.from_tables(spark, folder)
    listed = d.listed().filter(F.col("folder") == P.METADATA).select("file_name", "src_shard")
    m = K.resolve_key(d.metadata).join(listed, "file_name").select(
        "src_shard", F.col("row_pos").alias("src_row"), "image_path"
    )
    return K.example_keys(m, PREVIEW_ROWS, PREVIEW_SEED)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on more than one metadata row, which copy is kept and whether the vectors agree."""
    return find_duplicate_keys(_metadata(spark, folder), read_table(spark, folder, "emb_vectors"), INDEX_WIDTH)


def spanning_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Image shards whose keys come from more than one listed metadata file."""
    d = InferenceOutput.from_tables(spark, folder)
    listed = d.listed().filter(F.col("folder") == P.METADATA).select("file_name", "src_shard")
    m = d.metadata.join(listed, "file_name")
    from shardalign.functions.keys import key_shard

    keys = m.select("src_shard", key_shard("image_path", INDEX_WIDTH).alias("img_shard")).filter(
        F.col("img_shard").isNotNull()
    )
    return K.spanning_shards(keys)


def shard_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, keys and index range per image shard and input file."""
    return K.shard_file_counts(_metadata(spark, folder), INDEX_WIDTH)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per metadata file and in total."""
    return K.approx_distinct_keys(_metadata(spark, folder))


def key_file_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded keys that no download attempt names, and whether their tar exists."""
    return K.key_file_consistency(_metadata(spark, folder), read_table(spark, folder, "image_samples"))


def caption_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows whose caption differs from the current sample's caption."""
    current = current_samples(read_table(spark, folder, "image_samples"), image="none")
    return K.caption_mismatch(_metadata(spark, folder), current)
