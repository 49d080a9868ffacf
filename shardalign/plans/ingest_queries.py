"""Named queries for building the image dataset: tars, fetching and the whole download job.

Jobs that write files put them in a fresh folder below the session's shared
scratch folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.operators.keys import assign_keys
from shardalign.operators.samples import SUCCESS, current_samples
from shardalign.plans import image_jobs
from shardalign.session import new_scratch_folder
from shardalign.sources import tars
from shardalign.tables import read_table

SAMPLES_PER_SHARD = 100_000
SHARD_WIDTH = 5
THREADS = 64
IMAGE_SIZE = 256


def packed_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Current successful samples of the download log: the rows a tar holds."""
    current = current_samples(read_table(spark, folder, "image_samples"))
    return current.filter(F.col("status") == SUCCESS)


def write_tar_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the current successful samples into one tar per image shard; return the manifest."""
    out = new_scratch_folder(spark, "tars")
    m = tars.write_tar_shards(packed_samples(spark, folder), f"{out}/tars", f"{out}/manifest")
    return m.select("tar_name", "n_samples", "first_key", "last_key")


def read_tar_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tars of the download log, then read every tar back into one row per sample."""
    out = new_scratch_folder(spark, "tars")
    tars.write_tar_shards(packed_samples(spark, folder), f"{out}/tars", f"{out}/manifest")
    return tars.read_tar_shards(spark, f"{out}/tars").select("tar_name", "key", "image", "caption")


def keyed_url_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the URL list with its sample key, before any fetch (so a failure shifts nothing)."""
    lines = read_table(spark, folder, "url_list")
    return assign_keys(lines, "line_no", SAMPLES_PER_SHARD, SHARD_WIDTH)


def fetch_images(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every keyed URL of the list with 64 threads per task and resize it to 256 pixels; one status row per line."""
    return image_jobs.fetch_list(keyed_url_list(spark, folder), THREADS, IMAGE_SIZE)


def download_images(spark: SparkSession, folder: str) -> DataFrame:
    """Whole download job: key the list, fetch, resize, write a status table and tars of the successes.

    Returns the per-sample status table as written (one row per line of the list).
    """
    out = new_scratch_folder(spark, "download")
    return image_jobs.download_keyed(keyed_url_list(spark, folder), out, threads=THREADS, image_size=IMAGE_SIZE).drop("image")
