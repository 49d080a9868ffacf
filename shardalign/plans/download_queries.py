"""Named queries over the download log and the URL list, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.operators import samples as S
from shardalign.operators import urls as U
from shardalign.operators.keys import assign_keys
from shardalign.session import new_scratch_folder
from shardalign.tables import read_table

# Samples per image shard (the download default); the index then has 5 digits.
SAMPLES_PER_SHARD = 100_000


def _current(spark: SparkSession, folder: str, image: str = "none") -> DataFrame:
    return S.current_samples(read_table(spark, folder, "image_samples"), image)


def current_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per sample key after merging retries and repeats."""
    return _current(spark, folder, "bytes")


def download_status_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Final successes and failures per tar shard."""
    return S.download_status_by_shard(_current(spark, folder, "digest"))


def download_error_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Final failures by normalised error text."""
    return S.download_error_reasons(_current(spark, folder))


def failure_rate_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Final failure rate per image host."""
    return S.failure_rate_by_host(_current(spark, folder))


def duplicate_image_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Successful keys whose image bytes equal another key's."""
    return S.duplicate_image_payloads(_current(spark, folder, "digest"))


def image_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of image area per tar shard."""
    return S.image_size_quantiles(_current(spark, folder))


def approx_failure_share_by_tar(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys and failed share per tar shard."""
    return S.approx_failure_share_by_tar(_current(spark, folder))


def read_url_list(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the URL list with trimmed URLs; invalid lines go to a quarantine table.

    The quarantine table (``line_no, url, caption, reason``) is written below
    the shared scratch folder.
    """
    valid, bad = U.validate_url_lines(read_table(spark, folder, "url_list"))
    bad.select("line_no", "url", "caption", "reason").write.parquet(new_scratch_folder(spark, "quarantine-urls"))
    return valid.select("line_no", "url", "caption")


def dedup_url_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct valid URL with its first line and caption."""
    valid, _ = U.validate_url_lines(read_table(spark, folder, "url_list"))
    return U.dedup_urls(valid)


def assign_sample_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the URL list numbered and cut into image shards of 100,000 samples."""
    lines = read_table(spark, folder, "url_list").select("line_no")
    keyed = assign_keys(lines, "line_no", SAMPLES_PER_SHARD, shard_width=5)
    return keyed.select("line_no", "key", "img_shard", "img_index", "tar_name")
