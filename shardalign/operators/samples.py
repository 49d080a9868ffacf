"""Operators over the download log of the image dataset.

The log has one row per download attempt (``key, tar_name, url, caption,
status, error_message, width, height, image, fetched_at``).  Retries and exact
repeats are merged into one current row per key: the attempt with the greatest
``fetched_at``, a success winning a tie.  Every operator below is an
aggregation with map-side combining, so a key or tar with a third of all rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.functions.keys import is_digits
from shardalign.functions.urls import normalise_message, url_host
from shardalign.session import written_table

SUCCESS = "success"
FAILED_DOWNLOAD = "failed_to_download"
FAILED_RESIZE = "failed_to_resize"
SAMPLE_COLUMNS = ["key", "tar_name", "url", "caption", "status", "error_message", "width", "height", "image", "fetched_at"]
PERCENTILE_ACCURACY = 10_000


def current_samples(samples: DataFrame, image: str = "bytes") -> DataFrame:
    """One current row per key, plus ``n_attempts`` (distinct attempts of the key).

    Exact repeats count once.  The latest attempt is the maximum of a struct
    ordered by ``fetched_at``, then success, then the remaining columns in
    table order (a value beats a null), so ties resolve the same way on every
    run.  An upsert by key: a later attempt
    replaces an earlier one.

    ``image="digest"`` replaces the bytes by their SHA-256 where they are read,
    so that only digests are shuffled.  ``image="none"`` does not read them: the
    column is left out, and attempts that differ in their image alone count
    once.  The image is the last to break a tie, so no other column changes.
    """
    columns = [c for c in SAMPLE_COLUMNS if c != "image" or image != "none"]
    others = [c for c in columns if c not in ("key", "fetched_at")]
    attempts = samples.select(*[F.sha2(c, 256).alias(c) if c == "image" and image == "digest" else c for c in columns]).distinct()
    order = F.struct(
        F.col("fetched_at").alias("_t"), (F.col("status") == SUCCESS).alias("_ok"), *[F.col(c) for c in others]
    )
    latest = attempts.groupBy("key").agg(F.max(order).alias("_l"), F.count(F.lit(1)).alias("n_attempts"))
    return latest.select(
        "key",
        *[F.col(f"_l.{c}").alias(c) for c in others if c != "fetched_at"],
        F.col("_l._t").alias("fetched_at"),
        "n_attempts",
    ).select(*columns, "n_attempts")


def download_status_by_shard(current: DataFrame) -> DataFrame:
    """Per tar: keys, final successes and failures by kind, retried keys and success rate."""
    s = F.col("status")
    out = current.groupBy("tar_name").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(s == SUCCESS, 1)).alias("n_success"),
        F.count(F.when(s == FAILED_DOWNLOAD, 1)).alias("n_failed_download"),
        F.count(F.when(s == FAILED_RESIZE, 1)).alias("n_failed_resize"),
        F.count(F.when(F.col("n_attempts") > 1, 1)).alias("n_retried"),
    )
    return out.withColumn("success_rate", F.col("n_success") / F.col("n_keys"))


def download_error_reasons(current: DataFrame) -> DataFrame:
    """Final failures by normalised error text (trimmed, spaces collapsed, lower case)."""
    failed = current.filter(~F.coalesce(F.col("status") == SUCCESS, F.lit(False)))
    return failed.groupBy(normalise_message("error_message").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_keys"), F.countDistinct("tar_name").alias("n_tars")
    )


def failure_rate_by_host(current: DataFrame) -> DataFrame:
    """Final failure rate per image host (lower-cased text between ``://`` and the path)."""
    h = current.select(url_host("url").alias("host"), (F.col("status") != SUCCESS).alias("_failed"))
    out = h.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_keys"), F.count(F.when(F.col("_failed"), 1)).alias("n_failed")
    )
    return out.withColumn("failure_rate", F.col("n_failed") / F.col("n_keys"))


def successful(current: DataFrame) -> DataFrame:
    return current.filter((F.col("status") == SUCCESS) & F.col("image").isNotNull())


def duplicate_image_payloads(current: DataFrame) -> DataFrame:
    """Successful keys whose image equals another key's: ``key, tar_name, n_same, first_key``.

    ``current`` holds SHA-256 digests as ``image``.  The repeated digests are a
    written table, so that one on very many keys can be split where it is joined.
    """
    ok = successful(current).select("key", "tar_name", "image")
    groups = ok.groupBy("image").agg(F.count(F.lit(1)).alias("n_same"), F.min("key").alias("first_key")).filter("n_same > 1")
    return ok.join(written_table(groups), "image").select("key", "tar_name", F.col("n_same").cast("bigint"), "first_key")


def image_size_quantiles(current: DataFrame) -> DataFrame:
    """Per tar: images and approximate median and 95th percentile of pixel count."""
    ok = current.filter((F.col("status") == SUCCESS) & F.col("width").isNotNull() & F.col("height").isNotNull())
    px = (F.col("width").cast("bigint") * F.col("height").cast("bigint")).alias("pixels")
    q = F.percentile_approx("pixels", [0.5, 0.95], PERCENTILE_ACCURACY)
    s = ok.select("tar_name", px).groupBy("tar_name").agg(F.count(F.lit(1)).alias("n_images"), q.alias("_q"))
    return s.select("tar_name", "n_images", F.col("_q")[0].alias("p50_pixels"), F.col("_q")[1].alias("p95_pixels"))


def nine_digit(key_col: str) -> Column:
    """True for a key of exactly nine ASCII digits (five shard digits, four index digits)."""
    k = F.col(key_col)
    return F.coalesce(is_digits(k) & (F.length(k) == 9), F.lit(False))


def approx_failure_share_by_tar(current: DataFrame) -> DataFrame:
    """Per tar: its distinct keys and the share of those whose latest attempt failed.

    ``current`` has one row per key, so plain counts are exact and take no more
    memory than estimates.
    """
    failed = F.count(F.when(F.col("status") != SUCCESS, 1)) / F.count(F.lit(1))
    return current.groupBy("tar_name").agg(F.count("key").alias("approx_keys"), failed.alias("approx_failed_share"))
