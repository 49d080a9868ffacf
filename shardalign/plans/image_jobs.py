"""The two jobs before the reorder: download an image list into tars, and embed tars into file pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.functions.keys import make_key
from shardalign.functions.paths import base_name, tar_file_name
from shardalign.operators.ingest import FETCH_SCHEMA, embed_batches, fetch_images, resize_image, stored_images
from shardalign.operators.samples import FAILED_DOWNLOAD, successful
from shardalign.operators.urls import validate_url_lines
from shardalign.plans.reorder import ReorderResult, reorder_embeddings
from shardalign.plans.verify import verify_folders
from shardalign.session import written_table
from shardalign.sources.csv_records import read_csv_lists
from shardalign.sources.inference_output import write_embedding_dataset
from shardalign.sources.tars import read_tar_shards, write_tar_shards


def fetch_list(
    keyed: DataFrame,
    threads: int = 64,
    image_size: int = 256,
    transform: Callable | None = resize_image,
    timeout: float = 10.0,
    local_files: bool = False,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Fetch every line of a keyed list (``key, tar_name, url, caption``); one status row per line.

    Lines without a usable URL are not requested: they get
    ``failed_to_download`` with the reason.  ``file://`` addresses count as
    unusable unless ``local_files`` is set, since a list from outside could name
    any file that the executors can read.  With ``responses`` (``url, body``)
    nothing is requested: every line gets what is stored for its URL.
    """
    if responses is not None:
        return stored_images(keyed, responses, image_size, transform)
    valid, bad = validate_url_lines(keyed)
    if local_files:
        local = (F.col("reason") == "bad_url") & F.col("url").startswith("file://")
        valid, bad = valid.unionByName(bad.where(local).drop("reason")), bad.where(~local)
    known = {"status": F.lit(FAILED_DOWNLOAD), "error_message": F.col("reason"), "fetched_at": F.localtimestamp()}
    fetched = fetch_images(valid, threads, image_size, transform, timeout)
    kept = {"key", "tar_name", "url", "caption"}
    columns = [known.get(f.name, F.col(f.name) if f.name in kept else F.lit(None)).cast(f.dataType).alias(f.name) for f in fetched.schema]
    return fetched.unionByName(bad.select(*columns))


def download_keyed(keyed: DataFrame, folder: str, **fetch: object) -> DataFrame:
    """Fetch a keyed list, then write ``folder/status`` (a row per line) and ``folder/tars`` with the successes.

    Images are fetched once: the tars are packed from the written status table,
    which is returned.  ``folder`` must not hold an earlier download.
    """
    fetch_list(keyed, **fetch).write.parquet(f"{folder}/status")
    status = keyed.sparkSession.read.schema(FETCH_SCHEMA).parquet(f"{folder}/status")
    write_tar_shards(successful(status), f"{folder}/tars", f"{folder}/manifest", with_url=True)
    return status


def download_images(
    spark: SparkSession,
    url_list: str,
    folder: str,
    url_col: str = "url",
    caption_col: str = "caption",
    samples_per_shard: int = 100_000,
    shard_width: int = 5,
    **fetch: object,
) -> DataFrame:
    """Download the images of a CSV list (a file with a header) into tars below ``folder``.

    ``url_list`` is a file or a folder of ``*.csv`` files, whose header names
    ``url_col`` and ``caption_col``.  Every record gets its key before anything is
    fetched, so a failure shifts no key: image shards count through the files in
    their order, and each file begins a new one.  Files that are not such lists
    are left out and reported in ``folder/rejected``.

    Returns the status table with each record's ``file_name``.  ``fetch`` takes
    the options of :func:`fetch_list`.
    """
    lists = read_csv_lists(spark, url_list, (url_col, caption_col))
    lists.rejected.write.parquet(f"{folder}/rejected")
    # One row per file.
    n_shards = F.ceil(F.col("n_records") / samples_per_shard)
    before = F.sum(n_shards).over(Window.orderBy("file_index")) - n_shards
    begins = written_table(lists.files.select("path", before.cast("bigint").alias("begin")))
    index_width = len(str(samples_per_shard - 1))
    shard, index = F.col("begin") + F.floor(F.col("record_no") / samples_per_shard), F.col("record_no") % samples_per_shard
    placed = lists.records.join(begins, "path").select(shard.alias("img_shard"), index.alias("img_index"), "path", "first", "second")
    keyed = placed.select(
        make_key("img_shard", "img_index", shard_width, index_width).alias("key"),
        tar_file_name("img_shard", shard_width).alias("tar_name"),
        F.col("first").alias("url"),
        F.col("second").alias("caption"),
        base_name("path").alias("file_name"),
    )
    keyed = written_table(keyed)
    status = download_keyed(keyed, folder, **fetch)
    return status.join(keyed.select("key", "file_name"), "key")


def embed_tars(
    spark: SparkSession,
    tars: str,
    folder: str,
    make_model: Callable[[], Callable[[list[bytes]], np.ndarray]],
    dim: int,
    num_shards: int,
    batch_size: int = 256,
) -> DataFrame:
    """Embed every image of the tars in ``tars`` and write row-aligned file pairs below ``folder``.

    The pairs are ``img_emb/img_emb_<n>.npy`` and ``metadata/metadata_<n>.parquet``
    (``image_path, caption, url``), the input of the reorder.  ``make_model()``
    is called once in each Python worker and returns ``encode(images) -> (n, dim) array``.
    The vectors are written as a table first, so the model runs once for each
    image.  Returns a row per pair: ``new_shard, n_rows``.
    """
    samples = read_tar_shards(spark, tars).where("image is not null")
    embedded = embed_batches(samples, make_model, batch_size, dim)
    rows = written_table(embedded.select(F.col("key").alias("image_path"), "caption", "url", "embedding"))
    return write_embedding_dataset(rows, folder, num_shards, ["image_path"], dim)


class NotAligned(RuntimeError):
    """Written embedding files differ from the inference files they were made from."""


def download_and_align(
    spark: SparkSession,
    url_list: str,
    folder: str,
    make_model: Callable[[], Callable[[list[bytes]], np.ndarray]],
    dim: int,
    num_shards: int,
    samples_per_shard: int = 100_000,
    shard_width: int = 5,
    batch_size: int = 256,
    **fetch: object,
) -> ReorderResult:
    """From a CSV list to embeddings aligned with its tars: download, embed, reorder and verify.

    Writes ``folder/download``, ``folder/inference`` and ``folder/img_emb``; each
    step reads only the files of the one before.  Raises :class:`NotAligned` if a
    vector is not at its key's slot.
    """
    download_images(spark, url_list, f"{folder}/download", samples_per_shard=samples_per_shard, shard_width=shard_width, **fetch)
    embed_tars(spark, f"{folder}/download/tars", f"{folder}/inference", make_model, dim, num_shards, batch_size)
    inference = f"{folder}/inference/img_emb", f"{folder}/inference/metadata"
    index_width = len(str(samples_per_shard - 1))
    result = reorder_embeddings(spark, f"{folder}/img_emb", *inference, index_width, dim=dim)
    wrong = verify_folders(spark, *inference, f"{folder}/img_emb", index_width, shard_width).where("reason != 'nan'")
    if (n := wrong.count()):
        raise NotAligned(f"{n} vectors are not at their slots, such as {wrong.first()}")
    return result
