"""Takedown of images by URL, from the tars and from the reordered vectors.

Every other sample keeps its key and its slot.  Only tars and embedding files that
hold something to remove are rewritten, each as a whole: new files are complete
before the first one is moved into place.
"""

from __future__ import annotations

import tarfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.keys import make_key
from shardalign.functions.paths import base_name
from shardalign.operators.align import fill_gaps, split_keys
from shardalign.plans.backfill import SLOT, move_files, reordered_files, reordered_vectors
from shardalign.session import bounded_broadcast, new_scratch_folder, written_table
from shardalign.sources.listing import list_folder
from shardalign.sources.npy import _filesystem, header_bytes, read_npy_headers, staging_folder, write_npy_shards

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Takedown:
    """What a takedown removed.

    ``report``: one row per removed item, ``key, item`` (``image`` or ``vector``) and the
    ``file_name`` it was in.  ``remaining``: the slots that still have a vector
    (``img_shard, img_index``).
    """

    report: DataFrame
    remaining: DataFrame


def listed_slots(urls: DataFrame, log: DataFrame, metadata: DataFrame, index_width: int = 4) -> DataFrame:
    """Slots (``img_shard, img_index``) that any row of the download log or the metadata gives a listed URL.

    URLs are compared character for character.  Keys that are not more than
    ``index_width`` digits name no slot.
    """
    named = log.select("key", "url").unionByName(metadata.select(F.col("image_path").alias("key"), "url"))
    hits = named.join(bounded_broadcast(urls.select("url").where("url IS NOT NULL").distinct()), "url", "left_semi")
    return split_keys(hits, index_width, "key").select(*SLOT).where("img_shard IS NOT NULL AND img_index IS NOT NULL").distinct()


def _copy_others(staged: str) -> Task:
    """Copy each tar to ``staged`` without the members of its row's ``keys``; a row for every key it had."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, name, keys in zip(*(batch.column(c).to_pylist() for c in ("path", "file_name", "keys"))):
                (source, old_path), (target, folder) = _filesystem(path), _filesystem(staged)
                wanted, removed = set(keys), set()
                with source.open_input_stream(old_path) as old_file, target.open_output_stream(f"{folder}/{name}") as new_file:
                    with tarfile.open(fileobj=old_file, mode="r|") as old, tarfile.open(fileobj=new_file, mode="w|") as new:
                        for member in old:
                            key = member.name.rsplit("/", 1)[-1].partition(".")[0]
                            if key in wanted:
                                removed.add(key)
                            else:
                                new.addfile(member, old.extractfile(member) if member.isfile() else None)
                            # The archive remembers every member that it has passed.
                            old.members, new.members = [], []
                yield pa.RecordBatch.from_pydict({"file_name": pa.array([name] * len(removed), pa.string()), "key": pa.array(sorted(removed), pa.string())})

    return copy


def remove_from_tars(folder: str, log: DataFrame, slots: DataFrame, index_width: int = 4) -> DataFrame:
    """Remove the samples of ``slots`` from the tars in ``folder``; returns ``file_name, key`` of what was removed.

    The download log says which tar each key is in.  Members are copied as they are, by
    one task a tar; a tar without such a sample is not touched.  One that loses
    all its samples stays as an empty tar.
    """
    spark = log.sparkSession
    keys = split_keys(log.select("tar_name", "key").distinct(), index_width, "key").join(slots, SLOT, "left_semi")
    by_tar = keys.groupBy(F.col("tar_name").alias("file_name")).agg(F.collect_set("key").alias("keys"))
    tars = written_table(list_folder(spark, folder, "*.tar").select("path", base_name("path").alias("file_name")).join(by_tar, "file_name"))
    with staging_folder(folder) as staging:
        staged = f"{folder.rstrip('/')}/{staging.rsplit('/', 1)[-1]}"
        spread = tars.select("path", "file_name", "keys").repartition(max(1, tars.count()), "file_name")
        removed = written_table(spread.mapInArrow(_copy_others(staged), "file_name string, key string"))
        written_table(removed.select("file_name").distinct().mapInArrow(move_files(staged, folder), "file_name string"))
    return removed


def _write_empty(staged: str, dtype: str, shape: tuple[int, ...]) -> Task:
    """Write a file without rows to ``staged`` for each row whose ``n_rows`` is 0."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = _filesystem(staged)
        for batch in batches:
            for name, rows in zip(batch.column("file_name").to_pylist(), batch.column("n_rows").to_pylist()):
                if rows == 0:
                    with filesystem.open_output_stream(f"{folder}/{name}") as stream:
                        stream.write(header_bytes(0, shape, np.dtype(dtype)))
            yield batch

    return write


def remove_vectors(spark: SparkSession, folder: str, placed: DataFrame, slots: DataFrame, output_shard_width: int = 6) -> DataFrame:
    """Remove the vectors of ``slots`` from the reordered files in ``folder``; returns ``file_name, img_shard, img_index``.

    ``placed`` holds the slots of all vectors in the files, those put there by a
    repair included.  A removed slot becomes a filler; files end at their last
    remaining vector.  One without vectors stays as a file of no rows.
    A removed vector that is all zeros looks like a filler and is not reported.
    """
    placed = written_table(placed.select(*SLOT).distinct())
    taken = written_table(placed.join(slots, SLOT, "left_semi"))
    remaining = placed.join(slots, SLOT, "left_anti")
    concerned = written_table(reordered_files(spark, folder).join(taken.select("img_shard").distinct(), "img_shard", "left_semi"))
    headers = written_table(read_npy_headers(spark, concerned).select("file_name", "n_rows", "shape", "dtype"))
    sample = headers.first()
    if sample is None:
        return spark.createDataFrame([], "file_name string, img_shard bigint, img_index bigint")
    dtype, shape = sample["dtype"], tuple(sample["shape"][1:])
    element = "double" if np.dtype(dtype) == np.float64 else "float"

    held = reordered_vectors(concerned, element).where(F.exists("embedding", lambda x: x != 0))
    gone = written_table(held.join(taken, SLOT, "left_semi").select("file_name", *SLOT))
    ends = remaining.groupBy("img_shard").agg((F.max("img_index") + 1).alias("end"))
    files = concerned.join(headers.select("file_name", F.col("n_rows").alias("old_rows")), "file_name").join(ends, "img_shard", "left")
    files = files.join(gone.groupBy("img_shard").agg(F.count(F.lit(1)).alias("n_gone")), "img_shard", "left").withColumn("n_rows", F.coalesce("end", F.lit(0)))
    changed = written_table(files.where("n_gone > 0 OR n_rows < old_rows").select("path", "size_bytes", "file_name", "img_shard", "n_rows"))

    rows = reordered_vectors(changed, element).join(remaining, SLOT, "left_semi")
    source = F.lit(0).cast("bigint")
    dim = int(np.prod(shape, dtype=np.int64))
    dense = fill_gaps(rows.select(*SLOT, source.alias("src_shard"), source.alias("src_row"), "embedding"), dim, rows.schema["embedding"].dataType.elementType, output_shard_width)
    with staging_folder(folder) as staging:
        staged = f"{folder.rstrip('/')}/{staging.rsplit('/', 1)[-1]}/complete"
        write_npy_shards(dense, staged, new_scratch_folder(spark, "takedown-manifest"), dim, dtype=dtype, shape=shape)
        names = changed.select("file_name", "n_rows")
        whole = names.mapInArrow(_write_empty(staged, dtype, shape), names.schema)
        written_table(whole.mapInArrow(move_files(staged, folder), names.schema))
    return gone


def remove_urls(
    urls: DataFrame, log: DataFrame, metadata: DataFrame, placed: DataFrame, tars: str, vectors: str, index_width: int = 4, shard_width: int = 5
) -> Takedown:
    """Remove the images of the listed URLs from the folder ``tars`` and their vectors from the folder ``vectors``.

    ``urls`` has a column ``url``.  ``log`` is the download log and ``metadata`` the
    inference output's (``image_path, url``): a slot goes if any row of either gives it a
    listed URL.  ``placed`` is as in :func:`remove_vectors`.  Removing the
    same list again changes nothing.
    """
    slots = written_table(listed_slots(urls, log, metadata, index_width))
    images = remove_from_tars(tars, log, slots, index_width).select("key", F.lit("image").alias("item"), "file_name")
    gone = remove_vectors(log.sparkSession, vectors, placed, slots)
    keys = gone.select(make_key("img_shard", "img_index", shard_width, index_width).alias("key"), F.lit("vector").alias("item"), "file_name")
    return Takedown(images.unionByName(keys), written_table(placed.select(*SLOT).distinct().join(slots, SLOT, "left_anti")))


def remaining_slots(spark: SparkSession, folder: str, remaining: DataFrame) -> DataFrame:
    """Every slot of the reordered files in ``folder``; ``is_filled`` where no vector of ``remaining`` stands."""
    named = remaining.select(*SLOT, F.lit(False).alias("is_filled"))
    rows = reordered_vectors(reordered_files(spark, folder)).join(named, SLOT, "left")
    return rows.select(*SLOT, "file_name", F.coalesce("is_filled", F.lit(True)).alias("is_filled"), "embedding")
