"""Repair of a reordered output: embed the downloaded images whose slots hold no vector.

Inference loses images, and a reorder leaves out the pairs it finds invalid; both
leave zeros where a downloaded image has its slot.  The repair finds these slots
from keys alone, reads and embeds only their images, and replaces the files that
change as a whole.  All other files stay as they are.

New files are complete before the first one is moved into place, so a run that
fails while it writes has changed nothing.  One that stops while it moves them has
replaced some files whole; the next repair finds the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.keys import is_digits
from shardalign.functions.paths import base_name, shard_id
from shardalign.operators.align import fill_gaps, split_keys
from shardalign.operators.ingest import embed_batches
from shardalign.operators.samples import current_samples, successful
from shardalign.session import bounded_broadcast, new_scratch_folder, written_table
from shardalign.sources.listing import list_folder
from shardalign.sources.npy import _filesystem, read_npy, read_npy_headers, staging_folder, write_npy_shards

SLOT = ["img_shard", "img_index"]


@dataclass(frozen=True)
class Backfill:
    """What a repair put in place.

    ``report``: one row per replaced or new file, ``file_name, img_shard, n_rows,
    n_backfilled``.  ``slots``: the slots that got a vector (``img_shard,
    img_index``).
    """

    report: DataFrame
    slots: DataFrame


def reordered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The embedding files of a reordered output: ``path, size_bytes, file_name, img_shard``."""
    files = list_folder(spark, folder, "*.npy")
    return written_table(files.select("path", "size_bytes", base_name("path").alias("file_name"), shard_id("path").alias("img_shard")))


def reordered_vectors(files: DataFrame, element: str = "float") -> DataFrame:
    """``img_shard, img_index, file_name, embedding`` of every row of ``files``."""
    rows = read_npy(files.sparkSession, files, element).withColumnRenamed("row_pos", "img_index")
    return rows.join(files.select("file_name", "img_shard"), "file_name").select(*SLOT, "file_name", "embedding")


def lost_slots(log: DataFrame, placed: DataFrame, index_width: int = 4, shard_width: int = 5) -> DataFrame:
    """Downloaded images without a placed vector: ``key, img_shard, img_index``.

    ``log`` is the download log, of which each key's latest attempt counts, and
    ``placed`` the slots of all placed vectors.  Keys of another length than
    ``shard_width + index_width`` digits name no slot.
    """
    whole_key = is_digits(F.col("key")) & (F.length("key") == shard_width + index_width)
    keys = successful(current_samples(log, image="digest")).where(whole_key).select("key")
    return split_keys(keys, index_width, "key").join(placed.select(*SLOT).distinct(), SLOT, "left_anti")


def move_files(staged: str, folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that moves each row's ``file_name`` from ``staged`` into ``folder``, in place of a file of that name."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        (filesystem, source), (_, target) = _filesystem(staged), _filesystem(folder)
        for batch in batches:
            for name in batch.column("file_name").to_pylist():
                # A repeated task finds the files that its first attempt has moved gone.
                if filesystem.get_file_info(f"{source}/{name}").type != pafs.FileType.NotFound:
                    filesystem.move(f"{source}/{name}", f"{target}/{name}")
            yield batch

    return move


def backfill_lost_vectors(
    spark: SparkSession,
    folder: str,
    log: DataFrame,
    placed: DataFrame,
    make_model: Callable[[], Callable[[list[bytes]], np.ndarray]],
    dim: int,
    index_width: int = 4,
    shard_width: int = 5,
    output_shard_width: int = 6,
    batch_size: int = 256,
) -> Backfill:
    """Put the missing vectors of downloaded images into the reordered files in ``folder``.

    ``log`` is the download log with its images, and ``placed`` holds the slots
    of the vectors that the reorder placed (``plan_reorder(...).placed``), since a
    real vector of zeros looks like a filler in the files.  ``make_model`` is as in
    :func:`~shardalign.operators.ingest.embed_batches`.

    Files keep their element type and row shape.  They grow where a lost image lies
    beyond their end, and image shards without a file get one.  Slots that an earlier repair
    has filled are left alone, so repairing again changes nothing; only an image
    whose vector is all zeros is embedded again, with the same result.
    """
    files = reordered_files(spark, folder)
    sample = read_npy_headers(spark, written_table(files.limit(1))).first()
    dtype, shape = (sample.dtype, tuple(sample["shape"][1:])) if sample else ("float32", (int(dim),))
    element = "double" if np.dtype(dtype) == np.float64 else "float"

    lost = written_table(lost_slots(log, placed, index_width, shard_width))
    concerned = written_table(files.join(lost.select("img_shard").distinct(), "img_shard", "left_semi"))
    filled = reordered_vectors(concerned, element).where(F.exists("embedding", lambda x: x != 0)).select(*SLOT)
    lost = written_table(lost.join(filled, SLOT, "left_anti"))

    # Only the attempts of lost keys have their images read and compared.
    attempts = log.join(bounded_broadcast(lost.select("key")), "key", "left_semi")
    images = split_keys(successful(current_samples(attempts)).select("key", "image"), index_width, "key")
    vectors = F.col("embedding").cast(f"array<{element}>").alias("embedding")
    new = written_table(embed_batches(images, make_model, batch_size, dim).select(*SLOT, vectors))

    changed = written_table(concerned.join(new.select("img_shard").distinct(), "img_shard", "left_semi"))
    # Of two rows for a slot the lower source stays: the new vector, not the file's filler.
    old = reordered_vectors(changed, element).select(*SLOT, F.lit(1).cast("bigint").alias("src_shard"), "embedding")
    both = new.select(*SLOT, F.lit(0).cast("bigint").alias("src_shard"), "embedding").unionByName(old)
    rows = both.withColumn("src_row", F.lit(0).cast("bigint"))
    slots = fill_gaps(rows, dim, new.schema["embedding"].dataType.elementType, output_shard_width)
    with staging_folder(folder) as staging:
        staged = f"{folder.rstrip('/')}/{staging.rsplit('/', 1)[-1]}/complete"
        written = write_npy_shards(slots, staged, new_scratch_folder(spark, "backfill-manifest"), dim, dtype=dtype, shape=shape)
        moved = written_table(written.select("file_name", "img_shard", "n_rows").mapInArrow(move_files(staged, folder), "file_name string, img_shard bigint, n_rows bigint"))
    counts = new.groupBy("img_shard").agg(F.count(F.lit(1)).alias("n_backfilled"))
    return Backfill(moved.join(counts, "img_shard").select("file_name", "img_shard", "n_rows", "n_backfilled"), new.select(*SLOT))


def slot_origins(spark: SparkSession, folder: str, placed: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Every slot of a repaired output with its vector and ``origin``: ``reordered``, ``backfilled`` or ``filler``."""
    named = placed.select(*SLOT, F.lit("reordered").alias("origin")).distinct()
    named = written_table(named.unionByName(backfilled.select(*SLOT, F.lit("backfilled").alias("origin"))))
    rows = reordered_vectors(reordered_files(spark, folder)).join(named, SLOT, "left")
    return rows.select(*SLOT, "file_name", F.coalesce("origin", F.lit("filler")).alias("origin"), "embedding")
