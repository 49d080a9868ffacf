"""Reordering as inference output arrives.

The folder listing is read as a stream.  Each micro-batch appends its entries
to a listing ledger and finds the pairs that became complete (both files
listed) and have not been handled yet.  Those pairs are validated and their
status appended to a status table, and a narrow table records which image
shards each valid pair feeds.  The image shards the new pairs touch are then
rebuilt from the valid pairs that feed them: the slot rows of those shards
replace their partitions of a slot table (dynamic partition overwrite), and
their ``.npy`` files are rewritten from it under temporary names and renamed
over the old ones.  Shards no new pair touches, and pairs that feed none of
them, are left alone, so a batch costs in proportion to what it changes.

The stream checkpoint and every table live in one work folder on shared
storage.  After a restart the status table tells which pairs earlier batches
finished.  The stopped batch runs again as a whole and replaces what it wrote,
so no pair is skipped or handled twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.operators.align import attach_vectors, fill_gaps, keep_first, placed_keys
from shardalign.operators.pairs import pair_shards, pair_status
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import element_type_of
from shardalign.session import written_table
from shardalign.sources.npy import write_npy_shards
from shardalign.streaming.monitors import run_available

SLOT_COLUMNS = ["img_shard", "img_index", "file_name", "is_filled", "src_shard", "src_row", "embedding"]
STATUS_SCHEMA = "src_shard bigint, n_metadata bigint, n_vectors bigint, success boolean, reason string, batch_id bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


def incremental_reorder(
    listing_stream: DataFrame,
    metadata: DataFrame,
    vectors: DataFrame,
    work: str,
    output_folder: str,
    index_width: int = 4,
    output_shard_width: int = 6,
    dim: int = 64,
) -> DataFrame:
    """Run the stream to its end and return the slot table (one row per written slot).

    ``listing_stream`` has ``path, size_bytes, modified_at``; ``metadata`` and
    ``vectors`` are the rows of the files it names, as in
    :class:`~shardalign.plans.dataset.InferenceOutput`.  Invalid pairs are
    skipped and kept in the status table at ``<work>/status``.
    """
    work = work.rstrip("/")
    listing_path, status_path, slots_path = f"{work}/listing", f"{work}/status", f"{work}/slots"
    feeds_path = f"{work}/feeds"
    element = element_type_of(vectors)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("path", "size_bytes", "modified_at").write.mode("append").parquet(listing_path)
        listing = spark.read.parquet(listing_path).distinct()
        listed = InferenceOutput(files=listing, metadata=metadata, vectors=vectors).listed()
        paired = pair_shards(listed).filter(F.col("status") == "paired").select("src_shard")
        # Rows of this very batch are left from a run of it that failed.
        done = _read_or_empty(spark, status_path, STATUS_SCHEMA).filter(F.col("batch_id") != int(batch_id)).select("src_shard")
        new_pairs = written_table(paired.join(done, "src_shard", "left_anti"))
        if new_pairs.isEmpty():
            return
        new_listed = written_table(listed.join(new_pairs, "src_shard", "left_semi"))
        status = written_table(pair_status(metadata, vectors, new_listed, index_width, dim))
        status.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("append").parquet(status_path)
        # Which image shards each new valid pair places keys into (narrow, kept as a table).
        feeds_new = placed_keys(metadata, new_listed, status, index_width).select("src_shard", "img_shard").distinct()
        feeds_new.write.mode("append").parquet(feeds_path)
        feeds = spark.read.parquet(feeds_path)
        touched = feeds.join(new_pairs, "src_shard", "left_semi").select("img_shard").distinct()
        # Only the pairs that feed a touched shard are read again.
        feeding = feeds.join(touched, "img_shard", "left_semi").select("src_shard").distinct()
        all_status = written_table(spark.read.parquet(status_path).drop("batch_id").distinct())
        done_listed = written_table(listed.join(feeding, "src_shard", "left_semi"))
        placed = placed_keys(metadata, done_listed, all_status, index_width).join(touched, "img_shard", "left_semi")
        slots = fill_gaps(attach_vectors(keep_first(placed), vectors, done_listed), dim, element, output_shard_width)
        (
            slots.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("img_shard")
            .parquet(slots_path)
        )
        rewritten = spark.read.parquet(slots_path).join(touched, "img_shard", "left_semi")
        rewritten = rewritten.withColumn("img_shard", F.col("img_shard").cast("bigint"))
        write_npy_shards(rewritten, output_folder, f"{work}/manifest-{batch_id}-{uuid.uuid4().hex}", dim, overwrite=True)

    run_available(listing_stream, handle, f"{work}/checkpoint")
    spark = listing_stream.sparkSession
    slots = _read_or_empty(spark, slots_path, "img_shard bigint, img_index bigint, file_name string, is_filled boolean, "
                           "src_shard bigint, src_row bigint, embedding array<float>, n_rows bigint")
    return slots.withColumn("img_shard", F.col("img_shard").cast("bigint")).select(*SLOT_COLUMNS)


def pair_status_table(spark: SparkSession, work: str) -> DataFrame:
    """Per-pair status kept by :func:`incremental_reorder`, with the batch that handled each pair."""
    return _read_or_empty(spark, f"{work.rstrip('/')}/status", STATUS_SCHEMA).distinct()
