"""A first look at a metadata folder: example keys of every file, to read off the key widths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.operators.keys import example_keys
from shardalign.session import written_table
from shardalign.sources.listing import list_shard_files
from shardalign.sources.npy import _filesystem


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key column and number of rows of each file, from its Parquet footer."""
    for batch in batches:
        key_columns, n_rows = [], []
        for path in batch.column("path").to_pylist():
            filesystem, location = _filesystem(path)
            with filesystem.open_input_file(location) as file:
                footer = pq.ParquetFile(file)
                names = footer.schema_arrow.names
                key_columns.append(next((c for c in ("image_path", "key") if c in names), None))
                n_rows.append(footer.metadata.num_rows)
        columns = [batch.column("file_name"), batch.column("src_shard"), pa.array(key_columns, pa.string()), pa.array(n_rows, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["file_name", "src_shard", "key_column", "n_rows"])


def preview_metadata_folder(spark: SparkSession, folder: str, n: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``n`` random keys of every ``*.parquet`` file in ``folder``.

    Output: ``file_name, src_shard, key_column, n_rows, example_keys``.  The keys
    stand in ``image_path``, or in ``key`` where a file has no ``image_path``;
    files of both kinds may lie side by side.  Keys are strings and are shown as
    stored, nulls included.  The same ``seed`` draws the same rows.  A file with
    neither column raises ``ValueError`` with its name.
    """
    listed = list_shard_files(spark, folder, "parquet").select("path", "file_name", "src_shard")
    files = written_table(listed.mapInArrow(_footers, "file_name string, src_shard bigint, key_column string, n_rows bigint"))
    without = [r.file_name for r in files.where("key_column is null").select("file_name").orderBy("file_name").limit(20).collect()]
    if without:
        raise ValueError(f"neither an image_path nor a key column in: {', '.join(without)}")
    if files.isEmpty():
        return files.withColumn("example_keys", F.array().cast("array<string>"))
    rows = spark.read.schema("image_path string, key string").option("pathGlobFilter", "*.parquet").parquet(folder)
    rows = rows.select("*", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("src_row"))
    key = F.when(F.col("key_column") == "image_path", F.col("image_path")).otherwise(F.col("key"))
    # The file's name stands for its shard number here: two names can hold the same number.
    keyed = rows.join(files, "file_name").select(F.col("file_name").alias("src_shard"), "src_row", key.alias("image_path"))
    drawn = example_keys(keyed, n, seed).groupBy(F.col("src_shard").alias("file_name"))
    examples = drawn.agg(F.sort_array(F.collect_list(F.struct("src_row", "image_path")))["image_path"].alias("example_keys"))
    shown = F.coalesce("example_keys", F.array().cast("array<string>")).alias("example_keys")
    return files.join(examples, "file_name", "left").select("file_name", "src_shard", "key_column", "n_rows", shown)
