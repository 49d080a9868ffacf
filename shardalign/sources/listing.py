"""Listing the files of a folder as a DataFrame.

Uses Spark's ``binaryFile`` source with only ``path``, ``length`` and
``modificationTime`` selected, so file contents are never read.  Spark skips
names starting with ``.`` or ``_`` (checksums, ``_SUCCESS``, ``_temporary``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """``path, size_bytes, modified_at`` of the files directly in ``folder``.

    ``glob`` keeps only matching base names (``"*.npy"``).  An empty or missing
    folder gives an empty frame.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        df = reader.load(folder)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], "path string, size_bytes bigint, modified_at timestamp")
        raise
    return df.select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def list_shard_files(spark: SparkSession, folder: str, ext: str) -> DataFrame:
    """Files of ``folder`` with extension ``ext`` and their shard numbers.

    Output: ``path, file_name, src_shard, size_bytes``.  The shard number is the
    text after the last ``_`` and before the first ``.`` of the base name.
    """
    from shardalign.functions.paths import base_name, shard_id

    files = list_folder(spark, folder, f"*.{ext.lstrip('.')}")
    return files.select("path", base_name("path").alias("file_name"), shard_id("path").alias("src_shard"), "size_bytes")
