"""Loading the tables of a dataset folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).  The
inference output is described by three of them: ``emb_files`` (the listing of the
two output folders), ``emb_metadata`` (metadata rows by file and position) and
``emb_vectors`` (vector rows by file and position).  Downloads are in
``image_samples`` and ``url_list``; job timings in ``stage_log`` and ``runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
