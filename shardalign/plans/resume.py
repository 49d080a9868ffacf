"""Finishing the output folder of a stopped reorder run.

A stopped run leaves complete files, perhaps files cut short, and temporary
folders of the attempts that were running.  The restart plans the same
reorder, and keeps an existing output file only when its size is exactly
what the plan writes and every input pair that feeds it was finished by the
stopped run (a spanning image shard written before all its pairs were done
would otherwise stay stale).  Every other image shard is rewritten under a
temporary name and renamed over whatever is there, so a partial file is
replaced atomically.  The folder then holds what an uninterrupted run writes.

Files the plan does not name and temporary entries of the stopped run were
not made by this run, so they are reported, not removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import plan_reorder
from shardalign.session import new_scratch_folder
from shardalign.sources.listing import list_folder
from shardalign.sources.npy import header_bytes, write_npy_shards


@dataclass(frozen=True)
class ResumeResult:
    """``files``: per planned file, whether it was kept or rewritten.  ``status``:
    per pair.  ``leftovers``: entries of the folder this run did not make and
    the plan does not name (temporary folders, stale files)."""

    output_folder: str
    files: DataFrame
    status: DataFrame
    leftovers: DataFrame


def expected_size(n_rows: F.Column, dim: int, dtype: str = "float32") -> F.Column:
    """Bytes of a dense ``.npy`` of ``n_rows`` rows: its header plus the data."""
    itemsize = np.dtype(dtype).itemsize

    @F.pandas_udf("bigint")
    def header_len(n: pd.Series) -> pd.Series:
        return n.map(lambda k: len(header_bytes(int(k), (int(dim),), np.dtype(dtype))))

    return header_len(n_rows) + n_rows * F.lit(int(dim) * itemsize)


def resume_reorder(
    data: InferenceOutput,
    output_folder: str,
    done_pairs: DataFrame,
    index_width: int = 4,
    output_shard_width: int = 6,
    dim: int = 64,
    dtype: str = "float32",
) -> ResumeResult:
    """Complete ``output_folder`` after a stopped run that finished the pairs in ``done_pairs`` (``src_shard``)."""
    spark = data.files.sparkSession
    plan = plan_reorder(data, index_width, output_shard_width, dim, on_error="skip")
    done = done_pairs.select("src_shard").distinct().withColumn("_done", F.lit(True))
    present = list_folder(spark, output_folder).select(
        F.substring_index("path", "/", -1).alias("file_name"), F.col("size_bytes").alias("present_bytes")
    )
    planned = plan.manifest.select("file_name", "img_shard", "n_rows", "src_shards")
    feeds = planned.select("file_name", F.explode("src_shards").alias("src_shard")).join(done, "src_shard", "left")
    undone = feeds.groupBy("file_name").agg(F.count(F.when(F.col("_done").isNull(), 1)).alias("_n_undone"))
    f = planned.join(present, "file_name", "left").join(undone, "file_name", "left")
    fed_by_done = F.coalesce(F.col("_n_undone"), F.lit(0)) == 0
    keep = F.coalesce((F.col("present_bytes") == expected_size(F.col("n_rows"), dim, dtype)) & fed_by_done, F.lit(False))
    files = f.select("file_name", "img_shard", "n_rows", "present_bytes", keep.alias("kept"))
    work = new_scratch_folder(spark, "resume")
    files.write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")
    redo = files.filter(~F.col("kept")).select("img_shard")
    slots = plan.slots.join(redo, "img_shard", "left_semi")
    write_npy_shards(slots, output_folder, f"{work}/manifest", dim, dtype=dtype, overwrite=True)
    named = files.select("file_name")
    stale = list_folder(spark, output_folder).select(F.substring_index("path", "/", -1).alias("file_name")).join(
        named, "file_name", "left_anti"
    )
    hidden = spark.createDataFrame([(n,) for n in _hidden_entries(output_folder)], "file_name string")
    return ResumeResult(output_folder, files, plan.status, stale.unionByName(hidden))


def _hidden_entries(folder: str) -> list[str]:
    """Names in ``folder`` starting with ``_`` or ``.`` (temporary folders of attempts, markers).

    Spark's file listing skips such names, so they are listed here directly.
    """
    from pyarrow import fs as pafs

    from shardalign.sources.npy import _filesystem

    filesystem, root = _filesystem(folder)
    entries = filesystem.get_file_info(pafs.FileSelector(root, recursive=False, allow_not_found=True))
    return sorted(e.base_name for e in entries if e.base_name.startswith(("_", ".")))
