"""Reading and writing an inference output: ``img_emb/*.npy`` beside ``metadata/*.parquet``.

Row ``r`` of ``img_emb_<n>.npy`` and row ``r`` of ``metadata_<n>.parquet``
describe the same sample.  The reader turns both folders into the three
DataFrames of :class:`~shardalign.plans.dataset.InferenceOutput`; the writer
lays out rows as new file pairs, the input layout the reorder expects.
"""

from __future__ import annotations

import uuid
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.plans.dataset import InferenceOutput
from shardalign.session import written_table
from shardalign.sources.listing import list_folder
from shardalign.sources.npy import _filesystem, array_kind, header_bytes, prepare_output_folder, read_npy, read_npy_headers, staging_folder


def _folder_name(folder: str) -> str:
    return folder.rstrip("/").rsplit("/", 1)[-1]


def read_metadata_files(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of the Parquet files at ``path`` (a folder or one file) tagged with base name and physical row position.

    ``row_pos`` is the row's position in its file (``_metadata.row_index``), which
    stays right when a file is split across tasks and ignores any saved pandas
    index.  The key column is ``image_path``, or ``key`` when that is absent.
    """
    try:
        df = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], "file_name string, row_pos bigint, image_path string")
        raise
    from shardalign.operators.keys import resolve_key

    df = resolve_key(df)
    carried = [c for c in (columns if columns is not None else df.columns) if c not in ("file_name", "row_pos", "image_path")]
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.row_index").alias("row_pos"),
        "image_path",
        *carried,
    )


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows of every ``*.parquet`` in ``folder`` with base name and position."""
    return read_metadata_files(spark, folder)


HEADS = "file_name string, n_rows bigint, dim bigint, shape array<bigint>, dtype string"


def _header_table(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per ``.npy`` file from its header: ``file_name, n_rows, dim, shape, dtype`` (kept as a table).

    ``shape`` is that of one row and ``dim`` its number of elements.
    """
    heads = read_npy_headers(spark, files).withColumn("shape", F.slice("shape", 2, 64))
    dim = F.aggregate("shape", F.lit(1).cast("bigint"), lambda a, x: a * x)
    return written_table(heads.select("file_name", "n_rows", dim.alias("dim"), "shape", "dtype"))


def _most_common(heads: DataFrame, *columns: str) -> Row | None:
    return heads.groupBy(*columns).count().orderBy(F.desc("count"), *columns).first()


def vector_width(data: InferenceOutput) -> int:
    """Elements per row recorded in the headers of the ``.npy`` files (the most common)."""
    row = _most_common(data.vector_files, "dim")
    return int(row["dim"]) if row else 0


def _inference_output(spark: SparkSession, embeddings: str, metadata: str, embeddings_dir: str, metadata_dir: str) -> InferenceOutput:
    emb, meta = list_folder(spark, embeddings, "*.npy"), list_folder(spark, metadata, "*.parquet")
    heads = _header_table(spark, emb)
    kinds = heads.agg(
        F.count_distinct("dtype").alias("n"), F.min("dtype").alias("dtype"), F.coalesce(F.bool_or(F.col("dtype").endswith("f8")), F.lit(False)).alias("double")
    ).first()
    dtype = np.dtype(kinds["dtype"]).name if kinds["n"] == 1 else None
    shape = _most_common(heads, "shape")
    return InferenceOutput(
        files=emb.unionByName(meta),
        metadata=read_metadata_files(spark, metadata),
        vectors=read_npy(spark, emb, "double" if kinds["double"] else "float", dtype=dtype, shape=shape and tuple(shape["shape"])),
        embeddings_dir=embeddings_dir,
        metadata_dir=metadata_dir,
        vector_files=heads,
    )


def read_inference_output(spark: SparkSession, embeddings_folder: str, metadata_folder: str) -> InferenceOutput:
    """Both folders as an :class:`InferenceOutput`.

    Files are listed, and their headers read, as tables.  The element type is
    double when any file holds float64, else float (float16 is widened exactly).
    The source's dtype, if it is the same everywhere, and the shape of a row are
    noted in the metadata of ``embedding`` for the writer.
    """
    return _inference_output(spark, embeddings_folder, metadata_folder, _folder_name(embeddings_folder), _folder_name(metadata_folder))


def read_pair(spark: SparkSession, embedding_file: str, metadata_file: str) -> InferenceOutput:
    """A single embedding file and its metadata file as an :class:`InferenceOutput`."""
    folders = (_folder_name(path.rsplit("/", 1)[0]) for path in (embedding_file, metadata_file))
    return _inference_output(spark, embedding_file, metadata_file, *folders)


# ---------------------------------------------------------------------------
# Writer


def _pair_writer(root_uri: str, shape: tuple[int, ...], dtype: str, meta_cols: list[str], staging: str, number_width: int):
    np_dtype, dim = np.dtype(dtype), int(np.prod(shape, dtype=np.int64))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(root_uri)
        tmp = f"{staging}/{uuid.uuid4().hex}"
        made = False
        done = {"new_shard": [], "n_rows": []}
        cur = {"shard": None}

        def close():
            if cur["shard"] is None:
                return
            cur["npy"].close()
            cur["pq"].close()
            cur["pq_stream"].close()
            if cur["written"] != cur["n"]:
                raise ValueError(f"new shard {cur['shard']}: wrote {cur['written']} of {cur['n']} rows")
            filesystem.move(cur["npy_tmp"], f"{root}/img_emb/img_emb_{cur['number']}.npy")
            filesystem.move(cur["pq_tmp"], f"{root}/metadata/metadata_{cur['number']}.parquet")
            done["new_shard"].append(cur["shard"])
            done["n_rows"].append(cur["n"])
            cur["shard"] = None

        try:
            for b in batches:
                if b.num_rows == 0:
                    continue
                shards = b.column("new_shard").to_numpy()
                cuts = np.flatnonzero(np.diff(shards)) + 1
                for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(shards)]):
                    part = b.slice(int(lo), int(hi - lo))
                    shard = int(shards[lo])
                    if cur["shard"] != shard:
                        close()
                        if not made:
                            filesystem.create_dir(tmp, recursive=True)
                            made = True
                        n = int(part.column("_n")[0].as_py())
                        npy_tmp, pq_tmp = f"{tmp}/img_emb_{shard}.npy", f"{tmp}/metadata_{shard}.parquet"
                        npy = filesystem.open_output_stream(npy_tmp)
                        npy.write(header_bytes(n, shape, np_dtype))
                        meta_table = part.select(meta_cols)
                        pq_stream = filesystem.open_output_stream(pq_tmp)
                        writer = pq.ParquetWriter(pq_stream, meta_table.schema)
                        cur.update(shard=shard, number=str(shard).zfill(number_width), n=n, npy=npy, pq=writer, pq_stream=pq_stream, npy_tmp=npy_tmp, pq_tmp=pq_tmp, written=0)
                    emb = part.column("embedding")
                    values = np.asarray(emb.flatten().to_numpy(zero_copy_only=False), dtype=np_dtype)
                    if values.size != part.num_rows * dim:
                        raise ValueError(f"new shard {shard}: a vector does not have {dim} elements")
                    cur["npy"].write(values.tobytes())
                    cur["pq"].write_batch(part.select(meta_cols))
                    cur["written"] += part.num_rows
            close()
        finally:
            # A task that fails leaves no partial file either.
            if made:
                filesystem.delete_dir(tmp)
        yield pa.RecordBatch.from_pydict(done, schema=pa.schema([("new_shard", pa.int64()), ("n_rows", pa.int64())]))

    return write


def write_embedding_pairs(
    rows: DataFrame,
    folder: str,
    order_cols: list[str],
    dim: int,
    meta_cols: list[str] = ("image_path", "caption", "url"),
    dtype: str | None = None,
    overwrite: bool = False,
    shape: tuple[int, ...] | None = None,
    number_width: int = 1,
) -> DataFrame:
    """Write the rows of each ``new_shard`` as a row-aligned pair ``img_emb/img_emb_<n>.npy`` and
    ``metadata/metadata_<n>.parquet`` under ``folder``, in the order of ``order_cols``.

    One pass writes both files of a shard from the same Arrow batches, so vector
    row ``r`` and metadata row ``r`` are always the same input row.  ``dtype`` and
    ``shape`` (of one row) default to what the metadata of ``embedding`` say.
    Numbers in file names have at least ``number_width`` digits.
    Returns one row per written shard: ``new_shard, n_rows``.
    """
    prepare_output_folder(folder, overwrite)
    filesystem, root = _filesystem(folder)
    filesystem.create_dir(f"{root}/img_emb", recursive=True)
    filesystem.create_dir(f"{root}/metadata", recursive=True)
    dtype, shape = array_kind(rows, dim, dtype, shape)
    meta_cols = list(meta_cols)
    # The rows of a shard are counted where they are written, so the input is computed once.
    n = F.count(F.lit(1)).over(Window.partitionBy("new_shard"))
    df = rows.repartition("new_shard").withColumn("_n", n)
    df = df.select("new_shard", "_n", "embedding", *meta_cols, *[c for c in order_cols if c not in meta_cols])
    df = df.sortWithinPartitions("new_shard", *order_cols)
    with staging_folder(folder) as staging:
        writer = _pair_writer(folder, shape, dtype, meta_cols, staging, number_width)
        return written_table(df.mapInArrow(writer, "new_shard bigint, n_rows bigint"))


def write_embedding_dataset(rows: DataFrame, folder: str, num_shards: int, order_cols: list[str], dim: int, **options: object) -> DataFrame:
    """Lay out rows as ``num_shards`` new file pairs under ``folder`` (see :func:`write_embedding_pairs`, also for ``options``).

    A row goes to shard ``pmod(xxhash64(order_cols), num_shards)``, which spreads
    even a hot input file evenly.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    shard = F.pmod(F.xxhash64(*order_cols), F.lit(int(num_shards))).cast("bigint")
    return write_embedding_pairs(rows.withColumn("new_shard", shard), folder, order_cols, dim, **options)
