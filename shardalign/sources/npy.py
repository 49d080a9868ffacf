"""NumPy ``.npy`` shards as DataFrames.

Reader: the files to read are themselves a DataFrame.  Each is cut into row
ranges of a target size, which are spread over the tasks like any rows; so no
list of files reaches Spark's driver, and a hot file is read by many tasks.
Rows come as ``file_name, row_pos, embedding``.

Spark's arrays have one dimension and no half precision.  Trailing dimensions
are flattened and float16 is widened to float32 (exact); the column's metadata
keep ``dtype`` and ``shape``, from which the sink restores both.  Fortran-ordered
files are read column by column.  Object arrays are rejected; nothing is ever
unpickled.

Sink: :func:`write_npy_shards` streams rows grouped by image shard, in index
order, into one ``.npy`` per shard.  Each file is written in the run's own staging
folder and renamed into place when complete.  The staging folder goes when the
job ends, so not even a killed executor leaves a partial file.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shardalign.session import dealt_out

# Target bytes of array data per read task.
TARGET_SPLIT_BYTES = 128 * 1024 * 1024
# Bytes of array data per Arrow batch yielded by a read task.
READ_BATCH_BYTES = 8 * 1024 * 1024

HEADER_SCHEMA = "path string, file_name string, n_rows bigint, shape array<bigint>, dtype string, header_bytes bigint"


@dataclass(frozen=True)
class NpyHeader:
    shape: tuple[int, ...]
    dtype: np.dtype
    offset: int
    fortran: bool = False

    @property
    def n_rows(self) -> int:
        return self.shape[0] if self.shape else 0

    @property
    def row_items(self) -> int:
        return int(np.prod(self.shape[1:], dtype=np.int64)) if len(self.shape) > 1 else 1


def parse_header(stream) -> NpyHeader:
    """Read the magic string and header of an ``.npy`` stream positioned at 0."""
    version = np.lib.format.read_magic(stream)
    if version == (1, 0):
        shape, fortran, dtype = np.lib.format.read_array_header_1_0(stream)
    elif version in ((2, 0), (3, 0)):
        shape, fortran, dtype = np.lib.format.read_array_header_2_0(stream)
    else:
        raise ValueError(f"unsupported .npy version {version}")
    if dtype.hasobject:
        raise ValueError("object arrays are not supported")
    return NpyHeader(tuple(int(s) for s in shape), dtype, stream.tell(), fortran and len(shape) > 1)


def header_bytes(n_rows: int, row_shape: tuple[int, ...], dtype: np.dtype) -> bytes:
    """The bytes of an ``.npy`` header for a C-ordered array of ``(n_rows, *row_shape)``."""
    buf = io.BytesIO()
    d = {"descr": np.lib.format.dtype_to_descr(np.dtype(dtype)), "fortran_order": False, "shape": (int(n_rows), *row_shape)}
    if len(repr(d)) < 60000:
        np.lib.format.write_array_header_1_0(buf, d)
    else:
        np.lib.format.write_array_header_2_0(buf, d)
    return buf.getvalue()


def _open_input(path: str):
    filesystem, p = _filesystem(path)
    return filesystem.open_input_file(p)


def read_rows(stream, h: NpyHeader, start: int, stop: int) -> np.ndarray:
    """Rows ``start`` to ``stop`` of an array, each flattened in C order."""
    n, size = stop - start, h.dtype.itemsize
    if not h.fortran:
        stream.seek(h.offset + start * h.row_items * size)
        return np.frombuffer(stream.read(n * h.row_items * size), h.dtype).reshape(n, h.row_items)
    columns = np.empty((h.row_items, n), h.dtype)
    for i in range(h.row_items):
        # The first index runs fastest, so a column's rows lie together.
        stream.seek(h.offset + (i * h.n_rows + start) * size)
        columns[i] = np.frombuffer(stream.read(n * size), h.dtype)
    return columns.reshape(*reversed(h.shape[1:]), n).T.reshape(n, h.row_items)


def _row_reader(element: str):
    value_type, out_dtype = (pa.float64(), np.float64) if element == "double" else (pa.float32(), np.float32)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, part, n_parts in zip(*(batch.column(c).to_pylist() for c in ("path", "part", "n_parts"))):
                with _open_input(path) as f:
                    h = parse_header(f)
                    lo, hi = h.n_rows * part // n_parts, h.n_rows * (part + 1) // n_parts
                    step = max(1, READ_BATCH_BYTES // max(1, h.row_items * h.dtype.itemsize))
                    for start in range(lo, hi, step):
                        stop = min(hi, start + step)
                        values = read_rows(f, h, start, stop).astype(out_dtype, copy=False).reshape(-1)
                        offsets = np.arange(stop - start + 1, dtype=np.int32) * h.row_items
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([path.rstrip("/").rsplit("/", 1)[-1]] * (stop - start)),
                                pa.array(np.arange(start, stop, dtype=np.int64)),
                                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=value_type)),
                            ],
                            names=["file_name", "row_pos", "embedding"],
                        )

    return read


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path in batch.column("path").to_pylist():
            with _open_input(path) as f:
                h = parse_header(f)
            rows.append((path, path.rstrip("/").rsplit("/", 1)[-1], h.n_rows, list(h.shape), h.dtype.str, h.offset))
        kinds = (pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.string(), pa.int64())
        columns = zip(*rows) if rows else [[]] * len(kinds)
        names = ["path", "file_name", "n_rows", "shape", "dtype", "header_bytes"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _file_table(spark: SparkSession, files: DataFrame | list[tuple[str, int]]) -> DataFrame:
    if isinstance(files, DataFrame):
        return files.select("path", "size_bytes")
    return spark.createDataFrame(files, "path string, size_bytes bigint")


def array_metadata(dtype: str | None, shape: tuple[int, ...] | None) -> dict:
    """What a column's metadata say about the arrays its values were read from."""
    return {k: v for k, v in (("dtype", dtype), ("shape", None if shape is None else list(shape))) if v is not None}


def read_npy(
    spark: SparkSession,
    files: DataFrame | list[tuple[str, int]],
    element: str = "float",
    split_bytes: int = TARGET_SPLIT_BYTES,
    dtype: str | None = None,
    shape: tuple[int, ...] | None = None,
) -> DataFrame:
    """Vector rows of ``files`` (``path, size_bytes``): ``file_name, row_pos, embedding``.

    ``element`` is ``float`` or ``double``.  ``dtype`` and ``shape`` (of one row) are
    noted in the metadata of ``embedding``, for a sink to restore.
    """
    n_parts = F.greatest(F.lit(1), F.ceil(F.col("size_bytes") / split_bytes)).cast("bigint")
    ranges = _file_table(spark, files).select("path", n_parts.alias("n_parts"))
    tasks = ranges.agg(F.sum("n_parts")).first()[0] or 1
    ranges = ranges.select("path", "n_parts", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_parts") - 1)).alias("part"))
    rows = dealt_out(ranges, tasks).mapInArrow(_row_reader(element), f"file_name string, row_pos bigint, embedding array<{element}>")
    return rows.select("file_name", "row_pos", F.col("embedding").alias("embedding", metadata=array_metadata(dtype, shape)))


# Files whose headers one task reads.
HEADERS_PER_TASK = 200


def read_npy_headers(spark: SparkSession, files: DataFrame | list[tuple[str, int]]) -> DataFrame:
    """One row per file: ``path, file_name, n_rows, shape, dtype, header_bytes`` from headers only."""
    table = _file_table(spark, files)
    return table.repartition(-(-max(1, table.count()) // HEADERS_PER_TASK)).mapInArrow(_read_headers, HEADER_SCHEMA)


# ---------------------------------------------------------------------------
# Sink

MANIFEST_SCHEMA = (
    "file_name string, img_shard bigint, n_rows bigint, n_filled bigint, n_vectors bigint, "
    "dim int, src_shards array<bigint>, path string, bytes bigint"
)


def _filesystem(location: str):
    """A pyarrow filesystem and path for a local path, ``file:`` URI or remote URI."""
    from pyarrow import fs as pafs

    if location.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + location[len("file:"):].lstrip("/")
    if "://" in location:
        return pafs.FileSystem.from_uri(location)
    return pafs.LocalFileSystem(), location


def prepare_output_folder(folder: str, overwrite: bool = False) -> None:
    """Create ``folder``; refuse one that already holds files unless ``overwrite``."""
    from pyarrow import fs as pafs

    filesystem, root = _filesystem(folder)
    info = filesystem.get_file_info(root)
    if info.type == pafs.FileType.File:
        raise FileExistsError(f"{folder} is a file")
    if info.type == pafs.FileType.Directory and not overwrite:
        if filesystem.get_file_info(pafs.FileSelector(root, recursive=False)):
            raise FileExistsError(f"output folder {folder} is not empty; pass overwrite=True")
    filesystem.create_dir(root, recursive=True)


@contextmanager
def staging_folder(folder: str) -> Iterator[str]:
    """A new folder below ``folder`` in which tasks write what they rename when it is complete.

    It is removed when the job ends, however it ends, with whatever killed tasks
    left in it.
    """
    filesystem, root = _filesystem(folder)
    path = f"{root}/_tmp-{uuid.uuid4().hex}"
    filesystem.create_dir(path, recursive=True)
    try:
        yield path
    finally:
        filesystem.delete_dir(path)


def _writer(folder: str, dtype: str, shape: tuple[int, ...], staging: str):
    np_dtype, dim = np.dtype(dtype), int(np.prod(shape, dtype=np.int64))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(folder)
        tmp_dir = f"{staging}/{uuid.uuid4().hex}"
        out = {k: [] for k in ("file_name", "img_shard", "n_rows", "n_filled", "n_vectors", "dim", "src_shards", "path", "bytes")}
        state = {"shard": None}

        def close():
            s = state
            if s["shard"] is None:
                return
            s["stream"].close()
            if s["written"] != s["n_rows"]:
                raise ValueError(f"shard {s['shard']}: wrote {s['written']} rows, expected {s['n_rows']}")
            final = f"{root}/{s['name']}"
            filesystem.move(s["tmp"], final)
            out["file_name"].append(s["name"])
            out["img_shard"].append(s["shard"])
            out["n_rows"].append(s["n_rows"])
            out["n_filled"].append(s["filled"])
            out["n_vectors"].append(s["n_rows"] - s["filled"])
            out["dim"].append(dim)
            out["src_shards"].append(sorted(s["srcs"]))
            out["path"].append(final if "://" not in folder else f"{folder.rstrip('/')}/{s['name']}")
            out["bytes"].append(s["bytes"])
            state["shard"] = None

        made_tmp = False
        try:
            for b in batches:
                if b.num_rows == 0:
                    continue
                shards = b.column("img_shard").to_numpy()
                cuts = np.flatnonzero(np.diff(shards)) + 1
                for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(shards)]):
                    part = b.slice(int(lo), int(hi - lo))
                    shard = int(shards[lo])
                    if state["shard"] != shard:
                        close()
                        if not made_tmp:
                            filesystem.create_dir(tmp_dir, recursive=True)
                            made_tmp = True
                        name = part.column("file_name")[0].as_py()
                        n_rows = int(part.column("n_rows")[0].as_py())
                        tmp = f"{tmp_dir}/{name}"
                        stream = filesystem.open_output_stream(tmp)
                        head = header_bytes(n_rows, shape, np_dtype)
                        stream.write(head)
                        state.update(shard=shard, name=name, n_rows=n_rows, tmp=tmp, stream=stream, written=0, filled=0, srcs=set(), bytes=len(head))
                    idx = part.column("img_index").to_numpy()
                    expected = np.arange(state["written"], state["written"] + len(idx))
                    if not np.array_equal(idx, expected):
                        raise ValueError(f"shard {shard}: rows are not dense and in index order")
                    emb = part.column("embedding")
                    lengths = np.asarray(emb.value_lengths() if hasattr(emb, "value_lengths") else pa.compute.list_value_length(emb))
                    if (lengths != dim).any():
                        raise ValueError(f"shard {shard}: vector of length other than {dim}")
                    values = np.asarray(emb.flatten().to_numpy(zero_copy_only=False), dtype=np_dtype)
                    data = values.tobytes()
                    state["stream"].write(data)
                    state["bytes"] += len(data)
                    state["written"] += len(idx)
                    state["filled"] += int(np.asarray(part.column("is_filled").to_numpy(zero_copy_only=False)).sum())
                    srcs = part.column("src_shard").drop_null().to_numpy()
                    state["srcs"].update(int(x) for x in np.unique(srcs))
            close()
        finally:
            # A task that fails leaves no partial file either.
            if made_tmp:
                filesystem.delete_dir(tmp_dir)
        yield pa.RecordBatch.from_pydict(out, schema=_manifest_arrow_schema())

    return write


def _manifest_arrow_schema() -> pa.Schema:
    return pa.schema(
        [
            ("file_name", pa.string()),
            ("img_shard", pa.int64()),
            ("n_rows", pa.int64()),
            ("n_filled", pa.int64()),
            ("n_vectors", pa.int64()),
            ("dim", pa.int32()),
            ("src_shards", pa.list_(pa.int64())),
            ("path", pa.string()),
            ("bytes", pa.int64()),
        ]
    )


def array_kind(
    rows: DataFrame, dim: int, dtype: str | None = None, shape: tuple[int, ...] | None = None
) -> tuple[str, tuple[int, ...]]:
    """Element type and row shape of the arrays to write ``embedding`` to; the shape must have ``dim`` elements."""
    field = rows.schema["embedding"]
    double = isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, DoubleType)
    dtype = dtype or field.metadata.get("dtype") or ("float64" if double else "float32")
    shape = tuple(shape or field.metadata.get("shape") or ())
    return dtype, shape if int(np.prod(shape, dtype=np.int64)) == int(dim) and shape else (int(dim),)


def write_npy_shards(
    slots: DataFrame,
    folder: str,
    manifest_folder: str,
    dim: int,
    dtype: str | None = None,
    overwrite: bool = False,
    shape: tuple[int, ...] | None = None,
) -> DataFrame:
    """Write one dense ``.npy`` per image shard and return the manifest of written files.

    ``slots`` has ``img_shard, img_index, file_name, is_filled, src_shard,
    embedding, n_rows`` with every slot 0..n_rows-1 present (as made by
    :func:`~shardalign.operators.align.fill_gaps`).  Rows are clustered by image
    shard and sorted by index within each partition, then streamed; a task holds
    one batch at a time, never a whole shard.

    ``dtype`` and ``shape`` (of one row) default to what the metadata of
    ``embedding`` say, else to its element type and ``(dim,)``.

    The manifest (one row per file) is written as a Parquet table to
    ``manifest_folder`` in the same job, and the returned DataFrame reads it, so
    evaluating the result again never rewrites the files.
    """
    dtype, shape = array_kind(slots, dim, dtype, shape)
    prepare_output_folder(folder, overwrite)
    cols = ["img_shard", "img_index", "file_name", "is_filled", "src_shard", "embedding", "n_rows"]
    ordered = slots.select(*cols).repartition("img_shard").sortWithinPartitions("img_shard", "img_index")
    with staging_folder(folder) as staging:
        manifest = ordered.mapInArrow(_writer(folder, dtype, shape, staging), MANIFEST_SCHEMA)
        manifest.write.mode("errorifexists").parquet(manifest_folder)
    return slots.sparkSession.read.parquet(manifest_folder)


def read_npy_folder(spark: SparkSession, folder: str, element: str = "float") -> DataFrame:
    """Rows of every ``*.npy`` directly in ``folder`` (hidden and ``_`` names are skipped)."""
    from shardalign.sources.listing import list_folder

    return read_npy(spark, list_folder(spark, folder, "*.npy"), element)


__all__ = [
    "NpyHeader",
    "header_bytes",
    "parse_header",
    "prepare_output_folder",
    "read_npy",
    "read_npy_folder",
    "read_npy_headers",
    "staging_folder",
    "write_npy_shards",
]
