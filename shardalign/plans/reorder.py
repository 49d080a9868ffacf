"""The reorder job: from an inference output to one dense file per image shard.

Steps:

1. Find the data files of both folders and pair them by shard number; a number
   in one folder only, or twice in a folder, stops the job before any write.
2. Optionally keep only the first ``limit`` pairs in numeric order.
3. Validate every pair (row counts, positions, keys, vector length) from narrow
   columns.  Invalid pairs fail the job, or with ``on_error="skip"`` are left
   out and reported.
4. Split the keys of valid pairs into ``(img_shard, img_index)``.
5. Join each key to the vector at its position; broadcast the narrow key side
   when a count shows it is small, else a shuffle join on the unique position.
6. Shuffle once on ``img_shard``; drop repeated slots (lowest source wins) and
   emit zero fillers for every gap, after the shuffle.
7. Stream each image shard into ``img_emb_<shard>.npy``, row ``i`` is slot ``i``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shardalign.operators.align import (
    KEY_BROADCAST_ROWS,
    attach_vectors,
    dropped_duplicates,
    fill_gaps,
    keep_first,
    placed_keys,
    reorder_manifest,
)
from shardalign.operators.pairs import (
    PairingError,
    pair_shards,
    pair_status,
    require_paired,
)
from shardalign.plans.dataset import InferenceOutput
from shardalign.session import bounded_broadcast, new_scratch_folder, written_table

ON_ERROR = ("fail", "skip")


class InvalidPairs(PairingError):
    """Some input pairs cannot be reordered and ``on_error`` is ``"fail"``.

    ``pairs`` lists the shard number and the reason of each.
    """

    def __init__(self, pairs: list[tuple[int, str]]):
        self.pairs = pairs
        super().__init__(f"{len(pairs)} invalid input pairs ({', '.join(f'{shard}: {reason}' for shard, reason in pairs)})")


class RepeatedKeys(ValueError):
    """A sample key is placed by more than one row and ``on_duplicate`` is ``"error"``."""


ON_DUPLICATE = ("error", "first")


def check_duplicates(plan: "ReorderPlan", on_duplicate: str) -> None:
    """Raise :class:`RepeatedKeys` when ``on_duplicate`` is ``"error"`` and a slot is placed twice.

    ``"first"`` keeps the lowest ``(src_shard, src_row)`` of a repeated slot.
    Only a few of the repeated keys reach the driver, for the message.
    """
    if on_duplicate not in ON_DUPLICATE:
        raise ValueError(f"on_duplicate must be one of {ON_DUPLICATE}")
    if on_duplicate == "error":
        some = plan.dropped.select("image_path", "src_shard", "src_row").limit(10).collect()
        if some:
            detail = ", ".join(f"{r.image_path!r} (pair {r.src_shard}, row {r.src_row})" for r in some)
            raise RepeatedKeys(f"repeated sample keys: {detail}; pass on_duplicate='first' to keep the first")


@dataclass(frozen=True)
class ReorderPlan:
    """The DataFrames of a reorder, before anything is written.

    ``status``: per pair ``src_shard, n_metadata, n_vectors, success, reason``.
    ``placed``: narrow keys of valid pairs (``src_shard, src_row, image_path,
    img_shard, img_index``), repeated slots included.
    ``slots``: one row per output slot with its vector or zero filler.
    ``manifest``: one row per output file, from the keys alone.
    ``dropped``: repeated keys that lost their slot (kept as a table).
    """

    listed: DataFrame
    pairs: DataFrame
    status: DataFrame
    placed: DataFrame
    manifest: DataFrame
    dim: int
    index_width: int
    output_shard_width: int
    vectors: DataFrame
    element_type: object

    @cached_property
    def dropped(self) -> DataFrame:
        return written_table(dropped_duplicates(self.placed))

    @cached_property
    def slots(self) -> DataFrame:
        """Built on first use, so plans that need only the keys never touch a vector."""
        placed_vectors = attach_vectors(keep_first(self.placed), self.vectors, self.listed)
        return fill_gaps(placed_vectors, self.dim, self.element_type, self.output_shard_width)


def limit_pairs(listed: DataFrame, pairs: DataFrame, limit: int | None) -> DataFrame:
    """Keep the files of the first ``limit`` pairs by numeric shard number (2 before 10).

    ``limit=None`` keeps all, ``0`` keeps none; a negative limit is an error.  The
    pair table has one row per file number, so the limited set is tiny.
    """
    if limit is None:
        return listed
    if limit < 0:
        raise ValueError("limit must be None or at least 0")
    first = pairs.filter(F.col("status") == "paired").orderBy("src_shard").limit(int(limit)).select("src_shard")
    return listed.join(first, "src_shard", "left_semi")


def element_type_of(vectors: DataFrame):
    t = vectors.schema["embedding"].dataType
    return t.elementType if isinstance(t, ArrayType) else FloatType()


def plan_reorder(
    data: InferenceOutput,
    index_width: int = 4,
    output_shard_width: int = 6,
    dim: int = 64,
    limit: int | None = None,
    on_error: str = "fail",
    only_pairs: DataFrame | None = None,
) -> ReorderPlan:
    """Build every DataFrame of a reorder; runs the pairing and validation checks.

    ``only_pairs`` (a frame with ``src_shard``) restricts the job to those input
    pairs, as the single-pair entry point does.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if index_width < 1:
        raise ValueError("index_width must be at least 1")
    listed = data.listed()
    if only_pairs is not None:
        listed = written_table(listed.join(only_pairs.select("src_shard").distinct(), "src_shard", "left_semi"))
    pairs = written_table(pair_shards(listed))
    if on_error == "skip":
        require_paired(pairs)
    if limit is not None:
        listed = written_table(limit_pairs(listed, pairs, limit))
    status = written_table(pair_status(data.metadata, data.vectors, listed, index_width, dim, data.vector_files))
    if on_error == "fail":
        alone = pairs.filter("status != 'paired'").select("src_shard", F.col("status").alias("reason"))
        invalid = status.filter("NOT success").select("src_shard", "reason").join(alone, "src_shard", "left_anti")
        bad = [(r.src_shard, r.reason) for r in invalid.unionByName(alone).orderBy("src_shard").collect()]
        if bad:
            raise InvalidPairs(bad)
    placed = placed_keys(data.metadata, listed, status, index_width)
    return ReorderPlan(
        listed=listed,
        pairs=pairs,
        status=status,
        placed=placed,
        manifest=reorder_manifest(placed, dim, output_shard_width),
        dim=dim,
        index_width=index_width,
        output_shard_width=output_shard_width,
        vectors=data.vectors,
        element_type=element_type_of(data.vectors),
    )


SLOT_COLUMNS = ["img_shard", "img_index", "file_name", "is_filled", "src_shard", "src_row", "embedding"]


@dataclass(frozen=True)
class ReorderResult:
    """What a reorder run wrote and decided.

    ``manifest``: one row per written file (read from the manifest table the job
    wrote).  ``status``: per pair.  ``dropped``: repeated keys not placed.
    ``slots``: the slot rows the files hold.  ``output_folder``: where they are.
    """

    output_folder: str
    manifest: DataFrame
    plan: ReorderPlan

    @property
    def status(self) -> DataFrame:
        return self.plan.status

    @property
    def dropped(self) -> DataFrame:
        return self.plan.dropped

    @cached_property
    def slots(self) -> DataFrame:
        return written_slots(self.plan, self.manifest)


def write_reorder(plan: ReorderPlan, output_folder: str, manifest_folder: str, overwrite: bool = False, dtype: str | None = None) -> ReorderResult:
    """Write the planned files and return the run's manifest, status and slots."""
    from shardalign.sources.npy import write_npy_shards

    manifest = write_npy_shards(plan.slots, output_folder, manifest_folder, plan.dim, dtype=dtype, overwrite=overwrite)
    return ReorderResult(output_folder, manifest, plan)


def written_slots(plan: ReorderPlan, manifest: DataFrame, max_broadcast_rows: int = KEY_BROADCAST_ROWS) -> DataFrame:
    """The slots as the written files hold them, with the source of each that is not a filler.

    The vectors are read back, so the reorder's joins are not run again.  The
    sources are broadcast if they are no more than ``max_broadcast_rows``.
    """
    from shardalign.sources.npy import read_npy

    files = manifest.select("path", F.col("bytes").alias("size_bytes"))
    vectors = read_npy(manifest.sparkSession, files, plan.element_type.typeName()).withColumnRenamed("row_pos", "img_index")
    rows = vectors.join(manifest.select("file_name", "img_shard"), "file_name")
    sources = keep_first(plan.placed).select("img_shard", "img_index", "src_shard", "src_row")
    joined = rows.join(bounded_broadcast(written_table(sources), max_broadcast_rows), ["img_shard", "img_index"], "left")
    return joined.withColumn("is_filled", F.col("src_shard").isNull()).select(*SLOT_COLUMNS)


def run_reorder(
    data: InferenceOutput,
    output_folder: str,
    index_width: int = 4,
    output_shard_width: int = 6,
    dim: int = 64,
    limit: int | None = None,
    on_error: str = "fail",
    overwrite: bool = False,
    dtype: str | None = None,
    manifest_folder: str | None = None,
    on_duplicate: str = "first",
    only_pairs: DataFrame | None = None,
) -> ReorderResult:
    """Plan, validate and write a reorder of ``data`` into ``output_folder``.

    The manifest table goes to ``manifest_folder`` (default: a fresh folder below
    the session's shared scratch folder).
    """
    plan = plan_reorder(data, index_width, output_shard_width, dim, limit, on_error, only_pairs)
    check_duplicates(plan, on_duplicate)
    spark = data.files.sparkSession
    manifest_folder = manifest_folder or new_scratch_folder(spark, "reorder-manifest")
    return write_reorder(plan, output_folder, manifest_folder, overwrite, dtype)


def reorder_embeddings(
    spark,
    output_folder: str,
    embeddings_folder: str,
    metadata_folder: str,
    index_width: int = 4,
    output_shard_width: int = 6,
    dim: int | None = None,
    limit: int | None = None,
    on_error: str = "fail",
    overwrite: bool = False,
    on_duplicate: str = "error",
) -> ReorderResult:
    """Folder-to-folder reorder of a real inference output.

    Reads ``embeddings_folder/*.npy`` and ``metadata_folder/*.parquet``, writes
    ``output_folder/img_emb_<shard>.npy``.  ``dim`` defaults to the row length
    recorded in most embedding files' headers.  The source's dtype and the shape
    of its rows are kept.
    """
    from shardalign.sources.inference_output import read_inference_output, vector_width

    data = read_inference_output(spark, embeddings_folder, metadata_folder)
    if dim is None:
        dim = vector_width(data)
    plan = plan_reorder(data, index_width, output_shard_width, dim, limit, on_error)
    check_duplicates(plan, on_duplicate)
    return write_reorder(plan, output_folder, new_scratch_folder(spark, "reorder-manifest"), overwrite)


def reorder_single_pair(
    spark,
    output_folder: str,
    embedding_file: str,
    metadata_file: str,
    index_width: int = 4,
    output_shard_width: int = 6,
    dim: int | None = None,
    overwrite: bool = False,
) -> ReorderResult:
    """Reorder one given pair of files; an invalid pair writes nothing and says why."""
    from shardalign.sources.inference_output import read_pair, vector_width

    data = read_pair(spark, embedding_file, metadata_file)
    if dim is None:
        dim = vector_width(data)
    return run_reorder(data, output_folder, index_width, output_shard_width, dim, None, "skip", overwrite)


__all__ = [
    "InvalidPairs",
    "RepeatedKeys",
    "ReorderPlan",
    "ReorderResult",
    "limit_pairs",
    "plan_reorder",
    "reorder_embeddings",
    "reorder_single_pair",
    "run_reorder",
    "check_duplicates",
    "write_reorder",
]
