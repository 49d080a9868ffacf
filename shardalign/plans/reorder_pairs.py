"""The reorder that keeps captions and addresses: every embedding file gets a metadata file for the same slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.functions.keys import make_key
from shardalign.operators.align import attach_vectors, fill_gaps, keep_first, placed_keys
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import check_duplicates, plan_reorder
from shardalign.sources.inference_output import write_embedding_pairs
from shardalign.sources.npy import _filesystem, staging_folder

TEXTS = ("caption", "url")


def move_folder(source: str, target: str) -> None:
    filesystem, path = _filesystem(source)
    filesystem.move(path, _filesystem(target)[1])


def require_absent(folder: str) -> None:
    from pyarrow import fs as pafs

    filesystem, path = _filesystem(folder)
    if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
        raise FileExistsError(f"{folder} exists")


def reorder_with_metadata(
    data: InferenceOutput,
    folder: str,
    index_width: int = 4,
    shard_width: int = 5,
    output_shard_width: int = 6,
    dim: int = 64,
    on_error: str = "fail",
    on_duplicate: str = "error",
) -> DataFrame:
    """Reorder ``data`` into ``folder/img_emb`` and ``folder/metadata``, a pair of files for each image shard.

    Row ``r`` of both files describes slot ``r``.  The metadata have ``image_path``,
    ``caption`` and ``url`` as stored beside the placed vector (null where the input
    has no such column) and ``is_filled``; a filler has the key of its slot and no
    texts.  So the output can be reordered again, with the same embedding files.

    ``folder`` must not exist.  It is written under another name beside it and
    renamed when complete, so no file is ever there without its partner (on
    object stores a rename takes a moment).  Returns ``img_shard, n_rows`` of each pair.
    """
    folder = folder.rstrip("/")
    require_absent(folder)
    plan = plan_reorder(data, index_width, output_shard_width, dim, on_error=on_error)
    check_duplicates(plan, on_duplicate)

    absent = {c: F.lit(None).cast("string") for c in TEXTS if c not in data.metadata.columns}
    # The texts go with the keys, so the vectors are joined and shuffled once.
    placed = placed_keys(data.metadata.withColumns(absent), plan.listed, plan.status, index_width, TEXTS)
    carried = ("image_path", *TEXTS)
    slots = fill_gaps(attach_vectors(keep_first(placed), plan.vectors, plan.listed, carried=carried), dim, plan.element_type, output_shard_width, carried)
    key = F.when(F.col("is_filled"), make_key("img_shard", "img_index", shard_width, index_width)).otherwise(F.col("image_path"))
    rows = slots.withColumn("image_path", key).withColumnRenamed("img_shard", "new_shard")
    with staging_folder(folder.rsplit("/", 1)[0]) as staging:
        complete = f"{folder.rsplit('/', 1)[0]}/{staging.rsplit('/', 1)[-1]}/complete"
        written = write_embedding_pairs(rows, complete, ["img_index"], dim, [*carried, "is_filled"], number_width=output_shard_width)
        move_folder(complete, folder)
    return written.withColumnRenamed("new_shard", "img_shard")
