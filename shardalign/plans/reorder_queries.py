"""Named queries around the reorder job, over a table folder.

The reorder uses index width 4, output width 6 and dimension 64, skips invalid
pairs (and reports them) and keeps a repeated slot's lowest source position.
Jobs that write files put them in a fresh folder below the session's shared
scratch folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.functions.keys import make_key
from shardalign.functions.paths import shard_id
from shardalign.operators import align as A
from shardalign.operators import pairs as P
from shardalign.operators.samples import SUCCESS, current_samples, nine_digit
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import (
    InvalidPairs,
    ReorderPlan,
    RepeatedKeys,
    check_duplicates,
    plan_reorder,
    run_reorder,
    write_reorder,
)
from shardalign.session import new_scratch_folder
from shardalign.sources.listing import list_folder
from shardalign.sources.npy import read_npy_headers
from shardalign.tables import read_table

INDEX_WIDTH = 4
OUTPUT_SHARD_WIDTH = 6
DIM = 64
SLOT_COLUMNS = ["img_shard", "img_index", "file_name", "is_filled", "src_shard", "src_row", "embedding"]
PAIR_COLUMNS = {"is_filled": "boolean", "image_path": "string", "caption": "string", "url": "string"}


def _plan(spark: SparkSession, folder: str, limit: int | None = None) -> ReorderPlan:
    data = InferenceOutput.from_tables(spark, folder)
    return plan_reorder(data, INDEX_WIDTH, OUTPUT_SHARD_WIDTH, DIM, limit=limit, on_error="skip")


def reorder_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole reorder, writing one ``.npy`` per image shard; return the slot rows.

    The files, the manifest table and the per-pair status land in a fresh
    scratch folder; the returned frame is one row per written slot.
    """
    data = InferenceOutput.from_tables(spark, folder)
    out = new_scratch_folder(spark, "reorder")
    result = run_reorder(
        data, f"{out}/img_emb", INDEX_WIDTH, OUTPUT_SHARD_WIDTH, DIM, on_error="skip", manifest_folder=f"{out}/manifest"
    )
    return result.slots


def reorder_first_pairs(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    """The reorder restricted to the first ``limit`` pairs in numeric order; writes their files."""
    data = InferenceOutput.from_tables(spark, folder)
    out = new_scratch_folder(spark, "reorder-first")
    result = run_reorder(
        data,
        f"{out}/img_emb",
        INDEX_WIDTH,
        OUTPUT_SHARD_WIDTH,
        DIM,
        limit=limit,
        on_error="skip",
        manifest_folder=f"{out}/manifest",
    )
    return result.slots


def reorder_single_pair(spark: SparkSession, folder: str, shard: int = 0) -> DataFrame:
    """Reorder one pair, ``img_emb_<shard>.npy`` with ``metadata_<shard>.parquet``.

    Only rows of those two files count and the listing is not consulted.  An
    invalid pair writes nothing and gives no rows; its status says why.
    """
    emb_name, meta_name = f"img_emb_{shard}.npy", f"metadata_{shard}.parquet"
    listing = spark.createDataFrame(
        [(f"img_emb/{emb_name}", 0, None), (f"metadata/{meta_name}", 0, None)],
        "path string, size_bytes bigint, modified_at timestamp_ntz",
    )
    data = InferenceOutput(
        files=listing,
        metadata=read_table(spark, folder, "emb_metadata").filter(F.col("file_name") == meta_name),
        vectors=read_table(spark, folder, "emb_vectors").filter(F.col("file_name") == emb_name),
    )
    out = new_scratch_folder(spark, "reorder-pair")
    result = run_reorder(
        data, f"{out}/img_emb", INDEX_WIDTH, OUTPUT_SHARD_WIDTH, DIM, on_error="skip", manifest_folder=f"{out}/manifest"
    )
    return result.slots


def _written(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number of ``.npy`` files in ``folder`` and of rows in them."""
    files = list_folder(spark, folder, "*.npy")
    return tuple(read_npy_headers(spark, files).agg(F.count(F.lit(1)), F.coalesce(F.sum("n_rows"), F.lit(0))).first())


def reorder_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reorder in its strict default, over all listed files and over those of sound pairs alone.

    One row per run: whether it failed, its bad shard numbers, and the files
    and rows it wrote.  A failed run writes nothing.
    """
    data, out, runs, bad = InferenceOutput.from_tables(spark, folder), new_scratch_folder(spark, "strict"), [], []
    for run in ("all", "clean"):
        left_out = spark.createDataFrame([(shard,) for shard in bad], "src_shard bigint")
        chosen, bad = data.listed().join(left_out, "src_shard", "left_anti"), []
        try:
            run_reorder(data, f"{out}/{run}", INDEX_WIDTH, OUTPUT_SHARD_WIDTH, DIM, on_error="fail", only_pairs=chosen)
        except InvalidPairs as e:
            bad = [shard for shard, _ in e.pairs]
        runs.append((run, bool(bad), bad, *_written(spark, f"{out}/{run}")))
    return spark.createDataFrame(runs, "run string, failed boolean, bad_shards array<bigint>, n_files bigint, n_rows bigint")


def reorder_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reorder of the valid pairs under both rules for repeated keys.

    One row per rule (``error`` or ``first``): whether it failed, repeated slots,
    dropped rows, and the files and rows it wrote.
    """
    data, out, runs = InferenceOutput.from_tables(spark, folder), new_scratch_folder(spark, "repeated"), []
    plan = plan_reorder(data, INDEX_WIDTH, OUTPUT_SHARD_WIDTH, DIM, on_error="skip")
    slots = plan.dropped.select("img_shard", "img_index").distinct().count()
    for rule in ("error", "first"):
        failed = False
        try:
            check_duplicates(plan, rule)
            write_reorder(plan, f"{out}/{rule}", f"{out}/{rule}-manifest")
        except RepeatedKeys:
            failed = True
        runs.append((rule, failed, slots, 0 if rule == "error" else plan.dropped.count(), *_written(spark, f"{out}/{rule}")))
    return spark.createDataFrame(runs, "rule string, failed boolean, n_repeated bigint, n_dropped bigint, n_files bigint, n_rows bigint")


def reorder_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reorder that keeps captions and addresses, and read its file pairs back slot by slot."""
    from shardalign.plans.reorder_pairs import reorder_with_metadata as reorder
    from shardalign.sources.inference_output import read_inference_output

    out = new_scratch_folder(spark, "reorder-pairs")
    reorder(InferenceOutput.from_tables(spark, folder), out, INDEX_WIDTH, 5, OUTPUT_SHARD_WIDTH, DIM, "skip", "first")
    back = read_inference_output(spark, f"{out}/img_emb", f"{out}/metadata")
    position = shard_id("file_name").alias("img_shard"), F.col("row_pos").alias("img_index")
    texts = [F.col(c) if c in back.metadata.columns else F.lit(None).cast(t).alias(c) for c, t in PAIR_COLUMNS.items()]
    # Files of repeated texts are small enough to be broadcast; their rows are not.
    rows = back.metadata.select(*position, *texts).hint("merge")
    return rows.join(back.vectors.select(*position, "embedding"), ["img_shard", "img_index"])


def order_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Placed keys by image shard and index, with their position inside the shard."""
    return A.order_by_shard(_plan(spark, folder).placed)


def find_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing indexes below each shard's highest placed index."""
    return A.find_gaps(_plan(spark, folder).placed)


def shard_fill_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Slots, real vectors, fillers and gaps per image shard."""
    return A.shard_fill_stats(_plan(spark, folder).placed)


def reorder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per output file the reorder writes, computed from the keys alone."""
    return _plan(spark, folder).manifest


def write_npy_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reorder's slot rows as ``.npy`` files and return what the files hold.

    Output: ``file_name, row, embedding`` read back from every written file with
    the ``.npy`` source.
    """
    from shardalign.sources.npy import read_npy_folder, write_npy_shards as write

    plan = _plan(spark, folder)
    out = new_scratch_folder(spark, "npy-shards")
    write(plan.slots, f"{out}/img_emb", f"{out}/manifest", DIM)
    return read_npy_folder(spark, f"{out}/img_emb").select("file_name", F.col("row_pos").alias("row"), "embedding")


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return current_samples(read_table(spark, folder, "image_samples"), image="none")


def absent_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Downloaded image shards that would get no reordered file."""
    placed = _plan(spark, folder).placed.select("img_shard").distinct()
    samples = read_table(spark, folder, "image_samples")
    tars = samples.select("tar_name").distinct().withColumn("img_shard", F.left("tar_name", F.lit(5)).try_cast("bigint"))
    missing = tars.join(placed, "img_shard", "left_anti")
    cur = _latest(spark, folder).filter(F.col("status") == SUCCESS)
    ok_keys = samples.select("tar_name", "key").distinct().join(cur.select("key"), "key")
    counts = ok_keys.groupBy("tar_name").agg(F.count(F.lit(1)).alias("n_success"))
    return missing.join(counts, "tar_name", "left").select(
        "img_shard", "tar_name", F.coalesce("n_success", F.lit(0)).cast("bigint").alias("n_success")
    )


def embedding_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per image shard: downloaded keys against embedded keys.

    Both key sets are tagged and unioned, then grouped once by key and once by
    shard, instead of a full outer join of two large sets.
    """
    data = InferenceOutput.from_tables(spark, folder)
    ok = _latest(spark, folder).filter(F.col("status") == SUCCESS).select("key", F.lit(1).alias("s"), F.lit(0).alias("e"))
    meta = P.listed_side(data.metadata, data.listed(), P.METADATA, paired=False)
    emb = meta.select(F.col("image_path").alias("key"), F.lit(0).alias("s"), F.lit(1).alias("e"))
    both = ok.unionByName(emb).filter(nine_digit("key"))
    per_key = both.groupBy("key").agg(F.max("s").alias("s"), F.max("e").alias("e"))
    per_key = per_key.withColumn("img_shard", F.left("key", F.lit(5)).cast("bigint"))
    return per_key.groupBy("img_shard").agg(
        F.sum("s").cast("bigint").alias("n_success"),
        F.sum("e").cast("bigint").alias("n_embedded"),
        F.count(F.when((F.col("s") == 1) & (F.col("e") == 0), 1)).alias("n_missing"),
        F.count(F.when((F.col("s") == 0) & (F.col("e") == 1), 1)).alias("n_unexpected"),
    )


def filler_slots(placed: DataFrame) -> DataFrame:
    """The zero-filled slots of the reorder output (``img_shard, img_index``), from keys only."""
    idx = placed.select("img_shard", "img_index").distinct()
    w = Window.partitionBy("img_shard").orderBy("img_index")
    prev = F.coalesce(F.lag("img_index").over(w), F.lit(-1).cast("bigint"))
    g = idx.select("img_shard", "img_index", prev.alias("prev")).filter(F.col("img_index") > F.col("prev") + 1)
    return g.select(
        "img_shard", F.explode(F.sequence(F.col("prev") + 1, F.col("img_index") - 1, F.lit(1).cast("bigint"))).alias("img_index")
    )


def gap_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each zero-filled slot is empty: invalid pair, failed or missing download, or not embedded."""
    plan = _plan(spark, folder)
    data = InferenceOutput.from_tables(spark, folder)
    fillers = filler_slots(plan.placed).withColumn("key", make_key("img_shard", "img_index", 5, INDEX_WIDTH))
    failed = plan.status.filter(~F.col("success")).select("src_shard")
    bad_meta = P.listed_side(data.metadata, plan.listed, P.METADATA).join(failed, "src_shard", "left_semi")
    bad_keys = bad_meta.select(F.col("image_path").alias("key")).distinct().withColumn("_invalid", F.lit(True))
    cur = _latest(spark, folder).select("key", "status", "error_message")
    j = fillers.join(bad_keys, "key", "left").join(cur, "key", "left")
    cause = (
        F.when(F.col("_invalid"), F.lit("invalid_pair"))
        .when(F.col("status").isNotNull() & (F.col("status") != SUCCESS), F.lit("download_failed"))
        .when(F.col("status") == SUCCESS, F.lit("not_embedded"))
        .otherwise(F.lit("not_downloaded"))
    )
    return j.select(
        "img_shard",
        "img_index",
        "key",
        cause.alias("cause"),
        F.when(cause == "download_failed", F.col("error_message")).alias("error_message"),
    )


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows of the valid pairs with their vectors: ``src_shard, row_pos, image_path, caption, url, embedding``."""
    plan, data = _plan(spark, folder), InferenceOutput.from_tables(spark, folder)
    valid = plan.status.filter("success").select("src_shard")
    m = P.listed_side(data.metadata, plan.listed, P.METADATA).join(valid, "src_shard", "left_semi")
    v = P.listed_side(data.vectors, plan.listed, P.EMBEDDINGS).select("src_shard", "row_pos", "embedding")
    return m.select("src_shard", "row_pos", "image_path", "caption", "url").hint("merge").join(v, ["src_shard", "row_pos"])


def write_inference_layout(spark: SparkSession, folder: str, num_shards: int = 8) -> DataFrame:
    """Rewrite the rows of valid pairs as ``num_shards`` new row-aligned file pairs and read them back.

    Output: ``new_shard, new_row, image_path, caption, url, embedding``, read with
    the folder reader (the ``.npy`` source and Parquet with row positions).
    """
    from shardalign.sources.inference_output import read_inference_output, write_embedding_dataset

    rows = valid_rows(spark, folder)
    out = new_scratch_folder(spark, "inference-layout")
    write_embedding_dataset(rows, out, num_shards, ["src_shard", "row_pos"], DIM)
    back = read_inference_output(spark, f"{out}/img_emb", f"{out}/metadata")
    meta = back.metadata.select(shard_id("file_name").alias("new_shard"), "row_pos", "image_path", "caption", "url")
    vec = back.vectors.select(shard_id("file_name").alias("new_shard"), "row_pos", "embedding")
    # As above, the texts are never broadcast.
    return meta.hint("merge").join(vec, ["new_shard", "row_pos"]).select(
        "new_shard", F.col("row_pos").alias("new_row"), "image_path", "caption", "url", "embedding"
    )


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The reorder's slot rows computed in memory, without writing any file.

    The same placement and gap filling as :func:`reorder_embeddings`, for a
    caller that consumes the dense rows as a DataFrame.
    """
    return _plan(spark, folder).slots.select(*SLOT_COLUMNS)
