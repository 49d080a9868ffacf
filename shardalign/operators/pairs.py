"""Pairing embedding files with metadata files, and checking each pair.

Row ``r`` of ``img_emb_<n>.npy`` belongs to row ``r`` of ``metadata_<n>.parquet``.
These operators find the data files in a listing, pair them by shard number,
check that every pair is row-aligned and usable, and perform the positional
join that gives each metadata row its vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.session import bounded_broadcast
from shardalign.functions.keys import is_valid_key
from shardalign.functions.paths import EMBEDDING_FILE, METADATA_FILE, data_file_pattern

EMBEDDINGS = "img_emb"
METADATA = "metadata"

# Why a pair is rejected, in the order the checks apply.
PAIR_REASONS = ("count_mismatch", "missing_vector", "bad_key", "bad_shape")


class PairingError(ValueError):
    """The two folders do not pair up: a shard number is missing a partner or is repeated."""


def data_files(
    files: DataFrame, embeddings_dir: str = EMBEDDINGS, metadata_dir: str = METADATA, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Keep the data files of a listing and tag each with its folder and shard number.

    Input: ``path``, ``size_bytes``.  A data file is ``img_emb/img_emb_<digits>.npy``
    or ``metadata/metadata_<digits>.parquet``; markers (``_SUCCESS``), temporary
    entries, hidden checksum files and names ending ``.tmp`` are dropped.
    Output: ``path, folder, file_name, src_shard, size_bytes`` (7 and 007 give 7),
    then the listing columns named in ``keep``.
    """
    emb_re = EMBEDDING_FILE if embeddings_dir == EMBEDDINGS else data_file_pattern(embeddings_dir, "img_emb_", "npy")
    meta_re = METADATA_FILE if metadata_dir == METADATA else data_file_pattern(metadata_dir, "metadata_", "parquet")
    p = F.col("path")
    is_emb = p.rlike(emb_re)
    is_meta = p.rlike(meta_re)
    folder = F.when(is_emb, F.lit(EMBEDDINGS)).when(is_meta, F.lit(METADATA))
    name = F.when(is_emb, F.regexp_extract(p, emb_re, 1)).otherwise(F.regexp_extract(p, meta_re, 1))
    digits = F.when(is_emb, F.regexp_extract(p, emb_re, 2)).otherwise(F.regexp_extract(p, meta_re, 2))
    return files.filter(is_emb | is_meta).select(
        "path",
        folder.alias("folder"),
        name.alias("file_name"),
        digits.try_cast("bigint").alias("src_shard"),
        "size_bytes",
        *keep,
    )


def pair_shards(listed: DataFrame) -> DataFrame:
    """One row per shard number found in either folder, with its pairing status.

    Input: the output of :func:`data_files`.  ``status`` is ``paired`` (one file
    in each folder), ``unpaired`` (a folder has none) or ``repeated`` (a folder has
    two names with the same number, such as ``_7`` and ``_007``); file columns
    then hold the smallest name.  One row per file number, so the shuffle is tiny.
    """
    per_side = listed.groupBy("src_shard").agg(
        F.min(F.when(F.col("folder") == EMBEDDINGS, F.col("file_name"))).alias("embedding_file"),
        F.min(F.when(F.col("folder") == METADATA, F.col("file_name"))).alias("metadata_file"),
        F.count(F.when(F.col("folder") == EMBEDDINGS, 1)).alias("n_emb"),
        F.count(F.when(F.col("folder") == METADATA, 1)).alias("n_meta"),
    )
    status = (
        F.when((F.col("n_emb") == 0) | (F.col("n_meta") == 0), F.lit("unpaired"))
        .when((F.col("n_emb") > 1) | (F.col("n_meta") > 1), F.lit("repeated"))
        .otherwise(F.lit("paired"))
    )
    return per_side.select("src_shard", "embedding_file", "metadata_file", status.alias("status"))


def require_paired(pairs: DataFrame) -> None:
    """Raise :class:`PairingError` if any shard number is unpaired or repeated.

    Only their number and the first 20 reach the driver.
    """
    bad = pairs.filter(F.col("status") != "paired")
    first = bad.orderBy("src_shard").limit(20).collect()
    if first:
        detail = ", ".join(f"{r.src_shard}: {r.status}" for r in first)
        raise PairingError(f"{bad.count()} shard numbers do not pair up ({detail})")


def listed_side(rows: DataFrame, listed: DataFrame, folder: str, paired: bool = True) -> DataFrame:
    """Rows of the listed files of one folder, tagged with ``src_shard``.

    With ``paired`` only shard numbers present in both folders count.  ``listed``
    is a written table with one row per file: while it is small the optimizer
    broadcasts it, and the data rows are not shuffled here.
    """
    names = listed.filter(F.col("folder") == folder)
    if paired:
        names = names.join(pair_numbers(listed), "src_shard", "left_semi")
    names = names.select("file_name", "src_shard")
    return rows.join(names, "file_name")


def check_row_counts(
    metadata: DataFrame, vectors: DataFrame, listed: DataFrame, vector_files: DataFrame | None = None
) -> DataFrame:
    """Rows of each side per listed pair; a pair succeeds only when the counts match.

    Output: ``src_shard, n_metadata, n_vectors, success``.  Counts are partial
    aggregates per file, so only one small row per file crosses the shuffle.
    With ``vector_files`` (``file_name, n_rows`` from ``.npy`` headers) the
    vector counts come from the headers and no vector is read; an empty file
    then counts as zero even though it has no rows to group.
    """
    both = pair_numbers(listed)
    nm = listed_side(metadata, listed, METADATA).groupBy("src_shard").agg(F.count(F.lit(1)).alias("n_metadata"))
    if vector_files is None:
        nv = listed_side(vectors, listed, EMBEDDINGS).groupBy("src_shard").agg(F.count(F.lit(1)).alias("n_vectors"))
    else:
        files = listed.filter(F.col("folder") == EMBEDDINGS).select("src_shard", "file_name")
        nv = files.join(vector_files, "file_name", "left").groupBy("src_shard").agg(
            F.sum(F.coalesce("n_rows", F.lit(0))).alias("n_vectors")
        )
    out = both.join(nm, "src_shard", "left").join(nv, "src_shard", "left")
    n_m = F.coalesce("n_metadata", F.lit(0)).cast("bigint")
    n_v = F.coalesce("n_vectors", F.lit(0)).cast("bigint")
    return out.select("src_shard", n_m.alias("n_metadata"), n_v.alias("n_vectors"), (n_m == n_v).alias("success"))


def pair_status(
    metadata: DataFrame,
    vectors: DataFrame,
    listed: DataFrame,
    index_width: int = 4,
    dim: int | None = 64,
    vector_files: DataFrame | None = None,
) -> DataFrame:
    """Whether the reorder accepts each listed pair, and the first reason it does not.

    Output: ``src_shard, n_metadata, n_vectors, success, reason`` where ``reason``
    is the first of ``count_mismatch``, ``missing_vector`` (a metadata position
    without a vector row), ``bad_key`` (a key that is not more than
    ``index_width`` ASCII digits) and ``bad_shape`` (a vector whose length is not
    ``dim``; skipped when ``dim`` is None).  A pair with no rows succeeds.

    Only narrow columns are shuffled: keys and positions for the anti join that
    finds missing vectors, and one partial aggregate per file for the counts.

    With ``vector_files`` (``file_name, n_rows, dim`` from ``.npy`` headers,
    whose rows sit at positions ``0 .. n_rows - 1``) the vectors are not read
    at all: counts and lengths come from the headers, and a metadata position
    is missing its vector when it is not below ``n_rows``.
    """
    if vector_files is not None:
        return _pair_status_from_headers(metadata, listed, vector_files, index_width, dim)
    m = listed_side(metadata, listed, METADATA).select(
        "src_shard", "row_pos", (~is_valid_key("image_path", index_width)).alias("bad_key")
    )
    shape_bad = F.lit(False) if dim is None else (F.size("embedding") != F.lit(int(dim)))
    v = listed_side(vectors, listed, EMBEDDINGS).select("src_shard", "row_pos", shape_bad.alias("bad_shape"))
    m_agg = m.groupBy("src_shard").agg(
        F.count(F.lit(1)).alias("n_metadata"), F.count(F.when(F.col("bad_key"), 1)).alias("n_bad_key")
    )
    v_agg = v.groupBy("src_shard").agg(
        F.count(F.lit(1)).alias("n_vectors"), F.count(F.when(F.col("bad_shape"), 1)).alias("n_bad_shape")
    )
    missing = (
        m.select("src_shard", "row_pos")
        .join(v.select("src_shard", "row_pos"), ["src_shard", "row_pos"], "left_anti")
        .groupBy("src_shard")
        .agg(F.count(F.lit(1)).alias("n_missing"))
    )
    out = pair_numbers(listed).join(m_agg, "src_shard", "left").join(v_agg, "src_shard", "left")
    out = out.join(missing, "src_shard", "left")
    reason = (
        F.when(z("n_metadata") != z("n_vectors"), F.lit("count_mismatch"))
        .when(z("n_missing") > 0, F.lit("missing_vector"))
        .when(z("n_bad_key") > 0, F.lit("bad_key"))
        .when(z("n_bad_shape") > 0, F.lit("bad_shape"))
    )
    return out.select(
        "src_shard",
        z("n_metadata").alias("n_metadata"),
        z("n_vectors").alias("n_vectors"),
        reason.isNull().alias("success"),
        reason.alias("reason"),
    )


def _pair_status_from_headers(
    metadata: DataFrame, listed: DataFrame, vector_files: DataFrame, index_width: int, dim: int | None
) -> DataFrame:
    files = listed.filter(F.col("folder") == EMBEDDINGS).join(pair_numbers(listed), "src_shard", "left_semi")
    heads = files.select("src_shard", "file_name").join(vector_files, "file_name", "left")
    wrong = F.lit(False) if dim is None else (F.col("dim") != F.lit(int(dim)))
    v_agg = heads.groupBy("src_shard").agg(
        F.sum(F.coalesce("n_rows", F.lit(0))).alias("n_vectors"),
        F.sum(F.when(wrong & (F.col("n_rows") > 0), F.col("n_rows")).otherwise(F.lit(0))).alias("n_bad_shape"),
    )
    m = listed_side(metadata, listed, METADATA).select(
        "src_shard", "row_pos", (~is_valid_key("image_path", index_width)).alias("bad_key")
    )
    m = m.join(bounded_broadcast(v_agg.select("src_shard", F.col("n_vectors").alias("_n"))), "src_shard", "left")
    outside = (F.col("row_pos") < 0) | (F.col("row_pos") >= F.coalesce("_n", F.lit(0)))
    m_agg = m.groupBy("src_shard").agg(
        F.count(F.lit(1)).alias("n_metadata"),
        F.count(F.when(F.col("bad_key"), 1)).alias("n_bad_key"),
        F.count(F.when(outside, 1)).alias("n_missing"),
    )
    out = pair_numbers(listed).join(m_agg, "src_shard", "left").join(v_agg, "src_shard", "left")
    reason = (
        F.when(z("n_metadata") != z("n_vectors"), F.lit("count_mismatch"))
        .when(z("n_missing") > 0, F.lit("missing_vector"))
        .when(z("n_bad_key") > 0, F.lit("bad_key"))
        .when(z("n_bad_shape") > 0, F.lit("bad_shape"))
    )
    return out.select(
        "src_shard",
        z("n_metadata").alias("n_metadata"),
        z("n_vectors").alias("n_vectors"),
        reason.isNull().alias("success"),
        reason.alias("reason"),
    )


def run_summary(status: DataFrame) -> DataFrame:
    """Reduce per-pair status to ``n_succeeded, n_failed, failed_shards`` (ascending).

    A single global aggregate; the list holds only failed shard numbers, at most
    one per input file.
    """
    return status.agg(
        F.count(F.when(F.col("success"), 1)).cast("bigint").alias("n_succeeded"),
        F.count(F.when(~F.col("success"), 1)).cast("bigint").alias("n_failed"),
        F.sort_array(F.collect_list(F.when(~F.col("success"), F.col("src_shard")))).alias("failed_shards"),
    )


def unmatched_rows(metadata: DataFrame, vectors: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of a listed pair with no partner at the same position on the other side.

    Output: ``src_shard, row_pos, side, image_path`` with side ``metadata`` or
    ``vectors``; ``image_path`` is null on the vectors side.  A full outer join
    of narrow key columns.
    """
    m = listed_side(metadata, listed, METADATA).select("src_shard", "row_pos", "image_path", F.lit(True).alias("_m"))
    v = listed_side(vectors, listed, EMBEDDINGS).select("src_shard", "row_pos", F.lit(True).alias("_v"))
    j = m.join(v, ["src_shard", "row_pos"], "full_outer").filter(F.col("_m").isNull() | F.col("_v").isNull())
    side = F.when(F.col("_v").isNull(), F.lit("metadata")).otherwise(F.lit("vectors"))
    return j.select("src_shard", "row_pos", side.alias("side"), F.when(F.col("_v").isNull(), F.col("image_path")).alias("image_path"))


def attach_embeddings(metadata: DataFrame, vectors: DataFrame, listed: DataFrame) -> DataFrame:
    """The positional join: each metadata row of a listed pair gets its vector.

    Output: ``src_shard, src_row, image_path, embedding``; rows without a partner
    are left out (counts are checked by :func:`pair_status`).  Both sides are
    keyed by a unique ``(src_shard, row_pos)``, so the join cannot skew.
    """
    m = listed_side(metadata, listed, METADATA).select("src_shard", "row_pos", "image_path")
    v = listed_side(vectors, listed, EMBEDDINGS).select("src_shard", "row_pos", "embedding")
    return m.join(v, ["src_shard", "row_pos"]).select(
        "src_shard", F.col("row_pos").alias("src_row"), "image_path", "embedding"
    )


def z(name: str) -> Column:
    """A count column with null (no rows) read as zero."""
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def pair_numbers(listed: DataFrame) -> DataFrame:
    return listed.groupBy("src_shard").agg(F.countDistinct("folder").alias("n")).filter("n = 2").select("src_shard")
