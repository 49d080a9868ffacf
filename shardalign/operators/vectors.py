"""Operators that inspect vectors: shapes, broken values, norms and duplicates.

Vector rows carry ``file_name, row_pos, embedding``; metadata rows carry
``file_name, row_pos, image_path``.  The two are matched by file number (the
digits in the name) and position.  The flagged rows are usually few, so their
keys are looked up with a broadcast probe instead of shuffling the metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.functions.keys import is_valid_key
from shardalign.functions.paths import file_number
from shardalign.functions.vectors import (
    canonical_vector,
    count_inf,
    count_nan,
    has_nan,
    is_finite_vector,
    is_zero_vector,
    l2_norm,
    vectors_equal,
)
from shardalign.session import bounded_broadcast, lookup

# Accuracy of the approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _keys_by_position(metadata: DataFrame) -> DataFrame:
    return metadata.select(file_number("file_name").alias("_fnum"), "row_pos", "image_path")


def with_image_path(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attach the metadata key at the same file number and position (null when absent)."""
    tagged = rows.withColumn("_fnum", file_number("file_name"))
    return lookup(tagged, _keys_by_position(metadata), ["_fnum", "row_pos"], unique=True).drop("_fnum")


def check_vector_shapes(vectors: DataFrame, dim: int = 64) -> DataFrame:
    """Per embedding file: row count, shortest and longest vector, and wrong-length rows."""
    n = F.size("embedding")
    return vectors.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(n).cast("int").alias("min_len"),
        F.max(n).cast("int").alias("max_len"),
        F.count(F.when(n != int(dim), 1)).alias("n_wrong"),
    ).withColumn("ok", F.col("n_wrong") == 0)


def nan_vectors(vectors: DataFrame, metadata: DataFrame) -> DataFrame:
    """Vectors with a NaN or infinite element, with element counts and their keys."""
    bad = vectors.filter(~is_finite_vector("embedding")).select(
        "file_name",
        "row_pos",
        count_nan("embedding").cast("int").alias("n_nan"),
        count_inf("embedding").cast("int").alias("n_inf"),
    )
    return with_image_path(bad, metadata).select("file_name", "row_pos", "n_nan", "n_inf", "image_path")


def zero_vectors(vectors: DataFrame, metadata: DataFrame) -> DataFrame:
    """Real all-zero vectors (at least one element, all 0.0 or -0.0), with their keys."""
    z = vectors.filter(is_zero_vector("embedding")).select(
        "file_name", "row_pos", F.size("embedding").cast("int").alias("dim")
    )
    return with_image_path(z, metadata).select("file_name", "row_pos", "dim", "image_path")


def vector_norm_quantiles(vectors: DataFrame) -> DataFrame:
    """Per file: count, approximate 1st/50th/99th percentile and exact mean of L2 norms.

    Vectors with NaN or infinite elements are left out.  Percentiles are
    mergeable sketches, so a hot file is combined map-side.
    """
    norm = l2_norm("embedding")
    v = vectors.filter(is_finite_vector("embedding")).select("file_name", norm.alias("norm"))
    q = F.percentile_approx("norm", [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    s = v.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.avg("norm").alias("mean_norm"))
    return s.select(
        "file_name", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"), "mean_norm"
    )


def duplicate_keys(metadata: DataFrame, vectors: DataFrame, index_width: int = 4) -> DataFrame:
    """Every row whose valid key occurs more than once, which copy is kept, and whether
    its vector equals the kept copy's.

    The kept copy has the lowest ``(file number, row_pos)``.  Counting uses a
    partial aggregate per key, so a key repeated on a third of all rows is
    combined map-side; only the repeated keys (one row each) are then joined
    back, broadcast when a count allows.
    """
    m = metadata.filter(is_valid_key("image_path", index_width)).select(
        "file_name", "row_pos", "image_path", file_number("file_name").alias("_fnum")
    )
    per_key = (
        m.groupBy("image_path")
        .agg(F.count(F.lit(1)).alias("n_occurrences"), F.min(F.struct("_fnum", "row_pos")).alias("_kept"))
        .filter(F.col("n_occurrences") > 1)
    )
    rows = m.join(bounded_broadcast(per_key), "image_path")
    rows = rows.withColumn("kept", (F.col("_fnum") == F.col("_kept._fnum")) & (F.col("row_pos") == F.col("_kept.row_pos")))
    vec = vectors.select(file_number("file_name").alias("_fnum"), "row_pos", "embedding")
    own = lookup(rows, vec, ["_fnum", "row_pos"], unique=True)
    kept_vec = vec.select(
        F.col("_fnum").alias("_kfnum"), F.col("row_pos").alias("_krow"), F.col("embedding").alias("_kept_emb")
    )
    own = own.withColumn("_kfnum", F.col("_kept._fnum")).withColumn("_krow", F.col("_kept.row_pos"))
    both = lookup(own, kept_vec, ["_kfnum", "_krow"], unique=True)
    present = F.col("embedding").isNotNull() & F.col("_kept_emb").isNotNull()
    same = F.when(present & F.col("kept"), F.lit(True)).when(
        present, F.coalesce(vectors_equal("embedding", "_kept_emb"), F.lit(False))
    )
    return both.select(
        "file_name", "row_pos", "image_path", F.col("n_occurrences").cast("bigint"), "kept", same.alias("same_vector")
    )


def duplicate_vectors(vectors: DataFrame, metadata: DataFrame) -> DataFrame:
    """Groups of identical vectors stored under at least two distinct keys.

    Equality is element-wise (``0.0 == -0.0``); vectors with a NaN and all-zero
    vectors take no part.  A 64-bit hash of the canonical vector finds candidate
    groups with a partial aggregate; only candidate rows are then grouped by
    the exact vector value, so equal hashes never merge different vectors.
    Output: ``file_name, row_pos, image_path, n_in_group, first_file_name,
    first_row_pos`` (first = lowest ``(file number, row_pos)``).
    """
    v = vectors.filter(~has_nan("embedding") & ~is_zero_vector("embedding")).select(
        "file_name", "row_pos", canonical_vector("embedding").alias("_vec")
    )
    v = v.withColumn("_h", F.xxhash64("_vec"))
    candidates = v.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).filter("_c > 1").select("_h")
    cand = v.join(bounded_broadcast(candidates), "_h", "left_semi")
    cand = with_image_path(cand, metadata).withColumn("_fnum", file_number("file_name"))
    groups = cand.groupBy("_h", "_vec").agg(
        F.count(F.lit(1)).alias("n_in_group"),
        F.min("image_path").alias("_kmin"),
        F.max("image_path").alias("_kmax"),
        F.min(F.struct("_fnum", "row_pos", "file_name")).alias("_first"),
    ).filter(F.col("_kmin") != F.col("_kmax"))
    out = cand.join(bounded_broadcast(groups), ["_h", "_vec"])
    return out.select(
        "file_name",
        "row_pos",
        "image_path",
        F.col("n_in_group").cast("bigint"),
        F.col("_first.file_name").alias("first_file_name"),
        F.col("_first.row_pos").alias("first_row_pos"),
    )
