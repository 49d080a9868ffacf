"""Operators on sample keys: validation, profiles, previews and key assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardalign.functions.keys import is_digits, is_valid_key, key_problem, make_key
from shardalign.functions.paths import tar_file_name
from shardalign.session import bounded_broadcast, written_table


def resolve_key(df: DataFrame) -> DataFrame:
    """Expose the sample key as ``image_path``.

    Uses ``image_path`` when the frame has it, else ``key``; raises when it has
    neither.  This tests the schema, not nullness.
    """
    if "image_path" in df.columns:
        return df
    if "key" in df.columns:
        return df.withColumnRenamed("key", "image_path")
    raise ValueError("metadata has neither an image_path nor a key column")


def quarantine_keys(metadata: DataFrame, index_width: int = 4) -> tuple[DataFrame, DataFrame]:
    """Split metadata rows into ``(valid, invalid)`` by whether the key can be split.

    ``invalid`` adds ``reason``: ``null_key``, ``too_short`` (``index_width``
    characters or fewer) or ``not_digits``.  ``valid`` is the input unchanged.
    """
    ok = is_valid_key("image_path", index_width)
    return metadata.filter(ok), metadata.filter(~ok).withColumn("reason", key_problem("image_path", index_width))


def key_length_profile(metadata: DataFrame) -> DataFrame:
    """Keys per file by length (code points) and by whether they are all ASCII digits.

    Output: ``file_name, key_length, all_digits, n_keys, n_distinct``; both
    descriptors are null for a null key.  A two-level aggregate, so a hot file
    is combined map-side.
    """
    k = F.col("image_path")
    return metadata.groupBy(
        "file_name",
        F.length(k).cast("int").alias("key_length"),
        is_digits(k).alias("all_digits"),
    ).agg(F.count(F.lit(1)).alias("n_keys"), F.countDistinct(k).alias("n_distinct"))


def example_keys(metadata: DataFrame, n: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``n`` rows drawn at random, without replacement, from each input file.

    Input: ``src_shard, src_row, image_path``.  The draw ranks rows by a seeded
    hash of their position, so the same seed gives the same rows.  Planned as a
    per-group limit, so each task keeps at most ``n`` rows per file before the
    shuffle, however large a file is.
    """
    h = F.xxhash64(F.lit(int(seed)), "src_shard", "src_row")
    w = Window.partitionBy("src_shard").orderBy(h, "src_row")
    return (
        metadata.select("src_shard", "src_row", "image_path", F.row_number().over(w).alias("_rn"))
        .filter(F.col("_rn") <= int(n))
        .drop("_rn")
    )


def assign_keys(
    df: DataFrame,
    order_col: str,
    samples_per_shard: int = 100_000,
    shard_width: int = 5,
    n_ranges: int | None = None,
) -> DataFrame:
    """Number rows by ``order_col`` and cut them into fixed-size image shards.

    Adds ``img_shard = p div samples_per_shard``, ``img_index = p mod
    samples_per_shard``, ``key`` (shard zero-padded to ``shard_width`` digits,
    wider if needed, then the index padded to the digits of
    ``samples_per_shard - 1``) and ``tar_name``; ``p`` is the 0-based rank of
    ``order_col``, which must be unique.

    The rank is computed without a global sort into one task: rows are cut into
    ranges at fixed quantile boundaries, each range is counted, the range
    offsets (one row per range) are broadcast, and rows are numbered within
    their range.
    """
    index_width = max(1, len(str(int(samples_per_shard) - 1)))
    n_ranges = n_ranges or max(1, df.sparkSession.sparkContext.defaultParallelism)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if probs else []
    o = F.col(order_col)
    rng = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < o)) if bounds else F.lit(0)
    ranged = df.withColumn("_range", rng.cast("int"))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset")
    )
    w = Window.partitionBy("_range").orderBy(o)
    p = F.col("_offset") + F.row_number().over(w) - 1
    numbered = ranged.join(bounded_broadcast(offsets, 100_000), "_range").withColumn("_p", p)
    shard = (F.col("_p") / int(samples_per_shard)).cast("bigint")
    index = F.col("_p") % int(samples_per_shard)
    return numbered.select(
        *[c for c in df.columns],
        make_key(shard, index, shard_width, index_width).alias("key"),
        shard.alias("img_shard"),
        index.cast("bigint").alias("img_index"),
        tar_file_name(shard, shard_width).alias("tar_name"),
    )


def split_keys_with_source(metadata: DataFrame, index_width: int = 4) -> DataFrame:
    """Every metadata row with its file number, position and key split by ``index_width``.

    Output: ``file_name, src_shard, src_row, image_path, img_shard, img_index``;
    both parts are null for a key that cannot be split, and the row stays.
    """
    from shardalign.functions.keys import key_index, key_shard
    from shardalign.functions.paths import file_number

    return metadata.select(
        "file_name",
        file_number("file_name").alias("src_shard"),
        F.col("row_pos").alias("src_row"),
        "image_path",
        key_shard("image_path", index_width).alias("img_shard"),
        key_index("image_path", index_width).alias("img_index"),
    )


def split_keys_by_shard_width(metadata: DataFrame, shard_width: int = 5) -> DataFrame:
    """Every metadata row with its key split after the first ``shard_width`` characters."""
    from shardalign.functions.keys import key_index_by_width, key_shard_by_width

    return metadata.select(
        "file_name",
        "row_pos",
        "image_path",
        key_shard_by_width("image_path", shard_width).alias("img_shard"),
        key_index_by_width("image_path", shard_width).alias("img_index"),
    )


def shard_file_counts(metadata: DataFrame, index_width: int = 4) -> DataFrame:
    """Rows, distinct keys and index range per image shard and input file.

    Keys that cannot be split are left out.  ``n_keys`` is a distinct count,
    planned as an aggregate over ``(img_shard, src_shard, key)`` first, so a
    hot pair of shards is combined map-side.
    """
    s = split_keys_with_source(metadata, index_width).filter(F.col("img_shard").isNotNull())
    return s.groupBy("img_shard", "src_shard").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("image_path").alias("n_keys"),
        F.min("img_index").alias("min_index"),
        F.max("img_index").alias("max_index"),
    )


def spanning_shards(keys: DataFrame) -> DataFrame:
    """Image shards fed by two or more input files.

    Input: ``src_shard, img_shard`` per metadata row (valid keys only).  Rows are
    first counted per ``(img_shard, src_shard)``, so only one row per pair of
    shards crosses the second shuffle.
    """
    per_pair = keys.groupBy("img_shard", "src_shard").agg(F.count(F.lit(1)).alias("_n"))
    s = per_pair.groupBy("img_shard").agg(
        F.count(F.lit(1)).alias("n_src"),
        F.sort_array(F.collect_list("src_shard")).alias("src_shards"),
        F.sum("_n").alias("n_rows"),
    )
    return s.filter(F.col("n_src") > 1).select(
        "img_shard", F.col("n_src").cast("bigint"), "src_shards", F.col("n_rows").cast("bigint")
    )


# Relative standard deviation asked of the distinct-count sketch.
APPROX_RSD = 0.01


def approx_distinct_keys(metadata: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Rows and an estimate of distinct non-null keys per file, plus a total row with null ``file_name``.

    One aggregation with a rollup; the HyperLogLog++ sketches merge map-side,
    so memory per group is fixed however many keys a file holds.
    """
    return metadata.rollup("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("image_path", rsd).cast("bigint").alias("approx_keys"),
    )


def key_file_consistency(metadata: DataFrame, samples: DataFrame, key_length: int = 9, shard_width: int = 5) -> DataFrame:
    """Embedded keys of full length that no download attempt names, and whether their tar exists.

    The attempted keys are aggregated to one row per key before the anti join,
    so a key repeated on many attempts never piles up in one task.  Tar names
    are one per image shard and are joined as a small side.
    """
    k = F.col("image_path")
    full = metadata.filter(F.coalesce(is_digits(k) & (F.length(k) == int(key_length)), F.lit(False)))
    attempted = samples.groupBy(F.col("key").alias("image_path")).agg(F.count(F.lit(1)).alias("_n")).select("image_path")
    unknown = full.join(written_table(attempted), "image_path", "left_anti")
    tars = samples.groupBy("tar_name").agg(F.count(F.lit(1)).alias("_n")).select("tar_name", F.lit(True).alias("tar_exists"))
    j = unknown.withColumn("tar_name", F.concat(F.left(k, F.lit(int(shard_width))), F.lit(".tar"))).join(
        tars, "tar_name", "left"
    )
    return j.select("file_name", "row_pos", "image_path", F.coalesce("tar_exists", F.lit(False)).alias("tar_exists"))


def caption_mismatch(metadata: DataFrame, current: DataFrame) -> DataFrame:
    """Metadata rows whose caption differs from the current sample caption of the same key.

    Exact comparison; two nulls are equal.  ``current`` has one row per key; it
    is written first, so that a key on very many rows can be split in the join.
    """
    s = current.select(F.col("key").alias("image_path"), F.col("caption").alias("sample_caption"))
    j = metadata.select("file_name", "row_pos", "image_path", F.col("caption").alias("meta_caption")).join(written_table(s), "image_path")
    return j.filter(~F.col("meta_caption").eqNullSafe(F.col("sample_caption"))).select(
        "file_name", "row_pos", "image_path", "meta_caption", "sample_caption"
    )
