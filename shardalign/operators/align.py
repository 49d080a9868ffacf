"""Placing vectors at the slot their key names, and filling the holes.

Every image shard becomes dense from index 0 to its highest placed index.  All
operators here partition by ``img_shard`` only: an image shard holds at most
``10 ** index_width`` slots, so no group can grow with the data, and a hot
input file is spread over many image shards.

The zeros for empty slots are generated after the shuffle, so fillers never
cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shardalign.functions.keys import key_index, key_shard
from shardalign.functions.paths import shard_file_name
from shardalign.functions.vectors import zero_vector
from shardalign.operators.pairs import METADATA, listed_side
from shardalign.session import bounded_broadcast, written_table

# Gaps longer than this many slots are reported as large.
LARGE_GAP = 5


def split_keys(df: DataFrame, index_width: int = 4, key_col: str = "image_path") -> DataFrame:
    """Add ``img_shard`` (all but the last ``index_width`` characters) and ``img_index``.

    Both are null for a key that is not more than ``index_width`` ASCII digits;
    leading zeros vanish (``000120034`` gives 12 and 34).  A projection only.
    """
    return df.withColumn("img_shard", key_shard(key_col, index_width)).withColumn(
        "img_index", key_index(key_col, index_width)
    )


def placed_keys(
    metadata: DataFrame, listed: DataFrame, status: DataFrame, index_width: int = 4, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Keys of the pairs that pass validation, split into slot coordinates.

    Output: ``src_shard, src_row, image_path, img_shard, img_index`` and the
    ``carried`` columns; repeated keys are still present.  ``status`` is :func:`~shardalign.operators.pairs.pair_status`
    output, one row per pair, so it is broadcast.
    """
    valid = status.filter("success").select("src_shard")
    m = listed_side(metadata, listed, METADATA).join(valid, "src_shard", "left_semi")
    return split_keys(m, index_width).select(
        "src_shard", F.col("row_pos").alias("src_row"), "image_path", "img_shard", "img_index", *carried
    )


def _slot_order() -> Window:
    return Window.partitionBy("img_shard").orderBy("img_index", "src_shard", "src_row")


def keep_first(placed: DataFrame) -> DataFrame:
    """One row per slot: a repeated slot keeps its lowest ``(src_shard, src_row)``.

    A partial aggregate, so that a key repeated on very many rows shrinks to one
    row a task before anything is shuffled.
    """
    slot = ["img_shard", "img_index"]
    others = [c for c in placed.columns if c not in (*slot, "src_shard", "src_row")]
    first = F.min(F.struct("src_shard", "src_row", *others)).alias("_first")
    return placed.groupBy(*slot).agg(first).select(*slot, "_first.*").select(*placed.columns)


def dropped_duplicates(placed: DataFrame) -> DataFrame:
    """Rows that lose their slot to an earlier ``(src_shard, src_row)`` with the same slot.

    Adds ``kept_src_shard`` and ``kept_src_row``, the occurrence that keeps the slot.
    The repeated slots come from a partial aggregate and are written first, so the
    rows of a slot that very many rows name need not meet in one task.
    """
    slot, source = ["img_shard", "img_index"], ["src_shard", "src_row"]
    slots = placed.groupBy(*slot).agg(F.min(F.struct(*source)).alias("_kept"), F.count(F.lit(1)).alias("_n"))
    repeated = slots.filter("_n > 1").select(*slot, *[F.col(f"_kept.{c}").alias(f"kept_{c}") for c in source])
    others = placed.join(written_table(repeated), slot)
    return others.filter("src_shard != kept_src_shard OR src_row != kept_src_row").select(*placed.columns, *[f"kept_{c}" for c in source])


def order_by_shard(placed: DataFrame) -> DataFrame:
    """Placed keys by image shard and ascending index, with ``pos`` inside the shard.

    ``pos`` is the 0-based rank of ``img_index`` among the placed indexes of its
    shard (numeric order, so 2 before 10).
    """
    kept = keep_first(placed)
    w = Window.partitionBy("img_shard").orderBy("img_index")
    return kept.select(
        "img_shard", "img_index", "src_shard", "src_row", (F.row_number().over(w) - 1).cast("bigint").alias("pos")
    )


def find_gaps(placed: DataFrame, large: int = LARGE_GAP) -> DataFrame:
    """One row per run of missing indexes below each shard's highest placed index.

    ``gap_start = prev + 1`` and ``gap_length = i - prev - 1`` where ``prev`` is the
    previous placed index (-1 before the first); runs after the highest index
    are not gaps.  A repeated key counts once.
    """
    idx = placed.select("img_shard", "img_index").distinct()
    w = Window.partitionBy("img_shard").orderBy("img_index")
    prev = F.coalesce(F.lag("img_index").over(w), F.lit(-1).cast("bigint"))
    g = idx.select("img_shard", "img_index", prev.alias("prev")).filter(F.col("img_index") > F.col("prev") + 1)
    length = F.col("img_index") - F.col("prev") - 1
    return g.select(
        "img_shard",
        (F.col("prev") + 1).alias("gap_start"),
        length.alias("gap_length"),
        (length > int(large)).alias("is_large"),
    )


def shard_fill_stats(placed: DataFrame, large: int = LARGE_GAP) -> DataFrame:
    """Per image shard: slots written, real vectors, zero fillers and gap counts."""
    idx = placed.select("img_shard", "img_index").distinct()
    w = Window.partitionBy("img_shard").orderBy("img_index")
    prev = F.coalesce(F.lag("img_index").over(w), F.lit(-1).cast("bigint"))
    gap = idx.select("img_shard", "img_index", (F.col("img_index") - prev - 1).alias("gap"))
    s = gap.groupBy("img_shard").agg(
        F.max("img_index").alias("max_index"),
        F.count(F.lit(1)).alias("n_placed"),
        F.count(F.when(F.col("gap") > 0, 1)).alias("n_gaps"),
        F.count(F.when(F.col("gap") > int(large), 1)).alias("n_large_gaps"),
    )
    n_slots = F.col("max_index") + 1
    return s.select(
        "img_shard",
        "max_index",
        n_slots.alias("n_slots"),
        F.col("n_placed").cast("bigint").alias("n_placed"),
        (n_slots - F.col("n_placed")).alias("n_filled"),
        F.col("n_gaps").cast("bigint").alias("n_gaps"),
        F.col("n_large_gaps").cast("bigint").alias("n_large_gaps"),
        (F.col("n_placed") / n_slots).alias("fill_ratio"),
    )


# Largest number of placed keys broadcast into the positional join: four
# integers per key, so about 50 MB as a hash relation.
KEY_BROADCAST_ROWS = 1_000_000


def attach_vectors(
    placed: DataFrame,
    vectors: DataFrame,
    listed: DataFrame,
    max_broadcast_rows: int = KEY_BROADCAST_ROWS,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Give each placed key the vector at its position in the paired embedding file.

    The key side is narrow (four integers per slot and the ``carried`` columns).  When a row count shows it
    is small enough it is broadcast and the vectors never move for this join;
    beyond that bound both sides are shuffled on their unique position key,
    which spreads evenly however the rows are spread over files.
    """
    from shardalign.operators.pairs import EMBEDDINGS

    keys = placed.select("src_shard", "src_row", "img_shard", "img_index", *carried)
    v = listed_side(vectors, listed, EMBEDDINGS).select(
        "src_shard", F.col("row_pos").alias("src_row"), "embedding"
    )
    return v.join(bounded_broadcast(keys, max_broadcast_rows), ["src_shard", "src_row"])


def fill_gaps(
    placed_vectors: DataFrame,
    dim: int,
    element_type=FloatType(),
    output_shard_width: int = 6,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Make each image shard dense from slot 0 to its highest placed index.

    Input: ``img_shard, img_index, src_shard, src_row, embedding`` (repeated slots
    allowed; the lowest ``(src_shard, src_row)`` wins).  Output, one row per slot:
    ``img_shard, img_index, file_name, is_filled, src_shard, src_row, embedding,
    n_rows`` where fillers have ``dim`` zeros, ``is_filled`` true and null sources,
    and ``n_rows`` is the shard's slot count (the writer needs it for the header).
    ``carried`` columns follow, null in fillers.

    One exchange on ``img_shard``; a single window finds both the repeated slots
    and the gap before each kept slot, and one ``explode`` emits the gap's
    fillers followed by the slot itself.  Leading and inner gaps are filled,
    never trailing ones or absent shards.
    """
    w = _slot_order()
    prev = F.lag("img_index").over(w)
    top = F.max("img_index").over(Window.partitionBy("img_shard"))
    df = placed_vectors.select("*", prev.alias("_prev"), top.alias("_top")).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("img_index"))
    )
    start = F.coalesce(F.col("_prev"), F.lit(-1).cast("bigint")) + 1
    df = df.select("*", F.explode(F.sequence(start, F.col("img_index"), F.lit(1).cast("bigint"))).alias("_slot"))
    real = F.col("_slot") == F.col("img_index")
    return df.select(
        "img_shard",
        F.col("_slot").alias("img_index"),
        shard_file_name("img_shard", output_shard_width).alias("file_name"),
        (~real).alias("is_filled"),
        F.when(real, F.col("src_shard")).alias("src_shard"),
        F.when(real, F.col("src_row")).alias("src_row"),
        # An expression loses its column's metadata, which name the type and shape of the source's arrays.
        F.when(real, F.col("embedding"))
        .otherwise(zero_vector(dim, element_type))
        .cast(ArrayType(element_type))
        .alias("embedding", metadata=placed_vectors.schema["embedding"].metadata),
        (F.col("_top") + 1).alias("n_rows"),
        *[F.when(real, F.col(c)).alias(c) for c in carried],
    )


def reorder_manifest(placed: DataFrame, dim: int, output_shard_width: int = 6) -> DataFrame:
    """One row per output file: rows, fillers, real vectors and the input files that fed it.

    Computed from the narrow placed keys, without touching a vector.
    """
    kept = keep_first(placed)
    s = kept.groupBy("img_shard").agg(
        F.max("img_index").alias("max_index"),
        F.count(F.lit(1)).alias("n_vectors"),
        F.sort_array(F.collect_set("src_shard")).alias("src_shards"),
    )
    n_rows = F.col("max_index") + 1
    return s.select(
        shard_file_name("img_shard", output_shard_width).alias("file_name"),
        "img_shard",
        n_rows.alias("n_rows"),
        (n_rows - F.col("n_vectors")).alias("n_filled"),
        F.col("n_vectors").cast("bigint").alias("n_vectors"),
        F.lit(int(dim)).alias("dim"),
        "src_shards",
    )
