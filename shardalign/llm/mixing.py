"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random point.  Words are summed by source and
range of points; from these histograms each source gets the threshold below
which its documents fill the target, and a filter on the point does the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.llm.tables import documents, stored

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Points have 30 bits; each histogram resolves the next 10 of them.
LEVEL_BITS, LEVELS = 10, 3


def numbered(df: DataFrame, *order) -> DataFrame:
    """Add ``position``, the number of rows before each one in the given order.

    Rows are range-partitioned and counted by partition, so no task sees them all.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition's number above 33 bits and the row's place in it below.
    rows = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("row", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)
    return rows.join(offsets, part == F.col("part")).select(*df.columns, place.alias("position"))


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Add each source's ``target``: its share of all words by weight, at most ``most`` times its size.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources take the weights in code point order, null last, repeating.  What a
    full source cannot take is shared again among the others by weight.
    """
    by_name = numbered(sizes, F.col("source").isNull(), F.col("source"))
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod("position", F.lit(len(weights))).cast("int"))
    weighted = stored(by_name.select("source", "source_size", weight.alias("weight")), "sources")
    limit, full, level = F.col("source_size") * most, 0, 0.0
    while True:
        # Sources whose limit lies below their share at this level are full; the level rises as more fill up.
        is_full = limit <= F.col("weight") * level
        total, held, open_weight, now_full = weighted.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, limit).otherwise(0.0)),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))),
            F.count_if(is_full),
        ).first()
        if level and now_full == full or not total or not open_weight:
            break
        full, level = now_full, (total - held) / open_weight
    return weighted.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def point(id_col: str) -> Column:
    """The fixed pseudo-random point of a document."""
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - LEVEL_BITS * LEVELS)


def sized(df: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """``id``, ``source``, ``size`` in words and ``point`` of every row, written once."""
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return stored(df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), point(id_col).alias("point")), "sizes")


def source_cuts(rows: DataFrame, weights: list[float], most: float) -> DataFrame:
    """For each source (``of``) its target, the ``copies`` of every document, and the ``cut`` below which there is one more."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = (
        source_targets(sizes, weights, most)
        .withColumn("copies", copies)
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("cut", F.lit(0).cast("long"))
    )
    for level in range(1, LEVELS + 1):
        cuts = stored(_refined(rows, cuts, LEVEL_BITS * (LEVELS - level), last=level == LEVELS), "cuts")
    return cuts.withColumnRenamed("source", "of")


def mix_sources(
    df: DataFrame,
    weights: list[float],
    most: float = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Choose documents, some repeatedly, so that each source meets its target number of words.

    One row per row of ``df``: id, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken`` (words the mix takes, a whole multiple of ``size``,
    at most ``most`` times).  Within one document or a billionth of the source,
    each source's taken words equal its target.

    The choice depends on ids alone, so reruns agree, a larger target keeps what
    a smaller one took, and rows that repeat an id are taken together.  Null and
    empty texts have no words; a null source is a source of its own.  Other
    columns are ignored.
    """
    rows = sized(df, id_col, source_col, text_col)
    taken = F.col("size") * (F.col("copies") + (F.col("point") < F.col("cut")).cast("long"))
    return rows.join(source_cuts(rows, weights, most), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", taken.alias("taken")
    )


def repeat_to_mix(
    df: DataFrame,
    weights: list[float],
    most: float = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``df`` as often as ``mix_sources`` takes them, with the columns of ``df``.

    Only the sources' thresholds are joined, so texts are not shuffled.
    """
    cuts = source_cuts(sized(df, id_col, source_col, text_col), weights, most)
    plan = cuts.select("of", F.struct("copies", "cut").alias("plan"))
    whole = df.select(F.struct("*").alias("row"))
    joined = whole.join(plan, F.col(f"row.{source_col}").eqNullSafe(F.col("of")))
    times = F.col("plan.copies") + (point(f"row.{id_col}") < F.col("plan.cut")).cast("long")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")


def _refined(rows: DataFrame, cuts: DataFrame, below: int, last: bool) -> DataFrame:
    """Move each source's ``cut`` up to the range of points in which ``rest`` words are reached.

    Only rows of the range that the level before found are counted, in ranges of
    ``2**below`` points.  The last level also takes the reached range if that
    comes closer to the target.
    """
    width, above = 1 << below, below + LEVEL_BITS
    bounds = cuts.select(F.col("source").alias("of"), F.col("cut").alias("from"))
    inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("point", above) == F.shiftright("from", above))
    histogram = (
        rows.join(bounds, inside)
        .groupBy("source", F.shiftright("point", below).alias("range"))
        .agg(F.sum("size").alias("words"))
    )
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    summed = histogram.withColumn("upto", upto).withColumnRenamed("source", "of")
    fits = F.col("upto") <= F.col("rest")
    if last:
        fits |= F.col("upto") - F.col("rest") < F.col("rest") - (F.col("upto") - F.col("words"))
    reached = summed.join(cuts, F.col("source").eqNullSafe(F.col("of"))).groupBy(*cuts.columns).agg(
        F.min(F.when(~fits, F.col("range"))).alias("range"),
        F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("filled"),
    )
    # Where everything in the range fits, the cut goes to the range's end.
    end = (F.shiftright("cut", above) + 1) * (1 << LEVEL_BITS)
    return reached.select(
        "source",
        "source_size",
        "target",
        "copies",
        (F.col("rest") - F.col("filled")).alias("rest"),
        (F.coalesce("range", end) * width).alias("cut"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source in the proportions 5 : 2 : 1, none taken more than three times."""
    return mix_sources(documents(spark, folder), [5, 2, 1])
