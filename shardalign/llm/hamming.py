"""Exact nearest neighbours of binary codes by multi-index hashing with growing radii.

Codes are cut into segments.  If two codes differ in fewer than
``segments * (r + 1)`` bits, some segment differs in at most ``r``.  So a query
looks up its own segments, then those one bit away, and so on, until its k-th
verified neighbour is nearer than anything not yet looked up can be.
"""

from __future__ import annotations

from functools import reduce
from math import comb, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.llm.tables import stored

BITS = 64

# Random codes that share a segment's value.  Comparing two codes within the join costs far less than one more
# lookup, which is shuffled, and narrower segments need far fewer lookups.
CODES_A_VALUE = 16

# Most lookups of one radius that are broadcast to the index (three numbers each).
# With more, both sides are shuffled; the index itself is never broadcast.
BROADCAST_PROBES = 500_000


def sign_code(vector: Column) -> Column:
    """A 64-bit code of the signs of a vector's elements; null without a vector.

    In wider vectors every 64th element adds to the same bit, with a fixed
    random sign, so that all elements count.
    """

    def further(i: Column) -> Column:
        places = F.when(F.size(vector) > i + BITS, F.sequence(i + BITS, F.size(vector) - 1, F.lit(BITS))).otherwise(F.array().cast("array<int>"))
        signed = lambda j: F.coalesce(F.get(vector, j).cast("double"), F.lit(0.0)) * (1 - 2 * F.pmod(F.hash(j), F.lit(2)))
        return F.aggregate(places, F.lit(0.0), lambda total, j: total + signed(j))

    bits = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(x + further(i) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def segment_bounds(rows: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, so wide that about ``CODES_A_VALUE`` of ``rows`` codes have a given value."""
    segments = min(8, max(3, round(BITS / log2(max(rows / CODES_A_VALUE, 2)))))
    cuts = [round(i * BITS / segments) for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _segments(code: Column, bounds: list[tuple[int, int]]) -> Column:
    values = [F.shiftrightunsigned(code, first).bitwiseAND((1 << width) - 1) for first, width in bounds]
    return F.array(*[F.struct(F.lit(i).alias("segment"), v.alias("value")) for i, v in enumerate(values)])


def _flips(spark: SparkSession, bounds: list[tuple[int, int]], radius: int) -> DataFrame:
    """For each segment all numbers of its width with exactly ``radius`` bits set."""
    numbers = [spark.range(1 << width).select(F.lit(i).alias("segment"), F.col("id").alias("flip")) for i, (_, width) in enumerate(bounds)]
    return reduce(DataFrame.unionByName, numbers).where(F.bit_count("flip") == radius)


def _probes(open_: DataFrame, bounds: list[tuple[int, int]], radius: int) -> DataFrame:
    """The segment values that lie ``radius`` bits from those of each open query, marked for the join with the index.

    A query has enough neighbours nearer than ``reach``.  Once ``n`` segments are
    looked up at this radius, whatever is still unseen is ``radius * segments + n``
    bits away or more, so only as many segments as it takes to get there are used.
    """
    own = open_.select("query", "reach", F.inline(_segments(F.col("query"), bounds))).where(F.col("segment") < F.col("reach") - radius * len(bounds))
    # A segment has at most 22 bits, so the flips are few whatever the table's size.
    flipped = own.join(F.broadcast(_flips(open_.sparkSession, bounds, radius)), "segment")
    probes = flipped.select("query", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "reach")
    lookups = open_.count() * sum(comb(width, radius) for _, width in bounds)
    return F.broadcast(probes) if lookups <= BROADCAST_PROBES else probes.hint("merge")


def nearest(df: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", code: Column | None = None) -> DataFrame:
    """The ``k`` rows of ``df`` nearest to each row for which ``queries`` holds, itself excepted.

    One row per query and neighbour: ``query_id``, ``rank`` (from 1),
    ``neighbour_id`` and ``distance`` in bits.  Ties go to the lower id, so the
    result is exact and the same in every run.  ``code`` gives a row's 64-bit
    code, by default the signs of the column ``embedding``.

    Rows without a code or id are left out, repeated rows count once.  A table
    of fewer than ``k`` others gives what there is.  Equal codes are searched
    once: only the lowest ids of each can be among the nearest.
    """
    coded = df.select(F.col(id_col).alias("id"), (sign_code(F.col("embedding")) if code is None else code).alias("code"), queries.alias("asks"))
    rows = stored(coded.where("id is not null and code is not null").groupBy("id").agg(F.min("code").alias("code"), F.max("asks").alias("asks")), "codes")
    # Of one code a query needs the k lowest ids, and one more if it is itself among them.
    lowest = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    first = rows.withColumn("place", lowest).where(F.col("place") <= k + 1)
    codes = stored(first.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct_codes")
    distinct, enough = codes.count(), k + 1
    bounds = segment_bounds(distinct)
    index = stored(codes.select("code", F.size("ids").alias("n"), F.inline(_segments(F.col("code"), bounds))), "segments")
    asked = stored(rows.where("asks").select(F.col("code").alias("query")).distinct().withColumn("reach", F.lit(BITS + 1)), "queries")
    open_, done, found = asked, None, None
    for radius in range(max(width for _, width in bounds) + 1):
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        # The join itself leaves out codes that are no nearer than those a query already has.
        hits = _probes(open_, bounds, radius).join(index, ["segment", "value"]).where(distance < F.col("reach")).select("query", "code", distance.alias("distance"), "n")
        if found is not None:
            hits = hits.unionByName(found.join(open_.select("query"), "query"))
        # Codes beyond the nearest k + 1 cannot matter, save those at the same distance as the last.
        near = hits.distinct().withColumn("place", F.rank().over(Window.partitionBy("query").orderBy("distance")))
        found = stored(near.where(F.col("place") <= enough).drop("place"), "found")
        # Those up to the distance at which there are enough.
        seen = F.sum("n").over(Window.partitionBy("query").orderBy("distance"))
        reached = found.withColumn("seen", seen).where(F.col("seen") >= enough).groupBy("query").agg((F.min("distance") + 1).alias("reach"))
        # Whatever has not been looked up differs in more than `radius` bits in every segment that matters.
        full = reached.where(F.col("reach") <= len(bounds) * (radius + 1))
        last = radius == max(width for _, width in bounds)
        ended = found if last else found.join(full, "query", "left_semi")
        done = ended if done is None else done.unionByName(ended)
        nearer = open_.select("query").join(reached, "query", "left").select("query", F.coalesce("reach", F.lit(BITS + 1)).alias("reach"))
        open_ = stored(nearer.where(F.col("reach") > len(bounds) * (radius + 1)), "open")
        if last or open_.isEmpty():
            break
    members = done.join(codes, "code").select("query", "distance", F.explode("ids").alias("neighbour_id"))
    # The k + 1 nearest ids of each distinct code serve all queries that have it.
    order = Window.partitionBy("query").orderBy("distance", "neighbour_id")
    shared = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= enough)
    asking = rows.where("asks").select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    others = asking.join(shared, "query").where("query_id != neighbour_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest of all embeddings for every hundredth one, by Hamming distance of their sign codes."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
