"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The lowest node (``label``) that each ``node`` of ``edges`` (``a``, ``b``) is connected with.

    In each pass a node merges into the first of itself and its neighbours, and
    only edges between merged nodes go on.  The first pass goes by the nodes'
    own order, so that groups tied to their lowest node merge at once; the others
    draw an order anew, which leaves a constant share of the edges at most,
    whatever the shape of the graph.  All steps are written tables; nothing is
    gathered in one place.
    """
    merges: list[DataFrame] = []
    left = _between(edges.select("a", "b"))
    while not left.isEmpty():
        merges.append(_merged(left, len(merges)))
        ends = [merges[-1].select(F.col("node").alias(end), F.col("label").alias(f"new_{end}")) for end in ("a", "b")]
        left = _between(left.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("label"))
    found = merges.pop()
    while merges:
        last = found.select(F.col("node").alias("label"), F.col("label").alias("last"))
        found = merges.pop().join(last, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    found = stored(found, "merged")
    lowest = stored(found.groupBy("label").agg(F.min("node").alias("lowest")), "lowest")
    return stored(found.join(lowest, "label").select("node", F.col("lowest").alias("label")), "labels")


def _between(edges: DataFrame) -> DataFrame:
    """The edges between different nodes, each once."""
    return stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")


def _merged(edges: DataFrame, turn: int) -> DataFrame:
    """What each ``node`` merges into (``label``)."""

    def rank(node: str) -> Column:
        return F.xxhash64(node, F.lit(turn)) if turn else F.col(node)

    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", rank("b")).alias("near"))
    return stored(first.select("node", F.when(rank("near") < rank("node"), F.col("near")).otherwise(F.col("node")).alias("label")), "merges")
