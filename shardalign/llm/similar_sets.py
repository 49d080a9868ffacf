"""Near-duplicate classes by a chosen-path similarity join on word shingles.

Every text is a set of runs of five words.  Starting from a few roots, each set
follows paths of sampled tokens that it holds; sets that are alike share many
tokens and so, likely, a path.  Sets that meet at the end of a path are compared
if they are few, and follow their paths further if they are many.  The number of
roots makes two sets at the threshold meet with the wanted recall.  Within what
hangs together after that, all pairs are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm.components import components
from shardalign.llm.tables import documents, stored, text_slices
from shardalign.session import bounded_broadcast

SHINGLE_WORDS = 5

# Tokens that stand for a set on its paths: the smallest member under as many hash functions.
TOKENS = 64

# Levels of a path before sets first meet, levels added where too many meet, and how often that is done.
FIRST_LEVELS, MORE_LEVELS, EXTENSIONS = 4, 3, 2

# Sets that are compared directly where they meet, and sets that one task checks against as many others.
FEW, TILE = 50, 1000

# Tokens agree as often as sets are similar, give or take 0.05; sets that agree less often than the threshold by this are not linked.
MARGIN = 0.2

# In a crowd, sets whose tokens agree this often with those of its lowest node go no further: what is similar to
# them agrees with that node often enough to be linked to it.
NEAR, LINKED = 0.8, 0.5

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0x100000001B3


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, in ascending order.

    Words are lower-cased and end at ASCII white space.  A text of fewer than
    five words has all of them as one shingle, one without words has none.
    """
    raw = np.frombuffer("\0".join(t.replace("\0", " ") for t in texts).lower().encode("utf-8", "replace"), np.uint8)
    if not len(raw):
        return [np.zeros(0, np.uint64) for _ in texts]
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13)) | (raw == 0)
    edges = np.diff(np.r_[True, gap, True].astype(np.int8))
    begins, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    # A word's hash is a polynomial in its bytes, from running sums over the whole buffer.
    sums = np.r_[np.uint64(0), np.cumsum((raw + np.uint64(1)) * _powers(_WORD_BASE, len(raw)))]
    words = mixed((sums[ends] - sums[begins]) * _powers(pow(_WORD_BASE, -1, 1 << 64), len(raw))[begins])
    bounds = np.searchsorted(begins, np.r_[np.flatnonzero(raw == 0), len(raw)])
    factors = _powers(_BASE, SHINGLE_WORDS)
    out, begin = [], 0
    for end in bounds.tolist():
        own, begin = words[begin:end], end
        size = min(len(own), SHINGLE_WORDS)
        runs = sum((own[i : len(own) - size + 1 + i] * factors[i] for i in range(size)), np.zeros(min(len(own), 1), np.uint64))
        out.append(np.unique(mixed(runs)))
    return out


def set_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """For each (non-empty) set its smallest member under each hash function, as 32-bit tokens."""
    members, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    factors = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    return np.column_stack([np.minimum.reduceat(mixed_once(members * f), starts) for f in factors])


def mixed_once(x: np.ndarray) -> np.ndarray:
    return ((x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)


def runs_needed(threshold: float, recall: float) -> int:
    """Roots from which two sets of similarity ``threshold`` share a whole path with probability ``recall``.

    A path goes on with one sampled token, or in a quarter of the cases with
    two.  Sets in large groups are compared only at its last level, so all
    levels count.  How many of their sampled tokens agree differs from pair to
    pair; the recall is the mean over all such pairs.
    """
    agree = np.arange(TOKENS + 1)
    chance = np.array([comb(TOKENS, k) * threshold**k * (1 - threshold) ** (TOKENS - k) for k in agree.tolist()])
    one, both = agree / TOKENS, agree * (agree - 1) / (TOKENS * (TOKENS - 1))
    survives = np.ones(TOKENS + 1)
    for _ in range(FIRST_LEVELS + MORE_LEVELS * EXTENSIONS):
        survives = (5 * one * survives - both * survives**2) / 4
    survives[one < threshold - MARGIN] = 0
    if chance[survives == 0].sum() >= 1 - recall:
        raise ValueError(f"a recall of {recall} cannot be reached with {TOKENS} tokens")
    roots = 1
    while chance @ (1 - survives) ** roots > 1 - recall:
        roots += 1
    return roots


def follow(paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Extend paths by ``levels`` tokens.  Which places are sampled depends on the path alone."""
    for _ in range(levels):
        draw = mixed(paths + np.uint64(_BASE))
        twice = np.flatnonzero(draw >> np.uint64(62) == 0)
        place = (draw % np.uint64(TOKENS)).astype(np.int64)
        # The second place differs from the first, so no set reaches a path twice.
        place = np.r_[place, (place[twice] + 1 + (draw[twice] >> np.uint64(20)).astype(np.int64) % (TOKENS - 1)) % TOKENS]
        rows, paths = np.r_[rows, rows[twice]], np.r_[paths, paths[twice]]
        paths = mixed(paths * np.uint64(_BASE) + (place.astype(np.uint64) << np.uint64(32)) + tokens[rows, place])
    return paths, rows


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def sketches(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each text ``id``, ``node`` (a 64-bit hash of its set; null without words) and its ``tokens``."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch, "text", 1_000_000):
                sets = shingle_sets(texts)
                filled = [s for s in sets if len(s)]
                tokens = iter(set_tokens(filled) if filled else [])
                rows = [(int(mixed(s).sum().view(np.int64)), next(tokens).tobytes()) if len(s) else (None, None) for s in sets]
                nodes, marks = zip(*rows)
                ids = batch.column("id").slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(nodes, pa.int64()), pa.array(marks, pa.binary())], ["id", "node", "tokens"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sketched, f"id {rows.schema['id'].dataType.simpleString()}, node bigint, tokens binary")


def _extended(rows: DataFrame, levels: int, roots: int = 0) -> DataFrame:
    """``path`` and ``node`` after further levels, from ``roots`` new paths or those in ``rows``."""

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                part = batch.slice(begin, 2000)
                each = np.arange(len(part))
                if roots:
                    paths, each = np.tile(np.arange(1, roots + 1, dtype=np.uint64), len(part)), np.repeat(each, roots)
                else:
                    paths = part.column("path").to_numpy().view(np.uint64)
                paths, each = follow(paths, each, _tokens(part.column("tokens")), levels)
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), part.column("node").take(pa.array(each))], ["path", "node"])

    return rows.mapInArrow(extended, "path bigint, node bigint")


def _linked(small: DataFrame, least: float) -> DataFrame:
    """Compare the sets under each ``head`` by their tokens; edges that hold together what is alike."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Rows are sorted by head; the last head of a batch may go on in the next.
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks()
            heads = table["head"].to_numpy()
            whole = int(np.searchsorted(heads, heads[-1])) if len(heads) else 0
            yield edges(table.slice(0, whole))
            held = table.slice(whole).to_batches()
        if held:
            yield edges(pa.Table.from_batches(held))

    def edges(table: pa.Table) -> pa.RecordBatch:
        nodes, starts = table["node"].to_numpy(), np.r_[np.flatnonzero(np.diff(table["head"].to_numpy(), prepend=-1) != 0), len(table)]
        tokens, found = _tokens(table["tokens"]), []
        starts = np.unique(np.r_[0, starts])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            open_ = np.arange(a, b)
            # Each set reached takes along all that are like it, so a group gives one edge for each member.
            while len(open_) > 1:
                reached, open_ = [open_[0]], open_[1:]
                while reached and len(open_):
                    one = reached.pop()
                    alike = (tokens[open_] == tokens[one]).mean(axis=1) >= least
                    found += [(nodes[one], nodes[other]) for other in open_[alike]]
                    reached += open_[alike].tolist()
                    open_ = open_[~alike]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    parts = small.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return small.repartition(int(parts), "head").sortWithinPartitions("head", "node").mapInArrow(compared, "a bigint, b bigint")


def _beside_heads(nodes: DataFrame, crowds: DataFrame) -> DataFrame:
    """How often the tokens of each set in ``crowds`` agree with those of its head."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            agree = (_tokens(batch.column("tokens")) == _tokens(batch.column("head_tokens"))).mean(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("node"), batch.column("head"), pa.array(agree)], ["path", "node", "head", "agree"])

    heads = crowds.select("head").distinct().join(nodes.select(F.col("node").alias("head"), F.col("tokens").alias("head_tokens")), "head")
    sets = nodes.join(bounded_broadcast(crowds.select("path", "node", "head")), "node")
    rows = sets.join(bounded_broadcast(stored(heads, "heads")), "head").select("path", "node", "head", "tokens", "head_tokens")
    return stored(rows.mapInArrow(compared, "path bigint, node bigint, head bigint, agree double"), "beside_heads")


def candidate_edges(nodes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Edges between sets that may be similar; similar sets are connected with the wanted recall."""
    paths = _extended(nodes, FIRST_LEVELS, runs_needed(threshold, recall))
    few, near, held = None, [], None
    for extension in range(EXTENSIONS + 1):
        paths = stored(paths, "paths")
        met = stored(paths.join(bounded_broadcast(_meetings(paths, held)), "path").select("head", "node", "path", "sets"), "met")
        small = met.where(F.col("sets") <= FEW).select("head", "node")
        few = small if few is None else few.unionByName(small)
        many = met.where(F.col("sets") > FEW)
        if many.isEmpty():
            break
        beside = _beside_heads(nodes, many)
        near.append(beside.where(F.col("agree") >= LINKED).select(F.col("head").alias("a"), F.col("node").alias("b")).distinct())
        held = _held_together(reduce(DataFrame.unionByName, near))
        apart = beside.where(F.col("agree") < NEAR).select("path", "node")
        paths = _extended(nodes.join(bounded_broadcast(apart), "node").select("path", "node", "tokens"), MORE_LEVELS)
    # Sets that are alike meet again and again under the same lowest node; each goes there once.
    few = stored(few.distinct(), "few")
    # What still meets after so many shared tokens is alike.
    crowded = many.select(F.col("head").alias("a"), F.col("node").alias("b"))
    return reduce(DataFrame.unionByName, [_linked(nodes.join(bounded_broadcast(few), "node"), threshold - MARGIN), crowded, *near])


def _held_together(near: DataFrame) -> DataFrame:
    """A ``group`` for each ``node`` linked to a head: sets of one group are connected, those of different groups may be."""
    lowest = stored(near.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("head")), "lowest_heads")
    # Heads are linked to themselves, so each has a lowest head too.
    above = lowest.select(F.col("node").alias("head"), F.col("head").alias("group"))
    return stored(lowest.join(bounded_broadcast(above), "head").select("node", "group"), "held_together")


def _meetings(paths: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Paths on which several sets meet: their number (``sets``) and lowest node (``head``).

    Sets that are all of one group in ``held`` are connected already and need not meet again.

    Sets that are alike meet on many paths.  Where the same few sets meet again,
    one of the paths is enough; many sets need each path, since it may part them.
    """
    members = [F.count("*").alias("sets"), F.min("node").alias("head"), F.max("node").alias("last"), F.bit_xor("node").alias("all")]
    group = F.col("node")
    if held is not None:
        paths, group = paths.join(bounded_broadcast(held), "node", "left"), F.coalesce("group", "node")
    met = paths.groupBy("path").agg(*members, F.min(group).alias("from"), F.max(group).alias("to")).where(F.col("from") < F.col("to"))
    own = F.when(F.col("sets") > FEW, F.col("path")).alias("own")
    return stored(met.groupBy("sets", "head", "last", "all", own).agg(F.min("path").alias("path")).select("path", "sets", "head"), "shared")


def count_links(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have a Jaccard similarity of ``threshold`` or more, as a matrix."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    members = [np.concatenate(side) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), n) for side, n in zip((left, right), sizes)]
    common = np.intersect1d(np.unique(members[0]), np.unique(members[1]), assume_unique=True)
    shared = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, len(common), 4096):
        part, sides = common[begin : begin + 4096], []
        for m, r, side in zip(members, rows, (left, right)):
            at = np.minimum(np.searchsorted(part, m), len(part) - 1)
            hit = part[at] == m
            held = np.zeros((len(side), len(part)), np.float32)
            held[r[hit], at[hit]] = 1
            sides.append(held)
        shared += sides[0] @ sides[1].T
    return shared >= threshold * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-6


def _checked(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Check all pairs of each group in a block: every set's number of linked documents, and edges that connect it."""
    pdf = pdf.drop_duplicates(["node", "group", "other"]).reset_index(drop=True)
    sets: list[np.ndarray] = []
    for begin in range(0, len(pdf), 500):
        sets += shingle_sets(pdf["text"].iloc[begin : begin + 500].tolist())
    nodes, copies, tile = pdf["node"].to_numpy(), pdf["copies"].to_numpy(), pdf["tile"].to_numpy()
    out = []
    for (_, one, other), at in pdf.groupby(["group", "one", "other"]).indices.items():
        left, right = (at[tile[at] == one], at[tile[at] == other]) if one != other else (at, at)
        if not len(left) or not len(right):
            continue
        links = count_links([sets[i] for i in left], [sets[i] for i in right], threshold)
        if one == other:
            np.fill_diagonal(links, False)
        else:
            out += zip(nodes[right], links.T @ copies[left], nodes[right])
        out += zip(nodes[left], links @ copies[right], nodes[left])
        out += _bridges(nodes[left], nodes[right], links)
    return pd.DataFrame(out, columns=["node", "links", "linked"]).astype("int64")


def _bridges(left: np.ndarray, right: np.ndarray, links: np.ndarray) -> list[tuple[int, int, int]]:
    """Edges of a spanning forest of ``links``, found by search from each set not yet reached."""
    out, open_left, open_right = [], np.ones(len(left), bool), np.ones(len(right), bool)
    for start in np.flatnonzero(links.any(axis=1)):
        if not open_left[start]:
            continue
        open_left[start], queue = False, [(True, start)]
        while queue:
            from_left, i = queue.pop()
            row, still = (links[i], open_right) if from_left else (links[:, i], open_left)
            new = np.flatnonzero(row & still)
            still[new] = False
            own, others = (left, right) if from_left else (right, left)
            out += [(int(own[i]), 0, int(others[j])) for j in new]
            queue += [(not from_left, j) for j in new]
    return out


def verified(df: DataFrame, nodes: DataFrame, groups: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """Check all pairs within ``groups`` (``node``, ``label``) on their whole texts.

    Small groups share a task; a group of more than ``TILE`` sets is cut into
    tiles, and each pair of tiles is a task of its own.
    """
    sizes = stored(groups.groupBy("label").agg(F.count("*").alias("sets")), "group_sizes")
    wanted = stored(groups.join(sizes, "label").join(nodes.select("node", "copies", "first"), "node"), "wanted")
    bins = max(1, ceil(wanted.count() / TILE))
    tiles = F.ceil(F.col("sets") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("node"), tiles).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(t, F.col("tile")).alias("one"), F.greatest(t, F.col("tile")).alias("other")))
    texts = df.select(F.col(id_col).alias("first"), F.col(text_col).alias("text"))
    placed = (
        texts.join(bounded_broadcast(wanted), "first")
        .withColumn("tile", tile)
        .select("node", "copies", "text", "tile", F.col("label").alias("group"), "sets", F.inline(pairs))
        .withColumn("block", F.when(F.col("sets") <= TILE, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(F.xxhash64("group", "one", "other")))
    )
    checked = placed.groupBy("block").applyInPandas(lambda pdf: _checked(pdf, threshold), "node bigint, links bigint, linked bigint")
    return stored(checked, "checked")


def similar_documents(
    df: DataFrame, threshold: float = 0.8, recall: float = 0.998, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``df``: id, ``class_id`` and ``n_links``.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of ``threshold`` or more.  A class is what links connect, named by
    its lowest id; ``n_links`` counts the other documents linked to this one.

    Texts with the same set count as copies and are compared once.  Null texts
    and texts without words have no links and are classes of their own.  Ids are
    taken to identify documents.  Other columns are ignored.
    """
    marked = stored(sketches(df, id_col, text_col), "sketches")
    written = marked.where("node is not null")
    grouped = written.groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("first"), F.first("tokens").alias("tokens"))
    nodes = stored(grouped, "nodes")
    groups = components(candidate_edges(nodes.select("node", "tokens"), threshold, recall))
    checked = verified(df, nodes, groups, threshold, id_col, text_col)
    classes = components(checked.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.drop("tokens").join(links, "node", "left").join(classes, "node", "left").withColumn("label", F.coalesce("label", "node"))
    known = stored(known, "known")
    names = known.groupBy("label").agg(F.min("first").alias("class_id"))
    named = stored(known.join(names, "label").select("node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    alone = marked.where("node is null").select(F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return written.join(named, "node").select(F.col("id").alias(id_col), "class_id", "n_links").unionByName(alone)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return similar_documents(documents(spark, folder))
