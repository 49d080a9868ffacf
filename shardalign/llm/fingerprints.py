"""Text fingerprints from closed syncmers, and how alike edited and neighbouring texts are.

A run of words is an anchor if the smallest of its inner word pairs, by hash,
lies at one of its edges.  That depends on the run alone, so an edit moves no
anchor outside it.  A fingerprint keeps all anchors at their word positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.llm.tables import documents

# Words end at white space.  Of anything longer, such as text written without
# spaces, each character is a word, so that an edit moves no later one.
WORD = r"(?<!\S)\S{1,16}+(?!\S)|\S"


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the array column ``name``: for each run of a text its hash if it is a closed syncmer, else null.

    A run's place in the array is the position of its first word.

    A run has four words, its inner pairs are the first, middle and last two.
    Short texts without any anchor have one hash of all their words instead;
    without words the array is empty.  Each step is a column of its own, so that
    it is computed once.
    """

    def pair(word: Column, i: Column) -> Column:
        return F.hash(word, F.get("_words", i + 1))

    def anchor(first: Column, i: Column) -> Column:
        middle, last = F.get("_pairs", i + 1), F.get("_pairs", i + 2)
        return F.when((first <= middle) | (last <= middle), F.hash(first, last))

    runs = F.greatest(F.size("_pairs") - 3, F.lit(0))
    anchors = F.slice(F.transform("_pairs", anchor), 1, runs)
    any_ = F.exists(name, lambda x: x.isNotNull()) | (F.size("_words") == 0)
    return (
        df.withColumn("_words", F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD), F.lit(0)))
        .withColumn("_pairs", F.transform("_words", pair))
        .withColumn(name, anchors)
        .withColumn(name, F.when(any_, F.col(name)).otherwise(F.array(F.hash("_words"))))
        .drop("_words", "_pairs")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' different anchors that match, 0 to 1; 1 if neither has any."""
    either = F.size(F.array_compact(F.array_union(a, b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_compact(F.array_intersect(a, b))) / either)


def _id_ranges(rows: DataFrame, id_col: str) -> Column:
    """The number of a row's range of ids; there are as many ranges, about equally full, as shuffle partitions."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted({*(rows.agg(F.percentile_approx(id_col, shares)).first()[0] or [])}) if shares else []
    # Looking up first among every 64th bound keeps the search short for any number of ranges.
    coarse = [bounds[i : i + 64] for i in range(0, len(bounds), 64)]
    if not coarse:
        return F.lit(0)
    passed = lambda values: F.size(F.filter(values, lambda bound: bound < F.col(id_col)))
    block = passed(F.array(*[F.lit(c[-1]) for c in coarse]))
    inside = F.get(F.array(*[F.array(*map(F.lit, c)) for c in coarse]), block)
    return F.when(F.col(id_col).isNull(), 0).otherwise(block * 64 + F.coalesce(F.greatest(passed(inside), F.lit(0)), F.lit(0)))


def with_next(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in ascending ``id_col``; the first follows the last.

    Rows are shuffled once, by ranges of ids.  The first row of each range also
    goes to the range before it, so no order over all rows is needed.
    """
    rows = rows.withColumn("_range", _id_ranges(rows, id_col)).withColumn("_tie", F.xxhash64(id_col, columns[0]))
    firsts = rows.groupBy("_range").agg(F.min(F.struct(id_col, "_tie")).alias("first")).orderBy("_range").collect()
    starts = {row["_range"]: row["first"]["_tie"] for row in firsts}
    if not starts:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns]).drop("_range", "_tie")
    order = [*starts]
    before = {own: order[i - 1] for i, own in enumerate(order)}
    slots = range(order[-1] + 1)
    start = F.get(F.array(*[F.lit(starts.get(i)).cast("long") for i in slots]), F.col("_range"))
    previous = F.get(F.array(*[F.lit(before.get(i)).cast("int") for i in slots]), F.col("_range"))
    own, guest = (F.struct(at.cast("int").alias("range"), F.lit(g).alias("guest")) for at, g in ((F.col("_range"), False), (previous, True)))
    placed = rows.withColumn("_at", F.explode(F.when(F.col("_tie") == start, F.array(own, guest)).otherwise(F.array(own))))
    in_order = Window.partitionBy("_at.range").orderBy("_at.guest", id_col, "_tie")
    following = F.lead(F.struct(*columns)).over(in_order)
    return (
        placed.withColumn("_next", following)
        .where(~F.col("_at.guest"))
        .select(*[c for c in rows.columns if c not in ("_range", "_tie")], *[F.col("_next")[c].alias(f"next_{c}") for c in columns])
    )


def fingerprint_edits(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both and the next text.

    The edited copy has its last half (rounded down, in characters) replaced by
    as many characters from the start of the next text in ascending id; the
    last text is followed by the first.  One row per row of ``df``: id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and
    the likenesses ``near_edited`` and ``near_next``.  Fingerprints have one
    entry for each word that a run begins at, split by single spaces: the
    anchor's hash, or nothing where there is no anchor.  Characters of text
    without spaces count as words.

    Null texts count as empty, which have an empty fingerprint.  Equal texts
    have equal fingerprints.  Rows that repeat an id follow each other in a
    fixed order; null ids come first.  Other columns are ignored.
    """
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Anchors take more room than the text, so they are computed anew for the next text rather than shuffled.
    pairs = with_fingerprint(with_fingerprint(with_next(texts, "id", ["text"]), "text", "print"), "next_text", "next_print")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars") - half), F.substr("next_text", F.lit(1), half))
    both = with_fingerprint(pairs.withColumn("n_chars", F.length("text")).withColumn("edited", edited), "edited", "edited_print")
    return both.select(
        F.col("id").alias(id_col),
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.col("print").cast("array<string>"), " ", "").alias("fingerprint"),
        F.array_join(F.col("edited_print").cast("array<string>"), " ", "").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with likenesses."""
    return fingerprint_edits(documents(spark, folder))
