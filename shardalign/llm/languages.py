"""Identify the language of texts by fusing several kinds of evidence.

A character model gives each language's likelihood of the text.  It is combined
by Bayes' rule with the language that the markup declares and with what other
texts of the same host, and of hosts with the same address suffix, are written
in.  Hosts with few texts lean on their suffix, and suffixes on all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm.tables import documents, stored, text_slices

# Declared texts to learn each language from (about), at most.
LANGUAGE_ROWS = 2_000

# Three-byte sequences are counted by a hash of this many bits.
GRAM_BITS = 15

# Neighbouring grams share bytes, so each carries only part of its evidence.
GRAM_WEIGHT = 1 / 3

# Texts that a host or suffix must have before its own share outweighs the prior above it.
PRIOR_WEIGHT = 10.0

EMPTY = 1 << GRAM_BITS

# The two-letter language codes of ISO 639-1.
LANGUAGE_CODES = """
aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et
eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk
kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny
oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk
tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
""".split()


def language_code(tag: Column) -> Column:
    """The language that a tag such as ``en``, ``EN-us`` or ``en_GB`` names; null if it names none."""
    code = F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2})(?![A-Za-z0-9])", 1))
    return F.when(code.isin(LANGUAGE_CODES), code)


def grams(text: str) -> np.ndarray:
    """Hashed three-byte sequences of the lower-cased text with its letters and spaces only."""
    # Signs and digits say little about the language and much about junk.
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    raw = raw[((raw >= 97) & (raw <= 122)) | (raw >= 128) | (raw <= 32)]
    if len(raw) < 3 or not (raw > 32).any():
        return np.zeros(0, np.int64)
    joined = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    return ((joined * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)


def character_model(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """All declared languages of ``rows`` (``id``, ``text``, ``declared``) and their log-probabilities of each gram.

    Languages are counted over all rows.  Each is learned from all its texts, or
    from a part chosen by hash if it has very many.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            declared = batch.column("declared").to_pylist()
            for first, texts in text_slices(batch, "text"):
                for language, text in zip(declared[first:], texts):
                    own = sums.setdefault(language, np.zeros(EMPTY, np.int64))
                    own += np.bincount(grams(text), minlength=EMPTY)
        for language, own in sums.items():
            kept = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(kept), pa.string()), pa.array(kept), pa.array(own[kept])], ["language", "gram", "n"])

    declared = rows.where("declared is not null")
    sizes = stored(declared.groupBy("declared").agg(F.count("*").alias("texts")), "declared_languages")
    known = sorted(row["declared"] for row in sizes.collect())
    grains = 1 << 24
    drawn = F.pmod(F.xxhash64("id", "text"), F.lit(grains)) * F.col("texts") < grains * LANGUAGE_ROWS
    chosen = declared.join(F.broadcast(sizes), "declared").where((F.col("texts") <= LANGUAGE_ROWS) | drawn).select("text", "declared")
    counts = chosen.mapInArrow(counted, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    table, place = np.full((len(known), EMPTY), 0.5), {language: i for i, language in enumerate(known)}
    table[[place[c] for c in counts["language"]], counts["gram"].to_numpy(int)] += counts["n"].to_numpy(float)
    return known, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not for each element of an array that ``use`` goes through."""
    return F.get(F.transform(F.array(value), use), 0)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _share(counts: Column, prior: Column) -> Column:
    """Shares of the languages among soft ``counts``, drawn towards ``prior``."""
    return _once(_total(counts), lambda total: F.zip_with(counts, prior, lambda n, p: (n + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT)))


def identify(
    df: DataFrame,
    text: Column,
    declared: Column,
    levels: list[Column],
    id_col: str = "doc_id",
    least: float = 0.5,
) -> DataFrame:
    """One row per row of ``df``: id, ``declared``, ``language``, its ``confidence`` and ``reliable``.

    ``declared`` is the language that the text's markup names, ``levels`` say
    where it comes from, the widest first (such as address suffix, then host).
    A language is ``reliable`` from a confidence of ``least`` on, if the text has
    any letters.  The languages told apart are those declared in ``df``; each has
    a model of its own, so pass raw tags through ``language_code`` first.

    A null or unknown declaration, suffix or host is evidence of its own kind,
    as frequent as it is with each language.  Texts without letters get their
    language from the other evidence.  Without any declared language nothing is
    identified.  Repeated rows are judged each; other columns are ignored.
    """
    names = [f"level{i}" for i in range(len(levels))]
    rows = df.select(
        F.col(id_col).alias("id"), text.alias("text"), declared.alias("declared"), *[c.cast("string").alias(n) for c, n in zip(levels, names)]
    )
    known, table = character_model(rows)
    if not known:
        nothing = {"language": F.lit(None).cast("string"), "confidence": F.lit(0.0), "reliable": F.lit(False)}
        return rows.select(F.col("id").alias(id_col), "declared").withColumns(nothing)
    plain = rows.schema["id"].dataType.simpleString()

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, texts in text_slices(batch, "text"):
                for text in texts:
                    # Counting first makes the cost of more languages small for long texts.
                    own, n = np.unique(grams(text), return_counts=True)
                    found.append((table[:, own] @ n.astype(np.float32)) * GRAM_WEIGHT if len(own) else None)
            none = np.zeros(len(known))
            logs = np.array([none if f is None else f - f.max() for f in found], float).reshape(-1, len(known))
            flat = pa.ListArray.from_arrays(np.arange(len(logs) + 1, dtype=np.int32) * len(known), logs.ravel())
            others = [batch.column(c) for c in ("id", "declared", *names)]
            yield pa.RecordBatch.from_arrays([*others, pa.array([f is not None for f in found]), flat], ["id", "declared", *names, "written", "logs"])

    kinds = ", ".join(f"{n} string" for n in ("declared", *names))
    scored = stored(rows.mapInArrow(likelihoods, f"id {plain}, {kinds}, written boolean, logs array<double>"), "languages")

    def normal(logs: Column) -> Column:
        odds = _once(F.array_max(logs), lambda most: F.transform(logs, lambda x: F.exp(x - most)))
        return _once(odds, lambda own: _once(_total(own), lambda total: F.transform(own, lambda x: x / total)))

    # What the text alone says, counted by declaration and by each level of origin.
    alone = scored.where("written").withColumn("share", normal(F.col("logs")))
    counts = F.array(*[F.sum(F.get("share", i)) for i in range(len(known))])
    even = F.array(*[F.lit(1 / len(known))] * len(known))
    overall = alone.agg(counts.alias("n")).first()["n"]
    total = sum(n or 0 for n in overall)
    everywhere = [((n or 0) + 1) / (total + len(known)) for n in overall]
    prior = F.array(*map(F.lit, everywhere))
    by_declared = stored(alone.groupBy("declared").agg(counts.alias("n")), "declared")
    scored = _with(scored, by_declared, ["declared"], "by_declared")
    above: list[str] = []
    for name in names:
        above.append(name)
        scored = _with(scored, stored(alone.groupBy(*above).agg(counts.alias("n")), name), above, f"n_{name}")
    origin = reduce(lambda p, name: F.when(F.col(f"n_{name}").isNull(), p).otherwise(_share(F.col(f"n_{name}"), p)), names, prior)
    # P(declared | language) is proportional to P(language | declared) / P(language).
    claim = F.when(F.col("by_declared").isNull(), even).otherwise(F.zip_with(_share(F.col("by_declared"), prior), prior, lambda a, b: a / b))
    with_priors = scored.withColumns({"origin": origin, "claim": claim})
    evidence = F.zip_with("logs", F.zip_with("origin", "claim", lambda a, b: F.log(a * b)), lambda a, b: a + b)
    fused = with_priors.withColumn("evidence", evidence).withColumn("posterior", normal(F.col("evidence")))
    confidence = F.array_max("posterior")
    return fused.select(
        F.col("id").alias(id_col),
        "declared",
        F.get(F.array(*map(F.lit, known)), (F.array_position("posterior", confidence) - 1).cast("int")).alias("language"),
        confidence.alias("confidence"),
        (F.col("written") & (confidence >= least)).alias("reliable"),
    )


def _with(rows: DataFrame, counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the counts of a row's keys; nulls match nulls.

    Both sides are written tables, so that a host with very many texts can be
    split where it is joined.
    """
    side = counts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("n").alias(name))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(side, same, "left").drop(*[f"_{k}" for k in keys])


def identify_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The language of documents by text, declared language (``lang``) and ``source``.

    A ``lang`` that names no language counts as undeclared.
    """
    return identify(docs, F.col("text"), language_code(F.col("lang")), [F.col("source")], id_col=id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_documents(documents(spark, folder))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every crawled page, from its visible text, ``lang`` attribute, address suffix and host."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    html = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([\w-]+)", 1)
    host = F.lower(F.regexp_extract("url", "://([^/?#:]*)", 1))
    return identify(pages, html, language_code(declared), [F.substring_index(host, ".", -1), host], id_col="page_id")
