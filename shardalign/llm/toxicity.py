"""Find toxic passages as maximum-scoring segments of word log-odds.

Each word scores the log-odds of toxic against clean text, smoothed by a
Dirichlet prior.  A linear scan finds every maximal segment of positive total
score.  How often clean text reaches such a score by chance, an extreme-value
law, tells which passages are significant and how toxic the text is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm import logistic
from shardalign.llm.tables import documents, sampled, text_slices

# The same words for Spark and Python: runs of letters, in lower case.
WORDS = re.compile(r"[^\W\d_]+")
WORD_GAP = r"[^\p{L}]+"

# Word beginnings of these lengths are scored like words of their own, so that one stem stands for all its forms.
STEMS = range(4, 8)

# Labelled texts to learn from (about), and entries to keep, at most.
TRAINING_ROWS = 10_000
LEXICON_WORDS = 50_000

# A word has a score of its own from this log-likelihood ratio on: about one word in a hundred thousand by chance.
SIGNIFICANT = 20.0

# A text counts as toxic from this probability on.
TOXIC = 0.3

PASSAGES = "array<struct<begin:int,end:int,score:double,expected:double>>"


@dataclass
class ToxicityModel:
    """Scores of toxic (positive) and clean (negative) words and stems, of all other words, and the law of chance scores.

    A stem is written with a star behind it.  In ``n`` words of clean text, ``rate * n * exp(-decay * s)`` segments are
    expected to score ``s`` or more.
    """

    lexicon: dict[str, float]
    other: float = -0.01
    rate: float = 0.1
    decay: float = 1.0
    coefficients: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))

    def __post_init__(self):
        self.seen: dict[str, float | None] = {}

    def word_score(self, word: str) -> float | None:
        """The score of a word, or else of its longest stem that has one."""
        forms = [word, *(f"{word[:n]}*" for n in reversed(STEMS) if n < len(word))]
        return next((self.lexicon[f] for f in forms if f in self.lexicon), None)

    def hits(self, text: str) -> tuple[list[tuple[int, float]], int]:
        """Position and score of each word that has one, and the number of words."""
        words, seen = WORDS.findall(text.lower()), self.seen
        if len(seen) > 100_000:
            seen.clear()
        for word in words:
            if word not in seen:
                seen[word] = self.word_score(word)
        return [(i, score) for i, word in enumerate(words) if (score := seen[word]) is not None], len(words)

    def surprise(self, score: float, words: int) -> float:
        """Minus the logarithm of how many such segments are expected by chance."""
        return self.decay * score - math.log(self.rate * max(words, 1))


def segments(hits: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal segments (first word, last word, score) of a text, in linear time.

    ``hits`` are the positions and scores of single words; each word between
    them scores ``other``.  A segment is merged with earlier ones as long as
    that makes its total higher.
    """
    total, upto, found = 0.0, -1, []
    for at, score in hits:
        total += other * (at - upto - 1)
        if score <= 0:
            total, upto = total + score, at
            continue
        # Each candidate: first and last word, the running total before and after it, and the nearest earlier one that begins lower.
        first, before, total, upto = at, total, total + score, at
        below = len(found) - 1
        while True:
            while below >= 0 and found[below][2] >= before:
                below = found[below][4]
            if below < 0 or found[below][3] >= total:
                break
            first, before = found[below][0], found[below][2]
            del found[below:]
            below = len(found) - 1
        found.append((first, at, before, total, below))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def evidence(model: ToxicityModel, found: list[tuple[int, int, float]], words: int) -> float:
    """How far a text's passages exceed chance: the sum of the surprises of its significant ones."""
    return sum(max(0.0, model.surprise(score, words)) for _, _, score in found)


def scored_entries(training: DataFrame) -> dict[str, float]:
    """Log-odds of words and stems significantly commoner in toxic or clean texts of ``training`` (``text``, ``label``).

    Each is counted once a text.  Rates are taken within each class, so the
    share of toxic texts does not matter.  The Dirichlet prior holds half a count of
    every entry and 100 more, spread as in all texts.
    """
    stems = [F.transform("words", lambda w, n=n: F.when(F.length(w) > n, F.concat(F.substring(w, 1, n), F.lit("*")))) for n in STEMS]
    words = training.withColumn("words", F.array_distinct(F.split(F.lower("text"), WORD_GAP)))
    entries = words.select("label", F.explode(F.array_distinct(F.concat("words", *stems))).alias("entry")).where("entry != ''")
    counts = entries.groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    toxic_texts, clean_texts = (float(n or 0) for n in training.agg(F.sum("label"), F.sum(1 - F.col("label"))).first())
    if not toxic_texts or not clean_texts:
        return {}
    toxic, clean, total = F.col("toxic"), F.col("clean"), toxic_texts + clean_texts
    prior = 0.5 + 100 * (toxic + clean) / total
    gain = F.log((toxic + prior) / toxic_texts) - F.log((clean + prior) / clean_texts)
    # Log-likelihood ratio of two rates against one rate for both classes.
    part = lambda n, texts: F.when(n > 0, n * F.log(n * total / ((toxic + clean) * texts))).otherwise(0.0)
    ratio = 2 * (part(toxic, toxic_texts) + part(clean, clean_texts))
    top = (
        counts.withColumns({"gain": gain, "ratio": ratio})
        .where(F.col("ratio") >= SIGNIFICANT)
        .orderBy(F.desc("ratio"), "entry")
        .limit(LEXICON_WORDS)
    )
    return {row["entry"]: row["gain"] for row in top.collect()}


def learn(labelled: DataFrame) -> ToxicityModel:
    """Fit a model on ``labelled`` (``text``, ``label`` 1 for toxic); its size is to be bounded by the caller."""
    training = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")).where("label is not null")
    model = ToxicityModel(scored_entries(training))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, words = zip(*((len(h), n) for _, texts in text_slices(batch, "text") for h, n in map(model.hits, texts)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(hits), pa.array(words)], ["label", "hits", "words"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, words = zip(*(model.hits(t) for _, texts in text_slices(batch, "text") for t in texts))
            own = pa.array([segments(h, model.other) for h in hits], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(words), own], ["label", "words", "segments"])

    # Other words are a little rarer in toxic text, since its toxic words take their place.
    sums = training.mapInArrow(counted, "label int, hits bigint, words bigint").groupBy("label").agg(F.sum("hits"), F.sum("words")).collect()
    totals = {0: (0, 0), 1: (0, 0)} | {label: (hits, words) for label, hits, words in sums}
    shares = [(totals[c][0] + 0.5) / (totals[c][1] + 1) for c in (0, 1)]
    model.other = min(-0.001, math.log(max(1 - shares[1], 0.01) / max(1 - shares[0], 0.01)))
    rows = training.mapInArrow(found, "label int, words bigint, segments array<struct<first:bigint,last:bigint,score:double>>").collect()
    texts = [(r["label"], r["words"], r["segments"]) for r in rows]
    # Chance scores fall off exponentially; their rate and decay come from the clean texts' segments.
    chance = [s for label, _, own in texts if not label for _, _, s in own]
    if len(chance) >= 20:
        model.decay = min(1.0, max(0.2, len(chance) / sum(chance)))
    model.rate = (len(chance) + 1) / (sum(n for label, n, _ in texts if not label) + 1)
    x = np.array([evidence(model, own, n) for _, n, own in texts]).reshape(-1, 1)
    model.coefficients = logistic.fit(x, np.array([label for label, _, _ in texts], float), ridge=0.01)
    return model


def score_texts(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: id, ``score`` (probability of being toxic) and its significant ``passages``.

    A passage has its character offsets, its score, and how many such passages
    are ``expected`` by chance in a clean text of that length (below 1).  Null
    and empty texts have no passages and the score of a text without toxic
    words.  Repeated rows are scored each; other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, passages = [], []
            for _, texts in text_slices(batch, "text"):
                for text in texts:
                    hits, words = model.hits(text)
                    found = segments(hits, model.other)
                    values.append(evidence(model, found, words))
                    significant = [(a, b, s, e) for a, b, s in found if (e := math.exp(-model.surprise(s, words))) < 1]
                    spans = [m.span() for m in WORDS.finditer(text)] if significant else []
                    # Lower-casing may split a rare letter in two, hence the bound.
                    at = lambda i: spans[min(i, len(spans) - 1)]
                    passages.append([{"begin": at(a)[0], "end": at(b)[1], "score": s, "expected": e} for a, b, s, e in significant])
            scores = logistic.predict(np.array(values).reshape(-1, 1), model.coefficients)
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array(passages, kind)], ["id", "score", "passages"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double, passages {PASSAGES}")
    return out.withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_from_labels(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """A model from about 10,000 labelled documents outside the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    chosen = sampled(labels.groupBy("doc_id").agg(F.max("toxic").alias("label")), F.col("doc_id"), TRAINING_ROWS)
    return learn(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``score``, and ``predicted`` 1 from a score of ``TOXIC`` on."""
    docs = documents(spark, folder)
    scores = score_texts(docs, learn_from_labels(spark, docs, folder))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages"
    )
