"""A quality classifier from two views of a document that teach each other.

One classifier sees only the text's characters, the other only the page's
metadata.  In each round either labels the unlabelled documents it is surest of
for the other.  Both are then calibrated together and score all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm import logistic
from shardalign.llm.tables import documents, sampled, text_slices

# Labelled and unlabelled documents to learn from, about.
LABELLED_ROWS, UNLABELLED_ROWS = 10_000, 10_000

# Rounds of exchange, the share of unlabelled documents labelled in each, and how sure a view must be.
ROUNDS, EXCHANGED, SURE = 5, 0.05, 0.9

METADATA_SLOTS = 64


def _character_groups() -> np.ndarray:
    """The group of each byte: signs one by one, then digits, capitals, small letters, white space, control and non-ASCII bytes."""
    groups = np.zeros(256, np.int64)
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    groups[signs] = 6 + np.arange(len(signs))
    for group, members in enumerate([range(48, 58), range(65, 91), range(97, 123), (9, 10, 11, 12, 13), (32,)], start=1):
        groups[list(members)] = group
    groups[128:] = 6 + len(signs)
    return groups


GROUPS = _character_groups()
TEXT_FEATURES = int(GROUPS.max()) + 4


def text_features(text: str) -> np.ndarray:
    """How often each group of characters occurs, and how varied and how long the words are."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = text.split()
    shares = np.sqrt(np.bincount(GROUPS[raw], minlength=TEXT_FEATURES - 3) / max(len(raw), 1))
    variety = len(set(words)) / max(len(words), 1) ** 0.8
    return np.r_[shares, variety, min(len(raw) / max(len(words), 1), 50) / 10, float(len(words) == 0)]


def metadata_features(length: int | None, values: tuple[str | None, ...]) -> np.ndarray:
    """The text's recorded length and each other field's value, hashed."""
    out = np.zeros(METADATA_SLOTS + 3)
    for i, value in enumerate(values):
        out[crc32(f"{i}={value}".encode("utf-8", "replace")) % METADATA_SLOTS] += 1
    size = np.log1p(max(length or 0, 0)) / 10
    out[METADATA_SLOTS:] = size, size * size, float(length is None)
    return out


@dataclass
class QualityModel:
    text: np.ndarray
    metadata: np.ndarray
    both: np.ndarray

    def margins(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """The log-odds of either view."""
        views = [logistic.with_constant(x) @ b for x, b in ((text, self.text), (metadata, self.metadata))]
        return np.clip(np.column_stack(views), -20, 20)


def co_train(views: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Train both views; ``labels`` are 1, 0, or -1 for unlabelled rows.

    A fifth of the labelled rows is kept aside to calibrate the two together.
    """
    kept = (np.arange(len(labels)) % 5 == 0) & (labels >= 0)
    own = [np.where(kept, -1, labels), np.where(kept, -1, labels)]
    free = (labels < 0) & ~kept
    quota = max(1, int(EXCHANGED * free.sum()))

    def fitted(view: int) -> np.ndarray:
        known = own[view] >= 0
        return logistic.fit(views[view][known], own[view][known].astype(float))

    for _ in range(ROUNDS):
        scores = [logistic.predict(x, fitted(view)) for view, x in enumerate(views)]
        for teacher, pupil in ((0, 1), (1, 0)):
            for label, sureness in ((1, scores[teacher]), (0, 1 - scores[teacher])):
                candidates = np.flatnonzero(free & (own[pupil] < 0) & (sureness >= SURE))
                surest = candidates[np.argsort(-sureness[candidates], kind="stable")][:quota]
                own[pupil][surest] = label
    model = QualityModel(fitted(0), fitted(1), np.array([0.5, 0.5, 0.0]))
    if len({*labels[kept]}) == 2:
        model.both = logistic.fit(model.margins(views[0][kept], views[1][kept]), labels[kept].astype(float), ridge=0.1)
    return model


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = [text_features(t) for _, texts in text_slices(batch, "text") for t in texts]
    fields = zip(*(batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names) if name.startswith("field")))
    metadata = [metadata_features(n, f) for n, f in zip(batch.column("length").to_pylist(), fields)]
    return np.array(text).reshape(-1, TEXT_FEATURES), np.array(metadata).reshape(-1, METADATA_SLOTS + 3)


def classify(
    df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str = "n_chars",
    fields: tuple[str, ...] = ("source", "lang"),
) -> DataFrame:
    """One row per row of ``df``: id, ``text_score``, ``metadata_score``, and ``score``, the probability of good quality.

    ``labels`` (``id_col``, ``label`` 1 good or 0 bad) covers some documents.
    About 10,000 labelled and 10,000 unlabelled documents are learned from, all
    are scored.

    Nulls are values of their own; null and empty texts are scored as such.  Of
    repeated labels the lowest counts.  Without labels every score is 0.5.
    Other columns are ignored.
    """
    rows = df.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.col(length_col).cast("long").alias("length"),
        *[F.col(c).cast("string").alias(f"field{i}") for i, c in enumerate(fields)],
    )
    known = labels.where("label is not null").groupBy(F.col(id_col).alias("id")).agg(F.min("label").cast("int").alias("label"))
    chosen = F.broadcast(sampled(known, F.col("id"), LABELLED_ROWS))
    others = sampled(rows, F.col("id"), UNLABELLED_ROWS, salt=1).join(chosen, "id", "left_anti").withColumn("label", F.lit(-1))
    training = rows.join(chosen, "id").unionByName(others)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array([*x.astype(np.float32)], pa.list_(pa.float32())) for x in _views(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *columns], ["id", "label", "text", "metadata"])

    kind = rows.schema["id"].dataType.simpleString()
    learned = training.mapInArrow(features, f"id {kind}, label int, text array<float>, metadata array<float>").toArrow().sort_by("id")
    marks = learned["label"].to_numpy()
    if not len(marks) or marks.max() < 0:
        constant = {c: F.lit(0.5) for c in ("text_score", "metadata_score", "score")}
        return rows.select(F.col("id").alias(id_col)).withColumns(constant)
    model = co_train([np.array(learned[c].to_pylist(), float) for c in ("text", "metadata")], marks)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = model.margins(*_views(batch))
            scores = [logistic.probability(margins[:, 0]), logistic.probability(margins[:, 1]), logistic.predict(margins, model.both)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, scores)], ["id", "text_score", "metadata_score", "score"])

    return rows.mapInArrow(scored, f"id {kind}, text_score double, metadata_score double, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones; ``good`` from a score of 0.5 on."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label")
    return classify(documents(spark, folder), labels).withColumn("good", F.col("score") >= 0.5)
