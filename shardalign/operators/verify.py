"""Checking a reordered output against its source vectors.

Every checked source row (``src_shard, src_row, image_path, embedding``) is
looked up at the slot its key names, split by a fixed shard width as the
verifier of the reordered files does.  Rows that do not match come back with
a reason instead of stopping the check: ``missing`` (no such shard or slot),
``nan`` (either vector has a NaN, which never compares equal) or ``mismatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.functions.keys import key_index_by_width, key_shard_by_width
from shardalign.functions.vectors import has_nan, vectors_equal
from shardalign.session import lookup

SHARD_WIDTH = 5
# Share of source rows a spot check draws.
SAMPLE_FRACTION = 0.01
_SAMPLE_BUCKETS = 1 << 30


def _verdict() -> Column:
    return (
        F.when(F.col("_slot").isNull(), F.lit("missing"))
        .when(has_nan("embedding") | has_nan("_slot"), F.lit("nan"))
        .when(~F.coalesce(vectors_equal("embedding", "_slot"), F.lit(False)), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )


def _slot_of(checked: DataFrame, shard_width: int) -> DataFrame:
    return checked.select(
        "src_shard",
        "src_row",
        "image_path",
        "embedding",
        key_shard_by_width("image_path", shard_width).alias("img_shard"),
        key_index_by_width("image_path", shard_width).alias("img_index"),
    )


def _reordered_slots(reordered: DataFrame) -> DataFrame:
    return reordered.select("img_shard", "img_index", F.col("embedding").alias("_slot"))


def verify_reorder(checked: DataFrame, reordered: DataFrame, shard_width: int = SHARD_WIDTH) -> DataFrame:
    """Checked rows whose vector does not sit unchanged at its slot, with the reason.

    ``reordered`` has ``img_shard, img_index, embedding``, one row per slot.
    Both sides are keyed by the slot, which is unique in the output, so the
    join is a shuffle of evenly spread keys.
    Output: ``src_shard, src_row, img_shard, img_index, reason``.
    """
    c = _slot_of(checked, shard_width)
    j = c.join(_reordered_slots(reordered), ["img_shard", "img_index"], "left")
    return j.select("src_shard", "src_row", "img_shard", "img_index", _verdict().alias("reason")).filter(
        F.col("reason") != "ok"
    )


def sample_rows(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0) -> DataFrame:
    """Each row drawn independently with probability ``fraction``.

    The draw is a seeded hash of ``(src_shard, src_row)``, so it does not depend
    on how the rows are partitioned: the same seed draws the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.pmod(F.xxhash64(F.lit(int(seed)), "src_shard", "src_row"), F.lit(_SAMPLE_BUCKETS))
    return df.filter(h < F.lit(int(round(fraction * _SAMPLE_BUCKETS))))


def verify_sample(
    checked: DataFrame,
    reordered: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
    shard_width: int = SHARD_WIDTH,
) -> DataFrame:
    """Verdict (``ok``, ``missing``, ``nan`` or ``mismatch``) for a seeded random sample of checked rows.

    The sample is drawn before any join.  Its slots are looked up with a
    broadcast probe into the reordered rows when a count shows the sample is
    small, so the output is scanned once and never shuffled.
    Output: ``src_shard, src_row, image_path, verdict``.
    """
    c = _slot_of(sample_rows(checked, fraction, seed), shard_width)
    j = lookup(c, _reordered_slots(reordered), ["img_shard", "img_index"], unique=True)
    return j.select("src_shard", "src_row", "image_path", _verdict().alias("verdict"))
