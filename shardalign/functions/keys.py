"""Column expressions for sample keys.

A sample key is a string of image-shard digits followed by image-index digits,
with no separator (``000120034`` with an index width of 4 is shard 12, index 34).
Keys stay strings because leading zeros matter; the two parts become BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII digits, anchored at the very start and end of the string.  Java's
# ``$`` also matches before a final line terminator, so ``\z`` is used.
ASCII_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(key: Column | str) -> Column:
    """True when the key is non-empty and only ASCII 0-9; null for a null key."""
    return _col(key).rlike(ASCII_DIGITS)


def is_valid_key(key: Column | str, index_width: int = 4) -> Column:
    """True when the key is only ASCII digits and longer than ``index_width``.

    Never null: a null key is invalid.  No trimming is done, so spaces, signs,
    letters, newlines and full-width digits all make a key invalid.
    """
    if index_width < 1:
        raise ValueError("index_width must be at least 1")
    k = _col(key)
    return F.coalesce(is_digits(k) & (F.length(k) > index_width), F.lit(False))


def key_problem(key: Column | str, index_width: int = 4) -> Column:
    """Reason a key cannot be split: ``null_key``, ``too_short``, ``not_digits`` or null."""
    k = _col(key)
    return (
        F.when(k.isNull(), F.lit("null_key"))
        .when(F.length(k) <= index_width, F.lit("too_short"))
        .when(~is_digits(k), F.lit("not_digits"))
    )


def key_shard(key: Column | str, index_width: int = 4) -> Column:
    """Image shard: integer of all but the last ``index_width`` characters; null if invalid."""
    k = _col(key)
    head = F.left(k, F.length(k) - F.lit(int(index_width)))
    return F.when(is_valid_key(k, index_width), head.try_cast("bigint"))


def key_index(key: Column | str, index_width: int = 4) -> Column:
    """Image index: integer of the last ``index_width`` characters; null if invalid."""
    k = _col(key)
    return F.when(is_valid_key(k, index_width), F.right(k, F.lit(int(index_width))).try_cast("bigint"))


def key_shard_by_width(key: Column | str, shard_width: int = 5) -> Column:
    """Image shard from the first ``shard_width`` characters (the verifier's split)."""
    k = _col(key)
    ok = F.coalesce(is_digits(k) & (F.length(k) > shard_width), F.lit(False))
    return F.when(ok, F.left(k, F.lit(int(shard_width))).try_cast("bigint"))


def key_index_by_width(key: Column | str, shard_width: int = 5) -> Column:
    """Image index from the characters after the first ``shard_width``."""
    k = _col(key)
    ok = F.coalesce(is_digits(k) & (F.length(k) > shard_width), F.lit(False))
    return F.when(ok, F.substring(k, int(shard_width) + 1, 1 << 30).try_cast("bigint"))


def make_key(img_shard: Column | str, img_index: Column | str, shard_width: int = 5, index_width: int = 4) -> Column:
    """Key text: the shard zero-padded to at least ``shard_width`` digits, then the index.

    ``format_string`` pads to a minimum width and never truncates a wider shard.
    """
    return F.format_string(f"%0{int(shard_width)}d%0{int(index_width)}d", _col(img_shard), _col(img_index))

