"""Column expressions for shard file names and paths.

Inference output lives in two folders, ``img_emb/img_emb_<n>.npy`` and
``metadata/metadata_<n>.parquet``; ``<n>`` is the input shard number, which pairs
a vector file with its metadata file.  Output files are named
``img_emb_<image shard zero-padded>.npy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data files of an inference output: folder name, base name and its shard digits.
EMBEDDING_FILE = r"(?:\A|/)img_emb/(img_emb_([0-9]+)\.npy)\z"
METADATA_FILE = r"(?:\A|/)metadata/(metadata_([0-9]+)\.parquet)\z"


def data_file_pattern(folder: str, prefix: str, ext: str) -> str:
    """Pattern of ``<folder>/<prefix><digits>.<ext>`` at the end of a path; groups: base name, digits."""
    import re

    return rf"(?:\A|/){re.escape(folder)}/({re.escape(prefix)}([0-9]+)\.{re.escape(ext)})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def shard_id(path: Column | str) -> Column:
    """Shard number of a file: base name, text after the last ``_``, before the first ``.``.

    Works without an ``_`` too (``00003.tar`` gives 3).  Null when that text is not
    an integer.
    """
    after_underscore = F.substring_index(base_name(path), "_", -1)
    digits = F.substring_index(after_underscore, ".", 1)
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def file_number(file_name: Column | str) -> Column:
    """The digits in a data file's base name as an integer (``img_emb_007.npy`` gives 7)."""
    return F.regexp_extract(_col(file_name), r"_([0-9]+)\.", 1).try_cast("bigint")


def shard_file_name(img_shard: Column | str, width: int = 6, prefix: str = "img_emb_", suffix: str = ".npy") -> Column:
    """``img_emb_<shard>.npy`` with the shard zero-padded to at least ``width`` digits.

    ``format_string`` pads but never truncates, unlike ``lpad``.
    """
    return F.format_string(f"{prefix}%0{int(width)}d{suffix}", _col(img_shard))


def tar_file_name(img_shard: Column | str, width: int = 5) -> Column:
    """``<shard>.tar`` with the shard zero-padded to at least ``width`` digits."""
    return F.format_string(f"%0{int(width)}d.tar", _col(img_shard))
