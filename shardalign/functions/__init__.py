"""Scalar Column expressions: keys, file names, vectors and URLs."""

from shardalign.functions.keys import (
    is_digits,
    is_valid_key,
    key_index,
    key_index_by_width,
    key_problem,
    key_shard,
    key_shard_by_width,
    make_key,
)
from shardalign.functions.paths import base_name, file_number, shard_file_name, shard_id, tar_file_name
from shardalign.functions.urls import normalise_message, strip_outer_space, url_host, url_problem
from shardalign.functions.vectors import (
    canonical_vector,
    count_inf,
    count_nan,
    has_nan,
    is_finite_vector,
    is_zero_vector,
    l2_norm,
    vectors_equal,
    zero_vector,
)

__all__ = [
    "base_name",
    "canonical_vector",
    "count_inf",
    "count_nan",
    "file_number",
    "has_nan",
    "is_digits",
    "is_finite_vector",
    "is_valid_key",
    "is_zero_vector",
    "key_index",
    "key_index_by_width",
    "key_problem",
    "key_shard",
    "key_shard_by_width",
    "l2_norm",
    "make_key",
    "normalise_message",
    "shard_file_name",
    "shard_id",
    "strip_outer_space",
    "tar_file_name",
    "url_host",
    "url_problem",
    "vectors_equal",
    "zero_vector",
]
