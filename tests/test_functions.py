"""Column functions on small rows built here, odd ones included, and a property test of the key split."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from shardalign.functions import (
    is_valid_key,
    is_zero_vector,
    key_index,
    key_index_by_width,
    key_problem,
    key_shard,
    key_shard_by_width,
    make_key,
    normalise_message,
    shard_file_name,
    shard_id,
    url_host,
    url_problem,
    vectors_equal,
    zero_vector,
)


def test_shard_id_and_file_names(spark):
    paths = ["/a/img_emb/img_emb_007.npy", "s3://b/metadata/metadata_12.parquet", "/x/00003.tar", "/x/_SUCCESS", "/x/img_emb_a.npy"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r[0] for r in df.select(shard_id("p")).collect()] == [7, 12, 3, None, None]
    wide = spark.createDataFrame([(5,), (1234567,)], "s bigint").select(shard_file_name("s", 6)).collect()
    assert [r[0] for r in wide] == ["img_emb_000005.npy", "img_emb_1234567.npy"]


# Made-up keys for the test: valid ones and the malformed forms a metadata file can hold.
KEYS = ["000120034", "12345", "1234", "", None, "00012003a", " 000120034", "000120034\n", "+00120034", "０００１２００３４", "000120034.jpg"]


def test_key_validation_and_split(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string")
    rows = df.select(is_valid_key("k", 4), key_shard("k", 4), key_index("k", 4), key_problem("k", 4)).collect()
    assert [tuple(r) for r in rows] == [
        (True, 12, 34, None),
        (True, 1, 2345, None),
        (False, None, None, "too_short"),
        (False, None, None, "too_short"),
        (False, None, None, "null_key"),
        (False, None, None, "not_digits"),
        (False, None, None, "not_digits"),
        (False, None, None, "not_digits"),
        (False, None, None, "not_digits"),
        (False, None, None, "not_digits"),
        (False, None, None, "not_digits"),
    ]
    by5 = df.select(key_shard_by_width("k", 5), key_index_by_width("k", 5)).collect()
    assert tuple(by5[0]) == (12, 34) and tuple(by5[1]) == (None, None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(0, 9999)), min_size=1, max_size=20))
def test_make_key_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "s bigint, i bigint").select("s", "i", make_key("s", "i", 5, 4).alias("k"))
    for r in df.select("s", "i", key_shard("k", 4), key_index("k", 4)).collect():
        assert (r[2], r[3]) == (r.s, r.i)


def test_vector_predicates(spark):
    nan = float("nan")
    rows = [([1.0, 0.0], [1.0, -0.0]), ([1.0, nan], [1.0, nan]), ([1.0], [1.0, 0.0]), ([0.0, -0.0], [0.0, 0.0]), ([], [])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    got = df.select(vectors_equal("a", "b"), is_zero_vector("a")).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, False), (False, False), (True, True), (True, False)]
    z = spark.range(1).select(zero_vector(3)).first()[0]
    assert z == [0.0, 0.0, 0.0] and not any(math.copysign(1, x) < 0 for x in z)


# Made-up URLs and error texts for the test.
URLS = ["http://Img.Example.invalid/a.jpg", "  HTTPS://h.invalid?x=http://other/y  ", "ftp://h/x", "http://", "", None, "http://h/a b"]


def test_url_checks(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "u string")
    rows = df.select(url_problem("u"), url_host("u")).collect()
    assert [r[0] for r in rows] == [None, None, "bad_url", "bad_url", "empty_url", "null_url", "bad_url"]
    assert [r[1] for r in rows][:2] == ["img.example.invalid", "h.invalid"]
    msgs = spark.createDataFrame([("  HTTP Error  404:\tNot Found\n",), (None,)], "m string")
    got = [r[0] for r in msgs.select(normalise_message("m")).collect()]
    assert got == ["http error 404: not found", None]
