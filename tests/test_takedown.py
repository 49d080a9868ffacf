"""Takedown from small tars and files; images, addresses and vectors are made up for the test."""

from __future__ import annotations

import os

import numpy as np

from shardalign.plans.takedown import remaining_slots, remove_urls
from shardalign.sources.tars import read_tar_shards, write_tar_shards


def _state(folder: str) -> dict:
    return {n: (os.stat(f"{folder}/{n}").st_ino, os.stat(f"{folder}/{n}").st_mtime_ns) for n in sorted(os.listdir(folder))}


def test_listed_urls_leave_tars_and_vectors(spark, scratch):
    tars, vectors = f"{scratch}/tars", f"{scratch}/img_emb"
    os.mkdir(vectors)
    np.save(f"{vectors}/img_emb_000001.npy", np.array([[1, np.nan], [0, 0], [3, 4], [0, 0], [5, 6]], np.float16))
    np.save(f"{vectors}/img_emb_000002.npy", np.array([[7, 8]], np.float16))
    np.save(f"{vectors}/img_emb_000003.npy", np.array([[9, 9], [1, 1]], np.float16))
    # Slot 3 of shard 1 is a real vector of zeros.
    placed = [(1, 0), (1, 2), (1, 2), (1, 3), (1, 4), (2, 0), (3, 0), (3, 1)]
    placed = spark.createDataFrame(placed, "img_shard bigint, img_index bigint")
    log = [
        ("000010000", "http://a/0"),
        ("000010002", "http://a/2"),
        ("000010002", "http://a/other"),
        ("000010004", "http://a/4"),
        ("000020000", "http://b/0"),
        ("000030000", "http://A/2"),
        ("000030001", None),
        ("0007", "http://a/2"),
    ]
    log = spark.createDataFrame([(k, f"{k[:5]}.tar", u, k.encode(), f"caption {k}") for k, u in log], "key string, tar_name string, url string, image binary, caption string")
    write_tar_shards(log.dropDuplicates(["key"]), tars, f"{scratch}/manifest", with_url=True)
    # The metadata name the last slot of shard 1 by another address than the log.
    metadata = spark.createDataFrame([("000010004", "http://moved/4"), ("bad key", "http://a/2"), (None, "http://b/0")], "image_path string, url string")
    urls = spark.createDataFrame([("http://a/2",), ("http://a/2",), ("http://moved/4",), ("http://b/0",), (None,)], "url string")
    samples = {r.key: r for r in read_tar_shards(spark, tars).collect()}
    before = _state(tars) | _state(vectors)

    done = remove_urls(urls, log, metadata, placed, tars, vectors)
    gone = ["000010002", "000010004", "000020000"]
    assert sorted((r["key"], r["item"]) for r in done.report.collect()) == [(k, i) for k in gone for i in ("image", "vector")]
    assert {r.key: r for r in read_tar_shards(spark, tars).collect()} == {k: r for k, r in samples.items() if k not in gone}
    one = np.load(f"{vectors}/img_emb_000001.npy")
    assert one.dtype == np.float16
    np.testing.assert_array_equal(one, np.array([[1, np.nan], [0, 0], [0, 0], [0, 0]], np.float16))
    assert np.load(f"{vectors}/img_emb_000002.npy").shape == (0, 2)
    after = _state(tars) | _state(vectors)
    assert {n for n in after if after[n] != before.get(n)} == {"00001.tar", "00002.tar", "img_emb_000001.npy", "img_emb_000002.npy"}
    assert set(after) == set(before)
    rows = remaining_slots(spark, vectors, done.remaining).orderBy("img_shard", "img_index").collect()
    assert [(r.img_shard, r.img_index, r.is_filled) for r in rows] == [(1, 0, False), (1, 1, True), (1, 2, True), (1, 3, False), (3, 0, False), (3, 1, False)]

    again = remove_urls(urls, log, metadata, placed, tars, vectors)
    assert again.report.count() == 0
    assert _state(tars) | _state(vectors) == after
    nothing = remove_urls(urls.limit(0), log, metadata, placed, tars, vectors)
    assert nothing.report.count() == 0 and nothing.remaining.count() == 7
