"""Repair of small reordered files; images and vectors are made up for the test."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest

from shardalign.operators.ingest import FETCH_SCHEMA
from shardalign.plans.backfill import backfill_lost_vectors, slot_origins

DAY = datetime(2026, 1, 1)


def _attempt(key: str, image: bytes | None, status: str = "success", day: int = 1) -> tuple:
    return key, key[:5] + ".tar", None, None, status, None, None, None, image, DAY.replace(day=day)


def _make_model():
    def encode(images: list[bytes]) -> np.ndarray:
        assert b"held" not in images, "only lost images are embedded"
        return np.array([[len(i), i[0]] for i in images], np.float32)

    return encode


def _state(folder: str) -> dict:
    return {n: (os.stat(f"{folder}/{n}").st_ino, os.stat(f"{folder}/{n}").st_mtime_ns) for n in sorted(os.listdir(folder))}


@pytest.mark.parametrize("dtype", ["float16", "float32", "float64"])
def test_lost_images_are_embedded_in_place(spark, scratch, dtype):
    # Slot 1 of shard 12 is a filler, slot 2 a real vector of zeros.
    np.save(f"{scratch}/img_emb_000012.npy", np.array([[1.5, np.nan], [0, 0], [0, 0], [0, 0], [7, 8]], dtype))
    np.save(f"{scratch}/img_emb_000014.npy", np.array([[3, 4]], dtype))
    before = _state(scratch)
    placed = spark.createDataFrame([(12, 0), (12, 2), (12, 2), (12, 4), (14, 0)], "img_shard bigint, img_index bigint")
    log = [
        _attempt("000120000", b"held"),
        _attempt("000120001", b"older"),
        _attempt("000120001", b"ab", day=2),
        _attempt("000120001", b"ab", day=2),
        _attempt("000120002", b"held"),
        _attempt("000120003", b"lost"),
        _attempt("000120003", None, "failed_to_download", day=2),
        _attempt("000120006", b"c"),
        _attempt("000130001", b"def"),
        _attempt("000140000", b"held"),
        _attempt("000140001", None),
        _attempt("0140001", b"short key"),
    ]
    log = spark.createDataFrame(log, FETCH_SCHEMA)

    repair = backfill_lost_vectors(spark, scratch, log, placed, _make_model, 2)
    assert sorted(map(tuple, repair.report.collect())) == [("img_emb_000012.npy", 12, 7, 2), ("img_emb_000013.npy", 13, 2, 1)]
    shard = np.load(f"{scratch}/img_emb_000012.npy")
    assert shard.dtype == dtype
    np.testing.assert_array_equal(shard, np.array([[1.5, np.nan], [2, 97], [0, 0], [0, 0], [7, 8], [0, 0], [1, 99]], dtype))
    np.testing.assert_array_equal(np.load(f"{scratch}/img_emb_000013.npy"), np.array([[0, 0], [3, 100]], dtype))
    after = _state(scratch)
    assert list(after) == ["img_emb_000012.npy", "img_emb_000013.npy", "img_emb_000014.npy"]
    assert after["img_emb_000014.npy"] == before["img_emb_000014.npy"]
    origins = {(r.img_shard, r.img_index): r.origin for r in slot_origins(spark, scratch, placed, repair.slots).collect()}
    assert [origins[12, i] for i in range(7)] == ["reordered", "backfilled", "reordered", "filler", "reordered", "filler", "backfilled"]

    again = backfill_lost_vectors(spark, scratch, log, placed, _make_model, 2)
    assert again.report.count() == again.slots.count() == 0
    assert _state(scratch) == after


def test_an_empty_folder_gets_the_files_of_all_images(spark, scratch):
    placed = spark.createDataFrame([], "img_shard bigint, img_index bigint")
    log = spark.createDataFrame([_attempt("000010001", b"xy")], FETCH_SCHEMA)
    repair = backfill_lost_vectors(spark, scratch, log, placed, _make_model, 2)
    assert [tuple(r) for r in repair.report.collect()] == [("img_emb_000001.npy", 1, 2, 1)]
    np.testing.assert_array_equal(np.load(f"{scratch}/img_emb_000001.npy"), np.array([[0, 0], [2, 120]], np.float32))
