"""The reorder that keeps texts, on small file pairs made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import reorder_embeddings
from shardalign.plans.reorder_pairs import reorder_with_metadata


def _pair(root: str, n: int, rows: list[tuple], vectors: np.ndarray) -> None:
    os.makedirs(f"{root}/img_emb", exist_ok=True)
    os.makedirs(f"{root}/metadata", exist_ok=True)
    np.save(f"{root}/img_emb/img_emb_{n}.npy", vectors)
    pd.DataFrame(rows, columns=["image_path", "caption", "url"]).to_parquet(f"{root}/metadata/metadata_{n}.parquet", index=False)


def test_pairs_describe_the_same_slots_and_can_be_reordered_again(spark, scratch):
    a = np.arange(12, dtype=np.float16).reshape(3, 2, 2)
    _pair(scratch, 0, [("000120003", " two\nlines ", "u3"), ("000120000", None, "u0"), ("000130001", "é", None)], a)
    _pair(scratch, 1, [("000120003", "dropped copy", "x"), ("000120001", "", "u1")], -a[:2])
    out = f"{scratch}/out"
    data = InferenceOutput.from_folders(spark, f"{scratch}/img_emb", f"{scratch}/metadata")
    written = reorder_with_metadata(data, out, dim=4, on_duplicate="first")
    assert sorted(map(tuple, written.collect())) == [(12, 4), (13, 2)]
    assert sorted(os.listdir(out)) == ["img_emb", "metadata"] and sorted(os.listdir(scratch)) == ["img_emb", "metadata", "out"]
    assert sorted(os.listdir(f"{out}/metadata")) == ["metadata_000012.parquet", "metadata_000013.parquet"]
    vectors = np.load(f"{out}/img_emb/img_emb_000012.npy")
    assert vectors.dtype == np.float16
    np.testing.assert_array_equal(vectors, np.stack([a[1], -a[1], np.zeros((2, 2)), a[0]]))
    texts = pd.read_parquet(f"{out}/metadata/metadata_000012.parquet")[["image_path", "caption", "url", "is_filled"]]
    assert texts.astype(object).where(texts.notna(), None).values.tolist() == [
        ["000120000", None, "u0", False],
        ["000120001", "", "u1", False],
        ["000120002", None, None, True],
        ["000120003", " two\nlines ", "u3", False],
    ]
    reorder_embeddings(spark, f"{scratch}/again", f"{out}/img_emb", f"{out}/metadata")
    for name in ("img_emb_000012.npy", "img_emb_000013.npy"):
        with open(f"{out}/img_emb/{name}", "rb") as first, open(f"{scratch}/again/{name}", "rb") as second:
            assert first.read() == second.read()
    with pytest.raises(FileExistsError):
        reorder_with_metadata(data, out, dim=4)


def test_a_failed_run_leaves_no_file(spark, scratch):
    _pair(scratch, 0, [("000120000", "a", "u")], np.ones((2, 3), np.float32))
    data = InferenceOutput.from_folders(spark, f"{scratch}/img_emb", f"{scratch}/metadata")
    with pytest.raises(ValueError):
        reorder_with_metadata(data, f"{scratch}/out", dim=3)
    assert sorted(os.listdir(scratch)) == ["img_emb", "metadata"]
