"""The folder-to-folder reorder on real .npy and Parquet files, checked by the folder verifier.

The input is built here: two inference pairs whose keys interleave (image
shard 12 spans both files), a gap, a repeated key and float16 vectors, plus a
_SUCCESS marker, a hidden file and a _temporary folder that must be ignored.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from shardalign.plans.reorder import RepeatedKeys, reorder_embeddings
from shardalign.plans.verify import verify_folders


def _pair(root: str, n: int, keys: list[str], vecs: np.ndarray) -> None:
    os.makedirs(f"{root}/img_emb", exist_ok=True)
    os.makedirs(f"{root}/metadata", exist_ok=True)
    np.save(f"{root}/img_emb/img_emb_{n}.npy", vecs)
    pd.DataFrame({"image_path": keys, "caption": [f"c{k}" for k in keys]}).to_parquet(
        f"{root}/metadata/metadata_{n}.parquet", index=False
    )


@pytest.fixture()
def inference_output(scratch):
    root = os.path.join(scratch, "run")
    a = np.arange(12, dtype=np.float16).reshape(4, 3)
    b = -np.arange(12, dtype=np.float16).reshape(4, 3) - 1
    _pair(root, 0, ["000120000", "000120003", "000130001", "000120005"], a)
    _pair(root, 1, ["000120001", "000130000", "000120002", "000120003"], b)
    open(f"{root}/img_emb/_SUCCESS", "w").close()
    open(f"{root}/metadata/.hidden", "w").close()
    os.makedirs(f"{root}/metadata/_temporary/0", exist_ok=True)
    return root, a, b


def test_repeated_key_raises_by_default(spark, scratch, inference_output):
    root, _, _ = inference_output
    with pytest.raises(RepeatedKeys):
        reorder_embeddings(spark, os.path.join(scratch, "out"), f"{root}/img_emb", f"{root}/metadata")
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_folder_reorder_and_verify(spark, scratch, inference_output):
    root, a, b = inference_output
    out = os.path.join(scratch, "out")
    result = reorder_embeddings(spark, out, f"{root}/img_emb", f"{root}/metadata", on_duplicate="first")
    assert sorted(os.listdir(out)) == ["img_emb_000012.npy", "img_emb_000013.npy"]
    s12 = np.load(f"{out}/img_emb_000012.npy")
    assert s12.dtype == np.float16 and s12.shape == (6, 3)
    # Slot 3 holds the first copy (pair 0, row 1); slot 4 is a gap.
    want = np.stack([a[0], b[0], b[2], a[1], np.zeros(3, np.float16), a[3]])
    np.testing.assert_array_equal(s12, want)
    np.testing.assert_array_equal(np.load(f"{out}/img_emb_000013.npy"), np.stack([b[1], a[2]]))
    m = {r.file_name: r for r in result.manifest.collect()}
    assert (m["img_emb_000012.npy"].n_filled, sorted(m["img_emb_000012.npy"].src_shards)) == (1, [0, 1])
    assert all(r.success for r in result.status.collect())
    bad = verify_folders(spark, f"{root}/img_emb", f"{root}/metadata", out, index_width=4, shard_width=5).collect()
    # Only the dropped copy of the repeated key differs from what its slot holds.
    assert [(r.src_shard, r.src_row, r.reason) for r in bad] == [(1, 3, "mismatch")]


def test_row_counts_from_headers_equal_scanned_counts(spark, inference_output):
    from shardalign.operators.pairs import check_row_counts
    from shardalign.sources.inference_output import read_inference_output

    root, _, _ = inference_output
    d = read_inference_output(spark, f"{root}/img_emb", f"{root}/metadata")
    listed = d.listed()
    scanned = sorted(map(tuple, check_row_counts(d.metadata, d.vectors, listed).collect()))
    from_headers = sorted(map(tuple, check_row_counts(d.metadata, d.vectors, listed, d.vector_files).collect()))
    assert scanned == from_headers == [(0, 4, 4, True), (1, 4, 4, True)]
