"""Exact round trips of the file formats: .npy shards, tar shards and the URL-list CSV.

Every input here is built by the test itself, with odd rows on purpose.
"""

from __future__ import annotations

import os
import tarfile

import numpy as np
import pytest

from shardalign.operators.ingest import embed_batches, fetch_images
from shardalign.operators.urls import read_url_csv, write_url_csv
from shardalign.plans.reorder import reorder_embeddings
from shardalign.sources import npy, tars
from shardalign.sources.listing import list_folder
from shardalign.sources.npy import header_bytes, read_npy, read_npy_headers, write_npy_shards
from shardalign.sources.tars import read_tar_shards, write_tar_shards


def _files(spark, folder):
    return [(r.path, r.size_bytes) for r in list_folder(spark, folder, "*.npy").collect()]


@pytest.mark.parametrize("dtype", ["float16", "float32", "float64"])
def test_npy_round_trip(spark, scratch, dtype):
    rng = np.random.default_rng(7)
    a = rng.standard_normal((37, 5)).astype(dtype)
    a[3, 1] = np.nan
    a[4, 0] = -0.0
    a[5, 2] = np.inf
    np.save(os.path.join(scratch, "img_emb_3.npy"), a)
    np.save(os.path.join(scratch, "img_emb_4.npy"), np.zeros((0, 5), dtype=dtype))
    element = "double" if dtype == "float64" else "float"
    # A tiny split size cuts the file into many row ranges.
    df = read_npy(spark, _files(spark, scratch), element, split_bytes=64)
    assert df.rdd.getNumPartitions() > 2
    rows = df.collect()
    got = sorted((r.row_pos, r.embedding) for r in rows if r.file_name == "img_emb_3.npy")
    assert [p for p, _ in got] == list(range(37))
    back = np.array([e for _, e in got], dtype=np.float64)
    np.testing.assert_array_equal(back, a.astype(np.float64))
    assert not [r for r in rows if r.file_name == "img_emb_4.npy"]
    heads = {r.file_name: r for r in read_npy_headers(spark, _files(spark, scratch)).collect()}
    assert heads["img_emb_4.npy"].n_rows == 0 and list(heads["img_emb_3.npy"].shape) == [37, 5]


def test_npy_rank3_is_flattened(spark, scratch):
    a = np.arange(24, dtype=np.float32).reshape(4, 2, 3)
    np.save(os.path.join(scratch, "img_emb_0.npy"), a)
    rows = sorted(read_npy(spark, _files(spark, scratch)).collect(), key=lambda r: r.row_pos)
    assert [list(r.embedding) for r in rows] == a.reshape(4, 6).tolist()


def test_write_npy_shards_dense_and_refuses_non_empty(spark, scratch):
    slots = spark.createDataFrame(
        [(7, i, "img_emb_000007.npy", i == 1, None if i == 1 else 0, [float(i), -0.0], 3) for i in range(3)]
        + [(1234567, 0, "img_emb_1234567.npy", False, 2, [1.5, float("nan")], 1)],
        "img_shard bigint, img_index bigint, file_name string, is_filled boolean, src_shard bigint, embedding array<float>, n_rows bigint",
    )
    out = os.path.join(scratch, "out")
    manifest = write_npy_shards(slots, out, os.path.join(scratch, "manifest"), 2)
    m = {r.file_name: r for r in manifest.collect()}
    assert set(m) == {"img_emb_000007.npy", "img_emb_1234567.npy"}
    assert (m["img_emb_000007.npy"].n_rows, m["img_emb_000007.npy"].n_filled) == (3, 1)
    a = np.load(os.path.join(out, "img_emb_000007.npy"))
    assert a.dtype == np.float32 and a.shape == (3, 2)
    np.testing.assert_array_equal(a, np.array([[0, 0], [1, 0], [2, 0]], dtype=np.float32))
    assert sorted(os.listdir(out)) == ["img_emb_000007.npy", "img_emb_1234567.npy"]
    with pytest.raises(FileExistsError):
        write_npy_shards(slots, out, os.path.join(scratch, "manifest2"), 2)


# Made-up captions for the test, with quotes, commas, newlines, Unicode, an
# empty string and a null.
CAPTIONS = ['plain', 'with "quotes", and commas', 'two\nlines', '  padded  ', 'ünïcödé ✓', '', None]


def test_url_csv_round_trip(spark, scratch):
    rows = [(f"http://example.invalid/{i}.jpg", c) for i, c in enumerate(CAPTIONS)]
    df = spark.createDataFrame(rows, "url string, caption string")
    path = os.path.join(scratch, "list.csv")
    write_url_csv(df, path)
    back = sorted(read_url_csv(spark, path).collect(), key=lambda r: r.url)
    assert [(r.url, r.caption) for r in back] == sorted(rows)


def test_tar_round_trip(spark, scratch):
    # Made-up image payloads for the test.
    rows = [
        ("000010000", "00001.tar", b"\xff\xd8a", "first", "http://a.invalid/x"),
        ("000010002", "00001.tar", b"", None, "http://a.invalid/y"),
        ("000020001", "00002.tar", b"\x00" * 3000, "line\nbreak", None),
    ]
    df = spark.createDataFrame(rows, "key string, tar_name string, image binary, caption string, url string")
    out = os.path.join(scratch, "tars")
    manifest = write_tar_shards(df, out, os.path.join(scratch, "manifest"), with_url=True).collect()
    assert sorted((r.tar_name, r.n_samples, r.first_key, r.last_key) for r in manifest) == [
        ("00001.tar", 2, "000010000", "000010002"),
        ("00002.tar", 1, "000020001", "000020001"),
    ]
    with tarfile.open(os.path.join(out, "00001.tar")) as t:
        assert t.getnames() == [
            "000010000.jpg", "000010000.txt", "000010000.json", "000010002.jpg", "000010002.txt", "000010002.json"
        ]
    back = sorted(read_tar_shards(spark, out).collect(), key=lambda r: r.key)
    assert [(r.key, r.tar_name, bytes(r.image), r.caption, r.url) for r in back] == [
        (k, t, i, c, u) for k, t, i, c, u in rows
    ]


def _resize(data: bytes, size: int):
    if data.startswith(b"bad"):
        raise ValueError("cannot decode image")
    return data[:size], len(data), 1


def test_fetch_images_from_file_urls(spark, scratch):
    good = os.path.join(scratch, "a.jpg")
    bad = os.path.join(scratch, "b.jpg")
    with open(good, "wb") as f:
        f.write(b"imagebytes")
    with open(bad, "wb") as f:
        f.write(b"bad-bytes")
    rows = [
        ("000000000", "00000.tar", f"file://{good}", "ok"),
        ("000000001", "00000.tar", f"file://{bad}", "unreadable"),
        ("000000002", "00000.tar", f"file://{scratch}/missing.jpg", "missing"),
    ]
    keyed = spark.createDataFrame(rows, "key string, tar_name string, url string, caption string")
    out = {r.key: r for r in fetch_images(keyed, threads=4, image_size=4, transform=_resize).collect()}
    assert out["000000000"].status == "success" and bytes(out["000000000"].image) == b"imag"
    assert out["000000000"].width == 10
    assert out["000000001"].status == "failed_to_resize" and out["000000001"].image is None
    assert out["000000002"].status == "failed_to_download" and out["000000002"].error_message


def _model():
    def encode(images):
        return np.array([[len(b), b[0] if b else 0] for b in images], dtype=np.float32)

    return encode


def test_embed_batches_does_not_depend_on_batch_size(spark):
    rows = [(str(i), bytes([i % 256]) * (i + 1)) for i in range(50)]
    df = spark.createDataFrame(rows, "key string, image binary").repartition(3)
    a = {r.key: list(r.embedding) for r in embed_batches(df, _model, batch_size=4, dim=2).collect()}
    b = {r.key: list(r.embedding) for r in embed_batches(df, _model, batch_size=256, dim=2).collect()}
    assert a == b
    assert a["9"] == [10.0, 9.0]


def _pair(folder: str, shard: int, array: np.ndarray, keys: list[str]) -> None:
    import pandas as pd

    for part in ("img_emb", "metadata"):
        os.makedirs(os.path.join(folder, part), exist_ok=True)
    np.save(os.path.join(folder, "img_emb", f"img_emb_{shard}.npy"), array)
    pd.DataFrame({"image_path": keys}).to_parquet(os.path.join(folder, "metadata", f"metadata_{shard}.parquet"))


@pytest.mark.parametrize("dtype", ["float16", "float32", "float64"])
@pytest.mark.parametrize("order", ["C", "F"])
def test_reorder_keeps_dtype_and_row_shape(spark, scratch, dtype, order):
    rng = np.random.default_rng(3)
    a, b = (rng.standard_normal((n, 2, 3)).astype(dtype) for n in (3, 2))
    _pair(scratch, 0, np.asarray(a, order=order), ["00001", "10003", "00000"])
    _pair(scratch, 1, np.asarray(b, order=order), ["00004", "10000"])
    out = os.path.join(scratch, "out")
    result = reorder_embeddings(spark, out, f"{scratch}/img_emb", f"{scratch}/metadata", index_width=4)
    assert {r.file_name: r.n_filled for r in result.manifest.collect()} == {"img_emb_000000.npy": 2, "img_emb_000001.npy": 2}
    zero = np.zeros((2, 3), dtype)
    for name, want in (("img_emb_000000.npy", [a[2], a[0], zero, zero, b[0]]), ("img_emb_000001.npy", [b[1], zero, zero, a[1]])):
        got = np.load(os.path.join(out, name))
        assert (got.dtype, got.shape) == (np.dtype(dtype), (len(want), 2, 3))
        np.testing.assert_array_equal(got, want)


def test_killed_writer_leaves_only_complete_files(spark, scratch, monkeypatch):
    def header_or_death(n_rows, *rest):
        if n_rows == 2:
            os.kill(os.getpid(), 9)
        return header_bytes(n_rows, *rest)

    slots = spark.createDataFrame(
        [(shard, i, f"img_emb_{shard}.npy", False, 0, [float(i)], n) for shard, n in ((1, 1), (2, 2), (3, 3)) for i in range(n)],
        "img_shard bigint, img_index bigint, file_name string, is_filled boolean, src_shard bigint, embedding array<float>, n_rows bigint",
    )
    monkeypatch.setattr(npy, "header_bytes", header_or_death)
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        write_npy_shards(slots, out, os.path.join(scratch, "manifest"), 1)
    assert {*os.listdir(out)} <= {"img_emb_1.npy", "img_emb_3.npy"}
    for name in os.listdir(out):
        assert len(np.load(os.path.join(out, name))) == int(name[8])


def test_large_images_come_back_from_tars(spark, scratch, monkeypatch):
    monkeypatch.setattr(tars, "BATCH_BYTES", 10_000)
    # Made-up image payloads for the test.
    rows = [(f"{i:09}", "00000.tar", bytes([i]) * 4_000, None) for i in range(20)]
    df = spark.createDataFrame(rows, "key string, tar_name string, image binary, caption string")
    write_tar_shards(df, f"{scratch}/tars", f"{scratch}/manifest")
    assert sorted((r.key, bytes(r.image)) for r in read_tar_shards(spark, f"{scratch}/tars").collect()) == [(k, i) for k, _, i, _ in rows]
