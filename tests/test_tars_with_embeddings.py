"""Tars that hold images with their vectors, against the reorder's slots and the current samples."""

from __future__ import annotations

import io
import os
import tarfile

import numpy as np
import pytest

from shardalign.operators.samples import current_samples
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import plan_reorder
from shardalign.plans.reorder_queries import fill_gaps
from shardalign.plans.tars_with_embeddings import pack_with_embeddings, tars_with_embeddings
from shardalign.tables import read_table
from tests.conftest import data_root


def _bits(vector) -> bytes:
    return np.asarray(vector, np.float32).tobytes()


def _sides(spark, folder: str) -> tuple[dict, dict]:
    vectors = {f"{r.img_shard:05d}{r.img_index:04d}": _bits(r.embedding) for r in fill_gaps(spark, folder).collect() if not r.is_filled}
    samples = current_samples(read_table(spark, folder, "image_samples")).collect()
    ok = [r for r in samples if r.status == "success" and r.image is not None and len(r.key) == 9 and r.key.isascii() and r.key.isdigit()]
    return vectors, {r.key: (r.caption or "", bytes(r.image)) for r in ok}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_pair_is_read_back(spark, scale):
    folder = os.path.join(data_root(), scale)
    vectors, images = _sides(spark, folder)
    rows = tars_with_embeddings(spark, folder).collect()
    want = {(k[:5] + ".tar", k, *images[k], vectors[k]) for k in vectors.keys() & images.keys()}
    assert len(rows) == len(want)
    assert {(r.tar_name, r.key, r.caption, bytes(r.image), _bits(r.embedding)) for r in rows} == want


def test_members_and_report(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    vectors, images = _sides(spark, folder)
    plan = plan_reorder(InferenceOutput.from_tables(spark, folder), on_error="skip")
    packed = pack_with_embeddings(read_table(spark, folder, "image_samples"), plan, scratch)
    unpaired = {tuple(r) for r in packed.unpaired.collect()}
    assert unpaired == {(k, "vector") for k in images.keys() - vectors.keys()} | {(k, "image") for k in vectors.keys() - images.keys()}
    first = packed.manifest.orderBy("tar_name").first()
    with tarfile.open(f"{scratch}/{first.tar_name}") as tar:
        assert tar.getnames()[:3] == [f"{first.first_key}.{kind}" for kind in ("jpg", "txt", "npy")]
        vector = np.load(io.BytesIO(tar.extractfile(f"{first.first_key}.npy").read()))
    assert vector.dtype == np.float32 and vector.tobytes() == vectors[first.first_key]
