"""Operators that broadcast a side only under a row bound give the same rows beyond it."""

from __future__ import annotations

import os

import numpy as np

from shardalign.operators import align as A
from shardalign.operators.pairs import pair_status
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import run_reorder, written_slots
from shardalign.session import lookup
from shardalign.sources.npy import read_npy_folder
from tests.compare import norm_rows
from tests.conftest import data_root


def test_positional_join_paths_agree(spark):
    d = InferenceOutput.from_tables(spark, os.path.join(data_root(), "sf0.01"))
    listed = d.listed()
    status = pair_status(d.metadata, d.vectors, listed)
    placed = A.placed_keys(d.metadata, listed, status)
    broadcast = A.attach_vectors(placed, d.vectors, listed)
    shuffled = A.attach_vectors(placed, d.vectors, listed, max_broadcast_rows=0)
    assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert norm_rows(broadcast.collect()) == norm_rows(shuffled.collect())


def test_lookup_paths_agree(spark):
    d = InferenceOutput.from_tables(spark, os.path.join(data_root(), "odd"))
    small = d.metadata.select("file_name", "row_pos").limit(50)
    a = lookup(small, d.vectors, ["file_name", "row_pos"])
    b = lookup(small, d.vectors, ["file_name", "row_pos"], max_rows=0)
    assert norm_rows(a.collect()) == norm_rows(b.collect())


def test_many_sources_of_written_slots_are_not_broadcast(spark, sf001, scratch):
    result = run_reorder(InferenceOutput.from_tables(spark, sf001), f"{scratch}/out", on_error="skip")
    shuffled = written_slots(result.plan, result.manifest, max_broadcast_rows=0)
    # The sources are few kB as a file, which alone would have them broadcast.
    assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert norm_rows(shuffled.collect()) == norm_rows(result.slots.collect())


def test_vectors_read_from_files_are_not_broadcast(spark, scratch):
    rng = np.random.default_rng(5)
    for number in range(2):
        np.save(os.path.join(scratch, f"img_emb_{number}.npy"), rng.standard_normal((2000, 16)).astype("float32"))
    # More than the paths take, and less than the vectors.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        left, right = (read_npy_folder(spark, scratch) for _ in range(2))
        joined = left.join(right.withColumnRenamed("embedding", "other"), ["file_name", "row_pos"])
        assert len(joined.collect()) == 4000
        # The plan as it ran, after the sizes of the shuffled rows were known.
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
