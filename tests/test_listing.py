"""Listings of any size and shape: many files, files without a partner, bad pairs."""

import os

import pytest
from pyspark.sql import functions as F

from shardalign.operators import pairs as P
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import InvalidPairs, run_reorder
from shardalign.sources.tars import write_tar_shards
from tests.conftest import data_root


def tables(spark, **changed) -> InferenceOutput:
    data = InferenceOutput.from_tables(spark, os.path.join(data_root(), "sf0.001"))
    return InferenceOutput(**{"files": data.files, "metadata": data.metadata, "vectors": data.vectors, **changed})


def test_listing_of_more_than_a_million_files(spark):
    number = F.col("id").cast("string")
    sides = [spark.range(600_000).select(F.concat(F.lit(a), number, F.lit(b)).alias("path")) for a, b in (("o/img_emb/img_emb_", ".npy"), ("o/metadata/metadata_", ".parquet"))]
    files = sides[0].unionByName(sides[1]).withColumns({"size_bytes": F.lit(1).cast("bigint"), "modified_at": F.lit(None).cast("timestamp_ntz")})
    listed = tables(spark, files=files).listed()
    assert listed.count() == 1_200_000
    assert P.pair_shards(listed).where("status = 'paired'").count() == 600_000


def test_rows_of_a_listed_file_without_partner(spark):
    data = tables(spark)
    lone = tables(spark, files=data.files.where(~F.col("path").endswith("/img_emb_0.npy")))
    listed, wanted = lone.listed(), data.metadata.where("file_name = 'metadata_0.parquet'").count()
    own = F.col("file_name") == "metadata_0.parquet"
    assert wanted and P.listed_side(data.metadata, listed, P.METADATA, paired=False).where(own).count() == wanted
    assert P.listed_side(data.metadata, listed, P.METADATA).where(own).count() == 0
    with pytest.raises(P.PairingError, match="0: unpaired"):
        P.require_paired(P.pair_shards(listed))


def test_refused_reorder_writes_nothing(spark, scratch):
    with pytest.raises(InvalidPairs):
        run_reorder(tables(spark), f"{scratch}/img_emb", on_error="fail")
    assert os.listdir(scratch) == []


def test_one_key_on_a_third_of_the_rows(spark, scratch):
    rows = [(i, "000000007" if i % 3 == 0 else f"00000{i:04d}") for i in range(300)]
    meta = spark.createDataFrame([("metadata_1.parquet", i, k) for i, k in rows], "file_name string, row_pos bigint, image_path string")
    vectors = spark.createDataFrame([("img_emb_1.npy", i, [float(i), 1.0]) for i, _ in rows], "file_name string, row_pos bigint, embedding array<float>")
    files = spark.createDataFrame([("img_emb/img_emb_1.npy", 1, None), ("metadata/metadata_1.parquet", 1, None)], "path string, size_bytes bigint, modified_at timestamp_ntz")
    slots = run_reorder(InferenceOutput(files, meta, vectors), f"{scratch}/img_emb", dim=2).slots.collect()
    first = {}
    for i, key in rows:
        first.setdefault(int(key), i)
    want = {s: (first.get(s), [float(first[s]), 1.0] if s in first else [0.0, 0.0]) for s in range(max(first) + 1)}
    assert {r["img_index"]: (r["src_row"], r["embedding"]) for r in slots} == want


def test_failed_tar_task_leaves_no_file(spark, scratch):
    rows = spark.createDataFrame([("1.tar", "a", b"x", "c"), ("2.tar", None, b"x", "c")], "tar_name string, key string, image binary, caption string")
    broken = rows.withColumn("image", F.when(F.col("key").isNull(), F.raise_error(F.lit("made to fail")).cast("binary")).otherwise(F.col("image")))
    with pytest.raises(Exception, match="made to fail"):
        write_tar_shards(broken.coalesce(1), f"{scratch}/tars", f"{scratch}/manifest")
    assert not [f for f in os.listdir(f"{scratch}/tars") if f.startswith("_tmp")]
