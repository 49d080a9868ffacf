"""Shapes of the physical plans that matter at scale."""

from __future__ import annotations

import os
import re

from shardalign.plans import download_queries, key_queries, reorder_queries
from shardalign.plans.dataset import InferenceOutput
from shardalign.plans.reorder import plan_reorder
from shardalign.plans.verify import checked_rows
from tests.conftest import data_root


def _plan_text(spark, df) -> str:
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_key_only_queries_never_scan_vectors(spark):
    folder = os.path.join(data_root(), "sf0.01")
    for query in (reorder_queries.find_gaps, reorder_queries.reorder_manifest, reorder_queries.shard_fill_stats):
        text = _plan_text(spark, query(spark, folder))
        assert "emb_vectors" not in text, query.__name__


def test_reorder_shuffles_vectors_once_on_image_shard(spark):
    folder = os.path.join(data_root(), "sf0.01")
    plan = plan_reorder(InferenceOutput.from_tables(spark, folder), on_error="skip")
    writer_input = plan.slots.repartition("img_shard").sortWithinPartitions("img_shard", "img_index")
    text = _plan_text(spark, writer_input)
    # Repeated keys are dropped by slot first, from the keys alone; the vectors move by image shard.
    assert len(re.findall(r"Exchange hashpartitioning\(img_shard#\d+L?, \d+\)", text)) == 1
    # The vector scan streams through broadcast joins: no exchange between the scan and the shuffle on img_shard.
    scan = text.index("emb_vectors")
    above = text[:scan]
    last_exchange = above.rfind("Exchange")
    assert "hashpartitioning(img_shard" in above[last_exchange:last_exchange + 60]
    assert "BroadcastHashJoin" in above[last_exchange:]


def _joins_on(text: str, column: str) -> set[str]:
    return set(re.findall(rf"(\w+Join) \[{column}#\d+L?, \w+#\d+L?\]", text))


def test_metadata_read_back_is_not_broadcast(spark, sf0001):
    assert _joins_on(_plan_text(spark, reorder_queries.reorder_with_metadata(spark, sf0001)), "img_shard") == {"SortMergeJoin"}


def test_checked_rows_are_not_broadcast(spark, sf0001):
    assert _joins_on(_plan_text(spark, checked_rows(InferenceOutput.from_tables(spark, sf0001))), "src_shard") == {"SortMergeJoin"}


def test_rows_of_new_file_pairs_are_not_broadcast(spark, sf0001):
    assert _joins_on(_plan_text(spark, reorder_queries.valid_rows(spark, sf0001)), "src_shard") == {"SortMergeJoin"}
    assert _joins_on(_plan_text(spark, reorder_queries.write_inference_layout(spark, sf0001)), "new_shard") == {"SortMergeJoin"}


def test_status_queries_never_read_images(spark):
    folder = os.path.join(data_root(), "sf0.001")
    queries = [
        download_queries.download_error_reasons,
        download_queries.failure_rate_by_host,
        download_queries.image_size_quantiles,
        download_queries.approx_failure_share_by_tar,
        reorder_queries.absent_shards,
        reorder_queries.embedding_coverage,
        reorder_queries.gap_causes,
        key_queries.caption_mismatch,
    ]
    for query in queries:
        assert "image:binary" not in _plan_text(spark, query(spark, folder)), query.__name__
