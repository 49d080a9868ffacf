"""Approximate and sampled queries against brute-force answers computed with DuckDB or pandas.

Quantiles must be values of the group whose rank lies within 1% of the exact
rank; distinct counts within 5%; previews must be real rows of their file.
"""

from __future__ import annotations

import math
import os

import pytest

from shardalign.plans import download_queries, key_queries, timing_queries, vector_queries
from tests.compare import duck
from tests.conftest import TABLES, data_root

SCALES = ["sf0.01", "odd"]


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    """``got`` is in ``values`` with a rank within 1% of n of ceil(q * n)."""
    v = sorted(values)
    n = len(v)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    lo, hi = max(1, target - slack), min(n, target + slack)
    return any(abs(v[i - 1] - got) <= 1e-9 * max(1.0, abs(got)) for i in range(lo, hi + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_keys(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = {r.file_name: r for r in key_queries.approx_distinct_keys(spark, folder).collect()}
    con = duck(folder, TABLES)
    exact: dict = {}
    for name, n, k in con.execute("SELECT file_name, count(*), count(DISTINCT image_path) FROM emb_metadata GROUP BY 1").fetchall():
        exact[name] = (n, k)
    n_all, k_all = con.execute("SELECT count(*), count(DISTINCT image_path) FROM emb_metadata").fetchone()
    exact[None] = (n_all, k_all)
    assert set(got) == set(exact)
    for name, (n, k) in exact.items():
        assert got[name].n_rows == n
        assert abs(got[name].approx_keys - k) <= 0.05 * k


@pytest.mark.parametrize("scale", SCALES)
def test_vector_norm_quantiles(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = vector_queries.vector_norm_quantiles(spark, folder).collect()
    con = duck(folder, TABLES)
    norms: dict[str, list[float]] = {}
    sql = (
        "SELECT file_name, sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) "
        "FROM emb_vectors WHERE NOT list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x)))"
    )
    for name, norm in con.execute(sql).fetchall():
        norms.setdefault(name, []).append(norm if norm is not None else 0.0)
    assert {r.file_name for r in rows} == set(norms)
    for r in rows:
        v = norms[r.file_name]
        assert r.n == len(v)
        assert math.isclose(r.mean_norm, sum(v) / len(v), rel_tol=1e-6)
        for q, got in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert _rank_ok(v, got, q)


LATEST = """(SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST,
    url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST,
    height DESC NULLS LAST, image DESC NULLS LAST) = 1)"""


@pytest.mark.parametrize("scale", SCALES)
def test_image_size_quantiles(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = download_queries.image_size_quantiles(spark, folder).collect()
    con = duck(folder, TABLES)
    px: dict[str, list[int]] = {}
    sql = f"SELECT tar_name, CAST(width AS BIGINT) * height FROM {LATEST} WHERE status = 'success' AND width IS NOT NULL AND height IS NOT NULL"
    for tar, p in con.execute(sql).fetchall():
        px.setdefault(tar, []).append(p)
    assert {r.tar_name for r in rows} == set(px)
    for r in rows:
        assert r.n_images == len(px[r.tar_name])
        assert _rank_ok(px[r.tar_name], r.p50_pixels, 0.5)
        assert _rank_ok(px[r.tar_name], r.p95_pixels, 0.95)


@pytest.mark.parametrize("scale", SCALES)
def test_stage_time_quantiles(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = timing_queries.stage_time_quantiles(spark, folder).collect()
    con = duck(folder, TABLES)
    secs: dict[str, list[float]] = {}
    for stage, s in con.execute("SELECT stage, seconds FROM (SELECT DISTINCT * FROM stage_log) WHERE seconds IS NOT NULL").fetchall():
        secs.setdefault(stage, []).append(s)
    assert {r.stage for r in rows} == set(secs)
    for r in rows:
        assert r.n == len(secs[r.stage])
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(secs[r.stage], got, q)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_failure_share_by_tar(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = download_queries.approx_failure_share_by_tar(spark, folder).collect()
    con = duck(folder, TABLES)
    exact = {t: (k, f) for t, k, f in con.execute(
        f"SELECT tar_name, count(*), avg(CASE WHEN status <> 'success' THEN 1.0 ELSE 0.0 END) FROM {LATEST} GROUP BY 1").fetchall()}
    assert {r.tar_name for r in rows} == set(exact)
    for r in rows:
        k, f = exact[r.tar_name]
        assert abs(r.approx_keys - k) <= 0.05 * k
        assert abs(r.approx_failed_share - f) <= 0.02


@pytest.mark.parametrize("scale", SCALES)
def test_preview_example_keys(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = key_queries.preview_example_keys(spark, folder).collect()
    again = key_queries.preview_example_keys(spark, folder).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)
    con = duck(folder, TABLES)
    sql = """SELECT CAST(regexp_extract(f.path, '_([0-9]+)\\.parquet$', 1) AS BIGINT) AS s, m.row_pos, m.image_path
             FROM emb_metadata m JOIN emb_files f ON regexp_extract(f.path, '[^/]+$') = m.file_name
             WHERE regexp_matches(f.path, '(^|/)metadata/metadata_[0-9]+\\.parquet$')"""
    meta = {(s, r): k for s, r, k in con.execute(sql).fetchall()}
    per_file: dict[int, int] = {}
    for s, _ in meta:
        per_file[s] = per_file.get(s, 0) + 1
    got: dict[int, int] = {}
    for r in rows:
        assert meta[(r.src_shard, r.src_row)] == r.image_path
        got[r.src_shard] = got.get(r.src_shard, 0) + 1
    assert len({(r.src_shard, r.src_row) for r in rows}) == len(rows)
    for s, n in per_file.items():
        assert got.get(s, 0) == min(2, n)
