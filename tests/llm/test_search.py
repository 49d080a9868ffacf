"""Near-duplicate classes and nearest codes against comparing all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardalign.llm import hamming, similar_sets
from shardalign.llm.components import components
from tests.llm.rows import no_documents, odd_documents, sentence


def classes(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Class and number of links of every text, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j in sets if i != j and sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sorted(sets):
        reached = [] if i in out else [i]
        while reached:
            j = reached.pop()
            if j not in out:
                out[j] = (i, len(links[j]))
                reached += links[j]
    return out


def edited(seed: int, base: int, words: int = 120) -> str:
    own, draw = sentence(base, words).split(), random.Random(seed)
    own[draw.randrange(words)] = f"changed{seed}"
    return " ".join(own)


@pytest.mark.parametrize("tile", [1000, 30])
def test_classes_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(similar_sets, "TILE", tile)
    texts = {i: sentence(i, 5 + i % 90) for i in range(100)}
    texts |= {100 + i: edited(i, 7) for i in range(80)} | {200 + i: edited(i % 3, 8) for i in range(40)}
    texts |= {300: None, 301: "", 302: "one two", 303: "ONE  two", 304: "three"}
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_sets.similar_documents(docs).collect()}
    assert got == classes(texts)


def test_connected_sets_do_not_meet_again(spark, monkeypatch):
    met, stored = [], similar_sets.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "met":
            met.append(table.count())
        return table

    monkeypatch.setattr(similar_sets, "stored", counted)
    docs = spark.createDataFrame([(i, edited(i, 7)) for i in range(200)], "doc_id bigint, text string")
    assert {r["class_id"] for r in similar_sets.similar_documents(docs).collect()} == {0}
    assert met[0] > 200 and sum(met[1:]) == 0


def test_similar_sets_share_a_path_of_all_levels():
    draw, pairs = np.random.default_rng(5), 3000
    left, right = draw.integers(0, 1 << 32, (2, pairs, similar_sets.TOKENS), np.uint32)
    right = np.where(draw.random(right.shape) < 0.8, left, right)
    levels = similar_sets.FIRST_LEVELS + similar_sets.MORE_LEVELS * similar_sets.EXTENSIONS
    roots = similar_sets.runs_needed(0.8, 0.998)
    ends = []
    for tokens in (left, right):
        paths, rows = np.tile(np.arange(1, roots + 1, dtype=np.uint64), pairs), np.repeat(np.arange(pairs), roots)
        paths, rows = similar_sets.follow(paths, rows, tokens, levels)
        ends.append(set(zip(rows.tolist(), paths.tolist())))
    assert len({row for row, _ in ends[0] & ends[1]}) >= 0.995 * pairs


def test_classes_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = similar_sets.similar_documents(docs).collect()
    assert len(got) == docs.count()
    assert {r["n_links"] for r in got if r["doc_id"] < 3} == {0}
    assert similar_sets.similar_documents(no_documents(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a bigint, b bigint")
    assert {r["label"] for r in components(edges).where("node <= 60").collect()} == {0}
    assert {r["label"] for r in components(edges).where("node >= 100").collect()} == {100}


def test_codes_of_wide_vectors_cover_all_elements(spark):
    one = np.random.default_rng(3).normal(size=300)
    vectors = [one, np.r_[one[:64], -one[64:]], one * 1.01]
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    first, turned, same = (r["code"] for r in docs.orderBy("vec_id").select(hamming.sign_code(F.col("embedding")).alias("code")).collect())
    assert first == same and ((first ^ turned) & (1 << 64) - 1).bit_count() > 20


@pytest.mark.parametrize("rows,distinct,broadcast", [(400, 400, 500_000), (400, 400, 0), (400, 5, 500_000), (6, 6, 500_000), (0, 1, 500_000)])
def test_nearest_codes_equal_all_pairs(spark, monkeypatch, rows, distinct, broadcast):
    monkeypatch.setattr(hamming, "BROADCAST_PROBES", broadcast)
    draw = np.random.default_rng(rows + distinct)
    kinds = draw.normal(size=(distinct, 64))
    vectors = kinds[draw.integers(0, distinct, rows)]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame([*table, *table[:3], (900, None), (None, [1.0])], "vec_id bigint, embedding array<double>")
    got = hamming.nearest(docs, F.col("vec_id") % 50 == 0, k=5).collect()
    want = []
    for q in range(0, rows, 50):
        order = sorted((int(((vectors[i] > 0) != (vectors[q] > 0)).sum()), i) for i in range(rows) if i != q)[:5]
        want += [(q, rank, i, d) for rank, (d, i) in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == want


def test_lookups_of_nearest_codes_stay_few(spark, monkeypatch):
    lookups, probes = [], hamming._probes

    def counted(*args):
        lookups.append(probes(*args).count())
        return probes(*args)

    monkeypatch.setattr(hamming, "_probes", counted)
    table = spark.range(20_000).select(F.col("id").alias("vec_id"), F.xxhash64("id").alias("code"))
    got = hamming.nearest(table, F.col("vec_id") % 1000 == 0, code=F.col("code")).collect()
    codes = {r["vec_id"]: r["code"] & (1 << 64) - 1 for r in table.collect()}
    want = []
    for q in range(0, 20_000, 1000):
        order = sorted(((codes[q] ^ code).bit_count(), i) for i, code in codes.items() if i != q)[:10]
        want += [(q, rank, i, d) for rank, (d, i) in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == want
    assert sum(lookups) < 1000 * 20
