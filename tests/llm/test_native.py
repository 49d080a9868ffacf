"""Mixing, URL rules and fingerprints against plain Python versions."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shardalign.llm import fingerprints, mixing, url_rules
from tests.llm.rows import no_documents, odd_documents, sentence


def shares(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share all words by weight; what exceeds a source's limit goes to the others, again and again."""
    target, full = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        for i in free:
            target[i] = left * weights[i] / sum(weights[j] for j in free)
        over = {i for i in free if target[i] > most * sizes[i]}
        if not over:
            return target
        full |= over
        for i in over:
            target[i] = most * sizes[i]


def test_mix_meets_targets(spark):
    sources, per = ["a", "b", "c", "d", None], [400, 40, 300, 2, 100]
    rows = [(1000 * k + i, sentence(i, 5 + i % 20), s) for k, (s, n) in enumerate(zip(sources, per)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs, [5, 2, 1]).toPandas()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    want = shares([int(n) for n in by["size"]], [5, 2, 1, 5, 2], 3)
    assert by["target"].tolist() == pytest.approx(want)
    assert (abs(by["taken"] - by["target"]) <= 24).all()
    assert (got["taken"] % got["size"] == 0).all() and (got["taken"] <= 3 * got["size"]).all()
    repeated = mixing.repeat_to_mix(docs, [5, 2, 1])
    assert repeated.columns == docs.columns
    assert repeated.count() == (got["taken"] / got["size"]).sum()
    again = mixing.mix_sources(docs.repartition(7), [5, 2, 1]).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == got.sort_values("doc_id")["taken"].tolist()


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = mixing.mix_sources(docs, [5, 2, 1]).collect()
    assert sorted(r["size"] for r in got) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect())
    assert mixing.mix_sources(no_documents(spark), [5, 2, 1]).count() == 0


URLS = [
    ("http://a.com/x", "com/", "allow"),
    ("http://a.com", None, "allow"),
    ("https://Example.COM/en/1?q", "example.com/en/", "block"),
    ("https://www.example.com/en/1", "www.example.com/en/", "allow"),
    ("https://m.www.example.com/en/", "www.example.com/en/", "allow"),
    ("https://notexample.com/en/", "com/", "allow"),
    ("https://example.com/EN/", "com/", "allow"),
    ("ftp://x.net/es/#f", "net/es/", "block"),
    ("http://x.net/es", None, "allow"),
    ("http://x.net/fr/a/b", "net/fr/", "block"),
    ("http://big-casino.org/de/", None, "block"),
    ("http://casinova.org/de/", None, "allow"),
    ("example.com/en/", None, "allow"),
    ("http://", None, "allow"),
    ("", None, "allow"),
    (None, None, "allow"),
]


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u, "mine") for i, (u, _, _) in enumerate(URLS)], "page_id bigint, url string, verdict string")
    got = url_rules.judge_urls(pages, url_rules.RULES).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [(rule, verdict) for _, rule, verdict in URLS]
    assert (got[2]["host"], got[2]["path"]) == ("example.com", "/en/1")
    assert url_rules.judge_urls(pages.limit(0), url_rules.RULES).count() == 0
    assert url_rules.judge_urls(pages, []).where("verdict != 'allow'").count() == 0


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_fingerprints_of_edits(spark, partitions):
    texts = [sentence(i, 3 * i) for i in range(60)] + [sentence(59, 177)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").orderBy(F.rand(1))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted(fingerprints.fingerprint_edits(docs).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(texts)
    for i, row in enumerate(got):
        text, following = texts[i], texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[59]["fingerprint"] == got[60]["fingerprint"] and got[59]["near_next"] == 1.0
    assert all(r["near_edited"] > r["near_next"] for r in got[10:59])


def test_fingerprints_place_a_short_passage_of_long_texts(spark):
    passage = sentence(3, 100)
    texts = [f"{sentence(1, 9_000)} {passage} {sentence(2, 9_000)}", f"{passage} {sentence(4, 18_000)}"]
    one, other = fingerprints.fingerprint_edits(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    places, others = one["fingerprint"].split(" "), {*other["fingerprint"].split(" ")} - {""}
    shared = [i for i, anchor in enumerate(places) if anchor in others]
    assert len(places) == 18_097 and sum(9_000 <= i < 9_100 for i in shared) > 40
    assert 0.001 < one["near_next"] == other["near_next"] < 0.01


def test_fingerprints_of_text_without_spaces(spark):
    # Made-up rows of Chinese characters, the second with one more in front.
    text = "".join(chr(0x4E00 + random.Random(5).randrange(1 << 30) * i % 3000) for i in range(1, 2001))
    one = fingerprints.fingerprint_edits(spark.createDataFrame([(1, text), (2, "一" + text)], "doc_id bigint, text string")).first()
    assert one["near_next"] > 0.9


def test_fingerprints_of_short_texts_differ(spark):
    texts = ["big", "cat", "big cat", "big cat sat", "big cat ran", *(f"big cat sat on {w}" for w in ("mats", "hats", "logs", "beds", "rugs"))]
    got = fingerprints.fingerprint_edits(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert len({r["fingerprint"] for r in got}) == len(texts)


def test_fingerprints_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = fingerprints.fingerprint_edits(docs).collect()
    assert len(got) == docs.count()
    assert all(0 <= r[c] <= 1 for r in got for c in ("near_edited", "near_next"))
    assert [r["fingerprint"] for r in got if r["doc_id"] in (0, 1, 2)] == [""] * 3
    assert fingerprints.fingerprint_edits(no_documents(spark)).count() == 0
    assert fingerprints.fingerprint_edits(docs.where("doc_id = 4")).first()["near_next"] == 1.0
