"""Toxicity, language and quality on held-out rows, and the segment search against brute force."""

import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardalign.llm import languages, quality, toxicity
from tests.llm.rows import no_documents, odd_documents, sentence


def maximal(scores: list[float], begin: int, end: int) -> list[tuple[int, int]]:
    """The best segment, then the same to its left and right."""
    sums = [(sum(scores[i : j + 1]), -i, -j) for i in range(begin, end) for j in range(i, end)]
    if not sums or max(sums)[0] <= 0:
        return []
    _, i, j = max(sums, key=lambda s: (s[0], s[2], s[1]))
    return [*maximal(scores, begin, -i), (-i, -j), *maximal(scores, 1 - j, end)]


@given(st.lists(st.sampled_from([None, None, None, 1.03, 2.41, 0.57]), max_size=14))
def test_segments_are_the_maximal_ones(hits):
    scores = [-0.71 if h is None else h + i * 1e-4 for i, h in enumerate(hits)]
    got = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], -0.71)
    assert [(a, b) for a, b, _ in got] == maximal(scores, 0, len(scores))


def insulted(i: int) -> str:
    # Nonsense words stand for insults.
    words, draw = sentence(i, 60).split(), random.Random(i)
    for _ in range(4):
        words.insert(draw.randrange(20, 30), draw.choice(["grobnak", "vilzert", "snarfing"]))
    return " ".join(words)


def test_toxic_passages_of_unseen_texts(spark):
    rows = [(i, insulted(i) if i % 5 == 0 else sentence(i, 60), int(i % 5 == 0)) for i in range(500)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = toxicity.learn(texts.where("doc_id < 300"))
    got = toxicity.score_texts(texts.where("doc_id >= 300"), model).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 5 == 0) for r in got)
    one = next(r for r in got if r["doc_id"] == 400)
    passage = insulted(400)[one["passages"][0]["begin"] : one["passages"][0]["end"]]
    assert passage.split()[0] in ("grobnak", "vilzert", "snarfing")
    odd = toxicity.score_texts(odd_documents(spark), model).collect()
    assert len(odd) == odd_documents(spark).count() and all(r["score"] < 0.5 and not r["passages"] for r in odd)
    assert toxicity.score_texts(no_documents(spark), model).count() == 0


def test_rare_toxic_texts_with_words_that_clean_texts_also_use(spark):
    def text(i: int) -> str:
        # One clean text in twelve has a single one of the nonsense insults.
        return insulted(i) if i % 40 == 0 else f"{sentence(i, 60)} {['grobnak', 'vilzert', 'snarfing'][i // 12 % 3]}" if i % 12 == 5 else sentence(i, 60)

    texts = spark.createDataFrame([(i, text(i), int(i % 40 == 0)) for i in range(3000)], "doc_id bigint, text string, label int")
    model = toxicity.learn(texts.where("doc_id < 2000"))
    got = toxicity.score_texts(texts.where("doc_id >= 2000"), model).collect()
    assert sum((r["score"] >= 0.3) == (r["doc_id"] % 40 == 0) for r in got) >= 0.99 * len(got)
    assert sum(r["score"] >= 0.3 for r in got if r["doc_id"] % 40 == 0) >= 22


def test_toxicity_without_examples(spark):
    model = toxicity.learn(spark.createDataFrame([], "text string, label int"))
    assert {0 <= r["score"] <= 1 for r in toxicity.score_texts(odd_documents(spark), model).collect()} == {True}


SAMPLES = {"en": "the people walked with their other friends this morning", "de": "die leute gingen heute mit ihren freunden durch strassen", "fr": "les gens marchaient avec leurs amis dans cette rue"}


def test_languages(spark):
    def text(language: str, i: int) -> str:
        return " ".join(random.Random(i).choices(SAMPLES[language].split(), k=12))

    rows = [(i, text(l, i), None if i % 10 == 0 else "de" if i % 50 == 7 else l, f"{l}.example.{l}") for i in range(600) for l in [["en", "de", "fr"][i % 3]]]
    rows += [(1000, "", None, "fr.example.fr"), (1001, None, "en", None), (1002, "12 34", None, "en.example.en")]
    docs = spark.createDataFrame(rows, "id bigint, text string, lang string, host string")
    suffix = F.substring_index("host", ".", -1)
    got = {r["id"]: r for r in languages.identify(docs, F.col("text"), F.col("lang"), [suffix, F.col("host")], id_col="id").collect()}
    assert all(got[i]["language"] == ["en", "de", "fr"][i % 3] and got[i]["reliable"] for i in range(600))
    assert [(got[i]["language"], got[i]["reliable"]) for i in (1000, 1001, 1002)] == [("fr", False), ("en", False), ("en", False)]


def test_rare_languages_among_many_texts(spark):
    # Each made-up language has ten words of its own.
    def text(language: int, i: int) -> str:
        own = random.Random(language)
        words = ["".join(own.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(10)]
        return " ".join(random.Random(i).choices(words, k=40))

    rare = [(100 * k + i, text(k, i), f"l{k}") for k in range(1, 71) for i in range(2)]
    common = spark.range(100_000, 125_000).select("id", F.lit(text(0, 0)).alias("text"), F.lit(None).cast("string").alias("lang"))
    docs = spark.createDataFrame([*rare, (1, text(0, 1), "l0")], "id bigint, text string, lang string").unionByName(common)
    got = languages.identify(docs, F.col("text"), F.col("lang"), [], id_col="id").where("id < 100000").collect()
    assert len(got) == 141 and all(r["language"] == r["declared"] for r in got)


def test_declarations_that_name_no_language_count_as_none(spark):
    def text(language: str, i: int) -> str:
        return " ".join(random.Random(i).choices(SAMPLES[language].split(), k=12))

    rows = [(i, text(l, i), l if i % 4 else None) for i in range(400) for l in [["en", "de"][i % 2]]]
    clean = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("source", F.lit("web"))
    junk = clean.withColumn("lang", F.coalesce("lang", F.concat(F.lit("junk"), "doc_id")))
    one, other = (languages.identify_documents(d).orderBy("doc_id").collect() for d in (clean, junk))
    assert one == other
    tags = spark.createDataFrame([("en",), ("EN-us",), ("de_AT",), ("english",), ("qq",), ("",), (None,)], "tag string")
    assert [r[0] for r in tags.select(languages.language_code(F.col("tag"))).collect()] == ["en", "en", "de", None, None, None, None]


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert languages.identify_documents(docs).count() == docs.count()
    assert languages.identify_documents(no_documents(spark)).count() == 0
    unknown = languages.identify_documents(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {(r["language"], r["reliable"]) for r in unknown} == {(None, False)}


def test_quality_of_unseen_texts(spark):
    # Bad texts are made up of words with stray signs.
    rows = [(i, " ".join(w + "#%" * (i % 4 == 0) for w in sentence(i, 50).split()), "en", f"s{i % 3}", 300) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label"))
    got = quality.classify(docs, labels).where("doc_id >= 200").collect()
    assert sum((r["score"] > 0.5) == (r["doc_id"] % 4 != 0) for r in got) >= 0.98 * len(got)
    odd = odd_documents(spark)
    assert quality.classify(odd, labels).count() == odd.count()
    assert quality.classify(no_documents(spark), labels).count() == 0
    assert {r["score"] for r in quality.classify(odd, labels.limit(0)).collect()} == {0.5}
