"""The language model: compact sequences against plain arrays, and scores against a model in dictionaries."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardalign.llm import language_model
from shardalign.llm.ngram_trie import WORD_BITS, EliasFano, NgramLevel, quantised, restored
from tests.llm.rows import no_documents, odd_documents


@given(st.lists(st.integers(0, 1 << 40)), st.lists(st.integers(0, 1 << 40)))
def test_ascending_sequence(values, wanted):
    values, wanted = np.sort(np.array(values, np.int64)), np.array([*wanted, *values], np.int64)
    packed = EliasFano(values)
    assert packed[np.arange(len(values))].tolist() == values.tolist()
    assert packed.successor(wanted).tolist() == np.searchsorted(values, wanted).tolist()


def test_level_finds_exactly_its_ngrams():
    draw = np.random.default_rng(3)
    names = np.unique(draw.integers(0, 500, 20_000) << WORD_BITS | draw.integers(0, 3_000, 20_000))
    counts = draw.integers(1, 6, len(names))
    level, kept = NgramLevel(names[::2], counts[::2]), set(names[::2].tolist())
    found, rest = level.look_up(names)
    assert (found != 255).tolist() == [n in kept for n in names.tolist()]
    totals = Counter()
    for name, n in zip(names[::2].tolist(), counts[::2].tolist()):
        totals[name >> WORD_BITS] += n
    # What successors have and what is left add up to one.
    sums = Counter()
    for name, p in zip(names[::2].tolist(), restored(found[::2])):
        sums[name >> WORD_BITS] += p
    left = dict(zip((names[::2] >> WORD_BITS).tolist(), restored(rest[::2])))
    assert all(abs(sums[c] + left[c] - 1) < 0.05 for c in totals)


def dictionary_scores(rows: list[tuple], order: int) -> list[tuple]:
    """The same model in plain dictionaries; ``rows`` are (id, text, learned)."""
    texts = [[*(text or "").encode().lower().split(), b" "] for _, text, _ in rows]
    padded = [[b" "] * (order - 1) + t for t in texts]
    counts = [Counter() for _ in range(order + 1)]
    for (_, _, learned), words in zip(rows, padded):
        for length in range(1, order + 1) if learned else ():
            counts[length].update(tuple(words[i - length + 1 : i + 1]) for i in range(order - 1, len(words)))
    total, types = sum(counts[1].values()), len(counts[1])
    contexts = [Counter() for _ in range(order + 1)]
    followers = [Counter() for _ in range(order + 1)]
    discounts = [0.0] * (order + 1)
    for length in range(2, order + 1):
        once, twice = (sum(n == k for n in counts[length].values()) for k in (1, 2))
        discounts[length] = min(0.99, max(0.1, once / max(1, once + 2 * twice)))
        for ngram, n in counts[length].items():
            contexts[length][ngram[:-1]] += n
            followers[length][ngram[:-1]] += 1
    out = []
    for (doc_id, _, learned), words in zip(rows, padded):
        base = score = known = 0
        for i in range(order - 1, len(words)):
            c = counts[1][(words[i],)]
            p = (c + 0.5) / (total + 0.5 * (types + 1))
            base, known = base + log10(p), known + (c > 0)
            for length in range(2, order + 1):
                ngram = tuple(words[i - length + 1 : i + 1])
                if n := contexts[length][ngram[:-1]]:
                    rest = discounts[length] * followers[length][ngram[:-1]] / n
                    seen = counts[length][ngram]
                    p = (seen - discounts[length]) / n * (seen > 0) + rest * p
            score += log10(p)
        out.append((doc_id, learned, len(words) - order + 1, known, total, base, score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_model_in_dictionaries(spark, monkeypatch, order):
    # Small chunks, so that a shard gets questions from many.
    monkeypatch.setattr(language_model, "CHUNK_WORDS", 300)
    docs = odd_documents(spark).repartition(3)
    rows = [(r.doc_id, r.text, r.doc_id % 3 > 0) for r in docs.collect()]
    got = sorted(map(tuple, language_model.score_texts(docs, F.col("doc_id") % 3 > 0, order).collect()))
    want = sorted(dictionary_scores(rows, order))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
    assert [r[6] for r in got] == pytest.approx([r[6] for r in want], rel=0.03, abs=0.1)


def test_shards_answer_like_one_model(spark, monkeypatch):
    docs = odd_documents(spark)
    scores = lambda: sorted(map(tuple, language_model.score_texts(docs, F.lit(True)).collect()))
    whole = scores()
    monkeypatch.setattr(language_model, "SHARD_NGRAMS", 1_500)
    # Each shard has a discount of its own.
    parts = scores()
    assert [r[:5] for r in parts] == [r[:5] for r in whole]
    assert [r[6] for r in parts] == pytest.approx([r[6] for r in whole], rel=0.05, abs=0.2)


def test_nothing_to_learn_from(spark):
    assert language_model.score_texts(no_documents(spark), F.lit(True)).count() == 0
    unlearned = language_model.score_texts(odd_documents(spark), F.lit(None).cast("boolean")).collect()
    assert {(r.learned, r.n_known, r.train_tokens, r.base_score, r.score) for r in unlearned} == {(False, 0, 0, 0.0, 0.0)}


def test_quantised_probabilities_are_close():
    p = np.array([1.0, 0.5, 1e-3, 1e-8])
    assert np.abs(restored(quantised(p)) / p - 1).max() < 0.05
