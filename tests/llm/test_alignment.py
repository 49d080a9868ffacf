"""Token alignment against a comparison of whole texts, token by token, with the tokenizer libraries."""

import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shardalign.llm import token_alignment
from shardalign.llm.ragged_bpe import byte_alphabet
from shardalign.llm.tables import tokenizer_bytes, tokenizer_text
from tests.llm.rows import no_documents, odd_documents

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
BYTE = {c: b for b, c in enumerate(byte_alphabet())}


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], A))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], B))


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.TokenAligner(tokenizer_text(A), tokenizer_bytes(B))


def whole_text(libraries, text: str | None) -> tuple[tuple, str, Counter]:
    """Measures, written groups and linked pairs of one text."""
    first, second = libraries
    nothing = (0, 0, 0, 0), "", Counter()
    if not text:
        return nothing
    ids = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    pieces = [second.id_to_piece(i) for i in ids[1]]
    tokens = (
        [bytes(BYTE[c] for c in first.id_to_token(i)) for i in ids[0]],
        [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids[1], pieces)],
    )
    if not b"".join(tokens[0]) == b"".join(tokens[1]) == f" {text}".encode():
        return nothing
    ends = [{sum(map(len, own[: i + 1])): i + 1 for i in range(len(own))} for own in tokens]
    written, pairs, begin_a, begin_b = [], Counter(), 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        a, b = ids[0][begin_a : ends[0][end]], ids[1][begin_b : ends[1][end]]
        begin_a, begin_b = ends[0][end], ends[1][end]
        written.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
        pairs.update((x, y) for x in a for y in b)
    return (len(ids[0]), len(ids[1]), len(written), sum(pairs.values())), ";".join(written), pairs


# Made-up strings around the cases that tokenizers treat specially.
PIECES = st.sampled_from(["a", "B", "the", " ", " ", "  ", "\n", "\x1c", "\x85", "　", "'s", "12", "é", "漢字", "😀", "--", "<|endoftext|>", "<s>", "<0x41>", "▁", "\x00", "aaaa", "ﬁ", " word", "…"])


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(PIECES, max_size=25).map("".join), min_size=1, max_size=5))
def test_groups_and_pairs_equal_those_of_whole_texts(libraries, aligner, texts):
    measures, groups, text, pairs, times = aligner.align([*texts])
    for i, want in enumerate(whole_text(libraries, t) for t in texts):
        own = {divmod(p, aligner.size_b): n for p, n in zip(pairs[text == i].tolist(), times[text == i].tolist())}
        assert (tuple(measures[i].tolist()), groups[i], own) == want


@pytest.mark.parametrize("frequent", [1, 50, 200_000])
def test_measures_of_odd_documents(spark, libraries, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    docs = odd_documents(spark)
    rows = [(r.doc_id, *whole_text(libraries, r.text)) for r in docs.collect()]
    counts, highest = Counter(), defaultdict(int)
    for *_, pairs in rows:
        counts.update(pairs.keys())
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    want = [
        (i, *measures, groups, sum(n for p, n in pairs.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in pairs.items()))
        for i, measures, groups, pairs in rows
    ]
    got, found = token_alignment.align_tokens(docs, tokenizer_text(A), tokenizer_bytes(B))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {(r.a, r.b): (r.documents, r.best) for r in found.collect()} == {p: (n, n == highest[p[0]]) for p, n in counts.items()}


def test_no_documents(spark):
    measures, pairs = token_alignment.align_tokens(no_documents(spark), tokenizer_text(A), tokenizer_bytes(B))
    assert (measures.count(), pairs.count()) == (0, 0)
