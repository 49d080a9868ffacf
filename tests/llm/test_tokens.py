"""Token counts and packed pieces against the tokenizers library itself."""

import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shardalign.llm import packing, token_counts
from shardalign.llm.tables import tokenizer_text
from tests.llm.rows import no_documents, odd_documents

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def counters():
    return token_counts.TokenCounter(tokenizer_text(BYTES)), packing.WordTokenizer(tokenizer_text(WORDS)), library(BYTES), library(WORDS)


# Made-up strings around the cases that tokenizers treat specially.
PIECES = st.sampled_from(["a", "B", "the", " ", "  ", "\n", "\x1c", "\x85", "'s", "'LL", "12", "٣", "é", "é", "Σ", "İ", "漢字", "😀", "--", "<|endoftext|>", "<|startoftext|>", "aaaa"])


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.lists(PIECES, max_size=30).map("".join), max_size=5))
def test_ids_and_counts_equal_the_library(counters, texts):
    counter, words, byte_library, word_library = counters
    assert counter.count(texts).tolist() == [len(byte_library.encode(t, add_special_tokens=False).ids) for t in texts]
    ids, sizes = words.encode(texts)
    ends = np.cumsum(sizes)
    for text, end, size in zip(texts, ends, sizes):
        assert ids[end - size : end].tolist() == word_library.encode(text, add_special_tokens=False).ids


def test_count_of_odd_rows(spark):
    docs, encode = odd_documents(spark), library(BYTES).encode
    got = token_counts.count_tokens(docs, tokenizer_text(BYTES)).collect()
    want = [(r.doc_id, len((r.text or "").encode()), n := len(encode(r.text or "").ids), n > 1024) for r in docs.collect()]
    assert sorted(map(tuple, got)) == sorted(want)
    assert token_counts.count_tokens(no_documents(spark), tokenizer_text(BYTES)).count() == 0


def test_pieces_cover_every_document_and_fill_sequences(spark):
    docs, encode = odd_documents(spark).dropDuplicates(["doc_id"]), library(WORDS).encode
    pieces = packing.pack_documents(docs, tokenizer_text(WORDS), capacity=512).toPandas()
    for row in docs.collect():
        ids, at = np.array([*encode(row.text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece in pieces[pieces.doc_id == row.doc_id].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    for _, own in sequences:
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= 512
    assert len(sequences) == -(-pieces["length"].sum() // 512)
    assert packing.pack_documents(no_documents(spark), tokenizer_text(WORDS)).count() == 0


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_fullest_window_is_the_best_subset_with_the_longest(lengths):
    room = 40 - max(lengths)
    rest = sorted(lengths)[:-1]
    best = max(s for m in range(1 << len(rest)) if (s := sum(x for i, x in enumerate(rest) if m >> i & 1)) <= room)
    counts = {x: lengths.count(x) for x in sorted({*lengths}, reverse=True)}
    taken = packing.fullest_window(counts, 40)
    assert sum(taken) == max(lengths) + best
    assert sorted([*taken, *(x for x, n in counts.items() for _ in range(n))]) == sorted(lengths)
