"""How two tokenizers cut the same texts, and how common each pairing of their tokens is.

Texts are shuffled by their full content, so each distinct text is tokenized and
aligned once, however many documents hold it.  Its token pairs count as often as
it occurs, and its measures are joined back to the documents.

Both vocabularies begin a token at a single space between two words.  So a text
falls into parts that can be tokenized and aligned on their own, and a task
remembers the parts it has seen.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm.ragged_bpe import Codes, byte_alphabet
from shardalign.llm.tables import documents, stored, text_slices, tokenizer_bytes, tokenizer_text
from shardalign.llm.token_counts import PRE_TOKENS

PART = re.compile(r"(?<=\S) (?=\S)")

# Distinct parts of texts, and characters in them, that a task remembers before it starts afresh.
REMEMBERED, REMEMBERED_CHARACTERS = 120_000, 4_000_000

# Characters of new parts that are tokenized as one text.
JOINED = 10_000

# Pairs looked up in every task at most; all others are joined by a shuffle.
FREQUENT = 200_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``begins``, end to end."""
    upto = np.cumsum(sizes)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(begins - upto + sizes, sizes)


def _shared(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``ends`` are among ``others``; both ascend."""
    return np.r_[others, -1][np.searchsorted(others, ends)] == ends


def _summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's amounts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[begins], np.add.reduceat(amounts[order], begins) if len(keys) else amounts


class TokenAligner:
    """Aligns a byte-level BPE vocabulary (A, ``tokenizers`` JSON) with a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        vocab = json.loads(definition)["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}
        # Ids of such a vocabulary follow the order of its merges.  Without special tokens, their strings are plain text.
        self.first = Encoding("a", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=model)
        size_a, size_b = max(vocab.values()) + 1, self.second.get_piece_size()
        self.bytes_a = [b""] * size_a
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [self.second.id_to_piece(i) for i in range(size_b)]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in own], np.int64) for own in (self.bytes_a, self.bytes_b))
        # A group is written as its A ids, a bar, its B ids and a semicolon.
        self.written = [f"{i}{end}" for size, last in ((size_a, "|"), (size_b, ";")) for i in range(size) for end in (",", last)]
        self.size_a, self.size_b = size_a, size_b
        self._forget()

    def _forget(self) -> None:
        self.codes, self.characters = Codes(), 0
        self.groups: list[str | None] = []
        self.measures = np.zeros((0, len(MEASURES)), np.int64)
        self.pairs, self.amounts, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _encode(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and B, and the number of ids of each part, each part with a space before it.

        Parts are tokenized as one text if both vocabularies cut it between them;
        what they cannot give back byte for byte has no ids.
        """
        whole = " " + " ".join(parts)
        encoded = []
        # B puts the first space there itself.
        for ids, tokens, lengths in (
            (self.first.encode_ordinary(whole), self.bytes_a, self.lengths_a),
            (self.second.encode(whole[1:]), self.bytes_b, self.lengths_b),
        ):
            if b"".join(map(tokens.__getitem__, ids)) != whole.encode():
                if len(parts) == 1:
                    return [(np.zeros(0, np.int64), np.zeros(1, np.int64))] * 2
                half = len(parts) // 2
                return [tuple(map(np.concatenate, zip(*own))) for own in zip(self._encode(parts[:half]), self._encode(parts[half:]))]
            ids = np.array(ids, np.int64)
            upto = np.cumsum([len(p.encode()) + 1 for p in parts])
            encoded.append((ids, np.diff(np.searchsorted(np.cumsum(lengths[ids]), upto, "right"), prepend=0)))
        return encoded

    def _learn(self, parts: list[str]) -> None:
        """Tokenize and align new parts."""
        joined, held = [[]], 0
        for part in parts:
            # White space at an end would run into the next part.
            alone = part[0].isspace() or part[-1].isspace()
            if alone or held > JOINED:
                joined.append([])
                held = 0
            joined[-1].append(part)
            held = JOINED + 1 if alone else held + len(part)
        (a, own_a), (b, own_b) = (tuple(map(np.concatenate, zip(*own))) for own in zip(*(self._encode(own) for own in joined if own)))
        part_a, part_b = (np.repeat(np.arange(len(parts)), own) for own in (own_a, own_b))
        # A group ends wherever tokens of both end at the same byte.
        end_a, end_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        last_a, last_b = _shared(end_a, end_b), _shared(end_b, end_a)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        n = int(last_a.sum())
        in_a, in_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 2 * a + last_a
        written[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 2 * (self.size_a + b) + last_b
        counts = [np.bincount(p, w, len(parts)).astype(np.int64) for p, w in ((part_a, None), (part_b, None), (part_a, last_a), (part_a, in_b[group_a]))]
        self.measures = np.r_[self.measures, np.stack(counts, 1)]
        begin = 0
        written = [*map(self.written.__getitem__, written.tolist())]
        for size in (own_a + own_b).tolist():
            self.groups.append("".join(written[begin : begin + size]) or None)
            begin += size
        # Equal ids of a group are paired once, with how often the pair occurs.
        keys_a, times_a = _summed(group_a * self.size_a + a, np.ones(len(a), np.int64))
        keys_b, times_b = _summed(group_b * self.size_b + b, np.ones(len(b), np.int64))
        group, a = np.divmod(keys_a, self.size_a)
        partners = np.bincount(keys_b // self.size_b, minlength=n)
        other = _ranges((np.cumsum(partners) - partners)[group], partners[group])
        own = np.repeat(np.arange(len(a)), partners[group])
        part_of_group = part_a[last_a]
        self.pairs = np.r_[self.pairs, a[own] * self.size_b + keys_b[other] % self.size_b]
        self.amounts = np.r_[self.amounts, times_a[own] * times_b[other]]
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.bincount(part_of_group[group[own]], minlength=len(parts)))]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Measures and written groups of each text, then its distinct pairs: text number, ``a * size_b + b``, occurrences.

        Texts that a vocabulary does not give back byte for byte have no tokens.
        """
        if len(self.codes) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self._forget()
        known, code, found = len(self.codes), self.codes.__getitem__, []
        for text in texts:
            found.append([*map(code, PART.split(text))] if text else [])
        new = [*self.codes][known:]
        if new:
            self.characters += sum(map(len, new))
            self._learn(new)
        for i, own in enumerate(found):
            if None in (written := [self.groups[c] for c in own]):
                found[i], written = [], []
            texts[i] = "".join(written)[:-1]
        sizes = np.array([len(own) for own in found])
        codes = np.fromiter((c for own in found for c in own), np.int64, int(sizes.sum()))
        text = np.repeat(np.arange(len(texts)), sizes)
        measures = np.stack([np.bincount(text, column[codes], len(texts)) for column in self.measures.T], 1).astype(np.int64)
        parts, times = _summed(text * len(self.codes) + codes, np.ones(len(codes), np.int64))
        text, codes = np.divmod(parts, max(1, len(self.codes)))
        sizes = np.diff(self.ends)[codes]
        taken = _ranges(self.ends[codes], sizes)
        every = self.size_a * self.size_b
        keys, amounts = _summed(np.repeat(text, sizes) * every + self.pairs[taken], np.repeat(times, sizes) * self.amounts[taken])
        return measures, texts, keys // every, keys % every, amounts


def align_tokens(
    df: DataFrame,
    definition: str,
    model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    groups_as: Callable[[Column], Column] = lambda groups: groups,
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text of ``df``; returns its measures and the table of token pairs.

    ``definition`` is the content of a byte-level ``tokenizers`` JSON file (A)
    and ``model`` that of a sentencepiece model (B) that puts a space before each
    text; A gets the same space.  Byte positions where tokens of both end cut a
    text into groups, and every A token of a group is linked to every B token.

    Measures, one row per row of ``df``: id, ``n_a, n_b`` (tokens), ``n_groups,
    n_links``, ``groups`` (written ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose
    pair is in no fewer documents than any other of its A token) and ``count_sum``
    (over the links, how many documents hold the pair).  Null and empty texts, and
    those that a vocabulary cannot give back, have zeros and no groups.
    Repeated rows count each.  Other columns are ignored.  ``groups_as`` turns the
    written groups, which are longer than the text, into what is wanted of them
    before they are moved.

    Pairs: ``a, b, documents`` (how many hold the pair linked) and ``best``.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(definition, model)
        for batch in batches:
            for first, texts in text_slices(batch, "text", 500_000):
                measures, groups, text, pairs, amounts = aligner.align(texts)
                ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                fields = [pa.array(x.astype(np.int32)) for x in np.divmod(pairs, aligner.size_b)]
                links = pa.StructArray.from_arrays([*fields, pa.array(amounts)], ["a", "b", "times"])
                own = batch.slice(first, len(texts))
                columns = [own.column("name"), own.column("copies"), *map(pa.array, measures.T.copy()), pa.array(groups), pa.ListArray.from_arrays(ends, links)]
                yield pa.RecordBatch.from_arrays(columns, ["name", "copies", *MEASURES, "groups", "links"])

    name = F.unhex(F.sha2(text_col, 256))
    distinct = df.where(F.col(text_col) != "").groupBy(F.col(text_col).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    schema = f"name binary, copies bigint, {', '.join(f'{m} bigint' for m in MEASURES)}, groups string, links array<struct<a:int,b:int,times:bigint>>"
    texts = distinct.select(F.unhex(F.sha2("text", 256)).alias("name"), "copies", "text").mapInArrow(aligned, schema)
    texts = stored(texts.withColumns({"groups": groups_as(F.col("groups")), "number": F.monotonically_increasing_id()}), "aligned")

    links = texts.select("number", "copies", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.sum("copies").alias("documents")), "pairs")
    # No more rows than A has tokens.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("highest")))
    pairs = counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    # At most FREQUENT pairs can have this share of the total, so every task can hold them; the others have few links each.
    total = counts.agg(F.sum("documents")).first()[0] or 0
    often = F.col("documents") * FREQUENT >= total
    near = links.join(F.broadcast(pairs.where(often)), ["a", "b"], "left")
    far = links.join(F.broadcast(pairs.where(often).select("a", "b")), ["a", "b"], "left_anti").join(pairs.where(~often), ["a", "b"])
    sums = [F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    parts = [part.groupBy("number").agg(*sums) for part in (near, far)]
    looked_up = parts[0].unionByName(parts[1]).groupBy("number").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    measured = texts.select("number", "name", *MEASURES, "groups").join(looked_up, "number", "left").drop("number")
    rows = df.select(F.col(id_col), name.alias("name")).join(measured, "name", "left").drop("name")
    return rows.fillna(0, [*MEASURES, "n_best", "count_sum"]).fillna("", ["groups"]), pairs


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two public vocabularies over all documents, with the groups as a SHA-256 digest."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    vocabularies = tokenizer_text("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model")
    measures, _ = align_tokens(documents(spark, folder), *vocabularies, groups_as=digest)
    return measures.select("doc_id", *MEASURES, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
