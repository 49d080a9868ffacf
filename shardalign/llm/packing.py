"""Pack tokenized documents into sequences of fixed length with little padding.

Documents are tokenized and cut at every full window.  The last, shorter pieces
are packed by minimum bin slack: for each window a subset-sum over the remaining
lengths finds the set that fills it closest to capacity.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm.ragged_bpe import Codes, RaggedBpe
from shardalign.llm.tables import documents, stored, text_slices, tokenizer_text

# How the word-level vocabulary cuts normalized text; white space is dropped.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

# Distinct words a task remembers before it starts afresh.
REMEMBERED = 200_000

# Pieces that one task packs together.
PIECES_PER_GROUP = 20_000

PIECE = "length bigint, start bigint, ids_crc32 bigint, doc_tokens bigint, piece bigint"


class WordTokenizer:
    """Token ids of texts for a lower-case BPE vocabulary that ignores white space.

    Since no token spans white space, every distinct word is encoded once.
    """

    def __init__(self, definition: str):
        self.bpe = RaggedBpe(definition)
        self.cut = regex.compile(WORD_PARTS).findall
        self.specials = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.odd_space = regex.compile("[\x1c-\x1f]")
        self.words = regex.compile(r"\S+")
        self._forget()

    def _forget(self) -> None:
        self.codes, self.ids, self.ends = Codes(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _parts(self, word: str) -> list[str]:
        word = unicodedata.normalize("NFC", word)
        # Lower-casing goes character by character, so a final sigma has no form of its own.
        word = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
        return [word] if word.isalpha() else self.cut(word)

    def _learn(self, words: list[str]) -> None:
        parts, sizes, marks = [], np.zeros(len(words), np.int64), []
        for i, word in enumerate(words):
            if self.special and "<" in word and self.special.search(word):
                own = []
                for k, text in enumerate(self.special.split(word)):
                    if k % 2:
                        marks.append((len(parts) + len(own), self.specials[text]))
                        own.append("")
                    elif text:
                        own += self._parts(text)
            else:
                own = self._parts(word)
            parts += own
            sizes[i] = len(own)
        ids, counts = self.bpe.encode([p.encode("utf-8") for p in parts])
        if marks:
            at, special_ids = (np.array(x) for x in zip(*marks))
            ids = np.insert(ids, (np.cumsum(counts) - counts)[at], special_ids)
            counts[at] = 1
        upto = np.r_[0, np.cumsum(counts)][np.cumsum(sizes)]
        self.ends = np.r_[self.ends, self.ends[-1] + upto]
        self.ids = np.r_[self.ids, ids.astype(np.int32)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text."""
        if len(self.codes) > REMEMBERED:
            self._forget()
        known, code = len(self.codes), self.codes.__getitem__
        found = []
        for text in texts:
            # str.split() also splits at four control characters that are not white space.
            words = self.words.findall(text) if self.odd_space.search(text) else text.split()
            found.append(np.fromiter(map(code, words), np.int64, len(words)))
        if len(self.codes) > known:
            self._learn(list(self.codes)[known:])
        codes = np.concatenate(found) if found else np.zeros(0, np.int64)
        begins, sizes = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        upto = np.cumsum(sizes)
        take = np.arange(upto[-1] if len(upto) else 0) + np.repeat(begins - upto + sizes, sizes)
        bounds = np.r_[0, upto][np.cumsum([len(f) for f in found], dtype=np.int64)]
        return self.ids[take], np.diff(np.r_[0, bounds])


def window_pieces(df: DataFrame, definition: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenize each text, add ``end_id``, and cut it into pieces of at most ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, piece = WordTokenizer(definition), TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                ids, counts = tokenizer.encode(texts)
                rows, begin = [], 0
                for i, n in enumerate(counts.tolist()):
                    own = np.append(ids[begin : begin + n], end_id).astype("<u4")
                    begin += n
                    for start in range(0, n + 1, capacity):
                        part = own[start : start + capacity]
                        rows.append((first + i, len(part), start, crc32(part.tobytes()), n + 1, piece))
                        piece += 1
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(columns[0]), *columns[1:]], ["id", "length", "start", "ids_crc32", "doc_tokens", "piece"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, {PIECE}")


def fullest_window(counts: dict[int, int], capacity: int) -> list[int]:
    """Take the lengths that fill one window closest to ``capacity`` out of ``counts``.

    ``counts`` maps each length, in descending order, to how many pieces have
    it.  The longest piece is always taken.  Bit *s* of ``reach`` says that some
    of the lengths seen so far add up to *s*; what was reachable before each
    length tells, going backwards, whether the best sum needs it.
    """
    longest = next(iter(counts))
    taken, room = [longest], capacity - longest
    counts[longest] -= 1
    reach, mask, seen = 1, (1 << room + 1) - 1, []
    for length, count in counts.items():
        for _ in range(min(count, room // length)):
            seen.append((length, reach))
            reach |= reach << length & mask
        if reach >> room:
            break
    best = reach.bit_length() - 1
    for length, before in reversed(seen):
        if not before >> best & 1:
            taken.append(length)
            counts[length] -= 1
            best -= length
    for length in {*taken}:
        if not counts[length]:
            del counts[length]
    return taken


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there."""
    order = np.argsort(-lengths, kind="stable")
    values, begins, sizes = np.unique(-lengths[order], return_index=True, return_counts=True)
    counts = {int(-v): int(n) for v, n in zip(values, sizes)}
    following = {int(-v): int(b) for v, b in zip(values, begins)}
    window, offset, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while counts:
        at = 0
        for length in fullest_window(counts, capacity):
            row = order[following[length]]
            following[length] += 1
            window[row], offset[row] = n, at
            at += length
        n += 1
    return window, offset


def pack_documents(
    df: DataFrame, definition: str, end_id: int = 2, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack every text of ``df`` into sequences of at most ``capacity`` token ids.

    ``definition`` is the content of a word-level ``tokenizers`` JSON file;
    ``end_id`` closes each document.  One row per piece: the document's id,
    ``start`` (ids of the document before the piece), ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Pieces of a sequence follow
    each other without gaps.

    Null and empty texts are documents of ``end_id`` alone.  Repeated rows are
    packed each, and other columns are ignored.  An empty table gives no rows.
    """
    pieces = stored(window_pieces(df, definition, end_id, capacity, id_col, text_col), "pieces")
    full, rest = F.col("length") == capacity, F.col("length") < capacity
    groups = max(1, -(-pieces.where(rest).count() // PIECES_PER_GROUP))

    def packed(pdf: pd.DataFrame) -> pd.DataFrame:
        window, offset = pack_lengths(pdf["length"].to_numpy(), capacity)
        sequence = (pdf["group"].to_numpy() << 32 | window) * 2
        return pdf.drop(columns="group").assign(sequence_id=sequence, offset=offset)

    # Even numbers are packed sequences, odd ones hold one full piece.
    alone = pieces.where(full).withColumns({"sequence_id": F.col("piece") * 2 + 1, "offset": F.lit(0).cast("long")})
    shared = (
        pieces.where(rest)
        .withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(packed, alone.schema)
    )
    return alone.unionByName(shared).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_text("word_bpe_49k.json"))
