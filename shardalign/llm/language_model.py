"""Score texts with an n-gram language model learned from the same collection.

The model grows with the collection, so no task holds all of it: it is cut into
shards by the context of an n-gram, and questions travel to the shards.

1. Texts become chunks of word numbers.
2. Each chunk sends its distinct n-grams, with how often they occur in texts to learn
   from, to the shards of their contexts.
3. A shard adds up what it got, builds its part of the model (see ``ngram_trie``),
   and answers every chunk in the order of its questions.
4. A chunk puts the answers together: what is left for unknown successors of a
   context goes by the next shorter context, and in the end by the word alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm.ngram_trie import CONTEXT_BITS, WORD_BITS, WORD_MASK, NgramLevel, restored
from shardalign.llm.ragged_bpe import Codes
from shardalign.llm.similar_sets import mixed
from shardalign.llm.tables import documents, stored, text_slices

# Words of a chunk and questions to a shard for each length, about.
CHUNK_WORDS, SHARD_NGRAMS = 1_000_000, 2_000_000

# Words of the longest n-grams.
ORDER = 3

# Stands behind each text; no word contains a space.
END = b" "


def packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, and compressed: high bytes are mostly alike."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of whole texts: ids, which to learn from, and words by their number in the chunk's own list."""
    from xxhash import xxh3_64_intdigest

    number = TaskContext.get().partitionId() << 32
    codes, words, ids, learned = Codes(), [], [], []
    held = codes[END]

    def chunk() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxh3_64_intdigest, codes), np.uint64, len(codes))
        own = pa.concat_arrays(ids)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (own, pa.concat_arrays(learned))]
        blobs = [pa.array([b], pa.binary()) for b in (packed(np.concatenate(words)), hashes.tobytes())]
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([held]), *lists, *blobs], ["chunk", "n_words", "ids", "learned", "words", "hashes"])

    for batch in batches:
        for first, texts in text_slices(batch, "text"):
            for i, text in enumerate(texts, first):
                own = text.lower().split()
                own.append(END)
                words.append(np.fromiter(map(codes.__getitem__, own), np.int32, len(own)))
                ids.append(batch.column("id").slice(i, 1))
                learned.append(batch.column("learned").slice(i, 1))
                held += len(own)
                if held >= CHUNK_WORDS:
                    yield chunk()
                    codes, words, ids, learned, number = Codes(), [], [], [], number + 1
                    held = codes[END]
    if held:
        yield chunk()


class Ngrams:
    """The n-grams of one length in a chunk, each named once, in the order of shards and names."""

    def __init__(self, hashes: np.ndarray, words: np.ndarray, length: int, shards: int):
        word, last = hashes[words], words == 0
        starts = np.r_[True, last[:-1]]
        if length == 1:
            names, context = word, mixed(word)
        else:
            # Before a text there are only ends.
            before, context = word, np.zeros(len(word), np.uint64)
            unbroken = ~starts
            for _ in range(length - 1):
                before = np.where(unbroken, np.r_[hashes[:1], before[:-1]], hashes[0])
                context = mixed(context * np.uint64(0x9E3779B97F4A7C15) + before)
            names = (context & np.uint64((1 << CONTEXT_BITS) - 1)) << np.uint64(WORD_BITS) | word & np.uint64(WORD_MASK)
        shard = ((context >> np.uint64(32)) % np.uint64(shards)).astype(np.uint32)
        order = np.argsort(names)
        order = order[np.argsort(shard[order].astype(np.uint16 if shards <= 1 << 16 else np.uint32), kind="stable")]
        names, shard = names[order], shard[order]
        new = np.r_[True, (names[1:] != names[:-1]) | (shard[1:] != shard[:-1])]
        self.begins = np.flatnonzero(new)
        self.names, self.shard, self.order = names[self.begins], shard[self.begins], order
        self.number = np.cumsum(new) - 1

    def counts(self, learned: np.ndarray) -> np.ndarray:
        return np.add.reduceat(learned[self.order], self.begins, dtype=np.int32)

    def of_words(self, answers: np.ndarray) -> np.ndarray:
        """The answer for the n-gram that ends at each word."""
        out = np.empty(len(self.order), answers.dtype)
        out[self.order] = answers[self.number]
        return out


def _questions(order: int, shards: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, learned, words, hashes = (batch.column(c)[row] for c in ("chunk", "learned", "words", "hashes"))
                words, hashes = unpacked(words.as_py(), np.int32), np.frombuffer(hashes.as_py(), np.uint64)
                of_text = np.cumsum(words == 0) - (words == 0)
                used = learned.values.to_numpy(zero_copy_only=False)[of_text]
                for length in range(1, order + 1):
                    ngrams = Ngrams(hashes, words, length, shards)
                    counts = ngrams.counts(used)
                    cuts = np.flatnonzero(np.r_[True, ngrams.shard[1:] != ngrams.shard[:-1]])
                    rows = [
                        (length, int(ngrams.shard[a]), packed(np.diff(ngrams.names[a:b], prepend=np.uint64(0))), packed(counts[a:b]))
                        for a, b in zip(cuts, [*cuts[1:], len(ngrams.shard)])
                    ]
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()] * len(rows)), *columns], ["chunk", "length", "shard", "names", "counts"])

    return ask


def _answers(table: pa.Table) -> pa.Table:
    """Add up the questions to one shard and answer each chunk."""
    names = [np.cumsum(unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("names")]
    counts = np.concatenate([unpacked(x.as_py(), np.int32) for x in table.column("counts")])
    ends, every = np.cumsum([len(own) for own in names]), np.concatenate(names)
    order = np.argsort(every)
    every = every[order]
    new = np.r_[True, every[1:] != every[:-1]]
    every, counts = every[new], np.add.reduceat(counts[order], np.flatnonzero(new), dtype=np.int64)
    # Where each chunk's n-grams stand among all.
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    places = np.split(place, ends[:-1])
    used, length = counts > 0, table.column("length")[0].as_py()
    if length == 1:
        answers = [packed(counts[own]) for own in places]
    else:
        every = every.astype(np.int64)
        found, rest = NgramLevel(every[used], counts[used]).look_up(every)
        answers = [packed(np.r_[found[own], rest[own]]) for own in places]
    n = table.num_rows
    totals = [pa.array([int(x)] + [0] * (n - 1), pa.int64()) for x in (counts.sum(), used.sum())]
    return pa.table([table.column("chunk"), table.column("length"), table.column("shard"), pa.array(answers, pa.binary()), *totals], ["chunk", "length", "shard", "answers", "tokens", "types"])


def _scores(order: int, shards: int, tokens: int, types: int):
    def put_together(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: chunks.column(name)[0] for name in ("ids", "learned", "words", "hashes")}
        words, hashes = unpacked(row["words"].as_py(), np.int32), np.frombuffer(row["hashes"].as_py(), np.uint64)
        got = {length: {} for length in range(1, order + 1)}
        for length, shard, answer in zip(*(answers.column(c) for c in ("length", "shard", "answers"))):
            got[length.as_py()][shard.as_py()] = answer
        in_order = {length: [own[s].as_py() for s in sorted(own)] for length, own in got.items()}
        counts = np.concatenate([unpacked(x, np.int64) for x in in_order[1]])
        counts = Ngrams(hashes, words, 1, shards).of_words(counts)
        alone = (counts + 0.5) / (tokens + 0.5 * (types + 1))
        p = alone
        for length in range(2, order + 1):
            ngrams = Ngrams(hashes, words, length, shards)
            found, rest = (np.concatenate([unpacked(x, np.uint8).reshape(2, -1)[k] for x in in_order[length]]) for k in (0, 1))
            p = restored(ngrams.of_words(found)) + restored(ngrams.of_words(rest)) * p
        begins = np.r_[0, np.flatnonzero(words == 0)[:-1] + 1]
        add = lambda x: pa.array(np.add.reduceat(x, begins))
        sizes = np.diff(np.r_[begins, len(words)])
        columns = [row["ids"].values, row["learned"].values, pa.array(sizes), add((counts > 0).astype(np.int64)), add(np.log10(alone)), add(np.log10(np.minimum(p, 1.0)))]
        return pa.table(columns, ["id", "learned", "n_tokens", "n_known", "base_score", "score"])

    return put_together


def score_texts(df: DataFrame, learned: Column, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text of ``df`` under a model of the texts for which ``learned`` is true.

    Words are runs of bytes other than ASCII white space, with A to Z in lower
    case, and an end follows each text.  One row per row of ``df``: id,
    ``learned``, ``n_tokens`` (words and end), ``n_known`` (those that occur in the
    texts learned from), ``train_tokens`` (all tokens there), ``base_score`` (each
    word on its own, half a count added) and ``score`` (in the context of up to
    ``order - 1`` words before it).

    Null and empty texts are an end alone.  A null ``learned`` is false.
    Repeated rows are learned from and scored each; other columns are ignored.
    Probabilities of n-grams are kept to within 5%.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"chunk bigint, n_words bigint, ids array<{id_type}>, learned array<boolean>, words binary, hashes binary"
    chunks = stored(rows.mapInArrow(_chunks, schema), "chunks")
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    shards = max(1, -(-n_words // SHARD_NGRAMS))

    questions = chunks.mapInArrow(_questions(order, shards), "chunk bigint, length int, shard bigint, names binary, counts binary")
    answered = "chunk bigint, length int, shard bigint, answers binary, tokens bigint, types bigint"
    answers = stored(questions.groupBy("length", "shard").applyInArrow(_answers, answered), "answers")
    tokens, types = answers.where("length = 1").agg(F.sum("tokens"), F.sum("types")).first()

    together = _scores(order, shards, tokens or 0, types or 0)
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        together, f"id {id_type}, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(id_col), "learned", "n_tokens", "n_known", F.lit(tokens or 0).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model that has not seen a fixed fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(documents(spark, folder), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
