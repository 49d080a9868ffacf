"""Byte-pair encoding of many short strings at once, on ragged numpy arrays.

All strings of a batch lie end to end in one array of symbol ids.  Each round
finds the lowest-ranked pair of every string and applies it in all of them
simultaneously, so the number of rounds is that of the string with most merges,
not the number of strings.
"""

from __future__ import annotations

import json

import numpy as np

NO_PAIR = np.int32(2**31 - 1)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class RaggedBpe:
    """The merges of a byte-level BPE tokenizer file, applied to batches of byte strings.

    ``definition`` is the text of a ``tokenizers`` JSON file.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        alphabet = byte_alphabet()
        self.first = np.array([vocab[c] for c in alphabet], np.int32)
        self.last = np.array([vocab[c + suffix] for c in alphabet], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self._index(keys)

    def _index(self, keys: np.ndarray) -> None:
        """Spread the pairs over hash tables; what collides in one goes to the next, smaller one."""
        self.tables = []
        ranks, bits = np.arange(len(keys), dtype=np.int32), 19
        while len(ranks):
            slot = self._slot(keys[ranks], bits)
            table_keys, table_ranks = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NO_PAIR, np.int32)
            _, kept = np.unique(slot, return_index=True)
            table_keys[slot[kept]], table_ranks[slot[kept]] = keys[ranks[kept]], ranks[kept]
            self.tables.append((bits, table_keys, table_ranks))
            ranks = np.delete(ranks, kept)
            bits = max(10, bits - 3) if len(self.tables) < 8 else bits + 1

    @staticmethod
    def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * bits)) >> np.uint64(64 - bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, ``NO_PAIR`` where they do not merge."""
        keys = left.astype(np.int64) << 32 | right
        out = np.full(len(keys), NO_PAIR, np.int32)
        open_ = None
        for bits, table_keys, table_ranks in self.tables:
            these = keys if open_ is None else keys[open_]
            slot = self._slot(these, bits)
            held = table_keys[slot]
            hit = held == these
            if open_ is None:
                out[hit] = table_ranks[slot[hit]]
                open_ = np.flatnonzero(~hit & (held != -1))
            else:
                out[open_[hit]] = table_ranks[slot[hit]]
                open_ = open_[~hit & (held != -1)]
            if not len(open_):
                break
        return out

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces end to end, and the number of ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        symbols, row = self.first[raw], np.repeat(np.arange(len(pieces)), lengths)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.last[raw[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        if len(symbols):
            inside = np.flatnonzero(row[1:] == row[:-1])
            rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            sizes = np.diff(np.r_[starts, len(row)])
            best = np.minimum.reduceat(rank, starts)
            going = best != NO_PAIR
            if not going.all():
                keep = np.repeat(going, sizes)
                done.append((row[~keep], symbols[~keep]))
                symbols, row, rank = symbols[keep], row[keep], rank[keep]
                best, sizes = best[going], sizes[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            if len(at) > 1:
                # In a run such as "aaaa" every second occurrence overlaps the one before it.
                opens = np.r_[True, np.diff(at) != 1]
                run_start = at[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
                at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            now = at - np.arange(len(at))
            symbols, row, rank = symbols[keep], row[keep], rank[keep]
            stale = np.union1d(now, now[now > 0] - 1) if len(now) < 64 else np.flatnonzero(self._marked(len(symbols), now))
            inside = stale[stale + 1 < len(row)]
            rank[stale] = NO_PAIR
            inside = inside[row[inside] == row[inside + 1]]
            rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        if not done:
            return symbols, np.zeros(len(pieces), np.int64)
        row, symbols = np.concatenate([r for r, _ in done]), np.concatenate([s for _, s in done])
        order = np.argsort(row, kind="stable")
        return symbols[order], np.bincount(row, minlength=len(pieces))

    @staticmethod
    def _marked(size: int, at: np.ndarray) -> np.ndarray:
        """Which pairs touch a merged symbol: the one it begins and the one it ends."""
        marked = np.zeros(size, bool)
        marked[at] = True
        marked[at[at > 0] - 1] = True
        return marked


class Codes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        return code
