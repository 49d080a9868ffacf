"""A compact n-gram model: sorted successors of contexts, with quantised probabilities.

The contexts ascend and so do the positions where their successors begin; both
are stored as Elias-Fano sequences.  A successor is looked up relative to its
context: first the context's range, then the word within that range.  All levels
lie end to end in one memory-mapped file.
"""

from __future__ import annotations

import tempfile

import numpy as np

# An n-gram is named by 52 bits: 28 for its context, which tells those of one shard apart, and 24 for its last word.
CONTEXT_BITS, WORD_BITS = 28, 24
WORD_MASK = (1 << WORD_BITS) - 1

# Probabilities are kept as multiples of an eighth of a binary digit; 255 stands for none.
STEPS, NONE = 8, 255


def quantised(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.clip(np.rint(-STEPS * np.log2(p)), 0, NONE).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == NONE, 0.0, np.exp2(codes / -STEPS))


class EliasFano:
    """An ascending sequence of whole numbers: low bytes as they are, the rest in unary.

    ``values[i]`` takes an array of positions; :meth:`successor` finds where values
    not below the given ones begin.
    """

    PARTS = ("low", "high", "before", "samples")

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        top, n = int(values[-1]) if len(values) else 0, max(1, len(values))
        self.low_bits = next((b for b in (0, 8, 16, 32) if top >> b <= 64 * n), 32)
        self.low = (values & np.uint64((1 << self.low_bits) - 1)).astype(f"u{max(1, self.low_bits // 8)}")
        places = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(-(-(int(places[-1]) + 1 if len(places) else 0) // 64) * 64, np.uint8)
        bits[places] = 1
        self.high = np.packbits(bits, bitorder="little")
        # Ones before every 64th bit.
        self.before = np.r_[0, np.cumsum(bits.reshape(-1, 64).sum(1, dtype=np.int64))].astype(np.uint32)
        # Every 64th value, to begin a search with.
        self.samples = values[::64].astype(np.int64)
        self.n = len(values)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, "right") - 1
        bits = self.high.view("<u8")[word]
        # Halve the word until the wanted one is found.
        left, place = at - self.before[word].astype(np.int64), np.zeros(len(at), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            lower = bits & np.uint64((1 << width) - 1)
            ones = np.bitwise_count(lower).astype(np.int64)
            right = left >= ones
            bits = np.where(right, bits >> np.uint64(width), lower)
            left, place = np.where(right, left - ones, left), np.where(right, place + width, place)
        high = word * 64 + place - at
        return (high << self.low_bits) + (self.low[at].astype(np.int64) if self.low_bits else 0)

    def decoded(self) -> np.ndarray:
        """The whole sequence as a plain array."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        return (high << self.low_bits) + (self.low.astype(np.int64) if self.low_bits else 0)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Position of the first value not below each of ``values``."""
        if 4 * len(values) > self.n:
            return np.searchsorted(self.decoded(), values)
        block = np.searchsorted(self.samples, values)
        return first_not_below(self.__getitem__, values, np.maximum(block - 1, 0) * 64, np.minimum(block * 64, self.n))


def first_not_below(get, values: np.ndarray, begin: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
    """Binary search in as many ranges at once as there are ``values``."""
    low, high = np.zeros(len(values), np.int64) + begin, np.zeros(len(values), np.int64) + end
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = get(middle) < values[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


class NgramLevel:
    """All n-grams of one length: their discounted probabilities, and what each context leaves to shorter ones.

    ``names`` ascend and ``counts`` say how often each n-gram occurs.  The
    discount comes from how many occur once and twice, so it is large where
    most n-grams are chance.
    """

    def __init__(self, names: np.ndarray, counts: np.ndarray):
        once, twice = int((counts == 1).sum()), int((counts == 2).sum())
        discount = min(0.99, max(0.1, once / max(1, once + 2 * twice)))
        contexts = names >> WORD_BITS
        begins = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]][: len(names)])
        totals = np.add.reduceat(counts, begins) if len(names) else counts
        followers = np.diff(np.r_[begins, len(names)])
        self.contexts, self.pointers = EliasFano(contexts[begins]), EliasFano(np.r_[begins, len(names)])
        self.words = (names & WORD_MASK).astype(np.uint32)
        self.probabilities = quantised((counts - discount) / np.repeat(totals, followers))
        self.rest = quantised(discount * followers / totals)
        self._map()

    def _map(self) -> None:
        """Move all arrays to one memory-mapped file, which goes when the level does."""
        owners = [(self, name) for name in ("words", "probabilities", "rest")]
        owners += [(own, name) for own in (self.contexts, self.pointers) for name in EliasFano.PARTS]
        with tempfile.TemporaryFile() as file:
            places = []
            for owner, name in owners:
                values = getattr(owner, name)
                file.seek(-(-file.tell() // 8) * 8)
                places.append((owner, name, file.tell(), values.dtype, len(values)))
                file.write(values.tobytes())
            file.write(bytes(8))
            file.flush()
            self.file = np.memmap(file, np.uint8, "r")
        for owner, name, begin, kind, n in places:
            setattr(owner, name, np.asarray(self.file[begin : begin + n * kind.itemsize]).view(kind))

    def look_up(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quantised probability of each of the ascending ``names``, and quantised share that its context leaves to shorter ones.

        An unknown n-gram has no probability, and an unknown context leaves all.
        """
        found, rest = np.full(len(names), NONE, np.uint8), np.zeros(len(names), np.uint8)
        if not len(self.contexts) or not len(names):
            return found, rest
        # Equal contexts follow each other, so each is searched once.
        contexts = names >> WORD_BITS
        new = np.r_[True, contexts[1:] != contexts[:-1]]
        contexts, own = contexts[new], np.cumsum(new) - 1
        at = np.minimum(self.contexts.successor(contexts), len(self.contexts) - 1)
        known = (self.contexts[at] == contexts)[own]
        rest[known] = self.rest[at[own[known]]]
        begin, end = self.pointers[at][own[known]], self.pointers[at + 1][own[known]]
        words = (names[known] & WORD_MASK).astype(np.uint32)
        place = first_not_below(self.words.__getitem__, words, begin, end)
        hit = (place < end) & (self.words[np.minimum(place, len(self.words) - 1)] == words)
        found[np.flatnonzero(known)[hit]] = self.probabilities[place[hit]]
        return found, rest
