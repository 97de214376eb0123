"""A compact read-only trie of n-gram counts in one memory-mapped file.

Three ascending sequences make up a trie: the contexts, a pointer from each
context to its first successor, and the successors, each raised by its
context's rank so that the whole sequence ascends.  All are kept in Elias-Fano
form: the low bits of each number as they are, the high bits as a bitmap.
"""

from __future__ import annotations

import tempfile

import numpy as np

ONE = np.uint64(1)
#: Code of an n-gram that the trie lacks.
ABSENT = 255
#: Codes per doubling of a count; counts are off by 4.5% at most.
CODES_PER_DOUBLING = 8


def select(words: np.ndarray, before: np.ndarray, k: np.ndarray, flip: bool) -> np.ndarray:
    """Bit place of the ``k``-th (from 0) set bit, or unset bit with ``flip``; ``before`` counts such bits ahead of each word."""
    word = np.searchsorted(before, k, side="right") - 1
    bits, left = words[word], (k - before[word]).astype(np.int64)
    bits = ~bits if flip else bits
    place = np.zeros(len(k), np.int64)
    for step in (32, 16, 8, 4, 2, 1):
        inside = np.bitwise_count((bits >> place.astype(np.uint64)) & np.uint64((1 << step) - 1)).astype(np.int64)
        beyond = inside <= left
        left -= inside * beyond
        place += step * beyond
    return 64 * word + place


class Ascending:
    """An ascending sequence of numbers below ``bound`` in Elias-Fano form."""

    def __init__(self, values: np.ndarray, bound: int):
        self.size = len(values)
        self.width = max(0, (bound // max(self.size, 1)).bit_length() - 1)
        highs = (values >> np.uint64(self.width)).astype(np.int64)
        bits = np.zeros(-(-(self.size + (bound >> self.width) + 2) // 64) * 64, np.uint8)
        bits[highs + np.arange(self.size)] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        low = np.zeros(self.size * self.width // 64 + 2, np.uint64)
        at = np.arange(self.size, dtype=np.uint64) * np.uint64(self.width)
        part = values & np.uint64((1 << self.width) - 1)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        np.bitwise_or.at(low, word, part << shift)
        np.bitwise_or.at(low, word + 1, np.where(shift > 0, part >> (np.uint64(64) - np.maximum(shift, ONE)), 0).astype(np.uint64))
        self.low = low
        self.index()

    def index(self) -> None:
        """Count the set and unset bits ahead of each word of the bitmap."""
        ones = np.r_[0, np.cumsum(np.bitwise_count(self.high).astype(np.int64))[:-1]]
        self.ones, self.zeros = ones, 64 * np.arange(len(ones)) - ones

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at places ``i``."""
        high = (select(self.high, self.ones, i, False) - i).astype(np.uint64)
        at = i.astype(np.uint64) * np.uint64(self.width)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        low = self.low[word] >> shift | np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, ONE)), 0).astype(np.uint64)
        return high << np.uint64(self.width) | low & np.uint64((1 << self.width) - 1)

    def successor(self, values: np.ndarray, start: np.ndarray | None = None, stop: np.ndarray | None = None) -> np.ndarray:
        """Place of the first number not below each value, looked for from ``start`` to before ``stop``."""
        if start is None:  # the numbers with the same high bits
            high = (values >> np.uint64(self.width)).astype(np.int64)
            stop = select(self.high, self.zeros, high, True) - high
            start = np.where(high > 0, select(self.high, self.zeros, np.maximum(high - 1, 0), True) - high + 1, 0)
        start, stop = start.copy(), stop.copy()
        while len(open_ := np.flatnonzero(start < stop)):
            middle = (start[open_] + stop[open_]) // 2
            below = self.get(middle) < values[open_]
            start[open_[below]] = middle[below] + 1
            stop[open_[~below]] = middle[~below]
        return start


class Trie:
    """Counts of n-grams, each given as a context (upper 32 bits) and a word (lower 32 bits)."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """``ngrams`` ascend without repeats; ``counts`` are at least 1."""
        contexts, first = np.unique(ngrams >> np.uint64(32), return_index=True)
        ranks = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.r_[first, len(ngrams)]))
        self.contexts = Ascending(contexts, 1 << 32)
        self.pointers = Ascending(np.r_[first, len(ngrams)].astype(np.uint64), len(ngrams) + 1)
        self.successors = Ascending(ranks << np.uint64(32) | ngrams & np.uint64(0xFFFFFFFF), max(len(contexts), 1) << 32)
        self.codes = np.rint(CODES_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(np.uint8)
        self.file = None

    def __enter__(self) -> Trie:
        """Move the levels to a memory-mapped file that ends with the block."""
        self.file = tempfile.TemporaryFile()
        levels = [(s, name) for s in (self.contexts, self.pointers, self.successors) for name in ("high", "low")]
        levels.append((self, "codes"))
        for owner, name in levels:
            data = getattr(owner, name)
            if len(data):
                at = -(-self.file.seek(0, 2) // 8) * 8
                self.file.seek(at)
                self.file.write(data)
                self.file.flush()
                setattr(owner, name, np.memmap(self.file, data.dtype, "r", at, data.shape))
        return self

    def __exit__(self, *error) -> None:
        self.file.close()

    def lookup(self, ngrams: np.ndarray) -> np.ndarray:
        """The code of each n-gram's count, or ``ABSENT``."""
        found = np.full(len(ngrams), ABSENT, np.uint8)
        if not self.contexts.size or not len(ngrams):
            return found
        contexts, own = np.unique(ngrams >> np.uint64(32), return_inverse=True)
        rank = self.contexts.successor(contexts)
        known = rank < self.contexts.size
        known[known] = self.contexts.get(rank[known]) == contexts[known]
        start, stop = np.zeros((2, len(contexts)), np.int64)
        start[known], stop[known] = (self.pointers.get(rank[known] + k).astype(np.int64) for k in (0, 1))
        asked = np.flatnonzero(known[own])
        own = own[asked]
        wanted = rank[own].astype(np.uint64) << np.uint64(32) | ngrams[asked] & np.uint64(0xFFFFFFFF)
        place = self.successors.successor(wanted, start[own], stop[own])
        hit = place < stop[own]
        hit[hit] = self.successors.get(place[hit]) == wanted[hit]
        found[asked[hit]] = self.codes[place[hit]]
        return found


def decoded(codes: np.ndarray) -> np.ndarray:
    """Counts from their codes; 0 for absent n-grams."""
    return np.where(codes == ABSENT, 0, 2.0 ** (codes.astype(np.float64) / CODES_PER_DOUBLING))
