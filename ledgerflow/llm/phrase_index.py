"""A full-text index over word numbers: suffix order, wavelet matrix, sampled positions."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(self.words)
        self.before = np.concatenate(([0], np.cumsum(ones, dtype=np.int64)))[:-1]

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1

    def ones(self, i: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)


class WaveletMatrix:
    """Rank of any symbol before any position, one bit vector per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((shift, Bits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        every = np.arange(alphabet)
        self.first = self._descend(every, np.zeros(alphabet, np.int64))

    def _descend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(i)
            i = np.where((symbol >> shift) & 1 == 1, zeros + ones, i - ones)
        return i

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before position ``i``."""
        return self._descend(symbol, i) - self.first[symbol]

    def access(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at ``i``, and how often it stands before ``i``."""
        symbol = np.zeros(len(i), np.int64)
        for shift, bits, zeros in self.levels:
            ones, one = bits.ones(i), bits.get(i)
            symbol |= one.astype(np.int64) << shift
            i = np.where(one, zeros + ones, i - ones)
        return symbol, i - self.first[symbol]


def suffix_order(keys: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    The last key must be unique, so no suffix is a prefix of another. Only
    suffixes that are still tied are sorted again.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    rank = np.empty(n, np.int64)
    start = np.maximum.accumulate(np.where(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]], np.arange(n), 0))
    rank[order] = start
    slots, step = np.arange(n), 1
    while True:
        group = rank[order[slots]]
        same = group[1:] == group[:-1]
        slots = slots[np.r_[same, False] | np.r_[False, same]]
        if not len(slots):
            return order
        suffixes = order[slots]
        key = rank[suffixes] * n + rank[suffixes + step]
        by = np.argsort(key, kind="stable")
        key, suffixes = key[by], suffixes[by]
        order[slots] = suffixes
        new = np.r_[True, key[1:] != key[:-1]]
        rank[suffixes] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        step *= 2


class PhraseIndex:
    """Finds phrases in a sequence of word numbers; number 0 breaks the sequence.

    ``symbols`` must end with a 0. ``alphabet`` is one more than the largest number.
    Every ``sample``-th position, and each one after a break, is stored with its row;
    other occurrences step back through the text until they meet one.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, sample: int = 16):
        breaks = symbols == 0
        n_breaks = int(breaks.sum())
        keys = symbols + n_breaks
        keys[breaks] = np.arange(n_breaks)  # every break differs, so matches never cross one
        order = suffix_order(keys)
        before = symbols[order - 1]
        before[order == 0] = 0
        self.tree = WaveletMatrix(before, alphabet)
        self.start = np.searchsorted(keys[order], np.arange(alphabet + 1) + n_breaks)
        self.start[0] = 0
        sampled = (before == 0) | (order % sample == 0)
        self.sampled, self.positions = Bits(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of the suffixes that begin with each row of ``phrases``."""
        last = phrases[:, -1]
        low, high = self.start[last], self.start[last + 1]
        alive = np.arange(len(phrases))
        for k in range(phrases.shape[1] - 2, -1, -1):
            alive = alive[low[alive] < high[alive]]
            symbol = phrases[alive, k]
            low[alive] = self.start[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.start[symbol] + self.tree.rank(symbol, high[alive])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix row."""
        found = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled.get(rows)
            found[open_[known]] = self.positions[self.sampled.ones(rows[known])] + steps
            open_, rows = open_[~known], rows[~known]
            symbol, rank = self.tree.access(rows)
            rows, steps = self.start[symbol] + rank, steps + 1
        return found
