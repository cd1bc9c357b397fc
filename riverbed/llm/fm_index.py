"""FM-index over a sequence of word numbers: find phrases by backward search.

The Burrows-Wheeler transform is kept in a wavelet tree (in its level-by-level matrix
form), whose ranks narrow the range of suffixes that start with a phrase, word by word
from its end. Every few positions the suffix array is kept, and an occurrence is located
by stepping back to the next kept position. All phrases are searched at once.
"""

from __future__ import annotations

import numpy as np

#: Every position divisible by this is kept.
SAMPLED = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    size = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros(size, np.int64)
        after[:-length or None] = rank[length:] + 1 if length < size else 0
        key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        rank[order] = new
        if new[-1] == size - 1:
            return order
        length *= 2


class WaveletTree:
    """Counts of any symbol before any position of a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before ``end``."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def at(self, position: np.ndarray) -> np.ndarray:
        """The symbols at the given positions."""
        symbol = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = before[position + 1] > before[position]
            symbol |= one.astype(symbol.dtype) << bit
            position = np.where(one, zeros + before[position], position - before[position])
        return symbol


class FMIndex:
    """Index of a sequence of positive numbers; zero may stand between parts that no phrase may cross."""

    def __init__(self, text: np.ndarray):
        text = np.append(text.astype(np.int64) + 1, 0)           # the end sorts first
        order = suffix_array(text)
        transformed = text[order - 1]
        self.tree = WaveletTree(transformed)
        self.first = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.kept = np.where(order % SAMPLED == 0, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes (from, to) that start with each row of ``phrases``, all of one length."""
        phrases = phrases.astype(np.int64) + 1
        known = (phrases < len(self.first) - 1).all(axis=1)
        low, high = np.zeros(len(phrases), np.int64), np.where(known, len(self.kept), 0)
        for column in phrases.T[::-1]:
            open_ = np.flatnonzero(high > low)
            if not len(open_):
                break
            word = column[open_]
            low[open_], high[open_] = (self.first[word] + self.tree.rank(word, edge[open_]) for edge in (low, high))
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text position of each suffix number."""
        found, at = np.full(len(suffixes), -1, np.int64), suffixes.astype(np.int64)
        open_, steps = np.arange(len(suffixes)), 0
        while len(open_):
            kept = self.kept[at]
            done = kept >= 0
            found[open_[done]] = kept[done] + steps
            open_, at, steps = open_[~done], at[~done], steps + 1
            word = self.tree.at(at)
            at = self.first[word] + self.tree.rank(word, at)
        return found
