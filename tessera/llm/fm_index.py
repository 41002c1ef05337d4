"""A compressed full-text index over integer symbols, searched for many patterns at a time."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of any symbol before any place, in one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max()).bit_length())
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for level in range(self.depth - 1, -1, -1):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(-len(ones) % 64 + 64, dtype=bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where ``end`` leads on the way down with ``symbol``; differences of places are counts."""
        for level, (packed, before, zeros) in zip(range(self.depth - 1, -1, -1), self.levels):
            word = end >> 6
            below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            end = np.where(symbol >> level & 1, zeros + ones, end - ones)
        return end


class FmIndex:
    """Backward search over ``text``, whose symbols start at 1; 0 is a border that no pattern holds.

    Suffixes are sorted by their first ``depth`` symbols or more, which is all that patterns of up to
    ``depth`` symbols need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, step = text.astype(np.int64), 1
        while step < depth:
            follows = np.append(rank[step:], np.zeros(min(step, len(rank)), dtype=np.int64))
            rank = np.unique(rank * (rank.max() + 1) + follows, return_inverse=True)[1]
            step *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.matrix = WaveletMatrix(text[self.suffixes - 1])
        symbols = np.arange(len(self.first) - 1)
        self.start = self.matrix.place(symbols, np.zeros_like(symbols))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of ``suffixes`` that begin with each row of ``patterns``."""
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, column]
            base = self.first[symbol] - self.start[symbol]
            low, high = base + self.matrix.place(symbol, low), base + self.matrix.place(symbol, high)
        return low, high
