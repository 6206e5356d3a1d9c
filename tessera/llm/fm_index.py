"""A compressed full-text index over integer sequences: suffix order, wavelet tree, backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix start positions sorted by their first ``depth`` symbols or more, ties by position."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(text) + 2) + after, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


class WaveletTree:
    """Counts of symbols in prefixes of a sequence, one bit level after another.

    Each level holds the running number of one-bits and moves zeros before ones. From the
    lowest bit to the highest, this sorts the sequence by symbol, as a radix sort does.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(max(1, int(symbols.max(initial=0)).bit_length())):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval that each symbol's occurrences in [low, high) take among all symbols in order."""
        for bit, ones, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return low, high


class FMIndex:
    """Finds where patterns taken from a text occur in it."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.text = np.unique(text, return_inverse=True)[1].astype(np.int64)
        self.order = suffix_order(self.text, depth)
        # The text is read as a ring: the symbol before the first is the last.
        self.tree = WaveletTree(self.text[self.order - 1])

    def first_occurrence(self, starts: np.ndarray, length: int) -> np.ndarray:
        """For each start, the first position at which the same ``length`` symbols begin."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text), np.int64)
        for back in range(length - 1, -1, -1):
            low, high = self.tree.rank(self.text[starts + back], low, high)
        edges, which = np.unique(np.stack([low, high], axis=1), axis=0, return_inverse=True)
        lowest = np.minimum.reduceat(np.append(self.order, len(self.text)), edges.ravel())[::2]
        return lowest[which.ravel()]
