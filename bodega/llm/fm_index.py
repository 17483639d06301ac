"""FM-index over a sequence of whole numbers: search many patterns at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_array(symbols: np.ndarray, width: int = 1) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Each of ``symbols`` may stand for the ``width`` letters from its position on.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.zeros, self.ones = bits, [], []
        for bit in reversed(range(bits)):
            on = (symbols >> bit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(on))))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[on == 0], symbols[on == 1]))

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before each position ``before``."""
        start = np.zeros_like(before)
        for level, bit in enumerate(reversed(range(self.bits))):
            ones, on = self.ones[level], ((symbol >> bit) & 1).astype(bool)
            start = np.where(on, self.zeros[level] + ones[start], start - ones[start])
            before = np.where(on, self.zeros[level] + ones[before], before - ones[before])
        return before - start


class FmIndex:
    """Index of ``symbols`` (all at least 1); patterns of one length are searched together."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64), 0)  # a unique last symbol, smaller than all others
        order = suffix_array(text)
        self.last = text[order - 1]  # the Burrows-Wheeler transform
        self.below = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.wavelet = WaveletMatrix(self.last, max(1, int(text.max()).bit_length()))
        self.sampled = order % SAMPLE_EVERY == 0
        self.samples = order[self.sampled]
        self.sampled_before = np.cumsum(self.sampled) - 1

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of the pattern and start position for every occurrence of every pattern."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        for column in range(patterns.shape[1])[::-1]:  # backward search
            symbol = patterns[which, column]
            known = symbol < len(self.below) - 1
            which, low, high, symbol = which[known], low[known], high[known], symbol[known]
            low = self.below[symbol] + self.wavelet.rank(symbol, low)
            high = self.below[symbol] + self.wavelet.rank(symbol, high)
            left = high > low
            which, low, high = which[left], low[left], high[left]
        count = high - low
        owner = np.repeat(which, count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return owner, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of rows: step backwards through the text until a sampled one."""
        place, steps, open_ = np.empty(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            done = self.sampled[row]
            place[open_[done]] = self.samples[self.sampled_before[row[done]]] + steps
            open_, row, steps = open_[~done], row[~done], steps + 1
            symbol = self.last[row]
            row = self.below[symbol] + self.wavelet.rank(symbol, row)
        return place
