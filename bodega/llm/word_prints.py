"""Fingerprints of all words of a text at once, from its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def byte_marks(letters: Iterable[int]) -> np.ndarray:
    """A random mark for every byte that belongs to words, 0 for all that separate them."""
    marks = np.zeros(256, np.uint64)
    letters = list(letters)
    marks[letters] = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)[letters]
    return marks


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words_of(data: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit fingerprint of every word in ``data``."""
    inside = np.concatenate(([False], marks[data] > 0, [False]))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(marks[data] * _powers(_BASE, len(data)), dtype=np.uint64)))
    return start, end, (total[end] - total[start]) * _powers(_INVERSE, len(data) + 1)[start]


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, one for each given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
