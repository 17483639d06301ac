"""Run-length compressed Burrows-Wheeler transform of a text that repeats itself."""

from __future__ import annotations

import numpy as np

from bodega.llm.fm_index import suffix_array


def eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    long = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | long[i : i + len(text)]
    return out


class RunLengthIndex:
    """The runs of the transform, with the text positions of their first and last rows.

    Inside a run the length that a suffix shares with its neighbour in sorted order is one
    less than that of the suffix one letter earlier. So shared lengths are measured at the
    ends of runs only, of which repetitive text has few, and streamed through the text.
    """

    def __init__(self, text: np.ndarray):
        self.size, packed = len(text), eights(text)
        order = suffix_array(packed, 8)
        before = np.where(order > 0, text[order - 1].astype(np.int64), -1)
        new = np.flatnonzero(before[1:] != before[:-1]) + 1
        self.letters = before[np.concatenate(([0], new))]
        self.first, self.last = order[np.concatenate(([0], new))], order[np.append(new - 1, len(order) - 1)]
        shared = self._shared(packed, self.last[:-1], self.first[1:])
        self.first_shares, self.last_shares = np.concatenate(([0], shared)), np.append(shared, 0)

    def _shared(self, packed: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the suffixes at ``a`` and ``b``."""
        out, live = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(live):
            x, y = a[live] + out[live], b[live] + out[live]
            inside = np.maximum(x, y) < self.size
            live, x, y = live[inside], x[inside], y[inside]
            other = packed[x] ^ packed[y]
            same = np.full(len(live), 8)
            for i in range(8):  # the first of eight bytes that differs
                same[(other >> np.uint64(8 * i)) > 0] = 7 - i
            out[live] += np.minimum(same, self.size - np.maximum(x, y))
            live = live[same == 8]
        return out

    def longest_repeats(self) -> np.ndarray:
        """For each position, the length of the longest string there that also starts elsewhere."""
        longest, place = np.zeros(self.size, np.int64), np.arange(self.size)
        for start, shares in ((self.first, self.first_shares), (self.last, self.last_shares)):
            known = np.full(self.size, -1, np.int64)
            known[start] = shares
            source = np.maximum.accumulate(np.where(known >= 0, place, 0))
            longest = np.maximum(longest, known[source] - (place - source))
        return longest
