"""Find stretches of words that repeat with a period, and keep one period of each.

A run is a stretch that repeats its first ``period`` words at least ``REPEATS`` times and
can't be extended on either side. Runs are read off an enhanced suffix array of the words.
Its neighbours in order share prefixes; the lengths of these split the array into nested
intervals. Two suffixes that lie as many words apart as the prefix that they share is long
begin a square, and the two lie on different sides of the place where their interval
splits. So for each split only the suffixes of the smaller side are looked up, one period
before and after, in the other side; that is at most log n look-ups for each word, and no
tree is built. The square found ends where its run ends. It is rotated to the left as
far as the words agree, and squares that reach the same run are merged into it.

The suffixes are sorted by doubling: names for stretches of 1, 2, 4, ... words, which also
tell how many words any two places have in common.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.slices import over_slices

REPEATS = 3
WORDS = 24
# Look-ups handled at once.
LOOKUPS = 1_000_000


def named_stretches(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes``, and names of the 1, 2, 4, ... codes that begin at each place.

    Equal stretches have equal names, and names sort as the stretches do. One name
    stands for the end. The last names all differ: they are the places in the array.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    slots, at, keys = np.arange(n), order, codes[order]
    names, step = [np.full(n + 1, -1, np.int32)], 1
    while True:
        head = np.append(True, keys[1:] != keys[:-1])
        names[-1][at] = slots[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))]
        tied = ~(head & np.append(head[1:], True))
        if not tied.any():
            return order, names
        slots, at = slots[tied], at[tied]
        last = names[-1].astype(np.int64)
        keys = last[at] * (n + 1) + last[np.minimum(at + step, n)] + 1
        by = np.argsort(keys, kind="stable")
        at, keys = at[by], keys[by]
        order[slots] = at
        names.append(names[-1].copy())
        step *= 2


def in_common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are equal from the places ``a`` and ``b`` on; the places differ."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        total += (names[level][a + total] == names[level][b + total]).astype(np.int64) << level
    return total


def splits(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place where ``shared`` divides an interval, where the interval begins and ends.

    ``shared[k]`` is what the suffixes ``k - 1`` and ``k`` have in common. Among equal values
    the first divides the interval first.
    """
    begin, end, open_ = np.zeros(len(shared), np.int64), np.full(len(shared), len(shared)), []
    for k, depth in enumerate(shared):
        while open_ and shared[open_[-1]] > depth:
            end[open_.pop()] = k
        begin[k] = open_[-1] if open_ else 0
        open_.append(k)
    return begin, end


def runs_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``codes``, by start and then period."""
    n = len(codes)
    if n < WORDS:
        return (np.zeros(0, np.int64),) * 3
    order, names = named_stretches(codes)
    rank = names[-1]
    shared = np.append(0, in_common(names, order[:-1], order[1:]))
    begin, end = splits(shared.tolist())
    # A period comes again REPEATS - 1 times, so a longer shared prefix can't be one.
    split = np.flatnonzero((shared > 0) & (shared * REPEATS <= n) & (end - begin >= REPEATS))
    left = split - begin[split] <= end[split] - split
    first, last = np.where(left, begin[split], split), np.where(left, split, end[split])
    other, stop = np.where(left, split, begin[split]), np.where(left, end[split], split)
    sizes, found = last - first, []
    edges = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + LOOKUPS, LOOKUPS))
    for a, b in zip(edges, [*edges[1:], len(sizes)], strict=True):
        size = sizes[a:b]
        of = np.repeat(np.arange(a, b), size)
        place = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first[a:b], size)]
        period = shared[split[of]]
        for begins, looked_up in ((place, place + period), (place - period, place - period)):
            inside = (begins >= 0) & (looked_up < n)
            slot = rank[np.where(inside, looked_up, n)]
            square = inside & (slot >= other[of]) & (slot < stop[of])
            found.append(np.stack((begins[square], period[square])))
    start, period = np.concatenate(found, axis=1)
    ends = start + 2 * period
    # Rotate to the left while the words one period apart agree, in steps of 2 ** level.
    for level in range(len(names) - 1, -1, -1):
        back = np.maximum(start - (1 << level), 0)
        same = (start >= 1 << level) & (names[level][back] == names[level][back + period])
        start = np.where(same, back, start)
    long = ends - start >= np.maximum(WORDS, REPEATS * period)
    start, ends, period = start[long], ends[long], period[long]
    by = np.lexsort((period, ends, start))
    start, ends, period = start[by], ends[by], period[by]
    new = np.ones(len(by), bool)
    new[1:] = (start[1:] != start[:-1]) | (ends[1:] != ends[:-1])
    start, ends, period = start[new], ends[new], period[new]
    by = np.lexsort((period, start))
    return start[by], (ends - start)[by], period[by]


def collapse(texts: list[str]) -> pd.DataFrame:
    """Runs of every text, and its words without all but the first period of each run."""
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(w) for w in words])
    every = np.fromiter(chain.from_iterable(words), object, sizes.sum())
    codes, kinds = pd.factorize(every)
    text = np.repeat(np.arange(len(texts)), sizes)
    # Words of different texts have different codes, so that no run crosses from text to text.
    start, length, period = runs_of(text * len(kinds) + codes)
    dropped = np.zeros(len(every) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped[:-1]) == 0
    edges = np.append(0, np.cumsum(sizes))
    cut = np.searchsorted(start, edges)
    rows = []
    for i in range(len(texts)):
        mine, place = slice(cut[i], cut[i + 1]), slice(edges[i], edges[i + 1])
        collapsed = b" ".join(every[place][kept[place]]).decode("utf-8", "surrogatepass")
        rows.append((start[mine] - edges[i], length[mine], period[mine], collapsed))
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``periodic``: the runs of every text, and the text without repeats.

    The struct holds ``starts`` (word numbers from 0), ``lengths`` and ``periods`` in words,
    by start and then period, and ``collapsed``, the kept words joined by one space. A word is
    dropped if a run contains it after the run's first period. Only ``text`` is read. Null,
    empty and blank texts have no runs and collapse to an empty text. An existing column
    ``periodic`` is replaced; repeated rows get equal results.
    """
    schema = "starts array<bigint>, lengths array<bigint>, periods array<bigint>, collapsed string"
    return docs.withColumn("periodic", over_slices(collapse, schema, F.col("text")))
