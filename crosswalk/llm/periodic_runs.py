"""Finding and collapsing periodic runs: words that repeat with a fixed step.

A document that says one phrase over and over holds a run: a stretch of words
in which every word equals the one a period before.  Runs are read off an
enhanced suffix array.  Every entry of the LCP table parts its interval of
suffixes, which share that many words, in two; a suffix of the smaller part
whose neighbour that many words on, or back, lies in the other part begins or
ends a square that can't be shifted right.  Shifted left as far as it goes, the
square is a whole run.  Summed over all entries the smaller parts hold at most
n log n suffixes, and no tree is built.

Documents are worked on in bundles, as one array.  Equal words of two documents
get different numbers there, so nothing matches across documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.llm.words import as_bytes

MIN_LENGTH = 6
MIN_REPEATS = 4
# Words of a bundle; a longer document is a bundle of its own.
BUNDLE_WORDS = 200_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed_text", pa.string())])
FOUND_TYPE = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed_text: string>"
RESULTS = FOUND.names


def ranked_blocks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of the blocks of 1, 2, 4, ... numbers from every position on.

    Equal blocks share a rank, which is the number of smaller ones.  The last
    table tells all suffixes apart, so it is the inverse suffix array.
    """
    n = len(codes)

    def rank(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Ranks of sorted ``keys``: each takes the least of its equals' places."""
        new = np.r_[True, keys[1:] != keys[:-1]]
        return among[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]

    order = np.argsort(codes, kind="stable")
    table = np.empty(n, np.int64)
    table[order] = rank(codes[order], np.arange(n))
    tables, step = [table], 1
    tied = np.flatnonzero(np.bincount(table, minlength=n)[table] > 1)
    while len(tied):
        after = np.where(tied + step < n, table[np.minimum(tied + step, n - 1)], -1)
        keys = table[tied] * (n + 1) + after + 1
        order = np.argsort(keys, kind="stable")
        keys, tied = keys[order], tied[order]
        # Ties of one rank fill the places from that rank on.
        held = table[tied]
        first = np.maximum.accumulate(np.where(np.r_[True, held[1:] != held[:-1]], np.arange(len(held)), 0))
        table = table.copy()
        table[tied] = rank(keys, held + np.arange(len(held)) - first)
        tables.append(table)
        tied = tied[np.bincount(table[tied], minlength=n)[table[tied]] > 1]
        step *= 2
    return tables


def common_length(tables: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many numbers agree from ``a`` and ``b`` (``a`` < ``b``) on, or before them."""
    n, length = len(tables[0]), np.zeros(len(a), np.int64)
    for k in range(len(tables) - 1, -1, -1):
        size = 1 << k
        x, y = (a - length - size, b - length - size) if back else (a + length, b + length)
        inside = (x >= 0) if back else (np.maximum(x, y) < n)
        same = tables[k][np.where(inside, x, 0)] == tables[k][np.where(inside, y, 0)]
        length += np.where(inside & same & (a != b), size, 0)
    return length


def _reach(lcp: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that entry ``at`` of the LCP table parts: first of the left part, last of the right.

    Left of it entries must be greater, right of it no smaller, so that of
    equal entries the first parts the whole interval.
    """
    n, wanted = len(lcp), lcp[at]
    minima, k = [lcp], 1
    # Doubling stops when no stretch of that size is shared.
    while len(minima[-1]) > k and minima[-1].max() > 0:
        minima.append(np.minimum(minima[-1][:-k], minima[-1][k:]))
        k *= 2
    left, right = at.copy(), at + 1
    for k in range(len(minima) - 1, -1, -1):
        size, low = 1 << k, minima[k]
        start = left - size
        fits = start >= 0
        left = np.where(fits & (low[np.where(fits, start, 0)] > wanted), start, left)
        fits = right + size <= n
        right = np.where(fits & (low[np.where(fits, right, 0)] >= wanted), right + size, right)
    return left - 1, right - 1


def find_runs(codes: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs in an array of numbers as rows ``start, length, period``, sorted by start and period."""
    if len(codes) < 2:
        return np.empty((0, 3), np.int64)
    tables = ranked_blocks(codes)
    place = tables[-1]
    suffixes = np.empty_like(place)
    suffixes[place] = np.arange(len(place))
    lcp = np.r_[0, common_length(tables, suffixes[:-1], suffixes[1:])]
    at = np.flatnonzero(lcp)
    first, last = _reach(lcp, at)
    depth = lcp[at]

    # All suffixes of the smaller part, and the bounds of the other part.
    on_left = at - first <= last - at + 1
    size = np.where(on_left, at - first, last - at + 1)
    entry = np.repeat(np.arange(len(at)), size)
    offset = np.arange(len(entry)) - np.repeat(np.cumsum(size) - size, size)
    begin = suffixes[np.where(on_left, first, at)[entry] + offset]
    low, high = np.where(on_left, at, first)[entry], np.where(on_left, last, at - 1)[entry]
    depth = depth[entry]
    squares = []
    for other, start in ((begin + depth, begin), (begin - depth, begin - depth)):
        inside = (other >= 0) & (other < len(place))
        there = place[np.where(inside, other, 0)]
        found = inside & (there >= low) & (there <= high)
        squares.append(np.stack([start[found], depth[found]], 1))
    start, period = np.concatenate(squares).T

    shift = common_length(tables, start, start + period, back=True)
    start, length = start - shift, shift + 2 * period
    long = length >= np.maximum(min_length, min_repeats * period)
    runs = np.stack([start, length, period], 1)[long]
    # A stretch with a period also has its multiples: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(1)
    runs = runs[np.r_[True, ~again][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _bundles(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in bundles of bounded size."""
    held, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if held and size + len(words) > BUNDLE_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def collapse_bundle(docs: list[list[bytes]], min_length: int, min_repeats: int) -> Iterator[dict]:
    """Runs and collapsed text of every document of a bundle."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in docs])
    starts = np.r_[0, np.cumsum(sizes)]
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(docs)), np.int64, starts[-1])
    codes += np.repeat(np.arange(len(docs)), sizes) * len(numbers)
    runs = find_runs(codes, min_length, min_repeats)
    bounds = np.searchsorted(runs[:, 0], starts)
    for words, start, a, b in zip(docs, starts, bounds, bounds[1:]):
        found = []
        if a < b:
            dropped = np.zeros(len(words) + 1, np.int64)
            for begin, length, period in (runs[a:b] - [start, 0, 0]).tolist():
                found.append({"start": begin, "length": length, "period": period})
                dropped[begin + period] += 1
                dropped[begin + length] -= 1
            n_words, words = len(words), [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        else:
            n_words = len(words)
        yield {"n_words": n_words, "runs": found, "collapsed_text": b" ".join(words).decode()}


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with the periodic runs of ``text`` and the text without the repeats.

    A run is a stretch of at least ``min_length`` words and ``min_repeats``
    periods that no neighbouring word extends, with its smallest period.  Adds
    ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words,
    sorted) and ``collapsed_text``: the words that no run contains after its
    first period, joined by one space.  A null text has no words and collapses
    to an empty one.  Every row stays, repeated ones too; columns named like a
    new one are replaced.  Nothing is shuffled.
    """

    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = (row for docs in _bundles(as_bytes(texts)) for row in collapse_bundle(docs, min_length, min_repeats))
            yield pa.array(list(rows), FOUND)

    found = docs.drop(*RESULTS).withColumn("_found", F.arrow_udf(collapse, FOUND_TYPE)("text"))
    return found.select("*", *(F.col(f"_found.{name}") for name in RESULTS)).drop("_found")
