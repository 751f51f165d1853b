"""Find stretches of words that repeat with a fixed period, by internal pattern matching.

Words are sorted by the suffixes they begin, first by one word, then by 2, 4, 8 and so
on.  The words that begin the same block of 2^k words are neighbours in that suffix
array, so a wavelet tree over it answers where a block occurs next, or occurred last, in
the window beside it.  Within a run whose period is at most the block's length, these
occurrences form a progression with the period as its step.

A run of at least four periods holds a whole block that starts at a multiple of its
length 2^k, where 2^k is the period or the next power of two, and either the next or the
last occurrence lies in the run as well.  So a query for each such block finds the
periods of all runs.  The sorted blocks also tell how far a period reaches both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeflows.llm.text_hashing import prefix_hashes, span_hashes, text_slices, word_spans

MIN_WORDS, MIN_PERIODS = 6, 4


class WaveletTree:
    """Counts and selects values within ranges of an array; all queries take arrays."""

    def __init__(self, values: np.ndarray):
        self._zeros: list[np.ndarray] = []
        self._bits = max(int(values.max()).bit_length(), 1) if len(values) else 1
        for bit in range(self._bits - 1, -1, -1):
            is_zero = values >> bit & 1 == 0
            self._zeros.append(np.concatenate([[0], np.cumsum(is_zero, dtype=np.int32)]).astype(np.int32))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many of the values at ``low <= place < high`` are less than ``bound``."""
        count, size = np.zeros(len(low), np.int64), high - low
        for level, zeros in enumerate(self._zeros):
            one = bound >> (self._bits - 1 - level) & 1 == 1
            a, b = zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return np.where(bound >> self._bits > 0, size, count)

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value that ``k`` others at ``low <= place < high`` precede in order."""
        value = np.zeros(len(low), np.int64)
        for zeros in self._zeros:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = np.where(one, k - (b - a), k)
            value = value * 2 + one
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def sorted_blocks(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and for each k the first place of words that begin the same 2^k words.

    Stops when blocks are as long as ``longest``.  Past the end follows nothing, which sorts first.
    """
    order = np.argsort(words, kind="stable")
    places = []
    width, keys = 1, words
    while True:
        ordered = keys[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        first = np.flatnonzero(new)
        place = np.empty(len(order), np.int64)
        place[order] = np.repeat(first, np.diff(np.append(first, len(order))))
        places.append(place)
        if width * 2 > longest:
            return order, places
        keys = place * (len(words) + 1)
        keys[:-width] += place[width:] + 1
        order = np.argsort(keys, kind="stable")
        width *= 2


def _reach(places: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, or with ``back`` before them; ``a`` lies before ``b``."""
    reach, n = np.zeros(len(a), np.int64), len(places[0])
    k = len(places) - 1
    while k >= 0:
        width = 1 << k
        x, y = (a - reach - width, b - reach - width) if back else (a + reach, b + reach)
        inside = (x >= 0) & (y + width <= n)
        same = inside & (places[k][np.where(inside, x, 0)] == places[k][np.where(inside, y, 0)])
        reach += same * width
        # only the longest blocks may fit more than once
        if k < len(places) - 1 or not same.any():
            k -= 1
    return reach


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts laid end to end: first word, length and smallest period, by first word and period.

    ``words`` are numbers from 0 of the words and ``sizes`` the words of each text.
    """
    nothing = (np.zeros(0, np.int64),) * 3
    if not len(words) or sizes.max() < MIN_WORDS:
        return nothing
    # a separator of its own after each text keeps runs within it
    text = np.repeat(np.arange(len(sizes)), sizes)
    symbols = np.arange(len(words) + len(sizes)) + len(words)
    symbols[np.arange(len(words)) + text] = words
    order, places = sorted_blocks(symbols, max(int(sizes.max()) // MIN_PERIODS * 2 - 1, 1))
    tree = WaveletTree(order)
    found = []
    for k, place in enumerate(places):
        width = 1 << k
        block = np.arange(0, len(symbols) - width + 1, width)
        low = place[block]
        high = low + np.bincount(place, minlength=len(place))[low]
        block, low, high = (x[high > low + 1] for x in (block, low, high))
        below = tree.count_below(low, high, block)
        for rank, exists in ((below + 1, below + 1 < high - low), (below - 1, below > 0)):
            other = tree.smallest(low[exists], high[exists], rank[exists])
            period = np.abs(other - block[exists])
            near = (period <= width) & (period > width // 2)
            first = np.minimum(other, block[exists])[near]
            found.append(np.stack([first, period[near]], 1))
    first, period = np.unique(np.concatenate(found), axis=0).T
    start = first - _reach(places, first, first + period, True)
    length = first + _reach(places, first, first + period, False) + period - start
    long_enough = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    runs = np.unique(np.stack([start, period, length], 1)[long_enough], axis=0)
    start, period, length = runs.T
    # without the separators before it
    return start - np.searchsorted(np.cumsum(sizes + 1), start, "right"), length, period


def _without_repeats(raw: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> list[bytes]:
    """Words outside every run, and of each run those of its first period."""
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return [raw[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text, and the text with one period of each.

    Words are separated by spaces and the control characters tab to carriage return.  A
    run is a stretch of at least 6 words and 4 times its smallest period that no
    neighbouring word extends.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words,
    by start and period) and ``collapsed``: the words left, with one space between them.
    A word is left out if any run holds it after its first period.  A null text has no words.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                starts, ends, before = word_spans(data, offsets)
                _, words = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_inverse=True)
                start, length, period = find_runs(words, np.diff(before))
                bounds = np.searchsorted(start, before)
                whole, runs, collapsed = data.tobytes(), [], []
                for k in range(end - begin):
                    raw = whole[offsets[k] : offsets[k + 1]].split()
                    own = slice(bounds[k], bounds[k + 1])
                    if own.stop > own.start:
                        raw = _without_repeats(raw, start[own] - before[k], length[own], period[own])
                    collapsed.append(b" ".join(raw))
                    rows = zip((start[own] - before[k]).tolist(), length[own].tolist(), period[own].tolist())
                    runs.append([dict(zip(("start", "length", "period"), row)) for row in rows])
                columns = [batch.column("doc_id").slice(begin, end - begin), pa.array(runs, kind)]
                columns.append(pa.array(collapsed, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
