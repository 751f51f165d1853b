"""Vectorised hashing of words and byte windows over Arrow batches of texts.

A batch of texts is one byte buffer with offsets, so word boundaries, word hashes
and window hashes of thousands of texts come from a few numpy passes.  Hashes are
64-bit polynomial sums over random byte codes, finished by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

#: Space and the control characters tab to carriage return separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _random_codes(seed: int, n: int) -> np.ndarray:
    return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(_BASE))


BYTE_CODES = _random_codes(17, 256)

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2^64, for ``n`` positions."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of whole texts of about ``max_bytes``.

    Yields (first row, end row, bytes, offsets); offsets start at 0 and have one
    entry more than the run has texts.  A null text is an empty one.  A longer
    text makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; differences of two give the hash of a span."""
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal spans wherever they lie."""
    _, down = _power_tables(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside
    ends = ends.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``width`` words of each text, A-Z lower-cased.

    A text of fewer words gives its whole word sequence as one window; one without
    words gives none.  Returns the hashes and, for each text, how many come before.
    """
    data = ASCII_LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(prefix_hashes(data), starts, ends)
    n_words = np.diff(first)
    counts = np.where(n_words == 0, 0, np.maximum(n_words - width + 1, 1))
    before = np.zeros(len(offsets), np.int64)
    np.cumsum(counts, out=before[1:])
    # window k of a text starts at its k-th word
    at = np.repeat(first[:-1] - before[:-1], counts) + np.arange(before[-1])
    end = np.repeat(first[1:], counts)
    codes = _random_codes(91, width)
    hashes = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    short = np.repeat(n_words < width, counts)
    for k in range(width):
        part = padded[at + k] * codes[k]
        if short.any():
            part = np.where(short & (at + k >= end), np.uint64(k + 1), part)
        hashes += part
    return mixed(hashes), before
