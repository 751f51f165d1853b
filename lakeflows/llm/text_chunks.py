"""Encode texts by way of their distinct chunks.

Byte-level BPE never merges across a space that stands between two other characters,
since the split pattern starts a new piece there.  Cutting a text at such spaces gives
chunks that can be encoded on their own, and most of them recur, so each distinct
chunk is encoded once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

#: Distinct chunks remembered before an encoder starts afresh, about 150 bytes each.
MAX_CHUNKS = 1_000_000

_SPACE_BY_SPACE = re.compile(r" \s|\s ")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class _Numbers(dict):
    """Numbers its keys in the order of their first use."""

    def __missing__(self, key: str | tuple[str]) -> int:
        self[key] = number = len(self)
        return number


class ChunkEncoder:
    """Encodes texts with ``encode``, which maps a list of chunks to lists of token ids."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], max_chunks: int = MAX_CHUNKS):
        self._encode, self._max_chunks = encode, max_chunks
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset of each text in them."""
        if len(self._numbers) > self._max_chunks:
            self._clear()
        numbers, codes, counts = self._numbers, [], []
        for text in texts:
            if not text:
                counts.append(0)
                continue
            chunks = _SAFE_CUT.split(text) if _SPACE_BY_SPACE.search(text) else text.split(" ")
            # a string is a chunk after a space; a tuple holds a first chunk, which has none
            codes.append(numbers[(chunks[0],)])
            codes += [numbers[chunk] for chunk in chunks[1:]]
            counts.append(len(chunks))
        self._encode_new()
        codes = np.array(codes, np.int64)
        lengths = np.diff(self._ends)[codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self._ends[codes] - before[:-1], lengths) + np.arange(before[-1])
        return self._ids[at], before[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]

    def _encode_new(self) -> None:
        known = len(self._ends) - 1
        new = list(self._numbers)[known:]
        if new:
            ids = self._encode([" " + c if isinstance(c, str) else c[0] for c in new])
            ends = np.cumsum([len(x) for x in ids]) + self._ends[-1]
            self._ends = np.concatenate([self._ends, ends])
            self._ids = np.concatenate([self._ids, np.fromiter((i for x in ids for i in x), np.int32)])
