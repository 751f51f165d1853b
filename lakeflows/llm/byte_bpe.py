"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a byte string ends in one token, and what stands before it is the
encoding of a shorter prefix.  So one number per prefix, its last token, holds the
encodings of all prefixes.  To append a byte, find the token that ends there and is
compatible with the last token of the prefix before it: merging the two tokens' bytes
must give back these two tokens.  Exactly one token passes.  Appending never changes
earlier entries, and after an edit only entries near it change.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflows.llm.text_chunks import ChunkEncoder
from lakeflows.llm.text_hashing import text_slices

#: Pieces the vocabulary was trained on: contractions, words, numbers and symbols with
#: the space before them, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks and token pairs remembered before an encoder starts afresh.
MAX_REMEMBERED = 400_000
#: Ids decoded at a time.
DECODED_IDS = 500_000


class PrefixEncoder:
    """Encodes byte strings by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # finds all tokens that end at each byte; Latin-1 has one character for each byte
        self._tokens_ending = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._tokens_ending.add_word(token.decode("latin-1"), (rank, len(token)))
        self._tokens_ending.make_automaton()
        self._pairs: dict[tuple[int, int], bool] = {}
        self._reachable: dict[int, bool] = {}

    @classmethod
    def from_file(cls, rank_file: str) -> PrefixEncoder:
        """Read a rank file: a base64 token and its rank per line."""
        system, path = fs.FileSystem.from_uri(rank_file)
        with system.open_input_stream(path) as stream:
            lines = stream.read().splitlines()
        return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)})

    def _merged(self, data: bytes) -> list[bytes]:
        """Merge neighbours of lowest rank until none can be merged: the definition of BPE."""
        rank_of, none = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        ranked = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranked and (rank := min(ranked)) < none:
            at = ranked.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranked[at]
            if at:
                ranked[at - 1] = rank_of(parts[at - 1] + parts[at], none)
            if at < len(ranked):
                ranked[at] = rank_of(parts[at] + parts[at + 1], none)
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together."""
        known = self._pairs.get((left, right))
        if known is None:
            a, b = self.tokens[left], self.tokens[right]
            self._pairs[left, right] = known = self._merged(a + b) == [a, b]
        return known

    def reachable(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this one token."""
        known = self._reachable.get(token)
        if known is None:
            data = self.tokens[token]
            self._reachable[token] = known = self._merged(data) == [data]
        return known

    def _token_at(self, data: bytes, end: int, last_before) -> int:
        """Last token of ``data[:end]``, given the last tokens of shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = self.ranks.get(data[start:end])
            if token is not None:
                if start == 0:
                    if self.reachable(token):
                        return token
                elif self.compatible(last_before(start), token):
                    return token
        raise ValueError("the vocabulary lacks single bytes")

    def prefix_tokens(self, data: bytes) -> list[int]:
        """The last token of every prefix of ``data``, from one byte on."""
        last: list[int] = []
        pairs, reachable = self._pairs.get, self._reachable.get
        done = 0
        for at, (token, length) in self._tokens_ending.iter(data.decode("latin-1")):
            if at < done:
                continue  # the one token for this prefix is found
            if length > at:
                fits = reachable(token)
                if fits is None:
                    fits = self.reachable(token)
            else:
                before = last[at - length]
                fits = pairs((before, token))
                if fits is None:
                    fits = self.compatible(before, token)
            if fits:
                last.append(token)
                done += 1
        if done < len(data):
            raise ValueError("the vocabulary lacks single bytes")
        return last

    def replaced(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:end]`` by ``new`` and mend the prefix tokens ``last`` of ``data``.

        Entries before the edit stay.  After it, new entries are computed until as many
        in a row as the longest token has bytes agree with the old ones; all further
        ones then agree too.
        """
        edited = data[:start] + new + data[end:]
        mended, shift, agreed = last[:start], len(new) - (end - start), 0
        for at in range(start + 1, len(edited) + 1):
            mended.append(self._token_at(edited, at, lambda n: mended[n - 1]))
            old = at - shift
            agreed = agreed + 1 if old > end and last[old - 1] == mended[-1] else 0
            if agreed >= self.longest:
                return edited, mended + last[old:]
        return edited, mended

    def tokens_of(self, data: bytes, last: list[int]) -> list[int]:
        """Follow the prefix tokens back from the end."""
        out, end = [], len(data)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        return self.tokens_of(piece, self.prefix_tokens(piece))

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Token ids of each text, its matches of the split pattern encoded one by one."""
        if len(self._pairs) > MAX_REMEMBERED:
            self._pairs.clear()
        split = regex.compile(SPLIT_PATTERN).findall
        return [[i for piece in split(chunk) for i in self.encode(piece.encode())] for chunk in chunks]


_encoders: dict[str, tuple[PrefixEncoder, ChunkEncoder]] = {}


def _encoder(rank_file: str) -> tuple[PrefixEncoder, ChunkEncoder]:
    """One encoder per Python worker, so that tasks share what it remembers."""
    if rank_file not in _encoders:
        own = PrefixEncoder.from_file(rank_file)
        _encoders[rank_file] = own, ChunkEncoder(own.encode_chunks, MAX_REMEMBERED)
    return _encoders[rank_file]


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of ``text``; a null text has none.

    ``docs`` needs ``text``; all its columns stay, and one named ``token_ids`` is
    replaced.  Special tokens in a text are ordinary text.  ``rank_file`` is a path that
    every executor reads.
    """
    docs = docs.drop("token_ids")
    schema = docs.withColumn("token_ids", F.array().cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _encoder(rank_file)
        for batch in batches:
            texts = batch.column("text")
            for first, end, _, _ in text_slices(texts):
                ids, offsets = encoder([x or "" for x in texts.slice(first, end - first).to_pylist()])
                rows = batch.slice(first, end - first)
                tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*rows.columns, tokens], names=[*rows.schema.names, "token_ids"])

    return docs.mapInArrow(encode, schema)


def _runs_of(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``size`` elements, given the offsets of the rows."""
    first = 0
    while first < len(ends) - 1:
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, end
        first = end


def decode_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for.

    All columns stay, and one named ``decoded`` is replaced.  Null ids give no bytes; an
    id outside the vocabulary is an error.
    """
    docs = docs.drop("decoded")
    schema = docs.withColumn("decoded", F.lit(b"")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = _encoder(rank_file)
        tokens = [own.tokens.get(i, b"") for i in range(max(own.tokens) + 1)]
        data = np.frombuffer(b"".join(tokens), np.uint8)
        lengths = np.array([len(x) for x in tokens])
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            column = batch.column("token_ids")
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
            ids = column.flatten().to_numpy()
            decoded = []
            for first, end in _runs_of(ends, DECODED_IDS):
                own_ids = ids[ends[first] : ends[end]]
                n = lengths[own_ids]
                if (n == 0).any():
                    raise ValueError("an id is outside the vocabulary")
                before = np.concatenate([[0], np.cumsum(n)])
                found = data[np.repeat(starts[own_ids] - before[:-1], n) + np.arange(before[-1])]
                offsets = before[ends[first : end + 1] - ends[first]].astype(np.int32)
                decoded.append(
                    pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(offsets), pa.py_buffer(found)])
                )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.concat_arrays(decoded) if decoded else pa.array([], pa.binary())],
                names=[*batch.schema.names, "decoded"],
            )

    return docs.mapInArrow(decode, schema)
