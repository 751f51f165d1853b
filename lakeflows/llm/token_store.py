"""Token ids of documents in binary shard files with constant-time access by document id.

A shard file holds the raw ids of its documents in ascending order of document id,
followed by an index.  The index is a minimal perfect hash: keys that are alone at
their hash position in a bit array take it, the others move on to the next, smaller
array, and a key's number is how many bits are set before its own.  At that number
stand a fingerprint of the key, which exposes unknown keys, and the document's place.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from lakeflows.llm.text_chunks import ChunkEncoder
from lakeflows.llm.text_hashing import mixed, text_slices
from lakeflows.session import new_output_dir

MAGIC = b"TOKSHARD"
END_ID = 0
READ_IDS = 1_000_000

MANIFEST = "shard int, path string, n_docs long, n_ids long, last_id long"


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys, with a fingerprint for each."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray):
        self.levels, self.fingerprints = levels, fingerprints
        # set bits before each word, counted over all levels
        ones = [np.bitwise_count(words).astype(np.int64) for words in levels]
        sums = np.concatenate([[0], np.cumsum(np.concatenate([*ones, np.zeros(1, np.int64)]))])
        starts = np.cumsum([0, *[len(words) for words in levels]])
        self._before = [sums[a:] for a in starts]

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, left = [], keys
        while len(left):
            words = max(1, -(-len(left) * 3 // 2 // 64))
            at = cls._positions(left, len(levels), words * 64)
            alone = np.bincount(at, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[at]]
        index = cls(levels, np.zeros(len(keys), np.uint32))
        index.fingerprints[index._numbers(keys)] = cls._fingerprint(keys)
        return index

    @staticmethod
    def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64((level + 1) * 0xD1342543DE82EF95 % (1 << 64))
        return (mixed(keys + step) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            at = self._positions(keys[left], level, len(words) * 64)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[found]] = (self._before[level][at >> 6] + below)[found]
            left = left[~found]
        return numbers

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 where its fingerprint is not the stored one."""
        numbers = self._numbers(keys)
        known = numbers >= 0
        known[known] = self.fingerprints[numbers[known]] == self._fingerprint(keys[known])
        return np.where(known, numbers, -1)


class TokenShard:
    """Reads one shard file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        tail = self._file.read_at(16, size - 16)
        assert tail[8:] == MAGIC, f"not a token shard: {uri}"
        length = int.from_bytes(tail[:8], "little")
        self._parts = json.loads(self._file.read_at(length, size - 16 - length))
        self.keys, self.has_key, self.ends = self._array("keys"), self._array("has_key"), self._array("ends")
        levels = [self._array(name) for name in self._parts if name.startswith("level")]
        self.index = KeyIndex(levels, self._array("fingerprints"))
        self.first_rows = self._array("first_rows")

    def _array(self, name: str, start: int = 0, end: int | None = None) -> np.ndarray:
        at, kind, count = self._parts[name]
        kind = np.dtype(kind)
        end = count if end is None else end
        return np.frombuffer(self._file.read_at((end - start) * kind.itemsize, at + start * kind.itemsize), kind)

    def ids(self, first: int, end: int) -> np.ndarray:
        """Token ids of the documents at rows ``first`` to ``end``, as unsigned 32-bit numbers."""
        starts = np.concatenate([[0], self.ends])
        return self._array("ids", int(starts[first]), int(starts[end])).astype("<u4")

    def row_of(self, keys: np.ndarray) -> np.ndarray:
        """The row of each document id, -1 if the shard does not hold it."""
        numbers = self.index.find(keys.astype(np.int64).view(np.uint64))
        return np.where(numbers >= 0, self.first_rows[numbers], -1) if len(self.first_rows) else numbers

    def close(self) -> None:
        self._file.close()


def _write_shard(uri: str, parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> tuple[int, int, int | None]:
    """Write (keys, has_key, lengths, ids) runs; only keys and lengths stay in memory."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_output_stream(path) as out:
        at, layout, columns = 0, {}, []
        for *column, ids in parts:
            at += out.write(ids.tobytes())
            columns.append(column)
            kind = ids.dtype.str
        keys, has_key, lengths = (np.concatenate(c) for c in zip(*columns))
        ends = np.cumsum(lengths)
        layout["ids"] = (0, kind, int(ends[-1]))
        known = np.flatnonzero(has_key)
        distinct, first = np.unique(keys[known], return_index=True)
        index = KeyIndex.build(distinct.view(np.uint64))
        first_rows = np.zeros(len(distinct), np.int64)
        first_rows[index.find(distinct.view(np.uint64))] = known[first]
        arrays = {"keys": keys, "has_key": has_key, "ends": ends, "fingerprints": index.fingerprints, "first_rows": first_rows}
        for name, array in (arrays | {f"level{i}": x for i, x in enumerate(index.levels)}).items():
            layout[name] = (at, array.dtype.str, len(array))
            at += out.write(array.tobytes())
        text = json.dumps(layout).encode()
        out.write(text + len(text).to_bytes(8, "little") + MAGIC)
    return len(keys), int(ends[-1]), int(distinct[-1]) if len(distinct) else None


_encoders: dict[str, tuple[ChunkEncoder, str]] = {}


def _encoder(tokenizer_file: str) -> tuple[ChunkEncoder, str]:
    """One encoder per Python worker, so that tasks share its chunks, and the type that holds its ids."""
    if tokenizer_file not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True

        # byte-level tokens are written with one character per byte
        sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, number in tokenizer.get_vocab().items():
            sizes[number] = len(token)

        def encode(texts: list[str]) -> list[list[int]]:
            """Encode chunks a hundred at a time; the bytes of the tokens tell where each chunk ends."""
            plain = [i for i, x in enumerate(texts) if x[:1] == " " and x[1:] and x[1:] == x[1:].strip()]
            out: list = [None] * len(texts)
            groups = [plain[i : i + 100] for i in range(0, len(plain), 100)]
            joined = tokenizer.encode_batch_fast(["".join([texts[i] for i in g]) for g in groups], add_special_tokens=False)
            for group, found in zip(groups, joined):
                ids = found.ids
                ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(texts[i].encode()) for i in group])) + 1
                first = 0
                for i, end in zip(group, ends.tolist()):
                    out[i], first = ids[first:end], end
            rest = [i for i, x in enumerate(out) if x is None]
            for i, found in zip(rest, tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
                out[i] = found.ids
            return out

        _encoders[tokenizer_file] = ChunkEncoder(encode), "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    return _encoders[tokenizer_file]


def _shard_batches(folder: str, tokenizer_file: str):
    """Encode the documents of a task and write them as one shard."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = _encoder(tokenizer_file)

        def parts() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                texts, keys = batch.column("text"), batch.column("doc_id")
                for first, end, _, _ in text_slices(texts):
                    ids, offsets = encoder([x or "" for x in texts.slice(first, end - first).to_pylist()])
                    own = keys.slice(first, end - first)
                    # one end id after each document
                    ids = np.insert(ids, offsets[1:], END_ID).astype(width)
                    yield own.fill_null(0).to_numpy(), own.is_valid().to_numpy(False), np.diff(offsets) + 1, ids

        runs = parts()
        head = next(runs, None)
        if head is None:
            return
        context = TaskContext.get()
        # a repeated attempt writes a file of its own, and the manifest names the one that counts
        uri = f"{folder}/shard-{context.partitionId():05d}-{context.taskAttemptId()}.tok"
        n_docs, n_ids, last = _write_shard(uri, (run for some in ([head], runs) for run in some))
        row = [context.partitionId()], [uri], [n_docs], [n_ids], [last]
        kinds = pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(row, kinds)], names=["shard", "path", "n_docs", "n_ids", "last_id"]
        )

    return write


def write_token_store(docs: DataFrame, tokenizer_file: str, folder: str | None = None) -> DataFrame:
    """Encode all texts and write them as shard files in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text is
    an empty one.  Each document is followed by the id 0.  ``folder`` is a new folder
    that all executors reach, by default one under the session's shared folder; shards
    are as large as the session's advisory partition size makes them.  Returns the
    manifest, one row per shard: ``shard`` (in order), ``path``, ``n_docs``, ``n_ids``
    and ``last_id``.  Rows without an id come first and can only be read in order; of
    rows that share an id the index names the first.  No rows give no shards.
    """
    folder = folder or new_output_dir(docs.sparkSession, "token-store")
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_shard_batches(folder, tokenizer_file), MANIFEST)
        .checkpoint()
    )


def read_token_store(manifest: DataFrame) -> DataFrame:
    """All documents of a store: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit numbers, with the end id.  Each id is looked up in the shard's
    index and has to lead to its own row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, base in ((u.as_py(), b.as_py()) for batch in batches for u, b in zip(batch.column("path"), batch.column("base"))):
            shard = TokenShard(uri)
            keyed = shard.has_key.astype(bool)
            if (shard.keys[shard.row_of(shard.keys[keyed])] != shard.keys[keyed]).any():
                raise ValueError(f"the index of {uri} does not match its documents")
            starts = np.concatenate([[0], shard.ends])
            first = 0
            while first < len(keyed):
                end = max(first + 1, int(np.searchsorted(starts, starts[first] + READ_IDS, "right")) - 1)
                offsets = pa.py_buffer(((starts[first : end + 1] - starts[first]) * 4).astype(np.int32))
                ids = pa.Array.from_buffers(pa.binary(), end - first, [None, offsets, pa.py_buffer(shard.ids(first, end))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys[first:end], mask=~keyed[first:end]), pa.array(base + starts[first:end]), ids],
                    names=["doc_id", "start", "ids"],
                )
                first = end
            shard.close()

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("shard", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return shards.repartition("shard").mapInArrow(read, "doc_id long, start long, ids binary")


def fetch_documents(manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """Token ids of the documents named in ``keys (doc_id)``, by way of the shards' indexes.

    Returns ``doc_id`` and ``ids`` as :func:`read_token_store` does, without keys that
    no shard holds.  Only the payloads asked for are read.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, paths = batch.column("doc_id").to_numpy(), np.array(batch.column("path").to_pylist(), object)
            for uri in dict.fromkeys(paths):
                shard = TokenShard(uri)
                own = ids[paths == uri]
                rows = shard.row_of(own)
                found = [(k, shard.ids(r, r + 1).tobytes()) for k, r in zip(own.tolist(), rows.tolist()) if r >= 0]
                shard.close()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in found], pa.int64()), pa.array([x for _, x in found], pa.binary())],
                    names=["doc_id", "ids"],
                )

    wanted = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    # a key lies in the first shard whose last id is not below it
    shards = manifest.where("last_id is not null").agg(F.array_sort(F.collect_list(F.struct("shard", "last_id", "path"))))
    reaching = F.filter("shards", lambda shard: shard["last_id"] >= F.col("doc_id"))
    wanted = wanted.withColumn("shards", shards.scalar()).select("doc_id", F.get(reaching, F.lit(0))["path"].alias("path"))
    wanted = wanted.where("path is not null")
    return wanted.repartitionByRange("path").mapInArrow(fetch, "doc_id long, ids binary")
