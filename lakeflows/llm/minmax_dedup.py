"""Near-duplicate texts by min-max hashing, confirmed on whole shingle sets.

One random permutation gives two signature values, the smallest and the largest
shingle hash under it, so 64 permutations give 128 values.  Bands of four values
propose pairs; a link is decided on the full shingle sets.

Texts with equal sets become one.  In each bucket the signatures of all texts are
compared, and texts that may be similar are joined to groups.  All links lie within
these groups, so each text's full set is sent to its group once and compared there.
Tasks report one edge per text, never all pairs, and large groups are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflows.llm.components import connected_components
from lakeflows.llm.key_groups import key_bounds, meeting_rows, star_edges, whole_keys
from lakeflows.llm.text_hashing import mixed, shingle_hashes, text_slices
from lakeflows.session import shared_root

PERMUTATIONS = 64
BAND_VALUES = 4
BANDS = 2 * PERMUTATIONS // BAND_VALUES
#: Pairs below this share of equal signature values are ruled out.  At a similarity of
#: 0.75 the share of 128 values has a standard deviation of 0.04, so this is five below.
PLAUSIBLE = 0.55
#: Texts compared with each other in one task; larger buckets and groups are cut into blocks.
BLOCK_ROWS = 1000

_MULTIPLIERS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest and largest value of each run of hashes under every permutation."""
    out = np.empty((len(starts), 2 * PERMUTATIONS), np.uint32)
    for k, factor in enumerate(_MULTIPLIERS):
        values = ((hashes * factor) >> np.uint64(32)).astype(np.uint32)
        out[:, k] = np.minimum.reduceat(values, starts)
        out[:, PERMUTATIONS + k] = np.maximum.reduceat(values, starts)
    return out


def _band_hashes(signatures: np.ndarray) -> np.ndarray:
    values = signatures.reshape(len(signatures), BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.broadcast_to(mixed(np.arange(1, BANDS + 1, dtype=np.uint64)), values.shape[:2]).copy()
    for k in range(BAND_VALUES):
        keys = mixed(keys + values[:, :, k])
    return keys.view(np.int64)


def _distinct_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and the offsets of the texts."""
    hashes, before = shingle_hashes(data, offsets)
    sets = [np.unique(hashes[a:b]) for a, b in zip(before[:-1], before[1:])]
    ends = np.cumsum([0] + [len(s) for s in sets])
    return np.concatenate(sets), ends


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            hashes, ends = _distinct_sets(data, offsets)
            sizes = np.diff(ends)
            full = sizes > 0
            n = end - first
            signatures = np.zeros((n, 2 * PERMUTATIONS), np.uint32)
            sums = np.zeros((2, n), np.uint64)
            bands = np.zeros((n, BANDS), np.int64)
            if full.any():
                starts = ends[:-1][full]
                signatures[full] = _signatures(hashes, starts)
                sums[0, full] = np.add.reduceat(hashes, starts)
                sums[1, full] = np.add.reduceat(mixed(hashes + np.uint64(5)), starts)
                bands[full] = _band_hashes(signatures[full])
            low = np.ascontiguousarray(signatures.astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, n).cast(pa.int64()),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(low.shape[1]), n, [None, pa.py_buffer(low.tobytes())]
                    ).cast(pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel())
                    ),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text")):
            hashes, ends = _distinct_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, end - first).cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes.view(np.int64))),
                ],
                names=["doc_id", "shingles"],
            )


def _alike_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the texts of each bucket whose signatures agree enough.

    Rows that lie equally far apart are compared at once for all buckets.
    """
    for rows in whole_keys(batches):
        keys, part, ids = (rows.column(c).to_numpy() for c in ("meeting", "part", "doc_id"))
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(rows), -1)
        found = [np.zeros((2, 0), np.int64)]
        at, apart = np.arange(len(keys)), 1
        while True:
            at = at[at < len(keys) - apart]
            at = at[keys[at] == keys[at + apart]]
            if not len(at):
                break
            use = at[(part[at] < 0) | (part[at] != part[at + apart])]
            for cut in range(0, len(use), 20_000):
                a = use[cut : cut + 20_000]
                a = a[(signatures[a] == signatures[a + apart]).mean(1) >= PLAUSIBLE]
                found.append(np.stack([a, a + apart]))
            apart += 1
        yield _edges(ids, *star_edges(len(ids), *np.concatenate(found, 1)))


def _edges(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["src", "dst"])


def _linked_rows(sets: pa.ListArray, part: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose full sets reach the similarity, counted over shared shingles."""
    sizes = sets.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    found = [np.zeros((2, 0), np.int64)]
    for row in range(1, len(sets)):
        own = shingle[ends[row] : ends[row + 1]]
        counts = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(holders[at], minlength=len(sets))[:row]
        alike = common * 100 >= (sizes[:row] + sizes[row] - common) * percent
        others = np.flatnonzero(alike & ((part[row] < 0) | (part[:row] != part[row])))
        found.append(np.stack([others, np.full(len(others), row)]))
    return tuple(np.concatenate(found, 1))


def _link_batches(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches):
            part, ids = rows.column("part").to_numpy(), rows.column("doc_id").to_numpy()
            for first, end in key_bounds(rows.column("meeting").to_numpy()):
                sets = rows.column("shingles").slice(first, end - first)
                a, b = _linked_rows(sets, part[first:end], percent)
                yield _edges(ids[first:end], *star_edges(end - first, a, b))

    return links


def _compared(rows: DataFrame, compare) -> DataFrame:
    """Run a comparison over rows that ``meeting_rows`` has dealt."""
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group texts whose sets of five-word shingles are similar to ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (smallest doc_id reachable over links) and ``kept`` (doc_id = component_id).  A
    null or empty text, or one without words, has an empty set and links with
    nothing; a text of one to four words has its whole word sequence as its set.
    A pair at the threshold is missed by all bands with a probability of 5 in a million.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = texts.mapInArrow(_sketch_batches, SKETCH_SCHEMA).checkpoint()

    equal = ["n_shingles", "set_a", "set_b"]
    firsts = sketches.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("doc_id"))
    distinct = sketches.join(firsts.select("doc_id"), "doc_id", "left_semi")
    bands = distinct.select("doc_id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = meeting_rows(bands.join(buckets, "band"), "band", "doc_id", "n", BLOCK_ROWS)
    members = members.join(distinct.select("doc_id", "signature"), "doc_id")
    alike = connected_components(_compared(members, _alike_batches)).withColumnRenamed("id", "doc_id")

    sizes = alike.groupBy("component_id").agg(F.count("*").alias("n"))
    sets = texts.join(alike.select("doc_id"), "doc_id", "left_semi").mapInArrow(
        _set_batches, "doc_id long, shingles array<long>"
    )
    rivals = meeting_rows(alike.join(sizes, "component_id"), "component_id", "doc_id", "n", BLOCK_ROWS)
    links = _compared(rivals.join(sets, "doc_id"), _link_batches(percent))
    groups = connected_components(links).withColumnRenamed("id", "doc_id")

    firsts = firsts.join(groups, "doc_id", "left").select(
        *equal, F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return sketches.select("doc_id", *equal).join(firsts, equal, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
