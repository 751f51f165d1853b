"""Find byte windows that occur more than once, by a depth-limited radix sort.

Only the first 400 bytes of a suffix matter, so suffixes are ordered by most
significant digits until these are used up.  Suffixes alone in their group after a
pass leave, and the groups left at the end are exactly the repeated windows.

Neighbouring suffixes pass together as long as they can.  The first digit is a 32-byte
gram: of all grams in a window, the one of lowest hash, which is the same one wherever
the window occurs.  A run of about 180 neighbours shares it.  Runs with one gram and
equal text are repeated as a whole; runs with one gram but different text are opened
into blocks of 16 neighbours, whose digit is the text that all 16 have in common, and
blocks that still disagree into single windows.  Digits are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflows.llm.text_hashing import mixed, prefix_hashes, span_hashes, text_slices
from lakeflows.session import shared_root

GRAM_BYTES = 32
BLOCK_WINDOWS = 16
#: Bytes of span lists that are broadcast to the scan of the texts; with more, both are shuffled.
MAX_BROADCAST_BYTES = 64_000_000
#: A key with more than this share of all rows is dealt to several tasks, so no more than its inverse are.
TASK_SHARE = 1e-5

PIECES = "doc_id long, first int, last int, gram_at int, digit long, whole long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling the width covered."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one lowest gram.

    Returns for each run its text, the first and last start, the place of the gram, and
    the hashes of the gram and of all text covered.
    """
    if len(data) < window:
        return (np.zeros(0, np.int64),) * 6
    sums = prefix_hashes(data)
    at = np.arange(len(data) - GRAM_BYTES + 1)
    grams = span_hashes(sums, at, at + GRAM_BYTES)
    # the position in the low bits makes the first of equal grams the lowest
    bits = np.uint64(int(len(data)).bit_length())
    ranked = ((grams >> bits) << bits) | at.astype(np.uint64)
    lowest = (_sliding_minimum(ranked, window - GRAM_BYTES + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(lowest)]
    inside = np.arange(len(lowest)) + window <= offsets[text + 1]
    change = np.ones(len(lowest), bool)
    change[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(change & inside)
    last = np.flatnonzero(np.concatenate([change[1:] | ~inside[1:], [True]]) & inside)
    low = lowest[first]
    whole = mixed(span_hashes(sums, first, last + window) + (low - first).astype(np.uint64))
    return text[first], first, last, low, grams[low], whole


def _blocks(data: np.ndarray, text: np.ndarray, runs: tuple[np.ndarray, ...], window: int) -> tuple[np.ndarray, ...]:
    """Cut runs into blocks of windows equally far before the gram; columns as in :func:`_runs`."""
    first, last, gram = runs
    near, far = (gram - last) // BLOCK_WINDOWS, (gram - first) // BLOCK_WINDOWS
    counts = far - near + 1
    run = np.repeat(np.arange(len(first)), counts)
    number = np.repeat(near - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    nearest = gram[run] - number * BLOCK_WINDOWS
    start, end = np.maximum(nearest - BLOCK_WINDOWS + 1, first[run]), np.minimum(nearest, last[run])
    sums = prefix_hashes(data)
    # what all windows of a full block have in common, also where the run ends within the block
    common = span_hashes(sums, nearest, nearest - BLOCK_WINDOWS + 1 + window) + number.astype(np.uint64)
    whole = mixed(span_hashes(sums, start, end + window) + (gram[run] - start).astype(np.uint64))
    return text[run], start, end, gram[run], mixed(common), whole


def _single_windows(data: np.ndarray, text: np.ndarray, runs: tuple[np.ndarray, ...], window: int) -> tuple[np.ndarray, ...]:
    """All windows of the runs one by one; columns as in :func:`_runs`."""
    first, last, gram = runs
    counts = last - first + 1
    run = np.repeat(np.arange(len(first)), counts)
    at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    hashes = span_hashes(prefix_hashes(data), at, at + window)
    return text[run], at, at, gram[run], hashes, hashes


def _piece_batches(window: int, cut: Callable | None = None):
    """Hashed pieces of each text: its runs, or what ``cut`` makes of the pieces listed in ``open``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, end, data, offsets in text_slices(batch.column("text")):
                if cut is None:
                    found = _runs(data, offsets, window)
                else:
                    own = batch.column("open").slice(begin, end - begin)
                    text = np.repeat(np.arange(end - begin), own.value_lengths().to_numpy())
                    listed = tuple(x.to_numpy() + offsets[text] for x in own.flatten().flatten())
                    found = cut(data, text, listed, window)
                text, *places, digit, whole = found
                columns = [ids[begin + text], *((x - offsets[text]).astype(np.int32) for x in places)]
                columns += [digit.astype(np.uint64).view(np.int64), whole.astype(np.uint64).view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["doc_id", "first", "last", "gram_at", "digit", "whole"]
                )

    return pieces


def _with_keys(rows: DataFrame, keys: DataFrame, on: list[str], total: int) -> DataFrame:
    """The ``rows`` whose key is in ``keys (*on, n)``, where ``n`` counts its rows.

    Keys with many rows are cut into parts of about equal size, at every size of the
    data alike.  All parts of such keys together are at most twice the inverse of the share.
    """
    keys = keys.withColumn("parts", F.ceil(F.col("n") / max(total * TASK_SHARE, 1.0)).cast("int"))
    marks = F.broadcast(keys.where("parts > 1").select(*on, "parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id", "first"), "parts"), F.lit(0)).cast("int")
    dealt = rows.join(marks, on, "left").withColumn("part", part).drop("parts")
    copies = keys.select(*on, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(copies, [*on, "part"], "left_semi").select(*rows.columns)


def _radix_pass(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pieces by their digit: those repeated as a whole, and one of each kind that shares only its digit."""
    total = pieces.count()
    place = F.struct("doc_id", "first", "last", "gram_at")
    kinds = pieces.groupBy("digit", "whole").agg(F.count("*").alias("n"), F.min(place).alias("piece"))
    repeated = _with_keys(pieces, kinds.where("n > 1").select("digit", "whole", "n").checkpoint(), ["digit", "whole"], total)
    contested = kinds.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    still_open = (
        _with_keys(kinds.select("digit", "piece.*"), contested, ["digit"], total)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "last", "gram_at")).alias("open"))
    )
    return repeated.select("doc_id", "first", "last"), still_open


def _broadcast_lists(table: DataFrame, lists: str) -> DataFrame:
    """Mark a table of ``doc_id`` and span lists for broadcast if its bytes are few."""
    rows, spans = table.agg(F.count("*"), F.coalesce(F.sum(F.size(lists)), F.lit(0))).first()
    return F.broadcast(table) if 64 * rows + 32 * spans <= MAX_BROADCAST_BYTES else table


def repeated_spans(docs: DataFrame, window: int = 400) -> DataFrame:
    """Byte spans of texts that lie in a window found elsewhere, the same text included.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``.  Returns ``doc_id`` and
    ``spans``, the covered bytes as an array of ``(start, end)`` in order and apart, for
    texts that have any.  Null texts and texts shorter than the window have none.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(_piece_batches(window), PIECES).checkpoint()
    found, still_open = _radix_pass(pieces)

    def opened(cut: Callable) -> DataFrame:
        listed = _broadcast_lists(still_open.checkpoint(), "open")
        return texts.join(listed, "doc_id").mapInArrow(_piece_batches(window, cut), PIECES)

    repeated, still_open = _radix_pass(opened(_blocks).checkpoint())
    singles = opened(_single_windows).select("doc_id", "first", "digit").checkpoint()
    again = singles.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    last = _with_keys(singles, again, ["digit"], singles.count()).select("doc_id", "first", F.col("first").alias("last"))
    found = found.union(repeated).union(last)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = []
            for row in batch.column("spans"):
                pairs = np.stack([x.to_numpy().astype(np.int64) for x in row.values.flatten()], 1)
                spans.append([{"start": a, "end": b} for a, b in _covered(pairs, window).tolist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    grouped = found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return grouped.mapInArrow(merge, "doc_id long, spans array<struct<start: long, end: long>>")


def _covered(spans: np.ndarray, window: int) -> np.ndarray:
    """Merge spans that touch or overlap; returns (start, end) rows in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1] + window)
    new = np.ones(len(spans), bool)
    new[1:] = spans[1:, 0] > ends[:-1]
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(spans) - 1]])
    return np.stack([spans[new, 0], ends[last]], 1)


def remove_repeated_windows(docs: DataFrame, window: int = 400) -> DataFrame:
    """Cut every byte out of the texts that a repeated window covers.

    ``docs`` is as for :func:`repeated_spans`.  Returns ``doc_id``, ``n_bytes``,
    ``removed`` (the maximal removed runs, start and end in bytes) and ``kept`` (the
    other bytes, joined).  All windows are judged on the input, so both of two copies
    lose the passage.  The kept bytes may begin or end within a character.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept = [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                data = (text or "").encode()
                edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(data)]
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), batch.column("removed"), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    spans = _broadcast_lists(repeated_spans(docs, window).checkpoint(), "spans")
    removed = F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("removed")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (
        texts.join(spans, "doc_id", "left")
        .select("doc_id", "text", removed)
        .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    )
