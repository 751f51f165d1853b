"""Compare the rows of one key in bounded tasks, whatever the number of rows.

``meeting_rows`` deals the rows of each key so that every two of them meet in some
task while no task holds more than two blocks of a key.  ``whole_keys`` reads such
rows in a task, and ``star_edges`` reduces the links found to one edge per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_rows(rows: DataFrame, key: str, row_id: str, count: str, block_rows: int) -> DataFrame:
    """Cut keys of more than ``block_rows`` rows into blocks and send every two blocks to a key of their own.

    ``count`` names the column with the number of rows of the key.  These columns are
    replaced by ``meeting`` (the new key) and ``part``: -1 where a block meets itself,
    else the block, and then only rows of different parts need comparing.
    """
    blocks = F.ceil(F.col(count) / block_rows).cast("long")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("block_count") - 1))
    kept = [c for c in rows.columns if c not in (key, count)]
    dealt = (
        rows.withColumn("block_count", blocks)
        .withColumn("block", F.pmod(F.xxhash64(row_id), "block_count"))
        .withColumn("other_block", others)
    )
    return dealt.select(
        F.xxhash64(key, F.least("block", "other_block"), F.greatest("block", "other_block")).alias("meeting"),
        F.when(F.col("block") == F.col("other_block"), -1).otherwise(F.col("block")).cast("long").alias("part"),
        *kept,
    )


def whole_keys(batches: Iterator[pa.RecordBatch], key: str = "meeting") -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that all rows of a key are in one batch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        if not len(table):
            continue
        rows = table.to_batches()[0]
        keys = rows.column(key).to_numpy()
        end = int(np.argmax(keys == keys[-1]))
        rest = rows.slice(end)
        if end:
            yield rows.slice(0, end)
    if rest is not None:
        yield rest


def key_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end row of each run of equal keys with two rows or more."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
        if end - first > 1:
            yield first, end


def star_edges(rows: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, first row of its component) that join the same rows as the links ``a - b``."""
    label = np.arange(rows)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(rows))
    return moved, label[moved]
