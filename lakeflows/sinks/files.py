"""File sinks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()
) -> None:
    """Write a Parquet dataset; fails if ``path`` exists unless ``mode`` says otherwise
    (``overwrite`` replaces a previous dataset, ``append`` adds to it).

    A partitioned write first rebalances rows on the partition columns, so each
    partition value is written by few tasks (few files) while adaptive
    execution still splits a value that holds too many rows.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions_replacing(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a partitioned Parquet table, replacing only the partitions present in ``df``.

    Reloading a slice of the input (one file, one period) therefore replaces that
    slice's rows and leaves every other partition untouched.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def in_one_partition(df: DataFrame, block_bytes: int = 32 << 20) -> DataFrame:
    """All rows of ``df`` in one partition.

    One task has to read them all, so they travel in compressed Parquet blocks, each made
    from about ``block_bytes`` of rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            out = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_batches(held), out, compression="zstd")
            return pa.record_batch([pa.array([out.getvalue().to_pybytes()], pa.binary())], ["block"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= block_bytes:
                yield block()
                held.clear()
        if held:
            yield block()

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches(10_000)

    return df.mapInArrow(packed, "block binary").repartition(1).mapInArrow(unpacked, df.schema)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write CSV with a header into a new folder; fails if ``path`` exists.

    ``single_file`` gathers the rows into one part through a final shuffle, so
    the work upstream of the write stays parallel; without it every part has a
    header of its own.  Blanks around text are kept.
    """
    out = in_one_partition(df) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_tuple_lines(df: DataFrame, columns: Sequence[str], path: str, single_file: bool = False) -> None:
    """Write each row as a text line ``(a,b,...)`` into a new folder; fails if it exists."""
    line = F.concat(
        F.lit("("),
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]),
        F.lit(")"),
    )
    out = df.select(line.alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").text(path)
