"""Line tables and plain text files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("path", "line_no", "value")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a line table; extra columns (such as ``arrived_at``) are kept."""
    return read_table(spark, tables_dir, name)


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files (a path, glob or list) as ``path, value`` rows.

    The source file of every line comes from the scan's file metadata, so one
    scan over many files replaces a union of per-file reads.
    """
    df = spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n")
    return df.select(F.col("_metadata.file_path").alias("path"), "value")


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as a line table: ``path, line_no, value`` with 1-based line numbers.

    Large files are split across tasks.  Every split counts its lines; a window
    over the (few) splits of each file turns the counts into starting offsets,
    and each line's number is its split's offset plus its position inside the
    split.  No file is ever read whole by one task.  The position comes from
    ``monotonically_increasing_id``, which follows line order within a split
    and is reproduced identically when the same files are scanned again.
    """
    scan = spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    splits = scan.groupBy("path", "block").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "block", "first_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    return scan.join(offsets, ["path", "block"]).select(
        "path",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "value",
    )


def read_dump_files(spark: SparkSession, root: str, suffix: str = ".combined") -> DataFrame:
    """Read every ``*.combined`` file in each direct subfolder of ``root``.

    Files directly under the root and files further down are not matched by
    the glob, so the scan lists only the monthly dump folders.
    """
    return read_text_files(spark, f"{root.rstrip('/')}/*/*{suffix}")


def files_one_level_below(path: Column, root: str, suffix: str) -> Column:
    """True for ``root/D/F`` paths with one folder ``D`` and a file name ending in ``suffix``."""
    pattern = "\\A" + re.escape(root.rstrip("/")) + "/[^/]+/[^/]*" + re.escape(suffix) + "\\z"
    return path.rlike(pattern)
