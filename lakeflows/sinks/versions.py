"""Keyed tables that grow by merges, one folder per version.

A merge reads the newest complete version and writes the next one beside it, so readers
and failed runs never see a half-written table.  A version is complete once Spark has
put its ``_SUCCESS`` file there.  One writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version numbers under ``root``, and whether each is complete."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = new_path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    numbers = [int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name)]
    return {n: files.exists(new_path(f"{root}/v{n}/_SUCCESS")) for n in numbers}


def read_stored(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of the table at ``root``, or None if there is none."""
    complete = [n for n, done in _versions(spark, root).items() if done]
    return spark.read.parquet(f"{root}/v{max(complete)}") if complete else None


def merge_stored(spark: SparkSession, root: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Store ``merge(existing)`` as the next version of the table at ``root`` and return it.

    ``existing`` is the stored table, or None before the first merge.
    """
    merged = merge(read_stored(spark, root))
    target = f"{root}/v{max(_versions(spark, root), default=0) + 1}"
    merged.write.parquet(target)
    return spark.read.schema(merged.schema).parquet(target)
