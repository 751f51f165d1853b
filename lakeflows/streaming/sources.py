"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflows.session import list_files_together

# Landed line files: one file per source file, one record per line.
LINE_RECORD_SCHEMA = "path string, line_no bigint, value string, arrived_at timestamp"


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files as they land: ``path, value, arrived_at`` (file modification time)."""
    list_files_together(spark)
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .text(folder, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("path"),
            "value",
            F.col("_metadata.file_modification_time").alias("arrived_at"),
        )
    )


def read_line_record_stream(
    spark: SparkSession,
    folder: str,
    schema: str = LINE_RECORD_SCHEMA,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Line records (``path, line_no, value, arrived_at``) from Parquet files as they land.

    Files are taken oldest first by modification time, ``max_files_per_trigger``
    per micro-batch, or as many as make ``max_bytes_per_trigger``.
    Many small files are better taken by size, as every micro-batch has a fixed cost.
    """
    list_files_together(spark)
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read as a TCP client of ``host:port`` (no replay: for monitoring, not for tables)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
