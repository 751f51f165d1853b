"""Loading helpers shared by the query entry points."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakeflows.session import new_output_dir, use_utc
from lakeflows.sources import read_line_table, read_table


log = logging.getLogger(__name__)


def start(spark: SparkSession) -> SparkSession:
    """Session settings every query relies on (UTC instants)."""
    use_utc(spark)
    return spark


def lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the line table ``name``."""
    return read_line_table(spark, tables_dir, name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``."""
    return read_table(spark, tables_dir, name)


def store_report(spark: SparkSession, report: DataFrame, name: str) -> str:
    """Write the few rows of ``report`` as one JSON Lines file into a new folder of the job's outputs; returns it."""
    folder = new_output_dir(spark, f"{name}_report")
    report.coalesce(1).write.json(folder)
    log.info("report of %s: %s", name, folder)
    return folder


def store_rejects(spark: SparkSession, rejects: DataFrame, name: str) -> str:
    """Write the rows a job could not use into a new quarantine folder; returns it."""
    folder = new_output_dir(spark, f"{name}_quarantine")
    rejects.write.parquet(folder)
    log.info("quarantine of %s: %s", name, folder)
    return folder
