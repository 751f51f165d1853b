"""Session catalog helpers: named views and table listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view under its keyword name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables and views visible in ``database`` (the current one by default)."""
    if database:
        return spark.sql(f"SHOW TABLES IN {database}")
    return spark.sql("SHOW TABLES")
