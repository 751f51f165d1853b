"""Data-quality summary across the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def quality_row(name: str, df: DataFrame, headers, valid) -> DataFrame:
    """One summary row: all rows of ``df``, header rows and valid rows (boolean columns)."""
    return df.agg(
        F.lit(name).alias("source"),
        F.count("*").alias("lines"),
        F.count_if(headers).alias("headers"),
        F.count_if(valid).alias("valid"),
    ).withColumn("rejected", F.col("lines") - F.col("headers") - F.col("valid"))
