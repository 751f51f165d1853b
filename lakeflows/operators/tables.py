"""Generic table jobs: projections by name, header removal, counts, previews, unions, documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflows.operators.common import top_k_per_group


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project a run-time list of column names, in list order."""
    return df.select(*[F.col(f"`{name}`") for name in names])


def drop_headers(lines: DataFrame, header: str | None = None, first_field: str | None = None,
                 delimiter: str = ",") -> DataFrame:
    """Remove header lines wherever they occur: lines equal to ``header``, or lines whose
    first field equals ``first_field``."""
    out = lines
    if header is not None:
        out = out.where(F.col("value") != header)
    if first_field is not None:
        out = out.where(F.substring_index("value", delimiter, 1) != first_field)
    return out


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count("*").alias("rows"))


def preview(df: DataFrame, order: Sequence[str | Column], n: int = 10,
            per: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows by ``order``, or the first ``n`` of every ``per`` group."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if per:
        return top_k_per_group(df, list(per), cols, n, rank="_r").drop("_r")
    return df.orderBy(*cols).limit(n)


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def rows_to_documents(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every row as a JSON object keyed by column name (nulls written as null), for any schema."""
    doc = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(*keep, doc.alias("doc"))


def rows_to_maps(df: DataFrame) -> DataFrame:
    """Every row as a map from column name to its value, for any schema.

    Values are variants, so columns of different types share one map and keep
    their types (numbers stay numbers when the map is written as JSON).
    """
    names = F.array(*[F.lit(c) for c in df.columns])
    values = F.array(*[F.col(f"`{c}`").cast("variant") for c in df.columns])
    return df.select(F.map_from_arrays(names, values).alias("fields"))
