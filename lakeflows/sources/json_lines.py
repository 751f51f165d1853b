"""JSON Lines input.

Lines are parsed into Spark's ``VARIANT`` type, which keeps each document's own
keys and value types; typed fields are then read with ``try_variant_get`` so a
field of an unexpected type becomes null without losing the rest of the line.
A nested schema for the whole input can be inferred in one distributed pass
with ``schema_of_variant_agg``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_json_lines(lines: DataFrame, value: str = "value", into: str = "doc") -> DataFrame:
    """Add ``into``: the line as a variant, null when it is not valid JSON.

    The variant comes from a one-element ``explode``, so filters on fields read
    from it stay above it and each line is parsed once, instead of being
    pushed down with the parse copied into every condition.
    """
    return lines.select("*", F.explode(F.array(F.try_parse_json(F.col(value)))).alias(into))


def is_json_object(doc: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))


def infer_json_schema(df: DataFrame, doc: str = "doc") -> str:
    """Infer one nested schema (as a DDL string) that covers every document."""
    inferred = df.where(is_json_object(F.col(doc))).agg(F.schema_of_variant_agg(doc)).first()[0]
    if inferred is None:
        return "STRUCT<>"
    # Variant schemas spell structs as OBJECT<...>; Spark DDL spells them STRUCT<...>.
    return re.sub(r"\bOBJECT<", "STRUCT<", inferred)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines files, inferring a nested schema unless one is given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)
