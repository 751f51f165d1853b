"""CSV input: files read by Spark's CSV reader, and CSV documents kept as line tables.

Every CSV file in the lake is a document with its own header, so files with a
different column set (a sixth ``questionLang`` column in some exports) keep their
own names.  Fields are separated by commas and quoted with double quotes; a
doubled double quote inside quotes stands for one, and a backslash is an
ordinary character (``escape='"'``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflows.operators.common import join_hot_keys

# Reader options for the lake's CSV dialect.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, schema: str | None = None
) -> DataFrame:
    """Read CSV files with a header; every column is text unless types are inferred."""
    reader = spark.read.options(**CSV_OPTIONS).option("header", True)
    if schema:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def _header_width(headers: DataFrame) -> int:
    """An upper bound on the number of header fields: one more than the most commas."""
    commas = F.length("header") - F.length(F.regexp_replace("header", ",", ""))
    return int(headers.agg(F.max(commas + 1)).first()[0] or 1)


def _without_trailing_nulls(names: Column) -> Column:
    """Header fields up to the last one with a name; a nameless column keeps its place."""
    last = F.array_max(F.transform(names, lambda name, i: F.when(name.isNotNull(), i + 1)))
    return F.slice(names, F.lit(1), F.coalesce(last, F.lit(0)))


def csv_documents(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Split a line table of CSV files into header names and data cells.

    The first line (smallest ``line_no``) of each file is its header.  Returns
    one row per data line: ``path, line_no, value, names, cells`` where
    ``names`` are the file's header fields and ``cells`` the line's fields,
    null for an empty cell or a cell missing from a short line, cut to the
    number of names.  ``width`` bounds the number of fields parsed; by default
    it is derived from the headers.
    """
    headers = lines.groupBy("path").agg(
        F.min("line_no").alias("header_line"),
        F.min_by("value", "line_no").alias("header"),
    )
    if width is None:
        width = _header_width(headers)
    ddl = ", ".join(f"c{i} string" for i in range(width))

    def parsed(df: DataFrame, text: str, into: str) -> DataFrame:
        # The parsed row comes from a one-element explode, so later filters on its
        # fields (row checks) stay above the parse instead of copying it into every
        # condition; each line is parsed once.
        row = F.from_csv(F.col(text), ddl, CSV_OPTIONS)
        return df.select("*", F.explode(F.array(row)).alias(into))

    def fields(struct: str):
        return F.array(*[F.col(f"{struct}.c{i}") for i in range(width)])

    headers = parsed(headers, "header", "_header").select(
        "path",
        "header_line",
        _without_trailing_nulls(fields("_header")).alias("names"),
    )
    data = join_hot_keys(lines, headers, "path", ["line_no"]).where(F.col("line_no") != F.col("header_line"))
    return parsed(data, "value", "_row").select(
        "path", "line_no", "value", "names", F.slice(fields("_row"), 1, F.size("names")).alias("cells")
    )


def document_json(names: str = "names", cells: str = "cells"):
    """JSON object text mapping each header name to its cell; null cells stay as null.

    Cells under a nameless header field are left out.
    """
    pairs = F.zip_with(names, cells, lambda name, value: F.struct(name.alias("name"), value.alias("value")))
    named = F.filter(pairs, lambda pair: pair["name"].isNotNull())
    return F.to_json(F.map_from_entries(named), {"ignoreNullFields": "false"})


def cell(name: str, names: str = "names", cells: str = "cells"):
    """The cell under header ``name``; null when the file has no such column."""
    position = F.array_position(F.col(names), F.lit(name))
    return F.when(position > 0, F.element_at(F.col(cells), position.cast("int")))
