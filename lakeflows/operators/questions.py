"""Question export jobs: CSV documents, typed question table, index documents.

Each export file is a CSV document with its own header; files ending ``-01``
add a ``questionLang`` column.  Cells keep their text exactly (blanks kept);
an empty cell, or a cell missing from a short line, is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflows.functions import parse_int64
from lakeflows.operators.common import count_where
from lakeflows.sources.csv_docs import cell, csv_documents, document_json

QUESTION_FIELDS = ("questionName", "questionType", "questionStatus", "eventDate", "questionUsage")
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def question_documents(lines: DataFrame, width: int | None = None) -> DataFrame:
    """``path, line_no, value, names, cells, doc``: one JSON document per data line."""
    return csv_documents(lines, width).withColumn("doc", document_json())


def upsert_ids(docs: DataFrame) -> DataFrame:
    """Stable document ids ``path#line_no``, so a rerun replaces documents."""
    return docs.select(
        F.concat(F.col("path"), F.lit("#"), F.col("line_no").cast("string")).alias("doc_id"), "doc"
    )


def select_fields(docs: DataFrame, names: Sequence[str] = QUESTION_FIELDS) -> DataFrame:
    """Project the named columns, in list order, as text; absent columns are null."""
    return docs.select(*[cell(name).alias(name) for name in names])


def _iso_date(text):
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def typed_questions(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed question rows and the quarantine of rows whose date or usage cannot be read."""
    date_text = cell("eventDate")
    usage_text = cell("questionUsage")
    event_date = F.when(date_text.rlike(_ISO_DATE), _iso_date(date_text))
    usage = parse_int64(usage_text)
    reason = (
        F.when(date_text.isNotNull() & event_date.isNull(), F.lit("eventDate is not a yyyy-MM-dd date"))
        .when(usage_text.isNotNull() & usage.isNull(), F.lit("questionUsage is not a 64-bit integer"))
    )
    checked = docs.select(
        "path",
        "line_no",
        "value",
        cell("questionName").alias("questionName"),
        cell("questionType").alias("questionType"),
        cell("questionStatus").alias("questionStatus"),
        event_date.alias("eventDate"),
        usage.alias("questionUsage"),
        cell("questionLang").alias("questionLang"),
        reason.alias("reason"),
    )
    table = checked.where(F.col("reason").isNull()).drop("value", "reason")
    rejects = checked.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
    return table, rejects


def infer_column_types(fields: DataFrame) -> dict[str, str]:
    """Type each text column from its non-null values: date, int, bigint or string.

    One aggregate pass computes, per column, whether every value reads as an
    ISO date, a 32-bit or a 64-bit integer; only those flags reach the driver.
    """
    checks = []
    for name in fields.columns:
        c = F.col(name)
        present = c.isNotNull()
        checks += [
            (F.count_if(present & ~(c.rlike(_ISO_DATE) & _iso_date(c).isNotNull())) == 0).alias(f"{name}__date"),
            (F.count_if(present & ~(c.rlike(_INTEGER) & c.try_cast("int").isNotNull())) == 0).alias(f"{name}__int"),
            (F.count_if(present & ~(c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull())) == 0).alias(f"{name}__bigint"),
            count_where(present).alias(f"{name}__n"),
        ]
    flags = fields.agg(*checks).first().asDict()
    types = {}
    for name in fields.columns:
        if flags[f"{name}__n"] == 0:
            types[name] = "string"
        elif flags[f"{name}__date"]:
            types[name] = "date"
        elif flags[f"{name}__int"]:
            types[name] = "int"
        elif flags[f"{name}__bigint"]:
            types[name] = "bigint"
        else:
            types[name] = "string"
    return types


def with_inferred_types(fields: DataFrame) -> DataFrame:
    """Cast every column to its inferred type (see :func:`infer_column_types`)."""
    types = infer_column_types(fields)
    out = []
    for name in fields.columns:
        kind = types[name]
        if kind == "date":
            out.append(_iso_date(F.col(name)).alias(name))
        else:
            out.append(F.col(name).try_cast(kind).alias(name) if kind != "string" else F.col(name))
    return fields.select(*out)


def register_fields_view(spark: SparkSession, fields: DataFrame, view: str = "question_fields") -> DataFrame:
    """Expose the projected fields as a named view and return it read through the view."""
    fields.createOrReplaceTempView(view)
    return spark.table(view)
