"""Question export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeflows.operators import questions as qs
from lakeflows.plans.common import lines, start, store_rejects
from lakeflows.session import new_output_dir
from lakeflows.sinks import write_bulk_files

INDEX_RESOURCE = "metrics_index/metrics"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.question_documents(lines(spark, tables_dir, "question_lines"))


def question_index_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per data line, written as bulk index files with generated ids."""
    start(spark)
    docs = _docs(spark, tables_dir).select("path", "line_no", "doc")
    write_bulk_files(docs, new_output_dir(spark, "question_index"), INDEX_RESOURCE)
    return docs


def question_index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents under stable ids ``path#line_no``, written as replacing bulk requests."""
    start(spark)
    docs = qs.upsert_ids(_docs(spark, tables_dir))
    write_bulk_files(docs, new_output_dir(spark, "question_index_upsert"), INDEX_RESOURCE, doc_id="doc_id")
    return docs


def question_fields_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five known question columns, in order, exposed as the view ``question_fields``."""
    start(spark)
    names = list(qs.QUESTION_FIELDS)
    return qs.register_fields_view(spark, qs.select_fields(_docs(spark, tables_dir), names))


def question_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed question rows; rows whose date or usage cannot be read go to a quarantine folder."""
    start(spark)
    table, rejects = qs.typed_questions(_docs(spark, tables_dir))
    store_rejects(spark, rejects, "question_csv_ingest")
    return table


def question_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question rows whose date or usage cell cannot be read, with the reason."""
    start(spark)
    _, rejects = qs.typed_questions(_docs(spark, tables_dir))
    return rejects


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five question columns typed from their values over all files."""
    start(spark)
    return qs.with_inferred_types(qs.select_fields(_docs(spark, tables_dir)))
