"""Classifier queries over LIBSVM sample files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeflows.operators import classification as cl
from lakeflows.plans.common import lines, start, store_report
from lakeflows.session import new_output_dir
from lakeflows.sources import parse_libsvm_lines


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_libsvm_lines(lines(spark, tables_dir, "training_lines"))


def training_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LIBSVM sample lines as labelled sparse vectors (zero-based indices); blank and comment lines skipped."""
    start(spark)
    return _samples(spark, tables_dir)


def label_index_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels numbered by falling frequency, as the label indexer fitted on all samples."""
    start(spark)
    return cl.label_index_map(_samples(spark, tables_dir))


def feature_category_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category index of every value of each feature with at most four distinct values."""
    start(spark)
    return cl.feature_category_maps(_samples(spark, tables_dir))


def train_classifier(spark: SparkSession, tables_dir: str, max_iter: int = 10, seed: int = 7):
    """Fit the boosted-tree pipeline; returns ``(model, held_out_samples)``.

    The samples are cached for the boosting rounds and released after the fit.
    """
    start(spark)
    data = cl.with_features(_samples(spark, tables_dir)).select("path", "line_no", "label", "features")
    data = data.persist()
    try:
        return cl.fit_classifier(data, max_iter=max_iter, seed=seed)
    finally:
        data.unpersist()


def gbt_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for the held-out samples; the test error and the learned trees are stored as reports."""
    model, test = train_classifier(spark, tables_dir)
    folder = new_output_dir(spark, "gbt_predictions")
    cl.predictions(model, test).write.parquet(folder)
    scored = spark.read.parquet(folder)
    store_report(spark, cl.test_error(scored), "gbt_classifier_job")
    store_report(spark, cl.model_trees(spark, model), "gbt_trees")
    return scored


def gbt_model_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned boosted trees as readable text, one row per tree, for inspection after training."""
    model, _ = train_classifier(spark, tables_dir)
    return cl.model_trees(spark, model)


# Reference SQL (DuckDB dialect): labels numbered by falling frequency, ties by label text.
LABEL_INDEX_SQL = """
WITH samples AS (
  SELECT CAST(CAST(split_part(trim(value, ' ' || chr(9) || chr(13) || chr(10)), ' ', 1) AS DOUBLE) AS VARCHAR)
         AS label_text
  FROM training_lines
  WHERE trim(value, ' ' || chr(9) || chr(13) || chr(10)) <> ''
    AND NOT starts_with(trim(value, ' ' || chr(9) || chr(13) || chr(10)), '#')
)
SELECT label_text, count(*) AS samples,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label_text) - 1 AS DOUBLE) AS "index"
FROM samples
GROUP BY label_text
"""

# LIBSVM sample lines parsed into zero-based indices and values.
_SAMPLES_CTE = """
WITH t AS (
  SELECT path, line_no, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS text FROM training_lines
), tokens AS (
  SELECT path, line_no, regexp_split_to_array(text, '[ \\t]+') AS tok FROM t
  WHERE text <> '' AND NOT starts_with(text, '#')
), samples AS (
  SELECT path, line_no, CAST(tok[1] AS DOUBLE) AS label,
         list_transform(tok[2:], lambda p: CAST(split_part(p, ':', 1) AS INTEGER) - 1) AS indices,
         list_transform(tok[2:], lambda p: CAST(split_part(p, ':', 2) AS DOUBLE)) AS "values"
  FROM tokens
)
"""

# Samples with the widest feature count over all lines.
TRAINING_INGEST_SQL = _SAMPLES_CTE + """
SELECT path, line_no, label,
       CAST((SELECT max(coalesce(list_max(indices) + 1, 0)) FROM samples) AS INTEGER) AS n_features,
       indices, "values"
FROM samples
"""

# Category index of each value of every feature with at most four distinct values.
FEATURE_CATEGORIES_SQL = _SAMPLES_CTE + """
, n AS (SELECT count(*) AS samples, max(coalesce(list_max(indices) + 1, 0)) AS width FROM samples),
explicit AS (
  SELECT unnest(indices) AS feature, unnest("values") AS value FROM samples
), features AS (
  SELECT unnest(range(0, (SELECT width FROM n))) AS feature
), present AS (
  SELECT feature, count(*) AS c FROM explicit GROUP BY feature
), vals AS (
  SELECT DISTINCT feature, value FROM explicit
  UNION
  SELECT f.feature, 0.0 FROM features f LEFT JOIN present p ON f.feature = p.feature
  WHERE coalesce(p.c, 0) < (SELECT samples FROM n)
), small AS (
  SELECT * FROM vals WHERE feature IN (SELECT feature FROM vals GROUP BY feature HAVING count(*) <= 4)
)
SELECT CAST(feature AS INTEGER) AS feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value <> 0.0, value) - 1 AS INTEGER) AS category
FROM small
"""
