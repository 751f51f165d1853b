"""LIBSVM samples: ``label index:value ...`` with one-based ascending indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PAIR = r"\A[0-9]+:[^:\s]+\z"
_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM files with Spark's reader as ``label, features``.

    Giving ``num_features`` saves the pass that finds the largest index.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def parse_libsvm_lines(lines: DataFrame) -> DataFrame:
    """Parse a line table of LIBSVM files.

    Blank lines and lines starting with ``#`` are skipped.  Returns ``path,
    line_no, label, n_features, indices, values`` with zero-based indices and
    ``n_features`` the largest one-based index over all samples.  A line that
    does not follow the format fails the job.
    """
    text = F.btrim(F.col("value"), F.lit(" \t\r\n"))
    samples = lines.select("path", "line_no", text.alias("text")).where(
        (F.col("text") != "") & ~F.col("text").startswith("#")
    )
    tokens = F.split(F.col("text"), "[ \t]+")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    label_text = F.get(tokens, 0)
    positions = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    well_formed = (
        label_text.rlike(_NUMBER)
        & F.forall(pairs, lambda p: p.rlike(_PAIR) & F.substring_index(p, ":", -1).rlike(_NUMBER))
        & F.forall(positions, lambda i: i >= 1)
        & (positions == F.array_sort(F.array_distinct(positions)))
    )
    place = F.concat(F.lit("malformed LIBSVM line: "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"))
    # The check is a filter, so it also runs where the label is not asked for.
    checked = samples.where(F.when(F.coalesce(well_formed, F.lit(False)), True).otherwise(F.raise_error(place).cast("boolean")))
    parsed = checked.select(
        "path",
        "line_no",
        label_text.cast("double").alias("label"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", 1).cast("int") - 1).alias("indices"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", -1).cast("double")).alias("values"),
    )
    widest = parsed.select(F.max(F.coalesce(F.array_max("indices") + 1, F.lit(0)))).scalar()
    return parsed.select(
        "path", "line_no", "label", widest.cast("int").alias("n_features"), "indices", "values"
    )
