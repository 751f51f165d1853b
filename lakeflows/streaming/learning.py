"""A binary classifier that keeps learning from a stream of labelled samples.

The model is the regularised least-squares fit of the labels.  It follows from sums over
the samples (products of features with each other and with the label), so learning from
more samples only adds to the sums, in any grouping, and nothing is read twice.  The sums
take the square of the number of features; keep that to a few thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflows.sinks import write_parquet
from lakeflows.sources.libsvm import parse_libsvm_lines
from lakeflows.streaming.jobs import read_batches, start_batches, write_batch

MODEL = "samples bigint, features int, products array<double>, batch_id bigint"
SCORED = "path string, line_no bigint, position bigint, label double, model_samples bigint, prediction double, batch_id bigint"


def _with_position(samples: DataFrame, before: int) -> DataFrame:
    """Number samples by path, then line_no, after the ``before`` earlier ones; files are numbered side by side."""
    files = samples.groupBy("path").agg(F.count("*").alias("n"))
    ahead = files.select("path", (F.sum("n").over(Window.orderBy("path")) - F.col("n") + before).alias("ahead"))
    place = F.row_number().over(Window.partitionBy("path").orderBy("line_no"))
    return samples.withColumn("position", place).join(F.broadcast(ahead), "path").withColumn("position", F.col("position") + F.col("ahead")).drop("ahead")


def _products(samples: DataFrame, features: int) -> np.ndarray:
    """Sums of products over the samples, as a square matrix over (1, features, label).

    Each task adds up its samples; only one matrix a task is brought together.
    """
    size = features + 2

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = np.zeros((len(batch), size))
            rows[:, 0] = 1
            for row, (indices, values) in zip(rows, zip(batch["indices"], batch["values"])):
                row[np.asarray(indices, int) + 1] = values
            rows[:, -1] = 2 * batch["label"] - 1
            total += rows.T @ rows
        yield pd.DataFrame({"at": range(size), "sums": list(total)})

    sums = samples.select("label", "indices", "values").mapInPandas(add, "at int, sums array<double>")
    added = sums.select("at", F.posexplode("sums").alias("column", "value")).groupBy("at", "column").agg(F.sum("value").alias("value"))
    table = added.toPandas()
    total = np.zeros((size, size))
    total[table["at"], table["column"]] = table["value"]
    return total


def _grown(products: np.ndarray, features: int) -> np.ndarray:
    """The sums with room for more features, which earlier samples had at 0."""
    old = len(products) - 2
    at = np.r_[0 : old + 1, features + 1]
    grown = np.zeros((features + 2, features + 2))
    grown[np.ix_(at, at)] = products
    return grown


def _weights(products: np.ndarray) -> list[float]:
    """Constant and weight of each feature; features are penalised alike, whatever their scale."""
    inner = products[:-1, :-1]
    return np.linalg.solve(inner + np.diag(inner.diagonal() * 0.01 + 1e-9), products[:-1, -1]).tolist()


def start_continuous_classifier(lines: DataFrame, table: str, checkpoint: str, warm_up: int = 100, **trigger) -> StreamingQuery:
    """Score every LIBSVM sample with the model so far, then learn from it.

    Files arrive in path order.  The first ``warm_up`` samples are only learned from.  A
    micro-batch is taken in steps, none longer than all samples before it, so the scoring
    model knows at least half of the earlier samples however many files a batch has.
    ``<table>_model`` keeps the sums after each batch; a restart or replay goes on from
    those of the batch before.
    """
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        known, features, products = 0, 0, np.zeros((2, 2))
        if batch_id:
            last = read_batches(spark, f"{table}_model", MODEL).where(F.col("batch_id") == batch_id - 1).first()
            known, features, products = last.samples, last.features, np.reshape(last.products, (last.features + 2, -1))
        samples = _with_position(parse_libsvm_lines(batch), known).persist()
        total, widest = samples.agg(F.count("*"), F.coalesce(F.max("n_features"), F.lit(0))).first()
        if widest > features:
            products, features = _grown(products, widest), widest
        end, scored = known + total, None
        while known < end:
            upto = min(warm_up if known < warm_up else 2 * known, end)
            step = samples.where(F.col("position").between(known + 1, upto))
            if known >= warm_up:
                constant, *weights = _weights(products)
                weight = F.lit(weights).cast("array<double>")
                terms = F.zip_with("indices", "values", lambda at, value: value * F.get(weight, at))
                value = F.aggregate(terms, F.lit(constant), lambda total, term: total + term)
                found = step.select("path", "line_no", "position", "label", F.lit(known).cast("bigint").alias("model_samples"), (value > 0).cast("double").alias("prediction"))
                scored = found if scored is None else scored.union(found)
            products, known = products + _products(step, features), upto
        if scored is None:
            # a file without rows, so that the table exists also where empty folders are not kept
            write_parquet(spark.createDataFrame([], SCORED).drop("batch_id"), f"{table}/batch_id={batch_id}", "overwrite")
        else:
            write_batch(scored, batch_id, table)
        model = spark.createDataFrame([(known, features, products.ravel().tolist())], "samples bigint, features int, products array<double>")
        write_batch(model, batch_id, f"{table}_model")
        samples.unpersist()

    return start_batches(lines, handle, checkpoint, **trigger)
