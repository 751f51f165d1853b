"""Boosted-tree classification of LIBSVM samples with MLlib.

The pipeline numbers labels by falling frequency, re-codes features with at
most four distinct values as categories (both fitted on all samples), trains a
ten-round gradient-boosted tree classifier on about 70% of the samples and
scores the rest.  The hold-out is chosen by a seeded hash of each sample's
position, so it does not depend on labels, features or partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_CATEGORIES = 4


def with_features(samples: DataFrame) -> DataFrame:
    """Add ``features``: the sample as a vector of ``n_features`` values (absent = 0.0).

    Each sample's index-to-value map is built once (behind a one-element
    explode, so it is not re-built inside the per-feature lookup).
    """
    mapped = samples.select("*", F.explode(F.array(F.map_from_arrays("indices", "values"))).alias("_lookup"))
    dense = F.transform(
        F.sequence(F.lit(0), F.col("n_features") - 1),
        lambda i: F.coalesce(F.try_element_at(F.col("_lookup"), i), F.lit(0.0)),
    )
    return mapped.withColumn("features", array_to_vector(dense)).drop("_lookup")


def label_index_map(samples: DataFrame) -> DataFrame:
    """Labels numbered by falling frequency, ties by label text, as the label indexer does."""
    counts = samples.groupBy(F.col("label").cast("string").alias("label_text")).agg(
        F.count("*").alias("samples")
    )
    order = Window.orderBy(F.desc("samples"), F.asc("label_text"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def feature_category_maps(samples: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Category index of each value of every feature with at most ``max_categories`` values.

    Value 0.0 (also taken by every sample that omits the feature) gets category
    0 and the other values follow in ascending order.  Work is a shuffle of
    distinct ``(feature, value)`` pairs; only features that qualify are ranked.
    """
    n_samples = samples.select(F.count("*")).scalar()
    explicit = samples.select(F.explode(F.arrays_zip("indices", "values")).alias("p")).select(
        F.col("p.indices").alias("feature"), F.col("p.values").alias("value")
    )
    present = explicit.groupBy("feature", "value").agg(F.count("*").alias("n"))
    features = samples.agg(F.max("n_features").alias("n")).select(
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("feature")
    )
    explicit_total = present.groupBy("feature").agg(F.sum("n").alias("explicit"))
    zero = features.join(explicit_total, "feature", "left").where(
        F.coalesce(F.col("explicit"), F.lit(0)) < n_samples
    ).select("feature", F.lit(0.0).alias("value"))
    values = present.select("feature", "value").unionByName(zero).distinct()
    per_feature = values.groupBy("feature").agg(F.count("*").alias("k"))
    small = values.join(per_feature.where(F.col("k") <= max_categories), "feature")
    order = Window.partitionBy("feature").orderBy(F.col("value") != 0.0, F.col("value"))
    return small.select(
        F.col("feature").cast("int").alias("feature"),
        "value",
        (F.row_number().over(order) - 1).cast("int").alias("category"),
    )


def holdout_flag(seed: int, test_share: float = 0.3):
    """True for about ``test_share`` of samples, fixed by ``seed`` and each sample's position."""
    bucket = F.pmod(F.xxhash64(F.col("path"), F.col("line_no"), F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(round(test_share * 10_000)))


def fit_classifier(
    data: DataFrame, max_iter: int = 10, seed: int = 7, test_share: float = 0.3
) -> tuple[PipelineModel, DataFrame]:
    """Fit the indexers on all samples and the boosted trees on the training part.

    ``data`` holds ``path, line_no, label, features``.  Returns the fitted
    pipeline and the held-out samples.
    """
    labels = StringIndexer(inputCol="label", outputCol="indexedLabel").fit(data)
    features = VectorIndexer(
        inputCol="features", outputCol="indexedFeatures", maxCategories=MAX_CATEGORIES
    ).fit(data)
    gbt = GBTClassifier(
        labelCol="indexedLabel", featuresCol="indexedFeatures", maxIter=max_iter, seed=seed
    )
    decode = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=labels.labels)
    held_out = holdout_flag(seed, test_share)
    train = data.where(~held_out)
    test = data.where(held_out)
    model = Pipeline(stages=[labels, features, gbt, decode]).fit(train)
    return model, test


def predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Held-out samples with the model's ``prediction`` (a label index) and ``predictedLabel``,
    the predicted original label as text."""
    scored = model.transform(test)
    return scored.select("path", "line_no", "label", "prediction", "predictedLabel")


def test_error(scored: DataFrame) -> DataFrame:
    """One row: test rows, accuracy and test error ``1 - accuracy``."""
    hit = (F.col("label") == F.col("predictedLabel").cast("double")).cast("double")
    return scored.agg(F.count("*").alias("test_rows"), F.avg(hit).alias("accuracy")).withColumn(
        "test_error", F.lit(1.0) - F.col("accuracy")
    )


def model_trees(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The boosted trees of a fitted pipeline as readable text, one row per tree."""
    gbt = model.stages[2]
    rows = [
        (i, float(w), tree.numNodes, tree.depth, tree.toDebugString)
        for i, (tree, w) in enumerate(zip(gbt.trees, gbt.treeWeights))
    ]
    return spark.createDataFrame(
        rows, "tree int, weight double, nodes int, depth int, debug_string string"
    )
