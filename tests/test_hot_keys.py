"""Joins whose key may be hot give the plain join's rows and spread each key over many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeflows.operators.common import join_hot_keys
from tests.conftest import normalized_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_the_plain_join(spark, how):
    rows = spark.range(500).select(F.when(F.col("id") % 50 > 0, F.when(F.col("id") < 400, 1).otherwise(F.col("id"))).alias("k"), "id")
    lookup = spark.createDataFrame([(1, "hot"), (1, "twice"), (401, "rare"), (None, "never")], "k long, name string")
    found = join_hot_keys(rows, lookup, "k", ["id"], how)
    assert found.columns == ["k", "id", "name"]
    assert normalized_rows(found.collect()) == normalized_rows(rows.join(lookup, "k", how).collect())


def test_a_hot_key_is_spread(spark):
    rows = spark.range(1000).select(F.lit(1).alias("k"), "id")
    lookup = spark.createDataFrame([(1, "hot")], "k int, name string").hint("merge")
    held = join_hot_keys(rows, lookup, "k", ["id"]).groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert held.count() > 4
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_copies_of_a_large_lookup_are_not_broadcast(spark):
    rows = spark.range(100_000).select((F.col("id") % 5_000).alias("k"), "id")
    lookup = spark.range(5_000).withColumnRenamed("id", "k").withColumn("name", F.col("k") + 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # one copy is below it, all together are above
    try:
        plan = join_hot_keys(rows, lookup, "k", ["id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
