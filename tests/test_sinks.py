"""Sinks: bulk index files, CSV, tuple lines and partition replacement, read back."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeflows.plans import pageviews as pv_plans
from lakeflows.sinks import write_bulk_files, write_csv, write_parquet, write_tuple_lines
from lakeflows.sinks.files import in_one_partition
from tests.conftest import tables


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="sink-"), name)


def read_parts(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    return lines


def test_bulk_files_pair_actions_with_documents(spark):
    # Documents made up for the test.
    docs = spark.createDataFrame([("a#1", '{"x": 1}'), ("a#2", '{"y": "z", "n": null}')], "doc_id string, doc string")
    plain, keyed = fresh("plain"), fresh("keyed")
    write_bulk_files(docs, plain, "metrics_index/metrics")
    write_bulk_files(docs, keyed, "metrics_index/metrics", doc_id="doc_id")
    lines = read_parts(plain)
    assert len(lines) == 4
    actions, bodies = lines[0::2], lines[1::2]
    assert all(json.loads(a) == {"index": {"_index": "metrics_index"}} for a in actions)
    assert sorted(bodies, key=len) == ['{"x": 1}', '{"y": "z", "n": null}']
    keyed_lines = read_parts(keyed)
    ids = sorted(json.loads(a)["index"]["_id"] for a in keyed_lines[0::2])
    assert ids == ["a#1", "a#2"]


def test_csv_export_is_one_file_with_a_header(spark):
    # Rows made up for the test, with a comma, quotes and a null.
    df = spark.createDataFrame([(1, 'Say "Hi", Joe'), (2, None)], "id int, text string").repartition(3)
    out = fresh("csv")
    write_csv(df, out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    back = spark.read.option("header", True).option("escape", '"').schema("id int, text string").csv(out)
    assert sorted(back.collect(), key=lambda r: r.id) == [(1, 'Say "Hi", Joe'), (2, None)]
    with pytest.raises(Exception):
        write_csv(df, out)


def test_rows_reach_one_partition_in_few_blocks(spark):
    # Rows made up for the test.
    df = spark.range(0, 30_000, 1, 3).selectExpr("id", "if(id % 3 = 0, null, concat(' q', id % 50)) AS text", "timestamp_micros(id) AS at")
    for block_bytes in (1, 32 << 20):
        together = in_one_partition(df, block_bytes)
        assert together.schema == df.schema
        assert together.groupBy(F.spark_partition_id()).count().count() == 1
        assert sorted(together.collect()) == sorted(df.collect())
    plan = in_one_partition(df)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" in plan and "block" in plan.split("Exchange SinglePartition")[1]


def test_tuple_lines_and_parquet_refuse_existing_paths(spark):
    df = spark.createDataFrame([(1, 3.542615227517951)], "id int, distance double")
    out = fresh("text")
    write_tuple_lines(df, ["id", "distance"], out)
    assert read_parts(out) == ["(1,3.542615227517951)"]
    with pytest.raises(Exception):
        write_tuple_lines(df, ["id", "distance"], out)
    pq = fresh("pq")
    write_parquet(df, pq)
    with pytest.raises(Exception):
        write_parquet(df, pq)


def test_reloading_a_dump_file_replaces_its_rows(spark, data_root):
    tables_dir = tables(data_root, "0.001")
    table = fresh("pageviews")
    first = pv_plans.load_pageviews(spark, tables_dir, table).count()
    rejected = pv_plans.read_pageview_rejects(spark, table).count()
    pv_plans.load_pageviews(spark, tables_dir, table)
    assert pv_plans.read_pageviews(spark, table).count() == first
    assert pv_plans.read_pageview_rejects(spark, table).count() == rejected
    one_file = spark.read.parquet(f"{tables_dir}/pageview_lines.parquet").where(
        F.col("path").contains("processed-2015-01/")
    )
    reload_dir = tempfile.mkdtemp(prefix="reload-")
    one_file.write.parquet(os.path.join(reload_dir, "pageview_lines.parquet"))
    pv_plans.load_pageviews(spark, reload_dir, table)
    assert pv_plans.read_pageviews(spark, table).count() == first
    assert pv_plans.read_pageview_rejects(spark, table).count() == rejected
