"""Boosted-tree classifier: hold-out share, accuracy law, tree count, label decoding."""

from __future__ import annotations


from lakeflows.operators import classification as cl
from lakeflows.plans import classification as plans
from tests.conftest import tables


def test_holdout_accuracy_beats_the_majority_label(spark, data_root):
    tables_dir = tables(data_root, "0.1")
    model, test = plans.train_classifier(spark, tables_dir)
    scored = cl.predictions(model, test)
    n_samples = plans.training_ingest(spark, tables_dir).count()
    rows = scored.collect()
    assert 0.27 <= len(rows) / n_samples <= 0.33
    assert len(rows) >= 1000
    labels = [r.label for r in rows]
    majority = max(labels.count(v) for v in set(labels)) / len(labels)
    error = cl.test_error(scored).first()
    assert error.accuracy >= majority + 0.1
    assert abs(error.test_error - (1 - error.accuracy)) < 1e-12
    assert {r.predictedLabel for r in rows} <= {"0.0", "1.0"}
    assert len(model.stages[2].trees) == 10


def test_holdout_is_stable_across_runs_and_partitionings(spark, data_root):
    samples = plans.training_ingest(spark, tables(data_root, "0.01"))
    flag = cl.holdout_flag(7)
    a = {(r.path, r.line_no) for r in samples.where(flag).collect()}
    b = {(r.path, r.line_no) for r in samples.repartition(5).where(flag).collect()}
    assert a == b and len(a) > 0


def test_model_trees_are_readable(spark, data_root):
    trees = plans.gbt_model_trees(spark, tables(data_root, "0.01")).collect()
    assert len(trees) == 10
    assert all(t.debug_string and t.nodes >= 1 for t in trees)
    assert trees[0].weight == 1.0
