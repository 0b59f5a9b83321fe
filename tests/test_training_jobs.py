"""The training jobs against what any useful model must reach on the validation rows."""

from __future__ import annotations

import numpy as np
import pytest
from tablewise.plans import training as plans


@pytest.fixture(scope="module")
def held_out(spark, sf001):
    """The validation rows of the jobs that predict the nine derived targets, and the training rows."""
    rows = plans._nine_target_rows(spark, sf001).toPandas().set_index("row_id")
    return rows[rows.part == "val"], rows[rows.part == "train"]


def majority(values) -> float:
    return values.value_counts(normalize=True).max()


def test_binary_heads_reach_the_majority_share(spark, sf001, held_out):
    found = plans.train_binary_heads(spark, sf001).toPandas()
    assert (found.predicted == (found.logit > 0)).all()
    for task in plans.BINARY:
        own, label = found[found.task == task].set_index("row_id"), held_out[0][task].dropna()
        assert sorted(own.index) == sorted(held_out[0].index)
        assert (own.predicted[label.index] == label).mean() >= majority(label)


def test_regression_heads_beat_the_training_mean(spark, sf01):
    rows = plans._nine_target_rows(spark, sf01).toPandas().set_index("row_id")
    held_out = rows[rows.part == "val"], rows[rows.part == "train"]
    found = plans.train_regression_heads(spark, sf01).toPandas()
    for task in plans.REGRESSION:
        own, label = found[found.task == task].set_index("row_id").predicted, held_out[0][task].dropna()
        assert ((own[label.index] - label) ** 2).mean() < ((held_out[1][task].mean() - label) ** 2).mean()


def test_class_heads_reach_the_majority_share(spark, sf001, held_out):
    found = plans.train_multiclass_heads(spark, sf001).toPandas()
    assert (found.predicted == found.logits.map(np.argmax)).all()
    for task in plans.MULTICLASS:
        own, label = found[found.task == task].set_index("row_id").predicted, held_out[0][task].dropna()
        classes = sorted(held_out[1][task].dropna().astype(str).unique())
        assert (own[label.index].map(dict(enumerate(classes))) == label.astype(str)).mean() >= majority(label)


def test_multitask_jobs_report_every_metric(spark, sf001):
    kinds = {"target_col": {"accuracy", "auc", "f1", "loss"}, "is_senior": {"accuracy", "auc", "f1", "loss"}, "education_years": {"mse", "mae", "rmse", "loss"}, "work_sector": {"accuracy", "f1", "loss"}, "total": {"loss"}}
    expected = {(task, metric) for task, metrics in kinds.items() for metric in metrics}
    shared = {(r["task"], r["metric"]): r["value"] for r in plans.multitask_run(spark, sf001).collect()}
    assert shared.keys() == expected and min(shared["target_col", "accuracy"], shared["is_senior", "accuracy"]) >= 50
    attention = {(r["split"], r["task"], r["metric"]): r["value"] for r in plans.multitask_attention_run(spark, sf001).collect()}
    assert attention.keys() == {(split, *key) for split in ("val", "test") for key in expected}


def test_enhanced_run_covers_nine_targets(spark, sf001):
    found = plans.enhanced_analysis_run(spark, sf001).toPandas()
    assert {m: set(rows.task) for m, rows in found.groupby("model")} == {"binary": set(plans.BINARY), "regression": set(plans.REGRESSION), "multiclass": set(plans.MULTICLASS)}
    assert found.value[found.metric == "accuracy"].between(0, 100).all() and (found.value[found.metric == "mse"] > 0).all()


def test_feature_sets_are_compared_side_by_side(spark, sf001):
    found = plans.compare_feature_sets(spark, sf001).toPandas()
    assert {(r.feature_set, r.metric, r.n_features) for r in found.itertuples()} == {(name, metric, n) for name, n in (("original", 14), ("pca", 10)) for metric in ("accuracy", "auc", "f1", "loss")}
