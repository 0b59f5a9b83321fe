"""Metrics per group of people, the value of single inputs, and the parts of the PCA report."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.operators import metrics, pca
from tablewise.plans import catalog, evaluation, features
from tablewise.plans import training as training_jobs
from tablewise.plans.census import census

KEY = ["run_id", "split", "task", "metric"]


def test_bias_report_agrees_with_the_evaluation(spark, sf001):
    report = evaluation.bias_report(spark, sf001).toPandas()
    assert not report.duplicated(["attribute", "group_value", *KEY]).any()
    whole = metrics.evaluate_tasks(evaluation.scores(spark, sf001)).toPandas().set_index(KEY)["value"]
    known = report[report.metric != "positive_rate"].drop_duplicates(KEY).set_index(KEY)["overall"]
    assert np.allclose(known, whole[known.index], equal_nan=True)
    assert len(known) == (whole.index.get_level_values("task") != "total").sum()
    counts = report.groupby(["attribute", *KEY]).n.sum().unstack("attribute")
    assert (counts.iloc[:, 0] == counts.iloc[:, 1]).all()
    women = census(spark, sf001).where("lower(trim(C_feature_6)) = 'female'").select("row_id")
    alone = metrics.evaluate_tasks(evaluation.scores(spark, sf001).join(women, "row_id")).where("task != 'total'").toPandas().set_index(KEY)["value"]
    group = report[(report.group_value == "female") & (report.metric != "positive_rate")].set_index(KEY)["value"]
    assert len(group) == len(alone) and np.allclose(group, alone[group.index], equal_nan=True)


def test_people_without_a_value_form_one_group(spark):
    scores = spark.createDataFrame(
        [(i, "r", "test", "t", "binary", float(i % 2), [1.0 if i < 3 else -1.0]) for i in range(6)],
        "row_id long, run_id string, split string, task string, task_type string, label double, outputs array<double>",
    )
    people = spark.createDataFrame([(0, " A"), (1, "a "), (2, None), (3, " "), (4, "b")], "row_id long, kind string")
    found = evaluation.measure_groups(scores, people, ["kind"]).where("metric = 'positive_rate'").collect()
    assert {r["group_value"]: (r["n"], r["value"], r["overall"]) for r in found} == {"a": (2, 1, 0.5), None: (3, pytest.approx(1 / 3), 0.5), "b": (1, 0, 0.5)}


def test_feature_importance_ranks_the_catalogued_features(spark, sf001):
    found = training_jobs.feature_importance(spark, sf001).toPandas()
    features_ = [r for r in catalog.census_catalog_rows(spark, sf001) if r["purpose"] == "feature" and r["semantic_type"] in ("numerical", "categorical")]
    assert set(found.column_name) == {r["column_name"] for r in features_}
    assert found["rank"].tolist() == list(range(1, len(found) + 1))
    assert np.allclose(found.importance, found.baseline_accuracy - found.shuffled_accuracy)
    assert found.importance.is_monotonic_decreasing
    test = census(spark, sf001).where("split = 'test' and target_col is not null")
    share = test.agg(F.avg("target_col")).first()[0]
    assert found.baseline_accuracy.nunique() == 1 and found.baseline_accuracy[0] >= max(share, 1 - share) - 1e-9


def test_pca_fit_with_missing_values_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x, hot = rng.normal(5, 2, 300), rng.integers(0, 3, 300)
    rows = [(None if i % 50 == 0 else float("nan") if i % 50 == 1 else float(v), [int(h)] if i % 7 else []) for i, (v, h) in enumerate(zip(x, hot))]
    known = np.array([v for v, _ in rows if v is not None and v == v])
    wide = np.zeros((300, 4))
    wide[:, 0] = [0 if v is None or v != v else v - known.mean() for v, _ in rows]
    for i, (_, on) in enumerate(rows):
        wide[i, [1 + h for h in on]] = 1
    share = wide[:, 1:].mean(axis=0)
    scaler = [("x", known.mean(), known.std())] + [(f"h{i}", p, (p * (1 - p)) ** 0.5) for i, p in enumerate(share)]
    z = (wide - np.array([0, *share])) / np.array([s for *_, s in scaler])
    df = spark.createDataFrame(rows, "x double, hot array<int>").repartition(5)
    fit = pca.fit_pca(df, ["x"], "hot", [f for f, *_ in scaler], scaler)
    assert fit.n_rows == 300
    assert np.allclose(fit.eigenvalues, np.sort(np.linalg.eigvalsh(z.T @ z / 300))[::-1])


def test_pca_report_and_grid_agree_with_the_single_jobs(spark, sf001):
    report = features.pca_report(spark, sf001).toPandas().set_index(["section", "item"])["value"]
    thresholds = features.components_for_variance(spark, sf001).toPandas()
    ratio = features.pca_variance(spark, sf001).toPandas().sort_values("component").cumulative_ratio.to_numpy()
    for t, fewest in zip(thresholds.threshold, thresholds.components):
        reached = np.flatnonzero(ratio >= t - 1e-9)
        assert (fewest == reached[0] + 1) if len(reached) else np.isnan(fewest)
        assert np.array_equal([report["thresholds", f"{t:.2f}"]], [fewest], equal_nan=True)
    grid = features.pca_target_grid(spark, sf001).toPandas()
    assert grid[["cell_x", "cell_y"]].stack().between(1, 20).all()
    people = census(spark, sf001).count()
    assert report["features", "rows"] == people
    assert grid[grid.target == "work_sector"].n.sum() == people
    assert (grid.groupby("target").size() == report["grid"][sorted(grid.target.unique())]).all()
