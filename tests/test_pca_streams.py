"""PCA against NumPy, and the streaming jobs against their batch equivalents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablewise.operators import metrics
from tablewise.plans import evaluation, features, streams
from tablewise.sources.tables import read_table
from tablewise.streaming import monitors


def _sorted(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_pca_matches_numpy(spark, sf001):
    z = np.array([r["z"] for r in features.standardize(spark, sf001).collect()])
    assert np.abs(z.mean(axis=0)).max() < 1e-9
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    pv = features.pca_variance(spark, sf001).toPandas().sort_values("component")
    assert np.allclose(pv.eigenvalue.values, vals[: len(pv)], atol=1e-9)
    assert (np.diff(pv.explained_ratio.values) <= 1e-12).all()
    scores = np.array([r["scores"] for r in features.pca_project(spark, sf001).collect()])
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(scores.var(axis=0), vals[:10], atol=1e-8)
    cov = np.cov(scores.T, bias=True)
    assert np.abs(cov - np.diag(np.diag(cov))).max() < 1e-8


def test_top_loadings_signs_and_clusters(spark, sf001):
    tl = features.top_loadings(spark, sf001).toPandas()
    first = tl[tl["rank"] == 1]
    assert (first.loading > 0).all()
    cl = features.cluster_features(spark, sf001).toPandas().sort_values("pos")
    assert set(cl.cluster) <= set(range(5))
    firsts = cl.groupby("cluster").pos.min().sort_values()
    assert list(firsts.index) == sorted(firsts.index)


def test_anomaly_share(spark, sf001):
    a = features.pca_anomalies(spark, sf001).toPandas()
    assert a.is_anomaly.mean() <= 0.05 + 1e-9
    b = features.approx_pca_anomalies(spark, sf001).toPandas()
    assert abs(a.is_anomaly.mean() - b.is_anomaly.mean()) <= 0.01


def test_training_monitor_equals_batch(spark, sf001):
    s = _sorted(streams.training_monitor_stream(spark, sf001), ["run_id", "epoch", "split", "task"])
    b = _sorted(evaluation.loss_history(spark, sf001), ["run_id", "epoch", "split", "task"])
    assert len(s) == len(b)
    assert np.allclose(s.loss.values, b.loss.values, equal_nan=True)
    assert (s.n.values == b.n.values).all()


def test_score_monitor_equals_batch(spark, sf001):
    key = ["run_id", "split", "task", "metric"]
    s = _sorted(streams.score_monitor_stream(spark, sf001), key)
    b = _sorted(metrics.evaluate_tasks(evaluation.scores(spark, sf001)), key)
    assert s[key].equals(b[key])
    assert np.allclose(s.value.values, b.value.values)


def test_stream_restart_neither_loses_nor_doubles(spark, sf001, tmp_path):
    from tablewise.streaming import monitors

    out, ckpt = str(tmp_path / "q"), str(tmp_path / "ck")
    monitors.run_available(monitors.start_question_intake(spark, sf001, out, ckpt))
    first = spark.read.parquet(out).count()
    monitors.run_available(monitors.start_question_intake(spark, sf001, out, ckpt))
    again = spark.read.parquet(out)
    assert again.count() == first
    assert again.select("question_id").distinct().count() == first


def test_monitor_takes_up_files_that_arrive_while_it_is_stopped(spark, sf001, tmp_path):
    """The second delivery brings new scores of known runs and repeats some of the first."""
    from tablewise.streaming import monitors

    log = read_table(spark, sf001, "score_log")
    late = F.pmod(F.xxhash64("score_id"), F.lit(3)) == 0
    again = F.pmod(F.xxhash64("score_id"), F.lit(3)) == 1
    folder, out, ckpt = str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    key = ["run_id", "split", "task", "metric"]
    for delivery in (log.where(~late), log.where(late | again)):
        delivery.coalesce(2).write.mode("append").parquet(f"{folder}/score_log.parquet")
        monitors.run_available(monitors.start_score_monitor(spark, folder, out, ckpt))
        so_far = read_table(spark, folder, "score_log").dropDuplicates(["score_id"])
        s = _sorted(spark.read.parquet(f"{out}/report").select(*key, "value"), key)
        b = _sorted(metrics.evaluate_tasks(so_far), key)
        assert s[key].equals(b[key])
        assert np.allclose(s.value.values, b.value.values)


def test_run_reports_read_rows_whose_copies_are_already_dropped(spark, sf001, tmp_path):
    plans = []

    def report(log):
        plans.append(log._jdf.queryExecution().executedPlan().toString())
        return metrics.accuracy(metrics.predict(log))

    monitors.run_available(monitors.start_run_monitor(spark, sf001, "score_log", "score_id", str(tmp_path / "out"), str(tmp_path / "checkpoint"), report))
    assert plans and not any("Exchange" in plan or "Aggregate" in plan for plan in plans)
    scores = spark.read.parquet(f"{sf001}/score_log.parquet").dropDuplicates(["score_id"])
    expected = metrics.accuracy(metrics.predict(scores)).agg({"n": "sum"}).first()[0]
    assert spark.read.parquet(str(tmp_path / "out" / "report")).agg({"n": "sum"}).first()[0] == expected
