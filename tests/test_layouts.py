"""Results that must not depend on files, time zones, partition settings or float rounding."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.functions.values import render_timestamp, utc_date
from tablewise.operators.ordering import with_positions
from tablewise.plans import census, evaluation, features, streams
from tablewise.sources import tables


@pytest.fixture
def setting(spark):
    """Change session settings for one test."""
    before = {}

    def change(name, value):
        before[name] = spark.conf.get(name)
        spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def test_positions_with_many_shuffle_partitions_and_a_hot_value(spark, setting):
    setting("spark.sql.shuffle.partitions", "2000")
    rows = spark.range(5000).withColumn("v", F.when(F.col("id") % 3 == 0, 7.0).otherwise((F.col("id") * 37 % 1000).cast("double")))
    found = with_positions(rows, F.col("v"), F.col("id")).coalesce(8).toPandas().sort_values(["v", "id"])
    assert found.position.tolist() == list(range(5000))


def test_days_and_texts_of_timestamps_are_in_utc(spark, setting):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    row = spark.range(1).select(F.timestamp_micros(F.lit(1_767_225_599_000_500)).alias("t")).select(render_timestamp(F.col("t")), utc_date(F.col("t")).cast("string")).first()
    assert row[:] == ("2025-12-31 23:59:59.000500", "2025-12-31")


def test_a_part_file_without_a_column_is_rejected_at_ingest(spark, sf001, tmp_path):
    rows = tables.read_table(spark, sf001, "census_people").coalesce(1)
    path = str(tmp_path / "census_people.parquet")
    rows.write.parquet(path)
    assert census.census_ingest(spark, str(tmp_path)).count() == census.census_ingest(spark, sf001).count()
    rows.limit(5).drop("N_feature_5").write.mode("append").parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        census.census_ingest(spark, str(tmp_path))


def test_streams_read_tables_of_several_files(spark, sf001, tmp_path):
    for name in ("batch_losses", "question_log"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    key = ["run_id", "epoch", "split", "task"]
    streamed = streams.training_monitor_stream(spark, str(tmp_path)).toPandas().sort_values(key, ignore_index=True)
    batch = evaluation.loss_history(spark, sf001).toPandas().sort_values(key, ignore_index=True)
    assert len(streamed) == len(batch) > 0 and np.allclose(streamed.loss, batch.loss, equal_nan=True)
    assert streams.question_intake_stream(spark, str(tmp_path)).count() == streams.question_intake_stream(spark, sf001).count()


def test_separability_matches_all_pairs(spark):
    draw = np.random.default_rng(4)
    points, labels = draw.normal(size=(60, 4)), [["a", "b", None, "c"][i % 4] if i else "alone" for i in range(60)]
    scores = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "row_id long, scores array<double>")
    targets = spark.createDataFrame([(i, label, 1) for i, label in enumerate(labels)], "row_id long, t string, one int")
    found = {(r["target"], r["k"]): r for r in features.separability(scores, targets, ["t", "one"], range(2, 5)).collect()}
    own = [i for i, label in enumerate(labels) if label]
    expected = {}
    for k in range(2, 5):
        distance = ((points[:, None, :k] - points[None, :, :k]) ** 2).sum(2)
        values = []
        for i in own:
            means = {c: [distance[i, j] for j in own if labels[j] == c and j != i] for c in set(labels) - {None}}
            a, b = np.mean(means[labels[i]] or [0]), min(np.mean(d) for c, d in means.items() if c != labels[i])
            values.append((b - a) / max(a, b) if means[labels[i]] else 0)
        expected[k] = np.mean(values)
        assert found["t", k]["silhouette"] == pytest.approx(expected[k]) and found["one", k]["silhouette"] == 0
    assert [k for k in range(2, 5) if found["t", k]["is_best"]] == [max(expected, key=expected.get)]
