"""Operators on small frames built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablewise.operators import metrics, profile, quality, stats, transforms
from tablewise.operators.ordering import with_positions


def test_positions_match_pandas_with_hot_value_and_nulls(spark):
    df = spark.range(0, 3000).withColumn(
        "v",
        F.when(F.col("id") % 3 == 0, F.lit(0.0))
        .when(F.col("id") % 11 == 0, F.lit(None))
        .when(F.col("id") % 13 == 0, F.lit(float("nan")))
        .otherwise((F.col("id") % 97).cast("double")),
    ).withColumn("g", F.col("id") % 2)
    got = with_positions(df, F.col("v"), F.col("id"), group_cols=["g"], descending=True).toPandas()
    exp = df.toPandas()
    exp["miss"] = exp.v.isna()
    exp = exp.sort_values(["g", "miss", "v", "id"], ascending=[True, True, False, True])
    exp["want"] = exp.groupby("g").cumcount()
    m = got.merge(exp[["id", "want"]], on="id")
    assert len(m) == 3000
    assert (m.position == m.want).all()


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).withColumn("v", (F.col("id") * 7919 % 101).cast("double"))
    a = with_positions(df.repartition(1), F.col("v"), F.col("id")).toPandas().sort_values("id")
    b = with_positions(df.repartition(7), F.col("v"), F.col("id")).toPandas().sort_values("id")
    assert list(a.position) == list(b.position)


def test_noise_bounds(spark):
    n = 20000
    df = spark.range(0, n).withColumn("age", F.lit(40.0))
    out = df.select(transforms.add_gaussian_noise(F.col("age"), 3.0, F.col("id"), 42, "predicted_age").alias("x"),
                    transforms.add_gaussian_noise(F.col("age"), 0.8, F.col("id"), 42, "education_years").alias("y"))
    p = out.toPandas()
    e1, e2 = p.x - 40.0, p.y - 40.0
    assert abs(e1.mean()) < 4 * 3 / math.sqrt(n)
    assert abs(e1.std(ddof=0) - 3) < 0.15
    assert abs(e2.std(ddof=0) - 0.8) < 0.04
    assert abs(np.corrcoef(e1, e2)[0, 1]) < 4 / math.sqrt(n)


def test_bins_and_maps_edges(spark):
    ages = [0.0, 25.0, 50.0, 100.0, 101.0, None, float("nan"), -1.0]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = df.select(transforms.bucketize(F.col("age"), transforms.AGE_GROUP_EDGES, transforms.AGE_GROUP_LABELS).alias("g")).toPandas().g.tolist()
    assert got == [None, "Young", "Middle", "Elderly", None, None, None, None]
    edu = spark.createDataFrame([("Bachelors",), (" Bachelors",), (None,), ("Doctorate",)], "e string")
    m = edu.select(transforms.map_values(F.col("e"), transforms.WORK_SECTOR, "Other").alias("s")).toPandas().s.tolist()
    assert m == ["Professional", "Other", "Other", "Research"]


def test_minmax_constant_column_scores_zero(spark):
    df = spark.createDataFrame([(1, 5.0, 0.0), (2, 5.0, 0.0), (3, None, 0.0)], "row_id int, a double, b double")
    out = transforms.minmax_score(df, ["a", "b"], "s").orderBy("row_id").toPandas().s.tolist()
    assert out[:2] == [0.0, 0.0] and (out[2] is None or math.isnan(out[2]))


def test_five_row_metadata_sample(spark):
    rows = [(39, "State-gov", "Bachelors", 13, "<=50K"), (50, "Self-emp-not-inc", "Bachelors", 13, "<=50K"),
            (38, "Private", "HS-grad", 9, "<=50K"), (53, "Private", "11th", 7, "<=50K"),
            (28, "Private", "Bachelors", 13, "<=50K")]
    df = spark.createDataFrame(rows, "age bigint, workclass string, education string, education_num bigint, income string")
    df = df.withColumn("pos", F.monotonically_increasing_id())
    cat = {r["column_name"]: r for r in profile.infer_catalog(df.drop("pos").withColumn("k", F.lit(1)), ["k"]).collect()}
    assert cat["age"]["semantic_type"] == "numerical"
    assert (cat["age"]["range_min"], cat["age"]["range_max"]) == (28.0, 53.0)
    assert cat["age"]["description"] == "Auto-detected numerical column ranging from 28 to 53"
    assert cat["education_num"]["range_min"] == 7.0
    for c in ("workclass", "education", "income"):
        assert cat[c]["semantic_type"] == "text"
    assert all(cat[c]["purpose"] == "feature" for c in ("age", "workclass", "education", "education_num", "income"))


def test_preview_and_profile_laws(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.5), (2, "b", None), (3, None, float("nan")), (4, "a", 2.0), (4, "a", 2.0)],
        "row_id bigint, s string, x double",
    )
    prof = {r["column_name"]: r for r in profile.profile_columns(df).collect()}
    assert prof["x"]["missing"] == 2 and prof["x"]["distinct_count"] == 2
    assert prof["s"]["missing"] == 1 and prof["s"]["distinct_count"] == 2
    assert prof["x"]["max_value"] == 2.0
    prev = {r["column_name"]: r for r in profile.preview_values(df, ["row_id"], exclude=("row_id",)).collect()}
    assert prev["x"]["preview"] == ["1.5", "2.0"]
    assert prev["s"]["first_values"] == ["a", "b", "a"]


def test_exact_quartiles_match_numpy(spark):
    vals = [0.0] * 50 + list(range(1, 51)) + [float("nan"), None]
    df = spark.createDataFrame([(i, v if v is None else float(v)) for i, v in enumerate(vals)], "k bigint, x double")
    q = stats.exact_quantiles(stats.numeric_long(df, ["x"], "k")).first()
    clean = np.array([v for v in vals if v is not None and not (isinstance(v, float) and math.isnan(v))], dtype=float)
    assert np.allclose([q["q0"], q["q1"], q["q2"]], np.quantile(clean, [0.25, 0.5, 0.75]))


def _scores(spark, labels, scores, task_type="binary"):
    rows = [("r", "t", "val", task_type, float(l), [float(s)]) for l, s in zip(labels, scores)]
    return spark.createDataFrame(rows, "run_id string, task string, split string, task_type string, label double, outputs array<double>")


def test_small_binary_metrics(spark):
    labels = [1, 1, 0, 0, 1, 0]
    probs = [0.9, 0.6, 0.6, 0.4, 0.3, 0.1]
    logits = [math.log(p / (1 - p)) for p in probs]
    df = _scores(spark, labels, logits)
    pred = metrics.predict(df)
    acc = metrics.accuracy(pred).first()
    assert round(acc["accuracy"], 2) == 66.67
    f1 = metrics.binary_f1(pred).first()
    assert round(f1["precision"], 4) == round(f1["recall"], 4) == round(f1["f1"], 4) == 0.6667
    auc = metrics.roc_auc(df.withColumn("score", F.col("outputs")[0])).first()
    assert round(auc["auc"], 4) == 0.7222


def test_auc_invariant_under_monotone_transform_and_absent_class(spark):
    df = _scores(spark, [1, 0, 1, 0, 1], [0.2, 0.1, 0.4, 0.4, 3.0]).withColumn("score", F.col("outputs")[0])
    a = metrics.roc_auc(df).first()["auc"]
    b = metrics.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3))).first()["auc"]
    assert a == b
    one = _scores(spark, [1, 1], [0.2, 0.3]).withColumn("score", F.col("outputs")[0])
    assert metrics.roc_auc(one).first()["auc"] == 0.5


def test_multiclass_f1_small(spark):
    labels, preds = [0, 1, 1, 2, 2], [0, 1, 2, 1, 2]
    rows = []
    for l, p in zip(labels, preds):
        out = [0.0, 0.0, 0.0]
        out[p] = 1.0
        rows.append(("r", "t", "val", "multiclass", float(l), out))
    df = spark.createDataFrame(rows, "run_id string, task string, split string, task_type string, label double, outputs array<double>")
    res = metrics.multiclass_f1(metrics.predict(df)).where(F.col("class_code").isNull()).first()
    assert round(res["macro_f1"], 4) == 0.6667
    assert res["ref_f1"] == 1.0


def test_loss_history_keeps_highest_attempt(spark):
    rows = [  # made-up trainer log: attempt 1 stops in epoch 2, attempt 2 redoes it
        ("r", 1, 1, "train", "a", 0, 10, 1.0), ("r", 1, 1, "train", "a", 1, 5, 4.0),
        ("r", 1, 2, "train", "a", 0, 10, 9.0),
        ("r", 2, 2, "train", "a", 0, 10, 0.5), ("r", 2, 2, "train", "a", 1, 5, 2.0),
    ]
    df = spark.createDataFrame(rows, "run_id string, attempt int, epoch int, split string, task string, batch_index int, n_rows int, loss double")
    h = {(r["epoch"], r["task"]): r for r in metrics.loss_history(df).collect()}
    assert h[(1, "a")]["n"] == 15 and abs(h[(1, "a")]["loss"] - 2.0) < 1e-12
    assert h[(2, "a")]["n"] == 15 and abs(h[(2, "a")]["loss"] - 1.0) < 1e-12
    assert h[(2, "total")]["loss"] == h[(2, "a")]["loss"]


def test_lint_names(spark):
    names = ["customerAge", "Customer-Phone", "CUST_ID", "x", "customer_income", "a_"]
    df = spark.createDataFrame(
        [("t", n, "a description long enough", "a business meaning long enough", "numerical", "int64") for n in names],
        "table_name string, column_name string, description string, business_meaning string, semantic_type string, data_type string",
    )
    ok = {r["column_name"]: r["name_ok"] for r in quality.lint_catalog(df).collect()}
    assert ok == {"customerAge": False, "Customer-Phone": False, "CUST_ID": False, "x": False,
                  "customer_income": True, "a_": False}


def test_row_rules(spark):
    df = spark.createDataFrame([(1, 30.0, "<=50K"), (2, 120.0, "x"), (3, None, None)], "k int, age double, income string")
    cat = [
        {"column_name": "age", "semantic_type": "numerical", "range_min": 16.0, "range_max": 100.0, "categories": None, "missing_allowed": False},
        {"column_name": "income", "semantic_type": "categorical", "range_min": None, "range_max": None, "categories": ["<=50K", ">50K"], "missing_allowed": True},
    ]
    got = {r["k"]: r["failed"] for r in quality.check_rows(df, cat).collect()}
    assert got == {1: [], 2: ["age:range", "income:category"], 3: ["age:missing"]}


def test_relative_year_bounds():
    from tablewise.operators.analytics import relative_year_bounds

    lo, hi = relative_year_bounds("both", dt.date(2026, 6, 1))
    assert (lo.year, hi.year) == (2025, 2026)
    lo, hi = relative_year_bounds("current", dt.date(2026, 6, 1))
    assert (lo.year, hi.year) == (2026, 2027)


def test_anomaly_threshold_one_to_twenty(spark):
    from tablewise.plans.features import flag_anomalies

    df = spark.createDataFrame([(i, float(i)) for i in range(1, 21)], "row_id bigint, centroid_sq_distance double")
    out = flag_anomalies(df).toPandas()
    assert abs(out.threshold.iloc[0] - 19.05) < 1e-9
    assert out.is_anomaly.sum() == 1
    assert pd.notna(out.threshold).all()


def test_declared_schema_rejects_a_changed_file(spark, tmp_path):
    import pytest as _pytest

    from tablewise.sources.tables import SchemaMismatch, read_table

    # A made-up census file whose age column arrives as text.
    bad = spark.createDataFrame([(1, "42")], "row_id bigint, N_feature_0 string")
    bad.write.parquet(str(tmp_path / "census_people.parquet"))
    with _pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "census_people")


def test_approximate_statistics_stay_within_bounds(spark, sf01):
    from tablewise.plans import catalog, census

    exact = {(r["column_name"], r["value"]): r for r in catalog.fit_census_stats(spark, sf01).collect()}
    approx = {(r["column_name"], r["value"]): r for r in catalog.approx_census_stats(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a["n"] == e["n"]
        if e["q25"] is not None:
            assert a["q25"] <= a["q50"] <= a["q75"]
    prof = {r["column_name"]: r for r in census.profile_census(spark, sf01).collect()}
    for r in census.approx_profile_census(spark, sf01).collect():
        d = prof[r["column_name"]]["distinct_count"]
        if d <= 100:
            assert r["distinct_approx"] == d
        else:
            assert abs(r["distinct_approx"] - d) <= 0.05 * d
        assert r["distinct_approx"] <= r["row_count"] - r["missing"]


def test_standardised_indicators_are_copied_in_stretches(spark):
    from tablewise.operators import encoding

    stats = [("n", 1.0, 2.0), ("a", 0.5, 0.5), ("b", 0.2, 0.4), ("c", 1.0, 0.0), ("d", 0.8, 0.4)]
    df = spark.createDataFrame([(1, 5.0, [0, 3]), (2, None, []), (3, 1.0, [1]), (4, 3.0, [0, 1, 2, 3])], "id int, n double, ix array<int>")
    out = df.select("id", encoding.standardize_expr(["n"], stats, df["ix"]).alias("z"))
    assert {r["id"]: [round(x, 9) for x in r["z"]] for r in out.collect()} == {
        1: [2.0, 1.0, -0.5, 0.0, 0.5], 2: [0.0, -1.0, -0.5, 0.0, -2.0], 3: [0.0, -1.0, 2.0, 0.0, -2.0], 4: [1.0, 1.0, 2.0, 0.0, 0.5],
    }
    # No search through the row's indicators for every feature.
    assert "array_contains" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_previews_put_only_the_first_rows_in_order(spark, monkeypatch):
    rows = [(i // 2, i % 2, f"v{(i * 7) % 40}" if i > 4 else None, float(i % 3) if i % 5 else float("nan")) for i in range(2000)]
    df = spark.createDataFrame(rows + [(None, 0, "none", 9.0)], "id long, turn int, name string, x double").repartition(4)
    ordered, long_form = [], profile.long_form

    def counted(df, fields, value, carry=()):
        if "_row_order" in carry:
            ordered.append(df.count())
        return long_form(df, fields, value, carry)

    monkeypatch.setattr(profile, "long_form", counted)
    found = {r["column_name"]: r for r in profile.preview_values(df, ["id", "turn"], exclude=("id", "turn")).collect()}
    assert sum(ordered) < 100
    names = ["none"] + [r[2] for r in rows if r[2]]
    assert found["name"]["n_distinct"] == 41 and found["name"]["truncated"]
    assert found["name"]["preview"] == names[:5] and found["name"]["first_values"] == names[:3]
    assert found["x"]["preview"] == ["9.0", "1.0", "2.0", "0.0"] and found["x"]["first_values"] == ["9.0", "1.0", "2.0"]
