"""Training jobs: multi-head networks, single-task linear runs, a shared-layer
multi-task run, the full enhanced analysis, and a feature-set comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import metrics, sampling, training, transforms
from tablewise.operators.training import Settings
from tablewise.plans import features
from tablewise.plans.census import census
from tablewise.session import cut_lineage, workspace
from tablewise.sources.tables import CENSUS_CATEGORICALS, CENSUS_NUMERICS

# Trunks after the column encoder.
BINARY_TRUNK = (("dropout", 0.1), ("dense", 0.5), ("relu",))
REGRESSION_TRUNK = (("dense", 1.0), ("relu",), ("dropout", 0.15), ("dense", 0.5), ("relu",))
MULTICLASS_TRUNK = (("gate",), ("dropout", 0.1))
SHARED_TRUNK = (("dense", 1.0), ("relu",))
LINEAR_TRUNK = ()

BINARY = {t: "binary" for t in features.BINARY_TARGETS}
REGRESSION = {t: "regression" for t in features.REGRESSION_TARGETS}
MULTICLASS = {t: "multiclass" for t in features.MULTICLASS_TARGETS}


def split_rows(df: DataFrame, ratios: list[float]) -> DataFrame:
    """``df`` with ``part``: consecutive slices in row_id order."""
    parts = sampling.split_by_ratio(df.select("row_id"), ratios, "row_id")
    return df.join(parts, "row_id")


def _nine_target_rows(spark: SparkSession, base: str) -> DataFrame:
    cur = cut_lineage(transforms.derive_targets(census(spark, base)))
    return split_rows(cur, [0.7, 0.15, 0.15])


def _train_heads(spark: SparkSession, base: str, targets: dict[str, str], trunk: tuple, model: str,
                 rows: DataFrame | None = None) -> tuple[training.Trained, training.Encoded, DataFrame]:
    rows = _nine_target_rows(spark, base) if rows is None else rows
    enc = training.encode_rows(rows, CENSUS_NUMERICS, CENSUS_CATEGORICALS, targets)
    encoded = cut_lineage(enc.rows)
    trained = training.fit_network(
        encoded.where(F.col("part") == "train"), encoded.where(F.col("part") == "val"), enc,
        Settings(channels=64, trunk=trunk, lr=0.001, epochs=3, batch=256),
    )
    out = workspace(spark, model)
    training.save_model(spark, trained, enc.encoder, f"{out}/model")
    training.history_frame(spark, trained, model).write.mode("overwrite").parquet(f"{out}/loss_history")
    return trained, enc, encoded


def train_binary_heads(spark: SparkSession, base: str) -> DataFrame:
    """One network with a logit head per binary target; validation rows scored."""
    trained, _, encoded = _train_heads(spark, base, BINARY, BINARY_TRUNK, "train_binary_heads")
    preds = training.predictions(encoded.where(F.col("part") == "val"), trained)
    logit = F.col("outputs")[0]
    return preds.select("row_id", "task", logit.alias("logit"), F.when(logit > 0, 1).otherwise(0).alias("predicted"))


def train_regression_heads(spark: SparkSession, base: str) -> DataFrame:
    """One network with an output per numeric target; validation rows scored."""
    trained, _, encoded = _train_heads(spark, base, REGRESSION, REGRESSION_TRUNK, "train_regression_heads")
    preds = training.predictions(encoded.where(F.col("part") == "val"), trained)
    return preds.select("row_id", "task", F.col("outputs")[0].alias("predicted"))


def train_multiclass_heads(spark: SparkSession, base: str) -> DataFrame:
    """One gated network with class logits per multi-class target; validation rows scored."""
    trained, _, encoded = _train_heads(spark, base, MULTICLASS, MULTICLASS_TRUNK, "train_multiclass_heads")
    preds = training.predictions(encoded.where(F.col("part") == "val"), trained)
    top = F.array_position(F.col("outputs"), F.array_max("outputs")) - 1
    return preds.select("row_id", "task", F.col("outputs").alias("logits"), top.cast("int").alias("predicted"))


# ---------------------------------------------------------------------------


def single_task_runs(spark: SparkSession, base: str) -> DataFrame:
    """Three linear models (is_senior, noisy_age, four-bin age group), 80/20 split,
    with per-epoch training and validation losses and validation metrics."""
    cur = census(spark, base)
    age = F.when(~F.isnan("N_feature_0"), F.col("N_feature_0"))
    cur = cut_lineage(cur.withColumns({
        "is_senior": F.when(age.isNotNull(), transforms.threshold_flag(age, ">=", 50)),
        "noisy_age": transforms.add_gaussian_noise(age, 2.0, F.col("row_id"), 42, "noisy_age"),
        "age_group": transforms.bucketize(age, transforms.AGE_GROUP4_EDGES, transforms.AGE_GROUP4_LABELS),
    }))
    out = workspace(spark, "single_task_runs")
    specs = {"is_senior": "binary", "noisy_age": "regression", "age_group": "multiclass"}
    dropped = cur.agg(*[F.count_if(F.col(name).isNull()).alias(name) for name in specs])
    dropped.write.mode("overwrite").parquet(f"{out}/dropped_rows")
    results = []
    for name, kind in specs.items():
        # Rows without this target are dropped before the split, so they shape neither slices nor statistics.
        rows = split_rows(cur.where(F.col(name).isNotNull()), [0.8, 0.2])
        enc = training.encode_rows(rows, CENSUS_NUMERICS, CENSUS_CATEGORICALS, {name: kind})
        encoded = cut_lineage(enc.rows)

        def per_epoch(epoch, _, val, name=name, kind=kind):
            loss, n, hits = val[name]
            if kind == "regression":
                results.append((name, epoch, "val_rmse", loss ** 0.5 if n else None))
            else:
                results.append((name, epoch, "val_accuracy", 100.0 * hits / n if n else None))

        trained = training.fit_network(
            encoded.where(F.col("part") == "train"), encoded.where(F.col("part") == "val"), enc,
            Settings(channels=32, trunk=LINEAR_TRUNK, lr=0.01, epochs=5, batch=128), on_epoch=per_epoch,
        )
        for epoch, split, task, _, loss in trained.history:
            results.append((task, epoch, f"{split}_loss", loss))
        training.save_model(spark, trained, enc.encoder, f"{out}/model_{name}")
    return spark.createDataFrame(results, "task string, epoch int, metric string, value double")


def multitask_run(spark: SparkSession, base: str) -> DataFrame:
    """One shared-layer network for target_col, is_senior, education_years and work_sector."""
    cur = census(spark, base)
    recipe = transforms.TargetRecipe(flags=True, noise=(("education_years", "N_feature_2", 0.5),),
                                     capital_score=False, recodes=True, age_group=False)
    rows = split_rows(cut_lineage(transforms.derive_targets(cur, recipe=recipe)), [0.8, 0.2])
    targets = {"target_col": "binary", "is_senior": "binary", "education_years": "regression", "work_sector": "multiclass"}
    enc = training.encode_rows(rows, CENSUS_NUMERICS, CENSUS_CATEGORICALS, targets)
    encoded = cut_lineage(enc.rows)
    trained = training.fit_network(
        encoded.where(F.col("part") == "train"), encoded.where(F.col("part") == "val"), enc,
        Settings(channels=32, trunk=SHARED_TRUNK, lr=0.001, epochs=3, batch=256),
    )
    out = workspace(spark, "multitask_run")
    training.save_model(spark, trained, enc.encoder, f"{out}/model")
    training.history_frame(spark, trained, "multitask").write.mode("overwrite").parquet(f"{out}/loss_history")
    rep = training.evaluate(training.predictions(encoded.where(F.col("part") == "val"), trained))
    return rep.select("task", "metric", "value")


def enhanced_analysis_run(spark: SparkSession, base: str) -> DataFrame:
    """Nine targets, the PCA report, a 70/15/15 split and three multi-head models,
    reported on the validation slice."""
    out = workspace(spark, "enhanced_analysis_run")
    features.pca_report(spark, base).write.mode("overwrite").parquet(f"{out}/pca_report")
    rows = cut_lineage(_nine_target_rows(spark, base))
    rows.groupBy("part").count().write.mode("overwrite").parquet(f"{out}/split_counts")
    reports = []
    for model, targets, trunk in (("binary", BINARY, BINARY_TRUNK), ("regression", REGRESSION, REGRESSION_TRUNK),
                                  ("multiclass", MULTICLASS, MULTICLASS_TRUNK)):
        trained, _, encoded = _train_heads(spark, base, targets, trunk, f"enhanced_{model}", rows=rows)
        rep = training.evaluate(training.predictions(encoded.where(F.col("part") == "val"), trained))
        reports.append(rep.where(F.col("task") != "total").select(F.lit(model).alias("model"), "task", "metric", "value"))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def compare_feature_sets(spark: SparkSession, base: str, task: str = "is_senior", k: int = 10) -> DataFrame:
    """The same network trained on the original features and on k component scores."""
    cur = cut_lineage(census(spark, base))
    targets = transforms.derive_targets(cur).select("row_id", task)
    space = features.feature_space(cur)
    fit = features.fit_census_pca(space)
    scores = features.project(space, fit, k)
    k = min(k, fit.d)
    score_cols = [f"pc_{j + 1}" for j in range(k)]
    base_rows = split_rows(cur.join(targets, "row_id"), [0.7, 0.15, 0.15])
    pca_rows = base_rows.select("row_id", "part", task).join(
        scores.select("row_id", *[F.col("scores")[j].alias(c) for j, c in enumerate(score_cols)]), "row_id"
    )
    settings = Settings(channels=64, trunk=BINARY_TRUNK, lr=0.001, epochs=3, batch=256)
    results = None
    for name, rows, nums, cats in (("original", base_rows, CENSUS_NUMERICS, CENSUS_CATEGORICALS),
                                   ("pca", pca_rows, score_cols, [])):
        enc = training.encode_rows(rows, nums, cats, {task: (BINARY | REGRESSION | MULTICLASS)[task]})
        encoded = cut_lineage(enc.rows)
        trained = training.fit_network(
            encoded.where(F.col("part") == "train"), encoded.where(F.col("part") == "val"), enc, settings
        )
        rep = training.evaluate(training.predictions(encoded.where(F.col("part") == "val"), trained))
        rep = rep.where(F.col("task") == task).select(
            F.lit(name).alias("feature_set"), "metric", F.lit(len(nums) + len(cats)).alias("n_features"), "value"
        )
        results = rep if results is None else results.unionByName(rep)
    return results


def multitask_attention_run(spark: SparkSession, base: str) -> DataFrame:
    """A column-attention network for four mixed targets, 80/10/10 split, with
    validation and test metrics per task."""
    cur = transforms.fill_missing(census(spark, base), CENSUS_CATEGORICALS, [], "Unknown")
    recipe = transforms.TargetRecipe(flags=True, noise=(("education_years", "N_feature_2", 1.0),),
                                     capital_score=False, recodes=True, age_group=False)
    rows = split_rows(cut_lineage(transforms.derive_targets(cur, recipe=recipe)), [0.8, 0.1, 0.1])
    targets = {"target_col": "binary", "is_senior": "binary", "education_years": "regression", "work_sector": "multiclass"}
    enc = training.encode_rows(rows, CENSUS_NUMERICS, CENSUS_CATEGORICALS, targets)
    encoded = cut_lineage(enc.rows)
    trained = training.fit_network(
        encoded.where(F.col("part") == "train"), encoded.where(F.col("part") == "val"), enc,
        Settings(channels=64, trunk=(), lr=0.001, epochs=3, batch=512, attention=(2, 8, "all")),
    )
    out = workspace(spark, "multitask_attention_run")
    training.save_model(spark, trained, enc.encoder, f"{out}/model")
    training.history_frame(spark, trained, "attention").write.mode("overwrite").parquet(f"{out}/loss_history")
    rep = training.evaluate(training.predictions(encoded.where(F.col("part").isin("val", "test")), trained))
    return rep.select("split", "task", "metric", "value")


def _train_from_catalog(spark: SparkSession, base: str, epochs: int, on_epoch=None):
    """A classifier whose features and target the census catalog names.

    Returns the trained network, its encoder, the target's name, the folder it is saved in and
    the encoded test rows.
    ``on_epoch(epoch, trained, test_rows)`` runs after every epoch.
    """
    from tablewise.plans.catalog import census_catalog_rows

    cat = census_catalog_rows(spark, base)
    cur = census(spark, base)
    present = set(cur.columns)
    feats = sorted((r for r in cat if r["purpose"] == "feature" and r["column_name"] in present
                    and r["semantic_type"] in ("numerical", "categorical")), key=lambda r: r["ordinal"])
    nums = [r["column_name"] for r in feats if r["semantic_type"] == "numerical"]
    cats = [r["column_name"] for r in feats if r["semantic_type"] == "categorical"]
    target_rows = sorted((r for r in cat if r["purpose"] == "target"), key=lambda r: r["ordinal"])
    if not target_rows:
        raise ValueError("the catalog names no target column")
    target = target_rows[0]["column_name"]
    rows = cur.where(F.col(target).isNotNull()).withColumn("part", F.col("split"))
    enc = training.encode_rows(rows, nums, cats, {target: "multiclass"})
    encoded = cut_lineage(enc.rows)
    test = encoded.where(F.col("part") == "test")
    trained = training.fit_network(
        encoded.where(F.col("part") == "train"), encoded.where(F.col("part") == "val"), enc,
        Settings(channels=64, trunk=(("dense", 1.0), ("relu",)), lr=0.001, epochs=epochs, batch=128,
                 attention=(2, 4, "categorical")),
        on_epoch=on_epoch and (lambda epoch, snap, _: on_epoch(epoch, snap, test)),
    )
    path = workspace(spark, "catalog_driven_training") + "/model"
    training.save_model(spark, trained, enc.encoder, path)
    return trained, enc.encoder, target, path, test


def catalog_driven_training(spark: SparkSession, base: str, epochs: int = 3) -> DataFrame:
    """Features and the first target chosen from the census catalog; a classifier with
    attention over the categorical columns joined with the numerics, tested per epoch."""
    accuracies = []

    def per_epoch(epoch, snap, test_rows):
        (_, n, hits), = training.evaluate_losses(test_rows, snap.arch, snap.params, list(snap.arch.tasks)).values()
        accuracies.append((epoch, hits / n if n else None))

    _, encoder, target, *_ = _train_from_catalog(spark, base, epochs, per_epoch)
    n_features = len(encoder.numerics) + len(encoder.categoricals)
    return spark.createDataFrame([(*x, n_features, target) for x in accuracies], "epoch int, test_accuracy double, n_features int, target string")


def classified_rows(df: DataFrame, trained: training.Trained, encoder: training.Encoder, target: str) -> DataFrame:
    """(row_id, split, predicted, probability): the class with the largest score, the smaller value on ties."""
    values = F.array(*[F.lit(int(x)) for x in encoder.classes[target]])
    outputs, top = F.col("outputs"), F.array_max("outputs")
    share = 1 / F.aggregate(outputs, F.lit(0.0), lambda total, x: total + F.exp(x - top))
    tied = F.filter(values, lambda value, i: F.get(outputs, i) == top)
    scores = training.score_rows(df, trained, encoder, target).select("row_id", F.array_min(tied).alias("predicted"), share.alias("probability"))
    return df.select("row_id", "split").join(scores, "row_id").select("row_id", "split", "predicted", "probability")


def score_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the catalog-driven classifier, load it from its files alone, and score every current census record."""
    _, _, target, path, _ = _train_from_catalog(spark, base, epochs=3)
    trained, encoder = training.load_model(spark, path)
    return classified_rows(census(spark, base), trained, encoder, target)


def feature_importance(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Which census columns the income classifier relies on: the test accuracy lost when one is shuffled."""
    from tablewise.plans.catalog import census_catalog_rows

    trained, encoder, _, _, test = _train_from_catalog(spark, base, epochs=3)
    names = [c for c, *_ in encoder.numerics] + encoder.categoricals
    scored = metrics.predict(training.predictions(training.with_shuffled_inputs(test, encoder, seed), trained))
    rates = scored.where("label is not null").groupBy("part").agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).collect()
    accuracy = {part: rate for part, rate in rates}
    meaning = {r["column_name"]: r["business_meaning"] for r in census_catalog_rows(spark, base)}
    lost = {c: accuracy[""] - accuracy[c] for c in names} if accuracy else {}
    ranked = sorted(lost, key=lambda c: (-lost[c], c))
    return spark.createDataFrame(
        [(c, accuracy[""], accuracy[c], lost[c], rank, meaning[c]) for rank, c in enumerate(ranked, 1)],
        "column_name string, baseline_accuracy double, shuffled_accuracy double, importance double, rank int, business_meaning string",
    )
