"""Predictions and evaluation metrics over logged model outputs.

The input is a long predictions table with one row per scored row and task
(``outputs`` holds one logit, one value, or one logit per class).  Every
metric is an aggregate keyed by ``by`` (run, task, split), so one job
evaluates all runs and tasks with partial aggregation before the shuffle.
The AUC needs ranks; it aggregates to distinct scores first and takes running
sums with bucketed offsets, never a window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.operators.ordering import running_totals

BY = ["run_id", "task", "split"]


def outputs_valid(outputs: Column) -> Column:
    """Outputs present, non-empty and free of NaN."""
    return (
        outputs.isNotNull()
        & (F.size(outputs) > 0)
        & ~F.exists(outputs, lambda x: F.isnan(x))
    )


def predict(df: DataFrame, outputs: str = "outputs", task_type: str = "task_type") -> DataFrame:
    """Add ``predicted`` and ``probability`` from logged outputs.

    Binary: sigmoid probability, predicted 1 when it exceeds 0.5 (a logit
    above 0).  Regression: the value itself.  Multi-class: the first arg-max
    and its softmax share.  Invalid outputs give NULL for both.
    """
    o = F.col(outputs)
    ok = outputs_valid(o)
    z = F.try_element_at(o, F.lit(1))
    m = F.array_max(o)
    tt = F.col(task_type)
    predicted = (
        F.when(~ok, F.lit(None).cast("double"))
        .when(tt == "binary", F.when(z > 0, 1.0).otherwise(0.0))
        .when(tt == "regression", z)
        .when(tt == "multiclass", (F.array_position(o, m) - 1).cast("double"))
    )
    softmax_top = F.lit(1.0) / F.aggregate(o, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    probability = (
        F.when(~ok, F.lit(None).cast("double"))
        .when(tt == "binary", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
        .when(tt == "multiclass", softmax_top)
    )
    return df.withColumns({"predicted": predicted, "probability": probability})


def accuracy(pred: DataFrame, by: list[str] = BY) -> DataFrame:
    """n, correct and percent correct per ``by`` over rows with label and prediction."""
    rows = pred.where(F.col("label").isNotNull() & F.col("predicted").isNotNull())
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == F.col("predicted")).alias("correct"),
    ).withColumn("accuracy", F.lit(100.0) * F.col("correct") / F.col("n"))


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    f1 = _safe_div(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1


def binary_f1(pred: DataFrame, by: list[str] = BY) -> DataFrame:
    """n, tp, fp, fn, precision, recall and F1 per ``by``; a zero denominator gives 0."""
    rows = pred.where(F.col("label").isNotNull() & F.col("predicted").isNotNull())
    lab, prd = F.col("label"), F.col("predicted")
    counts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((lab == 1) & (prd == 1)).alias("tp"),
        F.count_if((lab == 0) & (prd == 1)).alias("fp"),
        F.count_if((lab == 1) & (prd == 0)).alias("fn"),
    )
    p, r, f = f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.withColumns({"precision": p, "recall": r, "f1": f})


def multiclass_f1(pred: DataFrame, by: list[str] = BY) -> DataFrame:
    """Per-class precision, recall and F1, plus a summary row (class_code NULL)
    with n, the macro F1 and the binary formula applied to codes 0 and 1."""
    rows = pred.where(F.col("label").isNotNull() & F.col("predicted").isNotNull())
    conf = rows.groupBy(*by, "label", "predicted").agg(F.count(F.lit(1)).alias("c"))
    diag = F.when(F.col("label") == F.col("predicted"), F.col("c")).otherwise(0)
    as_label = conf.select(*by, F.col("label").alias("code"), F.col("c").alias("lab_n"),
                           F.lit(0).cast("long").alias("prd_n"), diag.alias("tp"))
    as_pred = conf.select(*by, F.col("predicted").alias("code"), F.lit(0).cast("long").alias("lab_n"),
                          F.col("c").alias("prd_n"), F.lit(0).cast("long").alias("tp"))
    per_class = as_label.unionByName(as_pred).groupBy(*by, "code").agg(
        F.sum("lab_n").alias("lab_n"), F.sum("prd_n").alias("prd_n"), F.sum("tp").alias("tp")
    )
    tp = F.col("tp")
    p, r, f = f1_from_counts(tp, F.col("prd_n") - tp, F.col("lab_n") - tp)
    per_class = per_class.select(
        *by, F.col("code").cast("int").alias("class_code"), p.alias("precision"), r.alias("recall"), f.alias("f1")
    )
    macro = per_class.groupBy(*by).agg(F.avg("f1").alias("macro_f1"))
    lab, prd = F.col("label"), F.col("predicted")
    ref = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((lab == 1) & (prd == 1)).alias("tp"),
        F.count_if((lab == 0) & (prd == 1)).alias("fp"),
        F.count_if((lab == 1) & (prd == 0)).alias("fn"),
    )
    _, _, ref_f1 = f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))
    summary = macro.join(ref.select(*by, "n", ref_f1.alias("ref_f1")), by).select(
        *by,
        F.lit(None).cast("int").alias("class_code"),
        *[F.lit(None).cast("double").alias(c) for c in ("precision", "recall", "f1")],
        "macro_f1",
        "ref_f1",
        "n",
    )
    per_class = per_class.select(
        "*", F.lit(None).cast("double").alias("macro_f1"), F.lit(None).cast("double").alias("ref_f1"),
        F.lit(None).cast("long").alias("n"),
    )
    return per_class.unionByName(summary)


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", by: list[str] = BY) -> DataFrame:
    """Area under the ROC curve per ``by``, tied scores counting one half.

    Rows need a label and a non-NaN score.  0.5 when a class is absent.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
    per_score = rows.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    ranked = running_totals(
        per_score, F.col(score), F.col(score), {"neg_below": F.col("neg")}, group_cols=by
    )
    wins = F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))
    agg = ranked.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("wins")
    )
    auc = F.when(
        (F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(0.5)
    ).otherwise(F.col("wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def regression_metrics(df: DataFrame, label: str = "label", pred: str = "predicted", by: list[str] = BY) -> DataFrame:
    """n, MSE, MAE and RMSE per ``by`` over rows with a label and a non-NaN prediction."""
    rows = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull() & ~F.isnan(pred))
    e = F.col(pred) - F.col(label)
    out = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae")
    )
    return out.withColumn("rmse", F.sqrt("mse"))


def row_loss(outputs: Column, label: Column, task_type: Column) -> Column:
    """Per-row loss: BCE on the logit, squared error, or softmax cross-entropy.

    NULL when the row cannot be scored (missing label or outputs, a NaN
    output, or a class label outside the outputs).
    """
    ok = outputs_valid(outputs) & label.isNotNull()
    z = F.try_element_at(outputs, F.lit(1))
    bce = F.greatest(z, F.lit(0.0)) - z * label + F.log1p(F.exp(-F.abs(z)))
    m = F.array_max(outputs)
    lse = m + F.log(F.aggregate(outputs, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    idx = label.cast("int")
    in_range = (label == idx) & (idx >= 0) & (idx < F.size(outputs))
    ce = F.when(in_range, lse - F.try_element_at(outputs, idx + 1))
    return F.when(ok, F.when(task_type == "binary", bce)
                  .when(task_type == "regression", (z - label) * (z - label))
                  .when(task_type == "multiclass", ce))


def task_losses(df: DataFrame, by: list[str] = ("run_id", "split"), task: str = "task") -> DataFrame:
    """Row-weighted mean loss per ``by`` and task, plus a 'total' task summing them."""
    by = list(by)
    rows = df.withColumn("_loss", row_loss(F.col("outputs"), F.col("label"), F.col("task_type")))
    per_task = rows.where(F.col("_loss").isNotNull()).groupBy(*by, task).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_loss").alias("loss")
    )
    total = per_task.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("loss").alias("loss")).withColumn(
        task, F.lit("total")
    )
    return per_task.unionByName(total.select(*by, task, "n", "loss"))


def measure_tasks(scores: DataFrame, groups: list[str] = ()) -> DataFrame:
    """Every metric of every task type, as (run_id, split, task, *groups, metric, n, value).

    ``n`` is the number of scores the metric counts.  ``groups`` are further columns, without
    NULLs, by which all metrics are taken apart.
    """
    by = ["run_id", "split", "task", *groups]
    pred = predict(scores)
    binary = pred.where(F.col("task_type") == "binary")
    multi = pred.where(F.col("task_type") == "multiclass")

    def longify(df: DataFrame, metrics: dict[str, str]) -> DataFrame:
        values = [F.struct(F.lit(m).alias("metric"), F.col("n").cast("long").alias("n"), F.col(c).cast("double").alias("value")) for m, c in metrics.items()]
        return df.select(*by, F.inline(F.array(*values)))

    hits = accuracy(pred.where(F.col("task_type").isin("binary", "multiclass")), by)
    f1 = binary_f1(binary, by).select(*by, "n", "f1").unionByName(
        multiclass_f1(multi, by).where(F.col("class_code").isNull()).select(*by, "n", F.col("macro_f1").alias("f1"))
    )
    auc = roc_auc(binary.withColumn("score", F.try_element_at(F.col("outputs"), F.lit(1))), by=by)
    errors = regression_metrics(pred.where(F.col("task_type") == "regression"), by=by)
    losses = task_losses(scores, [c for c in by if c != "task"])
    return (
        longify(hits, {"accuracy": "accuracy"})
        .unionByName(longify(auc.withColumn("n", F.col("positives") + F.col("negatives")), {"auc": "auc"}))
        .unionByName(longify(f1, {"f1": "f1"}))
        .unionByName(longify(errors, {m: m for m in ("mse", "mae", "rmse")}))
        .unionByName(longify(losses, {"loss": "loss"}))
    )


def evaluate_tasks(scores: DataFrame) -> DataFrame:
    """Long (run_id, split, task, metric, value) report of every task type."""
    return measure_tasks(scores).drop("n")


def resolve_attempts(batch_log: DataFrame) -> DataFrame:
    """Keep, per (run_id, epoch), only the rows of the highest attempt that logged it."""
    latest = batch_log.groupBy("run_id", "epoch").agg(F.max("attempt").alias("attempt"))
    return batch_log.join(latest, ["run_id", "epoch", "attempt"], "left_semi")


def loss_history(batch_log: DataFrame) -> DataFrame:
    """Row-weighted train and validation loss per run, epoch and task, and their total."""
    rows = resolve_attempts(batch_log)
    key = ["run_id", "epoch", "split"]
    per_task = rows.groupBy(*key, "task").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n_rows").cast("long").alias("n"),
        (F.sum(F.col("loss") * F.col("n_rows")) / F.sum("n_rows")).alias("loss"),
    )
    total = per_task.groupBy(*key).agg(
        F.sum("batches").alias("batches"), F.sum("n").alias("n"), F.sum("loss").alias("loss")
    ).withColumn("task", F.lit("total"))
    return per_task.unionByName(total.select(*key, "task", "batches", "n", "loss"))
