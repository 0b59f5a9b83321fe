"""Evaluation jobs over the model score log and the trainer's batch log."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators import analytics, metrics
from tablewise.plans.census import census
from tablewise.session import cut_lineage
from tablewise.sources.tables import read_table


def scores(spark: SparkSession, base: str) -> DataFrame:
    """score_log with re-deliveries (same score_id) counted once."""
    return read_table(spark, base, "score_log").dropDuplicates(["score_id"])


def batch_log(spark: SparkSession, base: str) -> DataFrame:
    """batch_losses with exact repeats (same log_id) counted once."""
    return read_table(spark, base, "batch_losses").dropDuplicates(["log_id"])


def predict_scores(spark: SparkSession, base: str) -> DataFrame:
    """Predictions from logged outputs: probability and label, value, or arg-max class."""
    out = metrics.predict(scores(spark, base))
    return out.select("score_id", "run_id", "task", "task_type", "row_id", "split", "label", "predicted", "probability")


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return metrics.predict(scores(spark, base))


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Percent correct per run, task and split for binary and multi-class tasks."""
    pred = _classified(spark, base).where(F.col("task_type").isin("binary", "multiclass"))
    return metrics.accuracy(pred)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC per run, task and split for binary tasks, ties counting one half."""
    rows = scores(spark, base).where(F.col("task_type") == "binary").withColumn(
        "score", F.try_element_at(F.col("outputs"), F.lit(1))
    )
    return metrics.roc_auc(rows)


def binary_f1(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 for binary tasks."""
    return metrics.binary_f1(_classified(spark, base).where(F.col("task_type") == "binary")).drop("n")


def multiclass_f1(spark: SparkSession, base: str) -> DataFrame:
    """Per-class and macro F1 for multi-class tasks."""
    return metrics.multiclass_f1(_classified(spark, base).where(F.col("task_type") == "multiclass")).drop("n")


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MSE, MAE and RMSE for regression tasks."""
    return metrics.regression_metrics(_classified(spark, base).where(F.col("task_type") == "regression"))


def task_losses(spark: SparkSession, base: str) -> DataFrame:
    """Row-weighted mean loss per run, split and task, plus the total."""
    return metrics.task_losses(scores(spark, base))


def evaluate_tasks(spark: SparkSession, base: str) -> DataFrame:
    """The long evaluation report of every run, split, task and metric."""
    return metrics.evaluate_tasks(scores(spark, base))


def loss_history(spark: SparkSession, base: str) -> DataFrame:
    """Train and validation loss per run, epoch and task with restarts resolved."""
    return metrics.loss_history(batch_log(spark, base))


def trend_series(spark: SparkSession, base: str) -> DataFrame:
    """Batch losses and learning rates as a time series in logged order."""
    cols = ["log_id", "logged_at", "run_id", "task", "loss", "learning_rate"]
    return analytics.trend_series(batch_log(spark, base), "logged_at", "log_id", cols)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

SCORES_SQL = """
scores AS (SELECT DISTINCT ON (score_id) * FROM score_log ORDER BY score_id),
pred AS (
  SELECT *,
    (outputs IS NOT NULL AND len(outputs) > 0 AND NOT list_bool_or(list_transform(outputs, lambda x: isnan(x)))) AS ok,
    CASE WHEN outputs IS NULL OR len(outputs) = 0 OR list_bool_or(list_transform(outputs, lambda x: isnan(x))) THEN NULL
         WHEN task_type = 'binary' THEN CASE WHEN outputs[1] > 0 THEN 1.0 ELSE 0.0 END
         WHEN task_type = 'regression' THEN outputs[1]
         WHEN task_type = 'multiclass' THEN (list_position(outputs, list_max(outputs)) - 1)::DOUBLE END AS predicted
  FROM scores)
"""

ACCURACY_SQL = "WITH " + SCORES_SQL + """
SELECT run_id, task, split, count(*) AS n, count(*) FILTER (WHERE label = predicted) AS correct,
       100.0 * count(*) FILTER (WHERE label = predicted) / count(*) AS accuracy
FROM pred WHERE task_type IN ('binary', 'multiclass') AND label IS NOT NULL AND predicted IS NOT NULL
GROUP BY run_id, task, split
"""

ROC_AUC_SQL = "WITH " + SCORES_SQL + """,
b AS (SELECT run_id, task, split, label, outputs[1] AS s FROM scores
      WHERE task_type = 'binary' AND label IS NOT NULL AND outputs[1] IS NOT NULL AND NOT isnan(outputs[1])),
g AS (SELECT run_id, task, split, s, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM b GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, task, split ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT run_id, task, split, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN 0.5
            ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY run_id, task, split
"""

BINARY_F1_SQL = "WITH " + SCORES_SQL + """,
c AS (SELECT run_id, task, split,
        count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
        count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
      FROM pred WHERE task_type = 'binary' AND label IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL),
p AS (SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
                coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM p
"""

REGRESSION_METRICS_SQL = "WITH " + SCORES_SQL + """
SELECT run_id, task, split, count(*) AS n, avg((predicted - label) ^ 2) AS mse,
       avg(abs(predicted - label)) AS mae, sqrt(avg((predicted - label) ^ 2)) AS rmse
FROM pred WHERE task_type = 'regression' AND label IS NOT NULL AND predicted IS NOT NULL AND NOT isnan(predicted)
GROUP BY ALL
"""

TASK_LOSSES_SQL = "WITH " + SCORES_SQL + """,
l AS (SELECT run_id, split, task,
  CASE WHEN task_type = 'binary' THEN greatest(outputs[1], 0) - outputs[1] * label + ln(1 + exp(-abs(outputs[1])))
       WHEN task_type = 'regression' THEN (outputs[1] - label) ^ 2
       WHEN task_type = 'multiclass' AND label = floor(label) AND label >= 0 AND label < len(outputs)
         THEN list_max(outputs) + ln(list_sum(list_transform(outputs, lambda x: exp(x - list_max(outputs)))))
              - outputs[label::INTEGER + 1] END AS loss
  FROM pred WHERE ok AND label IS NOT NULL),
t AS (SELECT run_id, split, task, count(*) AS n, avg(loss) AS loss FROM l WHERE loss IS NOT NULL GROUP BY ALL)
SELECT * FROM t
UNION ALL SELECT run_id, split, 'total', sum(n), sum(loss) FROM t GROUP BY run_id, split
"""

LOSS_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT ON (log_id) * FROM batch_losses ORDER BY log_id),
m AS (SELECT run_id, epoch, max(attempt) AS attempt FROM b GROUP BY ALL),
k AS (SELECT b.* FROM b JOIN m USING (run_id, epoch, attempt)),
t AS (SELECT run_id, epoch, split, task, count(*) AS batches, sum(n_rows) AS n,
             sum(loss * n_rows) / sum(n_rows) AS loss FROM k GROUP BY ALL)
SELECT * FROM t
UNION ALL SELECT run_id, epoch, split, 'total', sum(batches), sum(n), sum(loss) FROM t GROUP BY run_id, epoch, split
"""

TREND_SERIES_SQL = """
WITH b AS (SELECT DISTINCT ON (log_id) * FROM batch_losses ORDER BY log_id)
SELECT log_id, logged_at, run_id, task, loss, learning_rate,
       row_number() OVER (ORDER BY logged_at, log_id) AS seq FROM b
"""

PREDICT_SQL = "WITH " + SCORES_SQL + """
SELECT score_id, run_id, task, task_type, row_id, split, label, predicted,
  CASE WHEN NOT ok THEN NULL
       WHEN task_type = 'binary' THEN 1 / (1 + exp(-outputs[1]))
       WHEN task_type = 'multiclass' THEN 1 / list_sum(list_transform(outputs, lambda x: exp(x - list_max(outputs))))
  END AS probability
FROM pred
"""

MULTICLASS_F1_SQL = "WITH " + SCORES_SQL + """,
r AS (SELECT run_id, task, split, label, predicted FROM pred
      WHERE task_type = 'multiclass' AND label IS NOT NULL AND predicted IS NOT NULL),
codes AS (SELECT DISTINCT run_id, task, split, label AS code FROM r
          UNION SELECT DISTINCT run_id, task, split, predicted FROM r),
c AS (SELECT k.run_id, k.task, k.split, k.code,
        count(*) FILTER (WHERE r.label = k.code AND r.predicted = k.code) AS tp,
        count(*) FILTER (WHERE r.predicted = k.code) AS pn,
        count(*) FILTER (WHERE r.label = k.code) AS ln
      FROM codes k JOIN r USING (run_id, task, split) GROUP BY ALL),
p AS (SELECT *, coalesce(tp::DOUBLE / nullif(pn, 0), 0) AS precision, coalesce(tp::DOUBLE / nullif(ln, 0), 0) AS recall FROM c),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM p),
ref AS (SELECT run_id, task, split,
          count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
          count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
          count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn FROM r GROUP BY ALL),
refp AS (SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS pr, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS rc FROM ref)
SELECT run_id, task, split, code::INTEGER AS class_code, precision, recall, f1, NULL::DOUBLE AS macro_f1, NULL::DOUBLE AS ref_f1 FROM f
UNION ALL
SELECT f.run_id, f.task, f.split, NULL, NULL, NULL, NULL, avg(f.f1),
       any_value(coalesce(2 * refp.pr * refp.rc / nullif(refp.pr + refp.rc, 0), 0))
FROM f JOIN refp USING (run_id, task, split) GROUP BY f.run_id, f.task, f.split
"""

# ---------------------------------------------------------------------------
# Choosing a model.


def compare_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per task and run: held-out losses, rank, best epoch, and how long training went on after it."""
    losses = metrics.task_losses(scores(spark, base)).where(F.col("task") != "total")
    held_out = losses.groupBy("task", "run_id").agg(
        *[F.max(F.when(F.col("split") == split, F.col("loss"))).alias(f"{split}_loss") for split in ("val", "test")]
    )
    history = metrics.loss_history(batch_log(spark, base)).where(F.col("task") != "total")
    counted = (F.col("split") == "val") & ~F.isnan("loss")
    epochs = history.groupBy("task", "run_id").agg(
        F.min(F.when(counted, F.struct("loss", "epoch"))).alias("best"), F.max("epoch").alias("last_epoch")
    )
    order = Window.partitionBy("task").orderBy(F.col("val_loss").asc_nulls_last(), "run_id")
    return held_out.join(epochs, ["task", "run_id"], "full").select(
        "task",
        "run_id",
        F.row_number().over(order).alias("rank"),
        "val_loss",
        "test_loss",
        F.col("best.epoch").alias("best_epoch"),
        F.col("best.loss").alias("best_epoch_loss"),
        "last_epoch",
        (F.col("last_epoch") - F.col("best.epoch")).alias("epochs_past_best"),
    )


COMPARE_RUNS_SQL = f"""
WITH l AS (SELECT task, run_id, max(loss) FILTER (split = 'val') AS val_loss, max(loss) FILTER (split = 'test') AS test_loss
           FROM ({TASK_LOSSES_SQL}) WHERE task <> 'total' GROUP BY ALL),
h AS (SELECT * FROM ({LOSS_HISTORY_SQL}) WHERE task <> 'total'),
b AS (SELECT task, run_id, epoch AS best_epoch, loss AS best_epoch_loss FROM h WHERE split = 'val' AND NOT isnan(loss)
      QUALIFY row_number() OVER (PARTITION BY task, run_id ORDER BY loss, epoch) = 1),
e AS (SELECT task, run_id, max(epoch) AS last_epoch FROM h GROUP BY ALL)
SELECT task, run_id, row_number() OVER (PARTITION BY task ORDER BY val_loss NULLS LAST, run_id) AS rank, val_loss, test_loss,
       best_epoch, best_epoch_loss, last_epoch, last_epoch - best_epoch AS epochs_past_best
FROM l FULL JOIN e USING (task, run_id) LEFT JOIN b USING (task, run_id)
"""

# ---------------------------------------------------------------------------
# Bias between groups of people.

SENSITIVE_COLUMNS = ["C_feature_5", "C_feature_6"]  # population group, sex


def measure_groups(scores: DataFrame, people: DataFrame, attributes: list[str]) -> DataFrame:
    """Every metric per run, split and task for each group of people, beside the value for everyone.

    ``scores`` are logged outputs, ``people`` has one row per ``row_id``.  Group names ignore
    case and outer spaces.  People without a value, and scored rows that ``people`` lacks, form
    the NULL group of the attribute.
    """
    name = lambda c: F.coalesce(F.translate(F.trim(c), ascii_uppercase, ascii_lowercase), F.lit(""))
    everyone = F.struct(F.lit("").alias("attribute"), F.lit("").alias("group_value"))
    groups = [F.struct(F.lit(c).alias("attribute"), name(c).alias("group_value")) for c in attributes]
    columns = ["run_id", "split", "task", "task_type", "label", "outputs"]
    rows = cut_lineage(
        scores.select("row_id", *columns)
        .join(people.select("row_id", *attributes), "row_id", "left")
        .select(*columns, F.inline(F.array(everyone, *groups)))
    )
    by = ["run_id", "split", "task", "attribute", "group_value"]
    counted = metrics.predict(rows).where("task_type = 'binary' and label is not null and predicted is not null")
    positive = counted.groupBy(*by).agg(F.lit("positive_rate").alias("metric"), F.count("*").alias("n"), F.avg("predicted").alias("value"))
    values = cut_lineage(
        metrics.measure_tasks(rows, ["attribute", "group_value"]).where("task != 'total'").unionByName(positive)
    )
    key = ["run_id", "split", "task", "metric"]
    overall = values.where("attribute = ''").select(*key, F.col("value").alias("overall"))
    return values.where("attribute != ''").join(overall, key).select(
        "run_id", "split", "task", "attribute", F.nullif("group_value", F.lit("")).alias("group_value"), "metric", "n", "value", "overall"
    )


def bias_report(spark: SparkSession, base: str) -> DataFrame:
    """How the logged models do for each sex and population group, to find groups they serve worse."""
    return measure_groups(scores(spark, base), census(spark, base), SENSITIVE_COLUMNS)
