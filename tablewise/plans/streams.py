"""Streaming jobs run until every row of their log has arrived, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.session import workspace
from tablewise.streaming import monitors


def question_intake_stream(spark: SparkSession, base: str) -> DataFrame:
    """Questions de-duplicated across restarts, with intent and time terms."""
    root = workspace(spark, "question_intake_stream")
    monitors.run_available(monitors.start_question_intake(spark, base, f"{root}/questions", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/questions")


def intent_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running distinct question and user counts per table, day and intent."""
    root = workspace(spark, "intent_counts_stream")
    for q in monitors.start_intent_counts(spark, base, f"{root}/counts", f"{root}/_checkpoint"):
        monitors.run_available(q)
    return monitors.read_intent_counts(spark, f"{root}/counts")


def score_monitor_stream(spark: SparkSession, base: str) -> DataFrame:
    """The evaluation report kept current per run as scores stream in."""
    root = workspace(spark, "score_monitor_stream")
    monitors.run_available(monitors.start_score_monitor(spark, base, root, f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/report").select("run_id", "split", "task", "metric", "value")


def training_monitor_stream(spark: SparkSession, base: str) -> DataFrame:
    """The loss history kept current per run as batch log rows stream in."""
    root = workspace(spark, "training_monitor_stream")
    monitors.run_available(monitors.start_training_monitor(spark, base, root, f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/report").select("run_id", "epoch", "split", "task", "batches", "n", "loss")
