"""Structured Streaming jobs over the question, score and batch logs.

Every job reads its log as a file stream with the declared schema and keeps a
checkpoint, so a stopped job restarts where it left off.  Re-deliveries are
removed by a stateful ``dropDuplicates`` on the log's id (state lives in the
checkpoint, so it survives restarts).  Late rows are never dropped: no
watermark discards them.

Two sink patterns are used:

* append to a file sink, which is exactly-once with its checkpoint;
* ``foreachBatch`` writes keyed by the micro-batch id (overwrite of that
  batch's folder), so a replayed batch rewrites the same files.  Metrics that
  need whole-run data (the AUC, restart-resolved losses) are recomputed for
  the runs a batch touched, from the de-duplicated log, and the metrics table
  is overwritten for exactly those runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewise.functions.values import utc_date
from tablewise.operators import metrics
from tablewise.operators import questions as qops
from tablewise.session import cut_lineage
from tablewise.sources.tables import SCHEMAS, table_path


def log_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A file stream over table ``name`` in folder ``base``: a folder of part files, or a single file."""
    path, stream = table_path(base, name), spark.readStream.schema(SCHEMAS[name])
    single = any(file.endswith(f"/{name}.parquet") for file in spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
    # A stream watches folders; a single file is picked out of its folder by name.
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base) if single else stream.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Question intake: de-duplicated questions with intent and time terms.


def start_question_intake(spark: SparkSession, base: str, out: str, checkpoint: str) -> StreamingQuery:
    stream = log_stream(spark, base, "question_log").dropDuplicates(["question_id"])
    text_l = qops.lowered_text(stream)
    intent, _ = qops.intent_columns(text_l)
    enriched = stream.select(
        "question_id", "asked_at", "received_at", "user_id", "table_name", "text",
        intent.alias("intent"), qops.time_terms(text_l).alias("terms"),
    )
    return (
        enriched.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------------------
# Intent counts: distinct questions and users per table, day and intent.


def _with_day_intent(stream: DataFrame) -> DataFrame:
    intent, _ = qops.intent_columns(qops.lowered_text(stream))
    return stream.withColumns({"day": utc_date(F.col("asked_at")), "intent": intent})


def start_intent_counts(spark: SparkSession, base: str, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Two complete-mode aggregates: distinct questions, and distinct users, per group.

    Each de-duplicates its own key first, then counts; the whole counts table
    is rewritten per micro-batch, so a replay is harmless.
    """
    keys = ["table_name", "day", "intent"]
    q_counts = (
        _with_day_intent(log_stream(spark, base, "question_log").dropDuplicates(["question_id"]))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("questions"))
    )
    u_counts = (
        _with_day_intent(log_stream(spark, base, "question_log"))
        .dropDuplicates(["table_name", "day", "intent", "user_id"])
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    )
    queries = []
    for name, df in (("questions", q_counts), ("users", u_counts)):
        target = f"{out}/{name}"
        queries.append(
            df.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(lambda batch, _id, target=target: batch.write.mode("overwrite").parquet(target))
            .trigger(availableNow=True)
            .start()
        )
    return queries


def read_intent_counts(spark: SparkSession, out: str) -> DataFrame:
    q = spark.read.parquet(f"{out}/questions")
    u = spark.read.parquet(f"{out}/users")
    keys = [q[k].eqNullSafe(u[k]) for k in ("table_name", "day", "intent")]
    return q.join(u, keys, "left").select(q["table_name"], q["day"], q["intent"], q["questions"], u["users"])


# ---------------------------------------------------------------------------
# Per-run upserts of whole-run reports.


def _upsert_runs(
    batch: DataFrame,
    batch_id: int,
    deduped_path: str,
    table_path_: str,
    report,
) -> None:
    spark = batch.sparkSession
    batch.write.mode("overwrite").partitionBy("run_id").parquet(f"{deduped_path}/batch_id={batch_id}")
    # Partitioned by run, so the runs of this batch are known without evaluating it again, and only
    # their files are read.
    schema = T.StructType(batch.schema.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(schema).parquet(deduped_path)
    runs = [r["run_id"] for r in log.where(F.col("batch_id") == batch_id).select("run_id").distinct().collect()]
    if not runs:
        return
    log = log.where(F.col("run_id").isin(runs)).drop("batch_id")
    fresh = report(log)
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(table_path_)
    )


def start_run_monitor(
    spark: SparkSession, base: str, name: str, id_col: str, out: str, checkpoint: str, report
) -> StreamingQuery:
    stream = log_stream(spark, base, name).dropDuplicates([id_col])
    deduped, table = f"{out}/deduped", f"{out}/report"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Written once: every metric of a report reads the rows anew, and would sort them anew by id.
        _upsert_runs(batch, batch_id, deduped, table, lambda log: report(cut_lineage(log.dropDuplicates([id_col]))))

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(per_batch)
        .trigger(availableNow=True)
        .start()
    )


def start_score_monitor(spark: SparkSession, base: str, out: str, checkpoint: str) -> StreamingQuery:
    return start_run_monitor(spark, base, "score_log", "score_id", out, checkpoint, metrics.evaluate_tasks)


def start_training_monitor(spark: SparkSession, base: str, out: str, checkpoint: str) -> StreamingQuery:
    return start_run_monitor(spark, base, "batch_losses", "log_id", out, checkpoint, metrics.loss_history)
