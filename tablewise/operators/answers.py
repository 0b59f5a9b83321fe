"""Answer every question asked of one table in a few shared passes.

Questions differ in their SQL text, but the texts have few shapes.  Aggregations differ only in
the columns they group by: the table is aggregated once by all of these columns together, and
grouping sets roll that small result up for every question.  All other texts show rows of the
table as they are.  Those rows are kept once and narrowed when an answer is read, because a copy
for each question would multiply the table by the question log.

An answer folder holds three tables: ``questions`` (one row per question with the size of its
answer), ``groups`` (the answer rows of all aggregations) and ``rows`` (the table as it was when
the questions were answered).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANY = 0  # stands for "any year" where a year is a join key


def _year(rows: DataFrame, column: str | None) -> Column:
    return F.year(column) if column else F.lit(None).cast("int")


def _set_number(grouped: Column, year: Column, keys: list[str]) -> Column:
    """The number Spark gives the grouping set that holds ``grouped``, and the year if one is asked for."""
    missing = [~F.array_contains(grouped, k) for k in keys] + [year.isNull()]
    bits = [m.cast("long") * (1 << i) for i, m in enumerate(reversed(missing))]
    return reduce(Column.__add__, bits)


def _finest_groups(rows: DataFrame, keys: list[str], year: Column, measures: list[str]) -> DataFrame:
    """Counts and sums per combination of all keys and the year."""
    sums = [F.struct(F.count(c).alias("n"), F.sum(F.col(c).cast("double")).alias("total")).alias(f"of_{c}") for c in measures]
    key_columns = [F.col(k).alias(f"by_{k}") for k in keys]
    return rows.groupBy(*key_columns, year.alias("year")).agg(F.count(F.lit(1)).alias("n"), *sums)


def _rolled_up(finest: DataFrame, sets: list[tuple[list[str], bool]], keys: list[str], measures: list[str]) -> DataFrame:
    """One row per grouping set and group, with the number of the set."""
    columns = [f"by_{k}" for k in keys] + ["year"]
    wanted = [[f"by_{k}" for k in grouped] + ["year"] * with_year for grouped, with_year in sets]
    sums = [F.struct(F.sum(f"of_{c}.n").alias("n"), F.sum(f"of_{c}.total").alias("total")).alias(f"of_{c}") for c in measures]
    return finest.groupingSets(wanted, *columns).agg(F.grouping_id().alias("set"), F.sum("n").alias("n"), *sums)


def _value_counts(finest: DataFrame, compared: list[str]) -> DataFrame:
    """Rows of the table per compared column, value and year; an empty column name counts all rows."""
    cells = [F.struct(F.lit(c).alias("compared"), F.col(f"by_{c}").cast("string").alias("value")) for c in compared]
    cells.append(F.struct(F.lit("").alias("compared"), F.lit("").alias("value")))
    return (
        finest.select("n", F.explode(F.array(F.lit(ANY), "year")).alias("year"), F.array(*cells).alias("cells"))
        .select("n", "year", F.inline("cells"))
        .groupBy("compared", "value", "year")
        .agg(F.sum("n").alias("n"))
    )


def write_answers(labelled: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Answer all ``labelled`` questions (see ``label_questions``) from ``rows`` and write them to ``folder``.

    Returns one row per question: question_id, text, intent, sql, answered, and n_rows, the number
    of rows its SQL text returns.  A question that needs a column the table lacks is kept with
    ``answered`` false and no count.  Totals are doubles, so sums of whole numbers beyond 2**53 are
    rounded.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")

    shape = F.col("shape")
    needed = F.array_compact(F.concat(
        F.coalesce(shape["groups"], F.array().cast("array<string>")), shape["columns"],
        F.array(shape["compared"], shape["order"], shape["year_column"]),
    ))
    known = F.array(*[F.lit(c) for c in rows.columns])
    labelled = labelled.withColumn("answered", F.size(F.array_except(needed, known)) == 0)

    # Bounded by the columns of the one table, whatever the number of questions.
    asked = labelled.where("answered").select(
        F.array_sort("shape.groups").alias("groups"), shape["year"].isNotNull().alias("with_year"), "shape.year_column", "shape.compared"
    ).distinct().collect()
    grouped = sorted({(tuple(a["groups"]), a["with_year"]) for a in asked if a["groups"] is not None})
    compared = sorted({a["compared"] for a in asked} - {None})
    keys = sorted({k for group, _ in grouped for k in group} | set(compared))
    year_column = next((a["year_column"] for a in asked if a["year_column"]), None)
    measures = [f.name for f in rows.schema if isinstance(f.dataType, T.NumericType)]

    finest_path = f"{folder}/finest_groups"
    _finest_groups(rows, keys, _year(rows, year_column), measures).write.parquet(finest_path)
    finest = spark.read.parquet(finest_path)
    sets = [(list(group), with_year) for group, with_year in grouped] or [([], False)]
    _rolled_up(finest, sets, keys, measures).write.partitionBy("set").parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    labelled = labelled.withColumn("set", F.when(shape["groups"].isNotNull(), _set_number(shape["groups"], shape["year"], keys)))
    year = F.coalesce(shape["year"], F.lit(ANY))
    group_counts = groups.groupBy("set", F.when(F.col("set") % 2 == 0, F.col("year")).otherwise(ANY).alias("year")).agg(F.count(F.lit(1)).alias("n_groups"))
    shown = (
        labelled.where("answered and set is null")
        .select(
            "question_id", year.alias("year"), F.coalesce("shape.compared", F.lit("")).alias("compared"),
            F.explode(F.array_distinct(F.coalesce("shape.compared_values", F.array(F.lit(""))))).alias("value"),
        )
        .join(_value_counts(finest, compared), ["compared", "value", "year"])
        .groupBy("question_id")
        .agg(F.sum("n").alias("n_shown"))
    )
    # Without a grouped column an aggregation returns one row, also of an empty table.
    least = F.when(F.size("shape.groups") == 0, 1).otherwise(0)
    found = (
        labelled.withColumn("year", year)
        .join(group_counts, ["set", "year"], "left")
        .join(shown, "question_id", "left")
        .select(
            "question_id", "text", "intent", "sql", "answered",
            F.when(F.col("answered"), F.coalesce("n_groups", "n_shown", least).cast("long")).alias("n_rows"),
            "set", "shape",
        )
    )
    found.write.parquet(f"{folder}/questions")
    return spark.read.parquet(f"{folder}/questions").drop("set", "shape")


def read_answer(spark: SparkSession, folder: str, question_id: int) -> DataFrame:
    """The rows that the SQL text of one answered question returns, with the names and the order it gives them."""
    question = spark.read.parquet(f"{folder}/questions").where(F.col("question_id") == question_id).first()
    if question is None or not question["answered"]:
        raise LookupError(f"question {question_id} has no answer in {folder}")
    shape = question["shape"]
    if shape["groups"] is None:
        rows = spark.read.parquet(f"{folder}/rows")
        if shape["year"]:
            rows = rows.where(F.year(shape["year_column"]) == shape["year"])
        if shape["compared"]:
            rows = rows.where(F.col(shape["compared"]).cast("string").isin(shape["compared_values"]))
        if shape["order"]:
            rows = rows.orderBy(F.col(shape["order"]).desc() if shape["descending"] else F.col(shape["order"]))
        return rows.select(*shape["columns"] or rows.columns)
    groups = spark.read.parquet(f"{folder}/groups").where(F.col("set") == question["set"])
    if shape["year"]:
        groups = groups.where(F.col("year") == shape["year"])
    if not shape["groups"]:
        # One row or none: the maximum makes it one.
        groups = groups.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *[F.max(f"of_{c}").alias(f"of_{c}") for c in shape["columns"]])
    measures = [
        m for c in shape["columns"]
        for m in (F.try_divide(f"of_{c}.total", f"of_{c}.n").alias(f"avg_{c}"), F.col(f"of_{c}.total").alias(f"total_{c}"))
    ]
    return groups.select(*[F.col(f"by_{c}").alias(c) for c in shape["groups"]], *measures or [F.col("n").alias("row_count")])
