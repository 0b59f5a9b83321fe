"""Readers for the census modelling tables.

Every table is read with its declared schema.  A file whose columns or types
differ is rejected rather than coerced, so a changed upstream export fails
loudly instead of silently producing NULL columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CENSUS_CATEGORICALS = [f"C_feature_{i}" for i in range(8)]
CENSUS_NUMERICS = [f"N_feature_{i}" for i in range(6)]
CENSUS_FEATURES = CENSUS_NUMERICS + CENSUS_CATEGORICALS

CENSUS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CENSUS_CATEGORICALS]
    + [T.StructField(c, T.DoubleType()) for c in CENSUS_NUMERICS]
    + [
        T.StructField("target_col", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("semantic_type", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("range_min", T.DoubleType()),
        T.StructField("range_max", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("missing_allowed", T.BooleanType()),
        T.StructField("examples", T.ArrayType(T.StringType())),
        T.StructField("business_meaning", T.StringType()),
        T.StructField("preprocessing_notes", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

QUESTION_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("outputs", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

BATCH_LOSS_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("batch_index", T.IntegerType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

LEGACY_SCHEMA = T.StructType(
    [
        T.StructField("rec_no", T.LongType()),
        T.StructField("f1", T.StringType()),
        T.StructField("var_2", T.StringType()),
        T.StructField("cur", T.StringType()),
        T.StructField("var_3", T.StringType()),
        T.StructField("survey_date", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]
)

SCHEMAS = {
    "census_people": CENSUS_SCHEMA,
    "column_catalog": CATALOG_SCHEMA,
    "question_log": QUESTION_SCHEMA,
    "score_log": SCORE_SCHEMA,
    "batch_losses": BATCH_LOSS_SCHEMA,
    "legacy_survey": LEGACY_SCHEMA,
    "customer": CUSTOMER_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, rejecting a table whose columns or types differ."""
    stored = spark.read.parquet(path).schema
    if _shape(stored) != _shape(schema):
        raise SchemaMismatch(
            f"{path}: stored columns {_shape(stored)} differ from declared {_shape(schema)}"
        )
    return spark.read.schema(schema).parquet(path)


def check_files(table: DataFrame, schema: T.StructType) -> None:
    """Reject a table if a single one of its files lacks a column or has another type.

    Reads the footer of every file, so it belongs where deliveries come in and not in every read.
    """
    read = table.sparkSession.read
    with ThreadPoolExecutor(16) as pool:
        files = table.inputFiles()
        for file, stored in zip(files, pool.map(lambda file: read.parquet(file).schema, files)):
            if _shape(stored) != _shape(schema):
                raise SchemaMismatch(f"{file}: stored columns {_shape(stored)} differ from declared {_shape(schema)}")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` (``<base>/<name>.parquet``)."""
    path = table_path(base, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema)
