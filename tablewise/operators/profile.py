"""Column profiling, value previews and catalog inference.

The per-column loop of a single-machine profiler becomes a fixed number of
scans whatever the column count: one wide aggregate for counts, missing
values and ranges, and one long-form (column, value) aggregate for distinct
values.  The long form is aggregated on ``(column, value)`` first, so a
high-cardinality column spreads over many tasks and repeated values are
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.values import is_missing, is_numeric, present, render_value
from tablewise.session import cut_lineage

# Columns whose estimated distinct count is at most this are counted exactly
# by the approximate profile (cheap: their long form is tiny after map-side
# aggregation), which makes small counts exact.
EXACT_DISTINCT_BELOW = 100


def _fields(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in exclude]


def distinct_key(col: Column, dtype: T.DataType) -> Column:
    """A string that identifies a non-missing value; NULL when missing."""
    val = present(col, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        val = F.when(val == 0, F.lit(0.0)).otherwise(val)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(val).cast("string")
    return val.cast("string")


def long_form(df: DataFrame, fields: list[T.StructField], value: str, carry: list[str] = ()) -> DataFrame:
    """Unpivot ``fields`` into rows of (pos, column_name, value, *carry).

    ``value`` is ``"key"`` for distinct keys or ``"text"`` for rendered text.
    Missing values are dropped.
    """
    structs = []
    for pos, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        v = distinct_key(c, f.dataType) if value == "key" else render_value(present(c, f.dataType), f.dataType)
        structs.append(
            F.struct(F.lit(pos).alias("pos"), F.lit(f.name).alias("column_name"), v.alias("value"))
        )
    return df.select(*carry, F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def _wide_stats(df: DataFrame, fields: list[T.StructField], approx: bool) -> DataFrame:
    """One aggregate over all columns, returned in long form (one row per column)."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(is_missing(c, f.dataType)).alias(f"m{i}"))
        if is_numeric(f.dataType):
            v = present(c, f.dataType).cast("double")
            aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"lo{i}"), F.lit(None).cast("double").alias(f"hi{i}")]
        if approx:
            aggs.append(
                F.approx_count_distinct(distinct_key(c, f.dataType), 0.01).alias(f"d{i}")
            )
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count").alias("row_count"),
            F.col(f"m{i}").alias("missing"),
            (F.col(f"d{i}") if approx else F.lit(None).cast("long")).alias("distinct_approx"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*rows)))


def distinct_counts(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Exact distinct non-missing values per column: (pos, distinct_count)."""
    return (
        long_form(df, fields, "key")
        .groupBy("pos")
        .agg(F.count_distinct("value").alias("distinct_count"))
    )


def profile_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Per column: type, rows, missing (NULL and NaN), exact distinct, numeric range."""
    fields = _fields(df, exclude)
    stats = _wide_stats(df, fields, approx=False)
    distinct = distinct_counts(df, fields)
    return (
        stats.join(distinct, "pos", "left")
        .select(
            "column_name",
            "data_type",
            "row_count",
            "missing",
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
            "min_value",
            "max_value",
            "pos",
        )
    )


def approx_profile_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """As ``profile_columns`` with HyperLogLog++ distinct estimates.

    The sketch runs over the long form grouped by column, so there is one
    sketch expression whatever the column count.  Columns estimated at or
    below ``EXACT_DISTINCT_BELOW`` values are then counted exactly in a
    cheap second pass, and every estimate is clipped to ``row_count -
    missing``.
    """
    fields = _fields(df, exclude)
    stats = _wide_stats(df, fields, approx=False).drop("distinct_approx")
    sketch = (
        long_form(df, fields, "key")
        .groupBy("pos")
        .agg(F.approx_count_distinct("value", 0.01).alias("distinct_approx"))
        .cache()
    )
    small = [
        r["pos"]
        for r in sketch.where(F.col("distinct_approx") <= EXACT_DISTINCT_BELOW).select("pos").collect()
    ]
    stats = stats.join(sketch, "pos", "left")
    small_fields = [fields[p] for p in small]
    if small_fields:
        exact = distinct_counts(df, small_fields).withColumn(
            "pos", F.element_at(F.array(*[F.lit(p) for p in small]), F.col("pos") + 1)
        )
        stats = stats.join(exact, "pos", "left")
    else:
        stats = stats.withColumn("distinct_count", F.lit(None).cast("long"))
    est = F.least(F.coalesce("distinct_approx", F.lit(0)), F.col("row_count") - F.col("missing"))
    est = F.when(F.col("pos").isin(small), F.coalesce("distinct_count", F.lit(0))).otherwise(est)
    return stats.select(
        "column_name",
        "data_type",
        "row_count",
        "missing",
        est.cast("long").alias("distinct_approx"),
        "min_value",
        "max_value",
        "pos",
    )


def _first_rows(df: DataFrame, fields: list[T.StructField], n: int) -> DataFrame:
    """Rows of ``df`` among which are, for each of ``fields``, the first ``n`` with a value, in the order of ``_id``.

    Each pass finds the next id with a value of every column at once.
    """
    ids = F.col("_id")
    filled = [~is_missing(F.col(f"`{f.name}`"), f.dataType) for f in fields]
    last = [None] * len(fields)
    for k in range(n):
        after = [has if k == 0 else has & (ids > F.lit(x)) for has, x in zip(filled, last)]
        found = df.agg(*[F.min(F.when(rows, ids)).alias(f"id{i}") for i, rows in enumerate(after)]).first() if fields else []
        # A column with fewer ids keeps its last one.
        last = [x if new is None else new for x, new in zip(last, found)]
    wanted = ids.isNull()
    for has, x in zip(filled, last):
        wanted = wanted | (has & (ids <= F.lit(x))) if x is not None else wanted
    return df.where(wanted)


def preview_values(
    df: DataFrame,
    order_cols: list[str],
    exclude: tuple[str, ...] = (),
    max_listed: int = 10,
    head: int = 5,
    n_first: int = 3,
) -> DataFrame:
    """Per column a short preview of its values, in row order given by ``order_cols``.

    ``preview`` lists every distinct value when there are at most
    ``max_listed``, else the first ``head`` by first occurrence.  Hash
    aggregates on the first of ``order_cols`` find the few rows that can be
    among the first, and only those are put in order.
    """
    fields = _fields(df, exclude)
    lead = F.col(f"`{order_cols[0]}`")
    in_order = df.withColumns({"_row_order": F.struct(*[F.col(c) for c in order_cols]), "_id": lead})

    # Missing ids sort first, as they do in the row order.
    first_id = F.when(F.min(F.col("_id").isNotNull()), F.min("_id")).alias("first_id")
    firsts = cut_lineage(long_form(df.withColumn("_id", lead), fields, "text", carry=["_id"]).groupBy("pos", "value").agg(first_id))
    counts = firsts.groupBy("pos").agg(F.count(F.lit(1)).alias("n_distinct"))
    w_id = Window.partitionBy("pos").orderBy("first_id")
    early = firsts.withColumn("rn", F.rank().over(w_id)).where(F.col("rn") <= max_listed + 1).drop("rn")
    # At most max_listed + 1 per column, however many values share them.
    ids = early.select("first_id").distinct()
    near = in_order.join(F.broadcast(ids), F.col("_id").eqNullSafe(F.col("first_id")), "left_semi")
    seen = long_form(near, fields, "text", carry=["_row_order", "_id"]).alias("t").join(
        early.alias("e"),
        (F.col("t.pos") == F.col("e.pos")) & (F.col("t.value") == F.col("e.value")) & F.col("t._id").eqNullSafe(F.col("e.first_id")),
        "left_semi",
    )
    w_first = Window.partitionBy("pos").orderBy("first_seen", "value")
    leading = (
        seen.groupBy("pos", "value").agg(F.min("_row_order").alias("first_seen"))
        .withColumn("rn", F.row_number().over(w_first))
        .where(F.col("rn") <= max_listed + 1)
        .groupBy("pos")
        .agg(F.array_sort(F.collect_list(F.struct("rn", "value"))).alias("lead"))
    )
    w_row = Window.partitionBy("pos").orderBy("_row_order", "value")
    first_vals = (
        long_form(_first_rows(in_order, fields, n_first), fields, "text", carry=["_row_order"])
        .withColumn("rn", F.row_number().over(w_row))
        .where(F.col("rn") <= n_first)
        .groupBy("pos")
        .agg(F.array_sort(F.collect_list(F.struct("rn", "value"))).alias("fv"))
    )
    names = df.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(fields)], "pos int, column_name string"
    )
    out = names.join(counts, "pos", "left").join(leading, "pos", "left").join(first_vals, "pos", "left")
    n = F.coalesce(F.col("n_distinct"), F.lit(0))
    lead_vals = F.transform(F.coalesce(F.col("lead"), F.array()), lambda s: s["value"])
    return out.select(
        "column_name",
        n.cast("long").alias("n_distinct"),
        (n > max_listed).alias("truncated"),
        F.when(n > max_listed, F.slice(lead_vals, 1, head)).otherwise(lead_vals).cast("array<string>").alias("preview"),
        F.transform(F.coalesce(F.col("fv"), F.array()), lambda s: s["value"]).cast("array<string>").alias("first_values"),
        "pos",
    )


def _semantic_type(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.StringType):
        return None  # decided from the data
    if isinstance(dtype, T.BooleanType):
        return "binary"
    if isinstance(dtype, T.NumericType):
        return "numerical"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "timestamp"
    return "unknown"


def infer_catalog(
    df: DataFrame,
    order_cols: list[str],
    categorical_ratio: float = 0.1,
) -> DataFrame:
    """Infer a catalog from the values of ``df``.

    A string column is categorical when its distinct non-missing values are
    fewer than ``categorical_ratio`` of the rows (its sorted values become
    ``categories``), else text.  Numbers are numerical with their range,
    booleans binary, dates and timestamps timestamp.  Purpose follows the
    lower-cased name by substring: 'target' or 'label' gives target, then
    'id' gives identifier, else feature.
    """
    fields = _fields(df)
    prof = profile_columns(df)
    prev = preview_values(df, order_cols).select("pos", F.col("first_values").alias("examples"))
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i, f.name, _semantic_type(f.dataType), f.dataType.simpleString(),
          isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)))
         for i, f in enumerate(fields)],
        "pos int, name string, fixed_type string, dtype string, integral boolean",
    )
    ratio = F.col("distinct_count") / F.col("row_count")
    sem = F.coalesce(
        F.col("fixed_type"),
        F.when((F.col("row_count") > 0) & (ratio < categorical_ratio), "categorical").otherwise("text"),
    )
    base = prof.join(meta, "pos").withColumn("semantic_type", sem)

    string_fields = [f for f in fields if isinstance(f.dataType, T.StringType)]
    string_pos = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    if string_fields:
        cats = (
            long_form(df, string_fields, "key")
            .withColumn("pos", F.element_at(F.array(*[F.lit(p) for p in string_pos]), F.col("pos") + 1))
            .join(base.where(F.col("semantic_type") == "categorical").select("pos"), "pos", "left_semi")
            .select("pos", "value")
            .distinct()
            .groupBy("pos")
            .agg(F.array_sort(F.collect_list("value")).alias("categories"))
        )
        base = base.join(cats, "pos", "left")
    else:
        base = base.withColumn("categories", F.lit(None).cast("array<string>"))

    def num_text(c: str) -> Column:
        return F.when(F.col("integral"), F.col(c).cast("long").cast("string")).otherwise(
            render_value(F.col(c), T.DoubleType())
        )

    lname = F.lower(F.col("column_name"))
    purpose = (
        F.when(lname.contains("target") | lname.contains("label"), "target")
        .when(lname.contains("id"), "identifier")
        .otherwise("feature")
    )
    is_num = F.col("semantic_type") == "numerical"
    is_cat = F.col("semantic_type") == "categorical"
    description = F.concat(
        F.lit("Auto-detected "),
        F.col("semantic_type"),
        F.lit(" column"),
        F.when(is_cat, F.concat(F.lit(" with "), F.size("categories").cast("string"), F.lit(" categories")))
        .when(
            is_num & F.col("min_value").isNotNull(),
            F.concat(F.lit(" ranging from "), num_text("min_value"), F.lit(" to "), num_text("max_value")),
        )
        .otherwise(F.lit("")),
    )
    return base.join(prev, "pos", "left").select(
        F.col("pos").cast("int").alias("ordinal"),
        "column_name",
        "data_type",
        "semantic_type",
        purpose.alias("purpose"),
        F.when(is_num, F.col("min_value")).alias("range_min"),
        F.when(is_num, F.col("max_value")).alias("range_max"),
        F.when(is_cat, F.col("categories")).alias("categories"),
        description.alias("description"),
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"),
    )
