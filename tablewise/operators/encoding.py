"""Feature encoding: vocabularies, category codes, label codes, one-hot
indicators, standardisation and model-ready rows.

Fitted state (vocabularies, label codes, feature statistics) is a small table
with one row per category or feature.  Callers write it once; it is applied with
joins that Spark chooses by size, or with literal arrays sized by the feature count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.ordering import sorted_positions


def long_strings(df: DataFrame, cols: list[str], keep_null: bool = False) -> DataFrame:
    """(column_name, value) rows of ``cols``."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    out = df.select(F.inline(F.array(*structs)))
    return out if keep_null else out.where(F.col("value").isNotNull())


def fit_vocabulary(df: DataFrame, cols: list[str], count_name: str = "n_train") -> DataFrame:
    """(column_name, value, code, n): codes are 0-based positions among the
    sorted distinct non-NULL values (code-point order, exact strings)."""
    counts = long_strings(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_name))
    return sorted_positions(counts, "column_name", "value", "code").select(
        "column_name", "value", F.col("code").cast("int"), count_name
    )


def vocabulary_sizes(vocab: DataFrame, cols: list[str]) -> dict[str, int]:
    sizes = {r["column_name"]: r["k"] for r in vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("k")).collect()}
    return {c: int(sizes.get(c, 0)) for c in cols}


def join_codes(df: DataFrame, vocab: DataFrame, cols: list[str], prefix: str = "_code_") -> DataFrame:
    """Add ``<prefix><i>``: the vocabulary code of column i, NULL when unseen or NULL."""
    out = df
    for i, c in enumerate(cols):
        side = vocab.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_val_{i}"), F.col("code").alias(f"{prefix}{i}")
        )
        out = out.join(side, out[c] == F.col(f"_val_{i}"), "left").drop(f"_val_{i}")
    return out


def apply_vocabulary(df: DataFrame, vocab: DataFrame, cols: list[str], out: str = "codes") -> DataFrame:
    """Add ``out``: per column the code, or the vocabulary size k for unseen and NULL
    values; and ``unseen_count``, how many positions hold k."""
    sizes = vocabulary_sizes(vocab, cols)
    coded = join_codes(df, vocab, cols)
    codes = [F.coalesce(F.col(f"_code_{i}"), F.lit(sizes[c])) for i, c in enumerate(cols)]
    unseen = sum((F.when(F.col(f"_code_{i}").isNull(), 1).otherwise(0) for i in range(len(cols))), F.lit(0))
    return coded.withColumns({out: F.array(*codes).cast("array<int>"), "unseen_count": unseen.cast("int")}).drop(
        *[f"_code_{i}" for i in range(len(cols))]
    )


def encode_labels(
    df: DataFrame,
    tasks: dict[str, str],
    split_col: str = "split",
    train_split: str = "train",
) -> DataFrame:
    """Label codes fitted on training rows and reused for every split.

    ``tasks`` maps a target column to 'binary' or 'multiclass'.  One row per
    (task, split, label) occurring, NULL labels included.
    """
    structs = [
        F.struct(F.lit(t).alias("task"), F.col(t).cast("string").alias("label")) for t in tasks
    ]
    long = df.select(split_col, F.inline(F.array(*structs)))
    counts = long.groupBy("task", F.col(split_col).alias("split"), "label").agg(F.count(F.lit(1)).alias("n"))
    train_labels = counts.where((F.col("split") == train_split) & F.col("label").isNotNull()).select("task", "label").distinct()
    w = Window.partitionBy("task").orderBy("label")
    codes = train_labels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    k = codes.groupBy("task").agg(F.count(F.lit(1)).cast("int").alias("num_classes"))
    types = df.sparkSession.createDataFrame(list(tasks.items()), "task string, task_type string")
    out = (
        counts.join(codes, ["task", "label"], "left")
        .join(F.broadcast(types), "task")
        .join(k, "task", "left")
        .withColumn("num_classes", F.coalesce("num_classes", F.lit(0)))
    )
    invalid = F.when(F.col("task_type") == "binary", F.col("num_classes") != 2).otherwise(F.col("num_classes") < 2)
    return out.select(
        "task",
        "split",
        "label",
        "n",
        "code",
        (F.col("label").isNotNull() & F.col("code").isNull()).alias("unseen"),
        "num_classes",
        invalid.alias("invalid"),
    )


def one_hot_layout(vocab: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, code, pos, feature): global positions numbered through
    the first column's categories, then the second's, and so on."""
    sizes = vocabulary_sizes(vocab, cols)
    offsets, acc = {}, 0
    for c in cols:
        offsets[c] = acc
        acc += sizes[c]
    off = F.create_map(*[F.lit(x) for c in cols for x in (c, offsets[c])])
    return vocab.withColumn("pos", (F.element_at(off, F.col("column_name")) + F.col("code")).cast("int")).withColumn(
        "feature", F.concat(F.col("column_name"), F.lit("_"), F.col("value"))
    )


def one_hot(df: DataFrame, layout: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``indices`` (ascending positions whose indicator is 1) and ``width``."""
    width = layout.count()
    pos_vocab = layout.select("column_name", "value", F.col("pos").alias("code"))
    coded = join_codes(df, pos_vocab, cols, prefix="_pos_")
    idx = F.array_compact(F.array(*[F.col(f"_pos_{i}") for i in range(len(cols))])).cast("array<int>")
    return coded.withColumns({"indices": idx, "width": F.lit(width).cast("int")}).drop(
        *[f"_pos_{i}" for i in range(len(cols))]
    )


def numeric_stats(df: DataFrame, cols: list[str]) -> list[tuple[str, float | None, float | None]]:
    """(feature, mean, population sd) of the non-missing values of each column."""
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    return [(c, r[f"m_{c}"], r[f"s_{c}"]) for c in cols]


def scaler_stats(df: DataFrame, numerics: list[str], layout: DataFrame) -> list[tuple[str, float, float]]:
    """(feature, mean, sd) for the numerics then every one-hot indicator, over all rows of ``df``."""
    n = df.count()
    out = [(c, m if m is not None else 0.0, s if s is not None else 0.0) for c, m, s in numeric_stats(df, numerics)]
    counts = layout.select("pos", "feature", F.col("n_all")).orderBy("pos").collect()
    for r in counts:
        p = r["n_all"] / n if n else 0.0
        out.append((r["feature"], p, (p * (1.0 - p)) ** 0.5))
    return out


def standardize_expr(numerics: list[str], stats: list[tuple[str, float, float]], indices: Column) -> Column:
    """z array: numerics then indicators, ``(x - mean) / sd``, missing as the mean, constants 0.

    ``indices`` are the ascending positions of the indicators that are 1.
    """
    parts = []
    for c, (_, mean, sd) in zip(numerics, stats[: len(numerics)]):
        v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        parts.append(F.coalesce((v - F.lit(mean)) / F.lit(sd), F.lit(0.0)) if sd > 0 else F.lit(0.0))
    ind = stats[len(numerics):]
    if not ind:
        return F.array(*parts)
    off = [(-m / s) if s > 0 else 0.0 for _, m, s in ind]
    on = [((1.0 - m) / s) if s > 0 else 0.0 for _, m, s in ind]
    off_lit = F.array(*[F.lit(x) for x in off])
    on_lit = F.array(*[F.lit(x) for x in on])
    # Whole stretches between the few indicators that are 1 are copied, not tested one by one.
    stretch = lambda start, end: F.slice(off_lit, start + 1, end - start)
    before = lambda j, i: F.when(i == 0, F.lit(0)).otherwise(F.get(indices, i - 1) + 1)
    parts_on = F.transform(indices, lambda j, i: F.concat(stretch(before(j, i), j), F.array(F.get(on_lit, j))))
    last = F.when(F.size(indices) == 0, F.lit(0)).otherwise(F.get(indices, F.size(indices) - 1) + 1)
    return F.concat(F.array(*parts), F.flatten(parts_on), stretch(last, F.lit(len(ind))))
