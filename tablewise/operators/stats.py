"""Encoder statistics: counts, means, population deviations, quartiles, value counts.

Exact quartiles use ranked positions (see ``ordering``) rather than the
``percentile`` aggregate, which holds every distinct value of a column in one
buffer.  Rows are tied by a hash of their key, so a hot value, such as a
capital gain of 0 on most rows, still spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.ordering import with_positions

QUARTILES = (0.25, 0.5, 0.75)


def numeric_long(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """(column_name, value, _tie) rows of the non-missing values of ``cols``."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ]
    return (
        df.select(F.xxhash64(F.col(key)).alias("_tie"), F.inline(F.array(*structs)))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
    )


def exact_quantiles(long: DataFrame, probs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Per column the quantiles by linear interpolation at ``p * (n - 1)``.

    Only the two neighbouring order statistics of each quantile are kept
    after ranking, so the final aggregation is tiny.
    """
    spark = long.sparkSession
    counts = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    wanted = []
    for r in counts:
        n = r["n"]
        for i, p in enumerate(probs):
            h = p * (n - 1)
            lo = math.floor(h)
            hi = min(lo + 1, n - 1)
            wanted.append((r["column_name"], i, lo, 1.0 - (h - lo), "lo"))
            wanted.append((r["column_name"], i, hi, h - lo, "hi"))
    if not wanted:
        return spark.createDataFrame([], "column_name string").select(
            "column_name", *[F.lit(None).cast("double").alias(f"q{i}") for i in range(len(probs))]
        )
    targets = spark.createDataFrame(wanted, "column_name string, q int, position long, weight double, side string")
    ranked = with_positions(long, F.col("value"), F.col("_tie"), group_cols=["column_name"])
    picked = ranked.join(targets, ["column_name", "position"])
    per_q = picked.groupBy("column_name", "q").agg(F.sum(F.col("value") * F.col("weight")).alias("v"))
    return per_q.groupBy("column_name").pivot("q", list(range(len(probs)))).agg(F.first("v")).select(
        "column_name", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]
    )


def approx_quantiles(long: DataFrame, probs: tuple[float, ...] = QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Per column quantiles within ``1 / accuracy`` of rank (Greenwald-Khanna sketch)."""
    q = long.groupBy("column_name").agg(F.percentile_approx("value", list(probs), accuracy).alias("qs"))
    return q.select("column_name", *[F.col("qs")[i].alias(f"q{i}") for i in range(len(probs))])


def fit_column_stats(
    df: DataFrame, numerics: list[str], categoricals: list[str], key: str, approximate: bool = False
) -> DataFrame:
    """Numeric (n, mean, std, q25, q50, q75) rows and categorical value counts.

    Numeric rows have ``value`` NULL; categorical rows have one row per stored
    value, NULL included, with ``n`` its row count.
    """
    long = numeric_long(df, numerics, key)
    mom = moments(long)
    quant = approx_quantiles(long) if approximate else exact_quantiles(long)
    names = df.sparkSession.createDataFrame([(c,) for c in numerics], "column_name string")
    num = names.join(mom, "column_name", "left").join(quant, "column_name", "left").select(
        "column_name",
        F.lit(None).cast("string").alias("value"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean",
        "std",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
    )
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in categoricals]
    cat = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "column_name",
            "value",
            "n",
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "q25", "q50", "q75")],
        )
    )
    return num.unionByName(cat)
