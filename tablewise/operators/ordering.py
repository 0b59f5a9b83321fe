"""Exact global positions and running totals without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one task.
Instead rows are cut into ordered buckets, each bucket is totalled, the few
totals are accumulated into offsets, and the window runs within buckets:

1. one aggregate finds approximate quantile cut points of the order value and
   of the tie key (a bounded number of values);
2. a binary-search ``Bucketizer`` assigns each row an ordered bucket.  Every
   cut value gets a bucket of its own, and rows equal to a hot value, which
   fills several quantiles, are split further by the tie key, so no bucket
   holds much more than ``1 / nbuckets`` of a group;
3. per-bucket totals (a small table, materialised once) become exclusive
   offsets;
4. a window partitioned by ``(group, bucket)`` adds the within-bucket prefix.

Every step is a deterministic function of the data, so a lost task recomputes
the same positions.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import cut_lineage

_INF = float("inf")


# Ordered buckets per running total, whatever the partition setting; a bucket is a window
# partition, so each holds about this fraction of a group.
BUCKETS = 256


def _cut_points(values: list[float] | None) -> list[float]:
    finite = sorted({float(v) for v in (values or []) if v is not None and v == v})
    finite = [v for v in finite if v not in (_INF, -_INF)]
    if not finite:
        finite = [0.0]
    return [-_INF] + finite + [_INF]


def running_totals(
    df: DataFrame,
    order_value: Column,
    tie: Column,
    measures: dict[str, Column],
    group_cols: list[str] | None = None,
    descending: bool = False,
    nbuckets: int | None = None,
) -> DataFrame:
    """Add, per measure, its exclusive running sum within ``group_cols``.

    Rows are ordered by ``order_value`` (ascending, or descending), missing
    values (NULL or NaN) last, then by ``tie`` ascending.  The order must be
    total within a group (``tie`` unique there) for the result to be exact.
    """
    group_cols = list(group_cols or [])
    nb = nbuckets or BUCKETS
    prim = order_value.cast("double")
    if descending:
        prim = -prim
    base = df.withColumns(
        {
            "_ord_p": F.when(~F.isnan(prim), prim),
            "_ord_t": tie,
            "_ord_td": tie.cast("double"),
        }
    ).withColumns({f"_ord_m_{name}": expr for name, expr in measures.items()})
    # Read three times below, evaluated once.
    base = cut_lineage(base)

    fractions = [i / nb for i in range(1, nb)]
    cuts = base.agg(
        F.percentile_approx("_ord_p", fractions, 20 * nb).alias("p"),
        F.percentile_approx("_ord_td", fractions, 20 * nb).alias("t"),
    ).first()
    p_splits = _cut_points(cuts["p"])
    # A value that fills a whole bucket is several cut points at once.
    hot = sorted(v for v, n in Counter(cuts["p"] or []).items() if n > 1)
    t_splits = _cut_points(cuts["t"])

    keyed = base.withColumns(
        {
            "_ord_pin": F.coalesce(F.col("_ord_p"), F.lit(0.0)),
            "_ord_tin": F.coalesce(F.col("_ord_td"), F.lit(0.0)),
        }
    )
    keyed = Bucketizer(
        splits=p_splits, inputCol="_ord_pin", outputCol="_ord_pb", handleInvalid="keep"
    ).transform(keyed)
    keyed = Bucketizer(
        splits=t_splits, inputCol="_ord_tin", outputCol="_ord_tb", handleInvalid="keep"
    ).transform(keyed)
    split_lit = F.array(*[F.lit(v) for v in p_splits])
    pb = F.col("_ord_pb").cast("int")
    on_cut = F.col("_ord_p") == F.element_at(split_lit, pb + 1)
    missing = F.col("_ord_p").isNull()
    keyed = keyed.withColumns(
        {
            "_ord_k": F.when(missing, F.lit(2 * len(p_splits) + 2)).otherwise(
                2 * pb + F.when(on_cut, 0).otherwise(1)
            ),
            "_ord_s": F.when(missing | F.col("_ord_p").isin(hot), F.col("_ord_tb").cast("int")).otherwise(0),
        }
    ).drop("_ord_pin", "_ord_tin", "_ord_pb", "_ord_tb")

    bucket_keys = group_cols + ["_ord_k", "_ord_s"]
    m_cols = [f"_ord_m_{name}" for name in measures]
    totals = keyed.groupBy(*bucket_keys).agg(*[F.sum(c).alias(c) for c in m_cols])
    before = (
        Window.partitionBy(*group_cols)
        .orderBy("_ord_k", "_ord_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *[F.col(k).alias(f"{k}__o") for k in bucket_keys],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_off") for c in m_cols],
    )
    # The offsets are small; materialising them once keeps the final job from
    # recomputing them from the input.
    offsets = cut_lineage(offsets)
    cond = [F.col(k).eqNullSafe(F.col(f"{k}__o")) for k in bucket_keys]
    joined = keyed.join(offsets, cond, "inner").drop(*[f"{k}__o" for k in bucket_keys])

    within = (
        Window.partitionBy(*bucket_keys)
        .orderBy(F.col("_ord_p").asc_nulls_last(), F.col("_ord_t").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = joined.withColumns(
        {
            name: F.col(f"_ord_m_{name}_off")
            + F.coalesce(F.sum(f"_ord_m_{name}").over(within), F.lit(0))
            for name in measures
        }
    )
    drop = ["_ord_p", "_ord_t", "_ord_td", "_ord_k", "_ord_s"] + m_cols + [
        f"{c}_off" for c in m_cols
    ]
    return out.drop(*drop)


def with_positions(
    df: DataFrame,
    order_value: Column,
    tie: Column,
    group_cols: list[str] | None = None,
    descending: bool = False,
    out: str = "position",
    nbuckets: int | None = None,
) -> DataFrame:
    """Add ``out``, the 0-based position of each row in its group's order."""
    res = running_totals(
        df,
        order_value,
        tie,
        {out: F.lit(1).cast("long")},
        group_cols=group_cols,
        descending=descending,
        nbuckets=nbuckets,
    )
    return res.withColumn(out, F.col(out).cast("long"))


def sorted_positions(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Add ``out``, the 0-based position of each ``value`` among those of its ``group``.

    For strings, or any other type that has no cut points, and for groups of any size.  Spark
    deals the rows over tasks by range, each task sorts and numbers its own, and the number of
    rows in earlier ranges is added.  Pairs of group and value must be distinct.
    """
    # Rows are numbered from ``range << 33``.  Ranges are drawn from a sample, so the numbers are
    # written before anything is derived from them.
    numbered = cut_lineage(
        df.repartitionByRange(group, value)
        .sortWithinPartitions(group, value)
        .withColumn("_at", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_at", 33))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group.
    starts = (
        numbered.groupBy(group, "_range")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    return (
        numbered.join(starts, [group, "_range"])
        .withColumn(out, F.col("_at") - F.col("_first") + F.col("_before"))
        .drop("_at", "_range", "_first", "_before")
    )
