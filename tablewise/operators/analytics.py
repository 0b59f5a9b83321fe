"""Catalog-driven query shapes run as DataFrame operators.

These are the shapes a question about a table turns into: a grouped summary,
a relative-year filter, a ranking, a group comparison and a time series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.ordering import with_positions


def measure_summary(df: DataFrame, categoricals: list[str], numericals: list[str]) -> DataFrame:
    """``avg_<c>`` and ``total_<c>`` per group of ``categoricals``.

    NULL and NaN measures are ignored; a group with no value gets NULL.  With
    no categorical column the result is one row over all rows.  The
    aggregate is partial before the shuffle, so only one row per group and
    task moves.
    """
    aggs = []
    for c in numericals:
        v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"avg_{c}"), F.sum(v).alias(f"total_{c}")]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("row_count")]
    if categoricals:
        return df.groupBy(*categoricals).agg(*aggs)
    return df.agg(*aggs)


def relative_year_bounds(which: str, as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) of the last or current calendar year of ``as_of``."""
    year = as_of.year
    if which in ("last", "both"):
        year -= 1
    elif which != "current":
        raise ValueError(f"which must be last, current or both, not {which!r}")
    tz = dt.timezone.utc
    return dt.datetime(year, 1, 1, tzinfo=tz), dt.datetime(year + 1, 1, 1, tzinfo=tz)


def filter_relative_year(df: DataFrame, col: str, which: str, as_of: dt.date) -> DataFrame:
    """Rows whose ``col`` falls in the last or current year of ``as_of``.

    'both' behaves as 'last'.  The filter is a plain range on the column, so
    it reaches the Parquet scan as a pushed predicate.
    """
    start, end = relative_year_bounds(which, as_of)
    return df.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


def rank_by_metric(
    df: DataFrame,
    columns: list[str],
    metric: str,
    key: str,
    descending: bool = True,
    limit: int | None = None,
) -> DataFrame:
    """Rows ordered by ``metric`` (missing last), ties by ``key``, with a 1-based rank.

    With a limit, Spark's top-k (per-task partial top-k, then a merge of at
    most ``limit`` rows per task) finds the rows; without one, exact
    positions come from bucketed running counts, never a single-task window.
    """
    m = F.col(metric).cast("double")
    if limit is not None:
        order_m = (-m) if descending else m
        missing = m.isNull() | F.isnan(m)
        top = (
            df.select(*columns, missing.alias("_miss"), F.when(~missing, order_m).alias("_om"))
            .orderBy(F.col("_miss").asc(), F.col("_om").asc(), F.col(key).asc())
            .limit(limit)
        )
        w = Window.orderBy(F.col("_miss").asc(), F.col("_om").asc(), F.col(key).asc())
        return top.withColumn("rank", F.row_number().over(w).cast("long")).drop("_miss", "_om")
    ranked = with_positions(df.select(*columns), m, F.col(key), descending=descending, out="rank")
    return ranked.withColumn("rank", F.col("rank") + 1)


def compare_groups(df: DataFrame, dimension: str, values: list[str], columns: list[str]) -> DataFrame:
    """Rows whose ``dimension`` equals one of ``values`` exactly, with ``columns``."""
    return df.where(F.col(dimension).isin(list(values))).select(*columns)


def trend_series(
    df: DataFrame, time_col: str, key: str, columns: list[str], out: str = "seq"
) -> DataFrame:
    """``columns`` with ``out``, the 1-based position in (time, key) order."""
    t = F.unix_micros(F.col(time_col)).cast("double")
    ranked = with_positions(df.select(*columns), t, F.col(key), out=out)
    return ranked.withColumn(out, F.col(out) + 1)
