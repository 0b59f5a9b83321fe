"""Cleaning and derived columns: parsing, filling, flags, noise, scaling, recodes, bins.

All of these are column expressions evaluated inside whole-stage code
generation; the only job-level step is the min/max scan of ``minmax_score``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.hashing import standard_normal
from tablewise.functions.values import parse_number

# Education level to work sector; any other value, or NULL, is "Other".
WORK_SECTOR = {
    "1st-4th": "Manual",
    "5th-6th": "Manual",
    "7th-8th": "Manual",
    "Preschool": "Service",
    "9th": "Service",
    "10th": "Service",
    "11th": "Service",
    "12th": "Service",
    "HS-grad": "Service",
    "Some-college": "Administrative",
    "Assoc-voc": "Technical",
    "Assoc-acdm": "Technical",
    "Bachelors": "Professional",
    "Prof-school": "Professional",
    "Masters": "Management",
    "Doctorate": "Research",
}

# Education level to education tier; any other value, or NULL, is "Basic".
EDUCATION_TIER = {
    "Preschool": "Basic",
    "1st-4th": "Basic",
    "5th-6th": "Basic",
    "7th-8th": "Basic",
    "9th": "Basic",
    "10th": "Basic",
    "11th": "Basic",
    "12th": "Basic",
    "HS-grad": "Basic",
    "Some-college": "Intermediate",
    "Assoc-voc": "Intermediate",
    "Assoc-acdm": "Intermediate",
    "Bachelors": "Advanced",
    "Prof-school": "Expert",
    "Masters": "Expert",
    "Doctorate": "Expert",
}

# Right-closed age bins (edges, labels): the five-group recipe and the
# four-group variant of the single-task runs.
AGE_GROUP_EDGES = [0, 25, 35, 50, 65, 100]
AGE_GROUP_LABELS = ["Young", "Adult", "Middle", "Senior", "Elderly"]
AGE_GROUP4_EDGES = [0, 30, 45, 60, 100]
AGE_GROUP4_LABELS = ["Young", "Adult", "Middle", "Senior"]


def present_double(col: Column) -> Column:
    """The value as double, NULL when NULL or NaN."""
    c = col.cast("double")
    return F.when(~F.isnan(c), c)


def coerce_numeric(df: DataFrame, cols: dict[str, str], drop: bool = True) -> DataFrame:
    """Parse text columns to doubles (``{source: output}``); unparsable values become NULL.

    With ``drop`` the rows where any parsed column is NULL are removed.
    """
    out = df.withColumns({dst: parse_number(F.col(src)) for src, dst in cols.items()})
    if drop:
        out = out.dropna(subset=list(cols.values()))
    return out


def fill_missing(
    df: DataFrame,
    string_cols: list[str],
    numeric_cols: list[str],
    value: str = "Unknown",
    numeric_value: float = 0.0,
) -> DataFrame:
    """NULL strings become ``value``; NULL and NaN numbers become ``numeric_value``."""
    exprs = {c: F.coalesce(F.col(c), F.lit(value)) for c in string_cols}
    exprs.update(
        {c: F.coalesce(present_double(F.col(c)), F.lit(float(numeric_value))) for c in numeric_cols}
    )
    return df.withColumns(exprs)


def threshold_flag(col: Column, op: str, value: float) -> Column:
    """1 when ``col op value`` (``>=`` or ``==``), else 0; a missing input gives 0."""
    v = present_double(col)
    cond = v >= F.lit(value) if op == ">=" else v == F.lit(value)
    if op not in (">=", "=="):
        raise ValueError(f"op must be '>=' or '==', not {op!r}")
    return F.when(cond, 1).otherwise(0).cast("int")


def add_gaussian_noise(col: Column, sigma: float, key: Column, seed: int, purpose: str) -> Column:
    """``col`` plus a seeded N(0, sigma) draw fixed by (seed, purpose, key); missing stays NULL."""
    return present_double(col) + F.lit(float(sigma)) * standard_normal(seed, purpose, key)


def minmax_score(df: DataFrame, cols: list[str], out: str) -> DataFrame:
    """``t`` = sum of ``cols``; ``(t - min) / (max - min + 1e-8)`` over all rows.

    A missing input makes ``t`` missing and the score NULL.  The two scalars
    come from one aggregate.
    """
    t = None
    for c in cols:
        v = present_double(F.col(c))
        t = v if t is None else t + v
    with_t = df.withColumn("_mm_t", t)
    lo, hi = with_t.agg(F.min("_mm_t"), F.max("_mm_t")).first()
    if lo is None:
        return with_t.withColumn(out, F.lit(None).cast("double")).drop("_mm_t")
    score = (F.col("_mm_t") - F.lit(lo)) / F.lit(hi - lo + 1e-8)
    return with_t.withColumn(out, score).drop("_mm_t")


def map_values(col: Column, mapping: dict[str, str], default: str) -> Column:
    """Many-to-one recode by exact match; unmapped values and NULL take ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(default))


def bucketize(col: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed bin ``(lo, hi]`` holding ``col``; NULL outside all bins."""
    v = present_double(col)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(float(lo))) & (v <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast(T.StringType()))


@dataclass(frozen=True)
class TargetRecipe:
    """Which derived targets to build and with which noise deviations."""

    flags: bool = True
    noise: tuple[tuple[str, str, float], ...] = (
        ("education_years", "N_feature_2", 0.8),
        ("predicted_age", "N_feature_0", 3.0),
    )
    capital_score: bool = True
    recodes: bool = True
    age_group: bool = True
    seed: int = 42


NINE_TARGETS = TargetRecipe()


def derive_targets(df: DataFrame, key: str = "row_id", recipe: TargetRecipe = NINE_TARGETS) -> DataFrame:
    """Add the derived targets of ``recipe`` to census rows.

    Binary flags (is_senior, high_earner, highly_educated), noisy numeric
    targets, the min-max capital score, recoded education classes and the
    five-bin age group.
    """
    exprs: dict[str, Column] = {}
    if recipe.flags:
        exprs["is_senior"] = threshold_flag(F.col("N_feature_0"), ">=", 50)
        exprs["high_earner"] = threshold_flag(F.col("target_col"), "==", 1)
        exprs["highly_educated"] = threshold_flag(F.col("N_feature_2"), ">=", 13)
    for name, source, sigma in recipe.noise:
        exprs[name] = add_gaussian_noise(F.col(source), sigma, F.col(key), recipe.seed, name)
    if recipe.recodes:
        exprs["work_sector"] = map_values(F.col("C_feature_1"), WORK_SECTOR, "Other")
        exprs["education_tier"] = map_values(F.col("C_feature_1"), EDUCATION_TIER, "Basic")
    if recipe.age_group:
        exprs["age_group"] = bucketize(F.col("N_feature_0"), AGE_GROUP_EDGES, AGE_GROUP_LABELS)
    out = df.withColumns(exprs)
    if recipe.capital_score:
        out = minmax_score(out, ["N_feature_3", "N_feature_4"], "capital_score")
    return out
