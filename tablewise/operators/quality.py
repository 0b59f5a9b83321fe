"""Data quality against a catalog, catalog linting, and column migration.

Rules come from the catalog: an inclusive numeric range, an allowed category
list, and a not-null flag.  NULL (and NaN in doubles) fails only the not-null
rule, and checks use ``semantic_type`` rather than the physical type name.
The catalog of one table is at most one row per column, so it is read on the
driver to build column expressions; the data itself never leaves Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.values import is_missing, is_numeric

# Semantic types accepted by the catalog linter.
SEMANTIC_TYPES = ["numerical", "categorical", "text", "datetime", "boolean", "timestamp", "binary"]

# Column names: lower-case ASCII letters, digits and underscores, starting
# with a letter and not ending with an underscore.
NAME_PATTERN = r"^[a-z][a-z0-9_]*[a-z0-9]$"

MIN_TEXT_LENGTH = 20


def _present(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    return ~is_missing(F.col(f"`{name}`"), dtype)


def row_rules(df: DataFrame, catalog_rows: list) -> list[tuple[str, Column]]:
    """(tag, failure condition) for every rule of the catalogued columns present in ``df``."""
    rules = []
    names = set(df.columns)
    for r in sorted(catalog_rows, key=lambda r: r["column_name"]):
        name = r["column_name"]
        if name not in names:
            continue
        c = F.col(f"`{name}`")
        ok = _present(df, name)
        if r["semantic_type"] == "numerical" and r["range_min"] is not None and r["range_max"] is not None:
            if is_numeric(df.schema[name].dataType):
                inside = c.cast("double").between(r["range_min"], r["range_max"])
                rules.append((f"{name}:range", ok & ~inside))
        cats = r["categories"]
        if r["semantic_type"] == "categorical" and cats:
            rules.append((f"{name}:category", ok & ~c.cast("string").isin(list(cats))))
        if r["missing_allowed"] is False:
            rules.append((f"{name}:missing", ~ok))
    return rules


def check_rows(df: DataFrame, catalog_rows: list, out: str = "failed") -> DataFrame:
    """Add ``out``: the sorted tags ``<column>:<rule>`` of the rules a row breaks."""
    rules = row_rules(df, catalog_rows)
    tags = F.array(*[F.when(cond, F.lit(tag)) for tag, cond in rules]) if rules else F.array()
    return df.withColumn(out, F.array_sort(F.array_compact(tags)).cast("array<string>"))


def quality_report(df: DataFrame, catalog_rows: list, max_missing: float = 0.05) -> DataFrame:
    """Per catalogued column present in ``df``: type mismatch, out-of-range count,
    invalid categories and missing share against ``max_missing``."""
    spark = df.sparkSession
    present_rows = [r for r in catalog_rows if r["column_name"] in set(df.columns)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    meta = []
    for i, r in enumerate(present_rows):
        name = r["column_name"]
        dtype = df.schema[name].dataType
        c = F.col(f"`{name}`")
        ok = _present(df, name)
        aggs.append(F.count_if(~ok).alias(f"m{i}"))
        ranged = (
            r["semantic_type"] == "numerical"
            and r["range_min"] is not None
            and r["range_max"] is not None
            and is_numeric(dtype)
        )
        if ranged:
            aggs.append(F.count_if(ok & ~c.cast("double").between(r["range_min"], r["range_max"])).alias(f"o{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"o{i}"))
        mismatch = r["semantic_type"] == "numerical" and not is_numeric(dtype)
        meta.append((i, name, mismatch))
    wide = df.agg(*aggs)
    report = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.lit(name).alias("column_name"),
                        F.lit(mismatch).alias("type_mismatch"),
                        F.col(f"o{i}").cast("long").alias("out_of_range"),
                        (F.col(f"m{i}") / F.col("_rows")).alias("missing_share"),
                    )
                    for i, name, mismatch in meta
                ]
            )
        )
    )

    cat_rows = [
        (i, r["column_name"], list(r["categories"]))
        for i, r in enumerate(present_rows)
        if r["semantic_type"] == "categorical" and r["categories"]
    ]
    if cat_rows:
        structs = [
            F.struct(F.lit(i).alias("pos"), F.when(_present(df, n), F.col(f"`{n}`").cast("string")).alias("value"))
            for i, n, _ in cat_rows
        ]
        values = df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull()).distinct()
        allowed = spark.createDataFrame(
            [(i, v) for i, _, cats in cat_rows for v in cats], "pos int, value string"
        )
        invalid = (
            values.join(allowed, ["pos", "value"], "left_anti")
            .groupBy("pos")
            .agg(F.array_sort(F.collect_list("value")).alias("invalid_categories"))
        )
        report = report.join(invalid, "pos", "left")
    else:
        report = report.withColumn("invalid_categories", F.lit(None).cast("array<string>"))
    return report.select(
        "column_name",
        "type_mismatch",
        "out_of_range",
        F.coalesce("invalid_categories", F.array().cast("array<string>")).alias("invalid_categories"),
        "missing_share",
        (F.col("missing_share") > F.lit(max_missing)).alias("over_missing_limit"),
    )


def lint_catalog(catalog: DataFrame) -> DataFrame:
    """One flag per rule for every catalog entry, and whether all passed."""
    name = F.col("column_name")

    def long_enough(c: str) -> Column:
        return F.coalesce(F.char_length(F.col(c)), F.lit(0)) >= MIN_TEXT_LENGTH

    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    flags = {
        "name_ok": F.coalesce(name.rlike(NAME_PATTERN), F.lit(False)),
        "description_ok": long_enough("description"),
        "business_purpose_ok": long_enough("business_meaning"),
        "type_ok": F.coalesce(F.col("semantic_type").isin(SEMANTIC_TYPES), F.lit(False)),
        "required_ok": filled("column_name") & filled("description") & filled("business_meaning") & filled("data_type"),
    }
    out = catalog.select("table_name", "column_name", *[v.alias(k) for k, v in flags.items()])
    passed = None
    for k in flags:
        passed = F.col(k) if passed is None else passed & F.col(k)
    return out.withColumn("passed", passed)


@dataclass(frozen=True)
class MigrationRule:
    """Rename ``source`` to ``target`` through ``transform``, attaching ``metadata``."""

    source: str
    target: str
    transform: Callable[[Column], Column] = lambda c: c
    metadata: dict | None = None
    description: str = ""


def migrate_columns(df: DataFrame, rules: list[MigrationRule]) -> tuple[DataFrame, list[tuple]]:
    """Apply ``rules`` in order in one projection; return the frame and a log.

    Rules for absent columns are skipped and logged as such.  Columns that
    no rule touches pass through unchanged and keep their position.
    """
    by_source = {}
    log = []
    for step, rule in enumerate(rules, start=1):
        if rule.source in df.columns:
            by_source[rule.source] = rule
            log.append((step, rule.source, rule.target, "applied", rule.description))
        else:
            log.append((step, rule.source, rule.target, "skipped: column absent", rule.description))
    cols = []
    for name in df.columns:
        rule = by_source.get(name)
        if rule is None:
            cols.append(F.col(f"`{name}`"))
        else:
            expr = rule.transform(F.col(f"`{name}`"))
            cols.append(expr.alias(rule.target, metadata=rule.metadata) if rule.metadata else expr.alias(rule.target))
    return df.select(*cols), log
