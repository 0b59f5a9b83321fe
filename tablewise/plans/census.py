"""Jobs over the census deliveries: ingest, summaries, profiles and derived columns.

Each job takes a Spark session and the folder holding the tables, and returns
a DataFrame.  SQL constants beside a job state the same result for DuckDB
over the same tables, registered as views under their names; the test suite
compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import analytics, profile, sampling, transforms
from tablewise.session import workspace
from tablewise.sources.current import current_census
from tablewise.sources.tables import (
    CENSUS_CATEGORICALS,
    CENSUS_NUMERICS,
    CENSUS_SCHEMA,
    check_files,
    read_table,
)

CENSUS_COLUMNS = [f.name for f in CENSUS_SCHEMA.fields]

# The current census: per row_id the delivery with the greatest loaded_at.
CURRENT_CENSUS_SQL = """
SELECT * FROM census_people
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
"""


def census(spark: SparkSession, base: str) -> DataFrame:
    """The current census read from ``base``."""
    return current_census(read_table(spark, base, "census_people"))


# ---------------------------------------------------------------------------
# Entry query: infer the customer table's catalog, then summarise balances.

SEGMENT_BALANCE_SUMMARY_SQL = """
SELECT c_mktsegment,
       avg(CASE WHEN NOT isnan(c_acctbal) THEN c_acctbal END) AS avg_c_acctbal,
       sum(CASE WHEN NOT isnan(c_acctbal) THEN c_acctbal END) AS total_c_acctbal
FROM customer GROUP BY c_mktsegment
"""


def catalog_measures(catalog_rows: list) -> tuple[list[str], list[str]]:
    """Group-by and measure columns chosen from an inferred catalog.

    Categorical features are the dimensions.  Measures are the numerical
    features stored as floating or decimal numbers; integer columns of such
    tables are keys and codes, whose sums mean nothing.
    """
    dims = [r["column_name"] for r in catalog_rows
            if r["semantic_type"] == "categorical" and r["purpose"] == "feature"]
    measures = [r["column_name"] for r in catalog_rows
                if r["semantic_type"] == "numerical" and r["purpose"] == "feature"
                and (r["data_type"] in ("double", "float") or r["data_type"].startswith("decimal"))]
    return dims, measures


def segment_balance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Average and total account balance per market segment, columns found by inference."""
    customer = read_table(spark, base, "customer")
    catalog = profile.infer_catalog(customer, ["c_custkey"]).orderBy("ordinal")
    catalog = catalog.select("column_name", "semantic_type", "purpose", "data_type").collect()
    dims, measures = catalog_measures(catalog)
    return analytics.measure_summary(customer, dims, measures)


# ---------------------------------------------------------------------------
# Ingest: the current census written partitioned by split.


def write_current_census(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the current census to ``out`` partitioned by split and read it back.

    The output is a deterministic function of the input, written in
    overwrite mode, so a rerun or a restart after a failure leaves the same
    table.
    """
    deliveries = read_table(spark, base, "census_people")
    check_files(deliveries, CENSUS_SCHEMA)
    current = current_census(deliveries)
    current.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(*CENSUS_COLUMNS)


def census_ingest(spark: SparkSession, base: str) -> DataFrame:
    return write_current_census(spark, base, workspace(spark, "census_ingest") + "/census_current")


CENSUS_INGEST_SQL = CURRENT_CENSUS_SQL


def load_dataset(spark: SparkSession, base: str, split: str | None = "train") -> DataFrame:
    """The census deliveries of one named split as stored, or of all splits for None."""
    rows = read_table(spark, base, "census_people")
    return rows if split is None else rows.where(F.col("split") == split)


LOAD_DATASET_SQL = "SELECT * FROM census_people WHERE split = 'train'"

# ---------------------------------------------------------------------------
# Query shapes over the current census.

MEASURE_SUMMARY_SQL = """
WITH cur AS (""" + CURRENT_CENSUS_SQL + """)
SELECT C_feature_1,
       avg(CASE WHEN NOT isnan(N_feature_0) THEN N_feature_0 END) AS avg_N_feature_0,
       sum(CASE WHEN NOT isnan(N_feature_0) THEN N_feature_0 END) AS total_N_feature_0,
       avg(CASE WHEN NOT isnan(N_feature_5) THEN N_feature_5 END) AS avg_N_feature_5,
       sum(CASE WHEN NOT isnan(N_feature_5) THEN N_feature_5 END) AS total_N_feature_5
FROM cur GROUP BY C_feature_1
"""


def measure_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean and total age and hours per week by education level."""
    return analytics.measure_summary(census(spark, base), ["C_feature_1"], ["N_feature_0", "N_feature_5"])


FILTER_RELATIVE_YEAR_SQL = """
SELECT * FROM census_people
WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def filter_relative_year(
    spark: SparkSession, base: str, which: str = "last", as_of: dt.date = dt.date(2026, 6, 1)
) -> DataFrame:
    """Census deliveries loaded in the last (or current) calendar year of ``as_of``."""
    rows = read_table(spark, base, "census_people")
    return analytics.filter_relative_year(rows, "loaded_at", which, as_of)


RANK_BY_METRIC_SQL = """
WITH cur AS (""" + CURRENT_CENSUS_SQL + """)
SELECT row_id, C_feature_3, N_feature_3,
       row_number() OVER (ORDER BY (N_feature_3 IS NULL OR isnan(N_feature_3)),
                          CASE WHEN NOT isnan(N_feature_3) THEN N_feature_3 END DESC, row_id) AS rank
FROM cur
"""


def rank_by_metric(
    spark: SparkSession,
    base: str,
    metric: str = "N_feature_3",
    descending: bool = True,
    limit: int | None = None,
) -> DataFrame:
    """Current census rows ranked by capital gain, highest first."""
    cols = ["row_id", "C_feature_3", metric]
    return analytics.rank_by_metric(census(spark, base), cols, metric, "row_id", descending, limit)


COMPARE_GROUPS_SQL = """
WITH cur AS (""" + CURRENT_CENSUS_SQL + """)
SELECT row_id, C_feature_2, N_feature_0, N_feature_5 FROM cur
WHERE C_feature_2 IN ('Never-married', 'Divorced')
"""


def compare_groups(
    spark: SparkSession,
    base: str,
    dimension: str = "C_feature_2",
    values: tuple[str, ...] = ("Never-married", "Divorced"),
) -> DataFrame:
    """Never-married and divorced people side by side, with age and hours."""
    cols = ["row_id", dimension, "N_feature_0", "N_feature_5"]
    return analytics.compare_groups(census(spark, base), dimension, list(values), cols)


# ---------------------------------------------------------------------------
# Profiles and catalog inference over the census as stored.


def profile_census(spark: SparkSession, base: str) -> DataFrame:
    """Per column of census_people: type, rows, missing, exact distinct values, range."""
    rows = read_table(spark, base, "census_people")
    return profile.profile_columns(rows).drop("pos")


def _profile_sql(distinct_name: str) -> str:
    parts = []
    for f in CENSUS_SCHEMA.fields:
        name, dtype = f.name, f.dataType.simpleString()
        floating = dtype == "double"
        numeric = dtype in ("double", "int", "bigint")
        miss = f"({name} IS NULL OR isnan({name}))" if floating else f"{name} IS NULL"
        val = f"CASE WHEN NOT isnan({name}) THEN {name} END" if floating else name
        lo = f"min({val})::DOUBLE" if numeric else "NULL::DOUBLE"
        hi = f"max({val})::DOUBLE" if numeric else "NULL::DOUBLE"
        parts.append(
            f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {miss}) AS missing, count(DISTINCT {val}) AS {distinct_name}, "
            f"{lo} AS min_value, {hi} AS max_value FROM census_people"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql("distinct_count")


def approx_profile_census(spark: SparkSession, base: str) -> DataFrame:
    """census_people profiled with approximate distinct counts."""
    rows = read_table(spark, base, "census_people")
    return profile.approx_profile_columns(rows).drop("pos")


def preview_census(spark: SparkSession, base: str) -> DataFrame:
    """Per census column (row_id aside) a preview of its values in row order."""
    rows = read_table(spark, base, "census_people")
    return profile.preview_values(rows, ["row_id", "loaded_at"], exclude=("row_id",)).drop("pos")


def infer_census_catalog(spark: SparkSession, base: str) -> DataFrame:
    """A column catalog for census_people inferred from its values."""
    rows = read_table(spark, base, "census_people")
    return profile.infer_catalog(rows, ["row_id", "loaded_at"])


# ---------------------------------------------------------------------------
# Cleaning and derived columns.


def coerce_legacy_ages(spark: SparkSession, base: str) -> DataFrame:
    """Legacy ages parsed to numbers; rows whose age does not parse are dropped."""
    legacy = read_table(spark, base, "legacy_survey")
    return transforms.coerce_numeric(legacy, {"f1": "age"}).select("rec_no", "age")


COERCE_NUMERIC_SQL = r"""
SELECT rec_no, TRY_CAST(trim(f1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) AS age
FROM legacy_survey
WHERE regexp_full_match(trim(f1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
                        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""


def fill_census_missing(spark: SparkSession, base: str, numeric_fill: float = 0.0) -> DataFrame:
    """Census rows with NULL strings as 'Unknown' and missing numbers as ``numeric_fill``."""
    rows = read_table(spark, base, "census_people")
    return transforms.fill_missing(rows, CENSUS_CATEGORICALS, CENSUS_NUMERICS, "Unknown", numeric_fill)


FILL_MISSING_SQL = (
    "SELECT row_id, "
    + ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in CENSUS_CATEGORICALS)
    + ", "
    + ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in CENSUS_NUMERICS)
    + ", target_col, split, loaded_at FROM census_people"
)


def threshold_flags(spark: SparkSession, base: str) -> DataFrame:
    """is_senior, highly_educated and high_earner flags per current row."""
    cur = census(spark, base)
    return cur.select(
        "row_id",
        transforms.threshold_flag(F.col("N_feature_0"), ">=", 50).alias("is_senior"),
        transforms.threshold_flag(F.col("N_feature_2"), ">=", 13).alias("highly_educated"),
        transforms.threshold_flag(F.col("target_col"), "==", 1).alias("high_earner"),
    )


THRESHOLD_FLAG_SQL = """
WITH cur AS (""" + CURRENT_CENSUS_SQL + """)
SELECT row_id,
       CASE WHEN N_feature_0 >= 50 AND NOT isnan(N_feature_0) THEN 1 ELSE 0 END::INTEGER AS is_senior,
       CASE WHEN N_feature_2 >= 13 AND NOT isnan(N_feature_2) THEN 1 ELSE 0 END::INTEGER AS highly_educated,
       CASE WHEN target_col = 1 THEN 1 ELSE 0 END::INTEGER AS high_earner
FROM cur
"""


def gaussian_noise(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Age and education number with seeded normal noise (deviations 3 and 0.8)."""
    cur = census(spark, base)
    return cur.select(
        "row_id",
        transforms.add_gaussian_noise(F.col("N_feature_0"), 3.0, F.col("row_id"), seed, "predicted_age")
        .alias("predicted_age"),
        transforms.add_gaussian_noise(F.col("N_feature_2"), 0.8, F.col("row_id"), seed, "education_years")
        .alias("education_years"),
    )


def capital_score(spark: SparkSession, base: str) -> DataFrame:
    """Capital gain plus loss, min-max scaled over the current census."""
    cur = census(spark, base)
    return transforms.minmax_score(cur, ["N_feature_3", "N_feature_4"], "capital_score").select(
        "row_id", "capital_score"
    )


MINMAX_SCORE_SQL = """
WITH cur AS (""" + CURRENT_CENSUS_SQL + """),
t AS (SELECT row_id, CASE WHEN NOT isnan(N_feature_3) AND NOT isnan(N_feature_4)
                          THEN N_feature_3 + N_feature_4 END AS t FROM cur)
SELECT row_id, (t - min(t) OVER ()) / (max(t) OVER () - min(t) OVER () + 1e-8) AS capital_score FROM t
"""


def education_recodes(spark: SparkSession, base: str) -> DataFrame:
    """Education recoded into work sector and education tier."""
    cur = census(spark, base)
    return cur.select(
        "row_id",
        transforms.map_values(F.col("C_feature_1"), transforms.WORK_SECTOR, "Other").alias("work_sector"),
        transforms.map_values(F.col("C_feature_1"), transforms.EDUCATION_TIER, "Basic").alias("education_tier"),
    )


def case_map_sql(col: str, mapping: dict[str, str], default: str) -> str:
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {arms} ELSE '{default}' END"


MAP_VALUES_SQL = (
    "WITH cur AS (" + CURRENT_CENSUS_SQL + ") SELECT row_id, "
    + case_map_sql("C_feature_1", transforms.WORK_SECTOR, "Other") + " AS work_sector, "
    + case_map_sql("C_feature_1", transforms.EDUCATION_TIER, "Basic") + " AS education_tier FROM cur"
)


def age_bins(spark: SparkSession, base: str) -> DataFrame:
    """Five-bin and four-bin right-closed age groups."""
    cur = census(spark, base)
    return cur.select(
        "row_id",
        transforms.bucketize(F.col("N_feature_0"), transforms.AGE_GROUP_EDGES, transforms.AGE_GROUP_LABELS)
        .alias("age_group"),
        transforms.bucketize(F.col("N_feature_0"), transforms.AGE_GROUP4_EDGES, transforms.AGE_GROUP4_LABELS)
        .alias("age_group4"),
    )


def case_bins_sql(col: str, edges: list[float], labels: list[str]) -> str:
    arms = " ".join(
        f"WHEN {col} > {lo} AND {col} <= {hi} THEN '{lab}'" for lo, hi, lab in zip(edges[:-1], edges[1:], labels)
    )
    return f"CASE WHEN isnan({col}) THEN NULL {arms} END"


BUCKETIZE_SQL = (
    "WITH cur AS (" + CURRENT_CENSUS_SQL + ") SELECT row_id, "
    + case_bins_sql("N_feature_0", transforms.AGE_GROUP_EDGES, transforms.AGE_GROUP_LABELS) + " AS age_group, "
    + case_bins_sql("N_feature_0", transforms.AGE_GROUP4_EDGES, transforms.AGE_GROUP4_LABELS) + " AS age_group4 FROM cur"
)

DERIVED_TARGET_COLUMNS = [
    "row_id", "is_senior", "high_earner", "highly_educated", "education_years",
    "predicted_age", "capital_score", "work_sector", "age_group", "education_tier",
]


def census_targets(spark: SparkSession, base: str, sample_size: int | None = None) -> DataFrame:
    """The nine derived targets over the whole current census (optionally a sample)."""
    cur = census(spark, base)
    if sample_size is not None:
        cur = sampling.sample_exact(cur, sample_size, "row_id")
    return transforms.derive_targets(cur).select(*DERIVED_TARGET_COLUMNS)


# ---------------------------------------------------------------------------
# Sampling and splitting.


def sample_census(spark: SparkSession, base: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly n current census rows chosen repeatably from the seed."""
    return sampling.sample_exact(census(spark, base), n, "row_id", seed).select(*CENSUS_COLUMNS)


def split_census(
    spark: SparkSession, base: str, ratios: tuple[float, ...] = (0.7, 0.15, 0.15), seed: int | None = None
) -> DataFrame:
    """Consecutive train/val/test slices of the current census in row_id order."""
    cur = census(spark, base).select("row_id")
    return sampling.split_by_ratio(cur, list(ratios), "row_id", seed).select("row_id", "part")


SPLIT_BY_RATIO_SQL = """
WITH cur AS (""" + CURRENT_CENSUS_SQL + """),
r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n FROM cur)
SELECT row_id,
       CASE WHEN pos < floor(0.7 * n) THEN 'train'
            WHEN pos < floor(0.7 * n) + floor(0.15 * n) THEN 'val'
            ELSE 'test' END AS part
FROM r
"""


def census_batches(
    spark: SparkSession, base: str, size: int = 256, epochs: int = 3, seed: int = 42
) -> DataFrame:
    """Mini-batch numbers per current row and epoch, training rows reshuffled each epoch."""
    cur = census(spark, base).select("row_id", "split")
    return sampling.assign_batches(cur, size, "row_id", epochs, seed=seed)


def _preview_sql(skip: tuple[str, ...] = ("row_id",)) -> str:
    parts = []
    for f in CENSUS_SCHEMA.fields:
        name, dtype = f.name, f.dataType.simpleString()
        if name in skip:
            continue
        if dtype == "double":
            text = f"CASE WHEN isnan({name}) THEN NULL ELSE CAST({name} AS VARCHAR) END"
        elif dtype == "timestamp":
            text = (f"strftime({name}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({name}) % 1000000 = 0 THEN '' "
                    f"ELSE '.' || lpad(CAST(microsecond({name}) % 1000000 AS VARCHAR), 6, '0') END")
        else:
            text = f"CAST({name} AS VARCHAR)"
        parts.append(f"SELECT '{name}' AS column_name, row_id, loaded_at, {text} AS v FROM census_people")
    return (
        "WITH l AS (" + " UNION ALL ".join(parts) + "), n AS (SELECT * FROM l WHERE v IS NOT NULL), "
        "f AS (SELECT column_name, v, min((row_id, loaded_at)) AS first_seen FROM n GROUP BY ALL), "
        "r AS (SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY first_seen, v) AS rn FROM f), "
        "c AS (SELECT column_name, count(*) AS n_distinct, list(v ORDER BY rn) AS vals FROM r GROUP BY column_name), "
        "fv AS (SELECT column_name, list(v ORDER BY rn) AS first_values FROM ("
        "SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY row_id, loaded_at, v) AS rn FROM n) "
        "WHERE rn <= 3 GROUP BY column_name), "
        "names AS (SELECT unnest([" + ", ".join(f"'{f.name}'" for f in CENSUS_SCHEMA.fields if f.name not in skip)
        + "]) AS column_name) "
        "SELECT names.column_name, coalesce(c.n_distinct, 0) AS n_distinct, coalesce(c.n_distinct, 0) > 10 AS truncated, "
        "coalesce(CASE WHEN c.n_distinct > 10 THEN c.vals[1:5] ELSE c.vals END, []) AS preview, "
        "coalesce(fv.first_values, []) AS first_values "
        "FROM names LEFT JOIN c ON names.column_name = c.column_name LEFT JOIN fv ON names.column_name = fv.column_name"
    )


PREVIEW_VALUES_SQL = _preview_sql()


def _infer_catalog_sql() -> str:
    rows = []
    for i, f in enumerate(CENSUS_SCHEMA.fields):
        name, dtype = f.name, f.dataType.simpleString()
        low = name.lower()
        purpose = "target" if ("target" in low or "label" in low) else ("identifier" if "id" in low else "feature")
        if dtype == "string":
            rows.append(
                f"SELECT {i} AS ordinal, '{name}' AS column_name, '{dtype}' AS data_type, "
                f"CASE WHEN count(*) > 0 AND count(DISTINCT {name}) / count(*) < 0.1 THEN 'categorical' ELSE 'text' END AS semantic_type, "
                f"'{purpose}' AS purpose, NULL::DOUBLE AS range_min, NULL::DOUBLE AS range_max, "
                f"CASE WHEN count(*) > 0 AND count(DISTINCT {name}) / count(*) < 0.1 THEN list_sort(list(DISTINCT {name}) FILTER (WHERE {name} IS NOT NULL)) END AS categories, "
                f"NULL AS lo_text, NULL AS hi_text FROM census_people"
            )
        elif dtype in ("double", "int", "bigint"):
            v = f"CASE WHEN NOT isnan({name}) THEN {name} END" if dtype == "double" else name
            render = (lambda e: f"CAST({e} AS VARCHAR)") if dtype == "double" else (lambda e: f"CAST(CAST({e} AS BIGINT) AS VARCHAR)")
            rows.append(
                f"SELECT {i}, '{name}', '{dtype}', 'numerical', '{purpose}', min({v})::DOUBLE, max({v})::DOUBLE, NULL::VARCHAR[], "
                f"{render(f'min({v})')}, {render(f'max({v})')} FROM census_people"
            )
        else:
            rows.append(
                f"SELECT {i}, '{name}', '{dtype}', 'timestamp', '{purpose}', NULL::DOUBLE, NULL::DOUBLE, NULL::VARCHAR[], NULL, NULL"
            )
    return (
        "WITH b(ordinal, column_name, data_type, semantic_type, purpose, range_min, range_max, categories, lo_text, hi_text) AS ("
        + " UNION ALL ".join(rows) + "), p AS (" + _preview_sql(skip=()) + ") "
        "SELECT b.ordinal::INTEGER AS ordinal, b.column_name, b.data_type, b.semantic_type, b.purpose, "
        "b.range_min, b.range_max, b.categories, "
        "'Auto-detected ' || b.semantic_type || ' column' || CASE "
        "WHEN b.semantic_type = 'categorical' THEN ' with ' || CAST(len(b.categories) AS VARCHAR) || ' categories' "
        "WHEN b.semantic_type = 'numerical' AND b.lo_text IS NOT NULL THEN ' ranging from ' || b.lo_text || ' to ' || b.hi_text "
        "ELSE '' END AS description, p.first_values AS examples "
        "FROM b JOIN p ON b.column_name = p.column_name"
    )


INFER_CATALOG_SQL = _infer_catalog_sql()
