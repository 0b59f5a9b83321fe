"""Jobs over the column catalog: merging its change feed, metadata round trips,
data dictionaries, role projections, quality checks, linting and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.values import utc_date
from tablewise.operators import profile, quality, stats
from tablewise.plans.census import CURRENT_CENSUS_SQL, census
from tablewise.functions.values import parse_number
from tablewise.session import workspace
from tablewise.sources import annotated, catalog_store
from tablewise.sources.current import current_catalog
from tablewise.sources.tables import CATALOG_SCHEMA, CENSUS_CATEGORICALS, CENSUS_NUMERICS, read_table

CENSUS_TABLE = "adult_census"

# The live catalog: newest entry per (table, column), ties to the greater
# entry_id, tombstones removed.
CURRENT_CATALOG_SQL = """
SELECT * EXCLUDE (deleted) FROM (
  SELECT * FROM column_catalog
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                             ORDER BY updated_at DESC, entry_id DESC) = 1)
WHERE NOT deleted
"""


def census_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The live catalog entries of the census table."""
    return current_catalog(read_table(spark, base, "column_catalog"), CENSUS_TABLE)


def census_catalog_rows(spark: SparkSession, base: str) -> list:
    """Live census catalog rows on the driver: at most one per column."""
    return census_catalog(spark, base).orderBy("ordinal", "column_name").collect()


# ---------------------------------------------------------------------------


def catalog_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the catalog change feed into a persistent current-catalog table."""
    root = workspace(spark, "catalog_upsert") + "/current_catalog"
    feed = read_table(spark, base, "column_catalog")
    state = catalog_store.merge_feed(spark, feed, root)
    return catalog_store.live(state).drop("deleted")


CATALOG_UPSERT_SQL = CURRENT_CATALOG_SQL


def annotated_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the current census with catalog metadata on each column, read it back,
    and report the metadata recovered from the written table."""
    path = workspace(spark, "annotated_roundtrip")
    catalog = census_catalog(spark, base)
    annotated.write_annotated(census(spark, base), catalog, path)
    data, _ = annotated.read_annotated(spark, path)
    rows_read = data.count()
    recovered = [
        (
            name,
            meta.get("description"),
            meta.get("semantic_type"),
            meta.get("purpose"),
            meta.get("unit"),
            meta.get("categories"),
            meta.get("business_meaning"),
            rows_read,
        )
        for name, meta in annotated.column_metadata(data)
    ]
    return spark.createDataFrame(
        recovered,
        "column_name string, description string, semantic_type string, purpose string, unit string, "
        "categories array<string>, business_meaning string, rows_read bigint",
    )


ANNOTATED_ROUNDTRIP_SQL = """
WITH cat AS (""" + CURRENT_CATALOG_SQL + """),
cur AS (""" + CURRENT_CENSUS_SQL + """)
SELECT column_name, description, semantic_type, purpose, unit, categories, business_meaning,
       (SELECT count(*) FROM cur) AS rows_read
FROM cat WHERE table_name = 'adult_census'
  AND column_name IN (SELECT column_name FROM (DESCRIBE census_people))
"""

# ---------------------------------------------------------------------------

PURPOSE_ORDER = {"target": 1, "feature": 2, "identifier": 3, "metadata": 4}


def data_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """One card per catalogued census column with live statistics, grouped by purpose."""
    cat = census_catalog(spark, base)
    prof = profile.profile_columns(census(spark, base)).drop("pos", "data_type")
    order = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in PURPOSE_ORDER.items() for x in kv]), F.col("purpose")),
        F.lit(5),
    )
    joined = cat.join(prof, "column_name", "left").withColumn("in_table", F.col("row_count").isNotNull())

    def part(label: str, value) -> F.Column:
        return F.when(value.isNotNull(), F.concat(F.lit(label), value.cast("string")))

    card = F.concat_ws(
        "; ",
        F.concat(F.lit("Column "), F.col("column_name")),
        part("meaning: ", F.col("description")),
        part("business meaning: ", F.col("business_meaning")),
        part("role: ", F.col("purpose")),
        part("type: ", F.col("semantic_type")),
        part("unit: ", F.col("unit")),
        F.when(
            F.col("range_min").isNotNull() | F.col("range_max").isNotNull(),
            F.format_string("valid range: %s to %s", F.col("range_min").cast("string"), F.col("range_max").cast("string")),
        ),
        F.when(F.size("categories") > 0, F.concat(F.lit("categories: "), F.array_join("categories", ", "))),
        part("notes: ", F.col("preprocessing_notes")),
        F.when(
            F.col("in_table"),
            F.format_string(
                "rows %d, missing %d, distinct %d", F.col("row_count"), F.col("missing"), F.col("distinct_count")
            ),
        ).otherwise(F.lit("not present in the table")),
    )
    return joined.select(
        "column_name",
        "purpose",
        "semantic_type",
        "description",
        "business_meaning",
        "in_table",
        "row_count",
        "missing",
        "distinct_count",
        "min_value",
        "max_value",
        order.cast("int").alias("group_order"),
        card.alias("card"),
    )


def select_by_role(spark: SparkSession, base: str) -> DataFrame:
    """The current census projected on its catalogued features, numerics first."""
    rows = census_catalog_rows(spark, base)
    cur = census(spark, base)
    present = set(cur.columns)
    feats = [r for r in rows if r["purpose"] == "feature" and r["column_name"] in present]
    num = [r["column_name"] for r in sorted(feats, key=lambda r: r["ordinal"]) if r["semantic_type"] == "numerical"]
    cat = [r["column_name"] for r in sorted(feats, key=lambda r: r["ordinal"]) if r["semantic_type"] == "categorical"]
    return cur.select("row_id", *num, *cat)


def quality_report(spark: SparkSession, base: str, max_missing: float = 0.05) -> DataFrame:
    """Per catalogued census column: type mismatch, out of range, invalid categories, missing share."""
    rows = census_catalog_rows(spark, base)
    return quality.quality_report(read_table(spark, base, "census_people"), rows, max_missing)


def lint_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Naming, description, business-purpose, type and required-field flags per live entry."""
    return quality.lint_catalog(current_catalog(read_table(spark, base, "column_catalog")))


LINT_CATALOG_SQL = """
WITH cat AS (""" + CURRENT_CATALOG_SQL + """),
f AS (
SELECT table_name, column_name,
       coalesce(regexp_full_match(column_name, '[a-z][a-z0-9_]*[a-z0-9]'), false) AS name_ok,
       coalesce(length(description), 0) >= 20 AS description_ok,
       coalesce(length(business_meaning), 0) >= 20 AS business_purpose_ok,
       coalesce(semantic_type IN ('numerical','categorical','text','datetime','boolean','timestamp','binary'), false) AS type_ok,
       (column_name IS NOT NULL AND column_name <> '' AND description IS NOT NULL AND description <> ''
        AND business_meaning IS NOT NULL AND business_meaning <> '' AND data_type IS NOT NULL AND data_type <> '') AS required_ok
FROM cat)
SELECT *, name_ok AND description_ok AND business_purpose_ok AND type_ok AND required_ok AS passed FROM f
"""


def census_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Validate census deliveries against the catalog.

    Clean rows go to a validated table and failing rows, with the rules they
    broke, to a quarantine table; the quarantined rows are returned.
    """
    rows = census_catalog_rows(spark, base)
    deliveries = read_table(spark, base, "census_people").dropDuplicates(["row_id", "loaded_at"])
    checked = quality.check_rows(deliveries, rows)
    path = workspace(spark, "census_quality_gate")
    checked.where(F.size("failed") == 0).drop("failed").write.mode("overwrite").parquet(f"{path}/validated")
    checked.where(F.size("failed") > 0).write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine").select("row_id", "loaded_at", "failed")


# ---------------------------------------------------------------------------
# Migration of the legacy survey extract.

# Exchange rates to US dollars, matched exactly on the currency code.
USD_RATES = {"USD": 1.0, "EUR": 1.08, "GBP": 1.27, "CAD": 0.74}

LEGACY_RULES_DOC = [
    ("f1", "customer_age_years", "parse age as a number"),
    ("var_2", "customer_income_annual_usd", "parse income, convert to USD at the cur rate, round to cents"),
]


def legacy_rules() -> list[quality.MigrationRule]:
    rate = F.try_element_at(F.create_map(*[F.lit(x) for kv in USD_RATES.items() for x in kv]), F.col("cur"))
    return [
        quality.MigrationRule(
            "f1",
            "customer_age_years",
            parse_number,
            {"description": "Age of the customer in years", "semantic_type": "numerical", "unit": "years"},
            LEGACY_RULES_DOC[0][2],
        ),
        quality.MigrationRule(
            "var_2",
            "customer_income_annual_usd",
            lambda c: F.round(parse_number(c) * rate, 2),
            {"description": "Annual income of the customer in US dollars", "semantic_type": "numerical", "unit": "USD"},
            LEGACY_RULES_DOC[1][2],
        ),
    ]


def migrate_legacy(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Migrate legacy_survey to ``out/migrated`` and write the rule log to ``out/log``."""
    legacy = read_table(spark, base, "legacy_survey").dropDuplicates(["rec_no"])
    migrated, log = quality.migrate_columns(legacy, legacy_rules())
    migrated.write.mode("overwrite").parquet(f"{out}/migrated")
    spark.createDataFrame(log, "step int, source string, target string, status string, rule string") \
        .write.mode("overwrite").parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/migrated"), spark.read.parquet(f"{out}/log")


def legacy_migration(spark: SparkSession, base: str) -> DataFrame:
    """The migrated legacy survey, one row per record number."""
    migrated, _ = migrate_legacy(spark, base, workspace(spark, "legacy_migration"))
    return migrated.select(
        "rec_no", "customer_age_years", "customer_income_annual_usd", "cur", "var_3",
        "survey_date", "source_file", "extracted_at",
    )


# ---------------------------------------------------------------------------
# Encoder statistics from training rows.


def _train_rows(spark: SparkSession, base: str) -> DataFrame:
    return census(spark, base).where(F.col("split") == "train")


def fit_census_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact numeric statistics and categorical value counts of the training rows."""
    return stats.fit_column_stats(_train_rows(spark, base), CENSUS_NUMERICS, CENSUS_CATEGORICALS, "row_id")


def approx_census_stats(spark: SparkSession, base: str) -> DataFrame:
    """As ``fit_census_stats`` with sketched quartiles, for very large tables."""
    return stats.fit_column_stats(
        _train_rows(spark, base), CENSUS_NUMERICS, CENSUS_CATEGORICALS, "row_id", approximate=True
    )


def _stats_sql() -> str:
    parts = []
    for c in CENSUS_NUMERICS:
        v = f"CASE WHEN NOT isnan({c}) THEN {c} END"
        parts.append(
            f"SELECT '{c}' AS column_name, NULL::VARCHAR AS value, count({v}) AS n, avg({v}) AS mean, "
            f"stddev_pop({v}) AS std, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75 FROM tr"
        )
    for c in CENSUS_CATEGORICALS:
        parts.append(
            f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, "
            f"NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75 FROM tr GROUP BY {c}"
        )
    return (
        "WITH cur AS (" + CURRENT_CENSUS_SQL + "), tr AS (SELECT * FROM cur WHERE split = 'train')\n"
        + "\nUNION ALL\n".join(parts)
    )


FIT_COLUMN_STATS_SQL = _stats_sql()


SELECT_BY_ROLE_SQL = (
    "WITH cur AS (" + CURRENT_CENSUS_SQL + ") SELECT row_id, "
    + ", ".join(CENSUS_NUMERICS + CENSUS_CATEGORICALS) + " FROM cur"
)

LEGACY_MIGRATION_SQL = r"""
WITH l AS (SELECT DISTINCT ON (rec_no) * FROM legacy_survey ORDER BY rec_no),
t AS (SELECT *, trim(f1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS a,
                trim(var_2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS b FROM l),
p AS (SELECT *,
        CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS income,
        CASE cur WHEN 'USD' THEN 1.0 WHEN 'EUR' THEN 1.08 WHEN 'GBP' THEN 1.27 WHEN 'CAD' THEN 0.74 END AS rate
      FROM t)
SELECT rec_no, age AS customer_age_years, round(income * rate, 2) AS customer_income_annual_usd,
       cur, var_3, survey_date, source_file, extracted_at FROM p
"""


def _quality_gate_sql() -> str:
    from tablewise.sources.tables import CENSUS_SCHEMA

    names = [f.name for f in CENSUS_SCHEMA.fields]
    doubles = [f.name for f in CENSUS_SCHEMA.fields if f.dataType.simpleString() == "double"]
    numeric = [f.name for f in CENSUS_SCHEMA.fields if f.dataType.simpleString() in ("double", "int", "bigint")]
    casts = ", ".join(f"CAST({n} AS VARCHAR) AS {n}" for n in names)
    in_list = lambda xs: ", ".join(f"'{x}'" for x in xs)
    return f"""
WITH cat AS (SELECT * FROM ({CURRENT_CATALOG_SQL}) WHERE table_name = 'adult_census'),
d AS (SELECT * FROM census_people QUALIFY row_number() OVER (PARTITION BY row_id, loaded_at ORDER BY row_id) = 1),
w AS (SELECT row_id AS k_row, loaded_at AS k_ts, {casts} FROM d),
u AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (val FOR name IN ({", ".join(names)}))),
x AS (SELECT u.k_row, u.k_ts, u.name, u.val, c.semantic_type, c.range_min, c.range_max, c.categories, c.missing_allowed,
             NOT (u.val IS NULL OR (u.name IN ({in_list(doubles)}) AND lower(u.val) = 'nan')) AS present
      FROM u JOIN cat c ON c.column_name = u.name),
t AS (SELECT k_row, k_ts, unnest([
        CASE WHEN semantic_type = 'numerical' AND range_min IS NOT NULL AND range_max IS NOT NULL
                  AND name IN ({in_list(numeric)}) AND present
                  AND NOT (TRY_CAST(val AS DOUBLE) BETWEEN range_min AND range_max) THEN name || ':range' END,
        CASE WHEN semantic_type = 'categorical' AND len(coalesce(categories, [])) > 0 AND present
                  AND NOT list_contains(categories, val) THEN name || ':category' END,
        CASE WHEN missing_allowed = false AND NOT present THEN name || ':missing' END]) AS tag
      FROM x)
SELECT k_row AS row_id, k_ts AS loaded_at, list_sort(list(tag)) AS failed
FROM t WHERE tag IS NOT NULL GROUP BY k_row, k_ts
"""


CENSUS_QUALITY_GATE_SQL = _quality_gate_sql()


def _quality_report_sql(max_missing: float = 0.05) -> str:
    from tablewise.sources.tables import CENSUS_SCHEMA

    names = [f.name for f in CENSUS_SCHEMA.fields]
    doubles = [f.name for f in CENSUS_SCHEMA.fields if f.dataType.simpleString() == "double"]
    numeric = [f.name for f in CENSUS_SCHEMA.fields if f.dataType.simpleString() in ("double", "int", "bigint")]
    casts = ", ".join(f"CAST({n} AS VARCHAR) AS {n}" for n in names)
    in_list = lambda xs: ", ".join(f"'{x}'" for x in xs)
    return f"""
WITH cat AS (SELECT * FROM ({CURRENT_CATALOG_SQL}) WHERE table_name = 'adult_census'),
w AS (SELECT {casts} FROM census_people),
u AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (val FOR name IN ({", ".join(names)}))),
x AS (SELECT u.name, u.val, c.semantic_type, c.range_min, c.range_max, c.categories,
             NOT (u.val IS NULL OR (u.name IN ({in_list(doubles)}) AND lower(u.val) = 'nan')) AS present
      FROM u JOIN cat c ON c.column_name = u.name),
r AS (SELECT name AS column_name,
             bool_or(semantic_type = 'numerical' AND name NOT IN ({in_list(numeric)})) AS type_mismatch,
             count(*) FILTER (WHERE semantic_type = 'numerical' AND range_min IS NOT NULL AND range_max IS NOT NULL
                              AND name IN ({in_list(numeric)}) AND present
                              AND NOT (TRY_CAST(val AS DOUBLE) BETWEEN range_min AND range_max)) AS out_of_range,
             list_sort(list(DISTINCT val) FILTER (WHERE semantic_type = 'categorical' AND len(coalesce(categories, [])) > 0
                                                  AND present AND NOT list_contains(categories, val))) AS invalid_categories,
             count(*) FILTER (WHERE NOT present)::DOUBLE / count(*) AS missing_share
      FROM x GROUP BY name)
SELECT column_name, type_mismatch, out_of_range, coalesce(invalid_categories, []) AS invalid_categories,
       missing_share, missing_share > {max_missing} AS over_missing_limit
FROM r
"""


QUALITY_REPORT_SQL = _quality_report_sql()


# ---------------------------------------------------------------------------
# Version history.


def catalog_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every catalogued column: from when to when it held and which fields it changed."""
    feed = read_table(spark, base, "column_catalog")
    entry = ["table_name", "column_name"]
    newest = Window.partitionBy(*entry, "updated_at").orderBy(F.desc("entry_id"))
    versions = feed.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
    by_time = Window.partitionBy(*entry).orderBy("updated_at")
    fields = sorted(set(feed.columns) - {"entry_id", "updated_at", *entry})
    before = F.lag(F.struct(*fields)).over(by_time)
    changed = [F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in fields]
    version = F.row_number().over(by_time)
    return versions.select(
        *entry,
        version.alias("version"),
        "entry_id",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
        "deleted",
        F.when(version > 1, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


_HISTORY_FIELDS = sorted({f.name for f in CATALOG_SCHEMA.fields} - {"entry_id", "updated_at", "table_name", "column_name"})
CATALOG_HISTORY_SQL = (
    """
WITH v AS (
  SELECT *, row_number() OVER w AS version, lead(updated_at) OVER w AS valid_to, """
    + ", ".join(f"lag({c}) OVER w AS old_{c}" for c in _HISTORY_FIELDS)
    + """
  FROM (SELECT DISTINCT ON (table_name, column_name, updated_at) * FROM column_catalog
        ORDER BY table_name, column_name, updated_at, entry_id DESC)
  WINDOW w AS (PARTITION BY table_name, column_name ORDER BY updated_at))
SELECT table_name, column_name, version, entry_id, updated_at AS valid_from, valid_to, deleted,
       CASE WHEN version = 1 THEN [] ELSE list_filter(["""
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _HISTORY_FIELDS)
    + """], lambda x: x IS NOT NULL) END AS changed_fields
FROM v
"""
)

# ---------------------------------------------------------------------------
# Delivery quality over time.


def load_quality_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per load day, catalogued census column and rule: failing deliveries, rows
    delivered that day, and the failing share, to watch delivery quality over time."""
    rows = census_catalog_rows(spark, base)
    deliveries = read_table(spark, base, "census_people").dropDuplicates(["row_id", "loaded_at"])
    checked = quality.check_rows(deliveries, rows).withColumn("load_day", utc_date(F.col("loaded_at")))
    per_day = checked.groupBy("load_day").agg(F.count(F.lit(1)).alias("rows"))
    tag = F.col("tag")
    fails = (
        checked.select("load_day", F.explode("failed").alias("tag"))
        .select(
            "load_day",
            F.regexp_extract(tag, r"^(.*):([a-z]+)$", 1).alias("column_name"),
            F.regexp_extract(tag, r"^(.*):([a-z]+)$", 2).alias("rule"),
        )
        .groupBy("load_day", "column_name", "rule")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return fails.join(per_day, "load_day").withColumn("share", F.col("failures") / F.col("rows"))


LOAD_QUALITY_TREND_SQL = """
WITH g AS (""" + CENSUS_QUALITY_GATE_SQL + """),
d AS (SELECT DISTINCT row_id, loaded_at FROM census_people),
days AS (SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows FROM d GROUP BY 1),
t AS (SELECT CAST(loaded_at AS DATE) AS load_day, unnest(failed) AS tag FROM g),
f AS (SELECT load_day, regexp_extract(tag, '^(.*):([a-z]+)$', 1) AS column_name,
             regexp_extract(tag, '^(.*):([a-z]+)$', 2) AS rule, count(*) AS failures FROM t GROUP BY ALL)
SELECT f.load_day, f.column_name, f.rule, f.failures, days.rows, f.failures / days.rows AS share
FROM f JOIN days ON f.load_day = days.load_day
"""
