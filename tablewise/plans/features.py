"""Feature-encoding and PCA jobs over the current census."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators import encoding, pca, stats, transforms
from tablewise.plans.census import (
    CURRENT_CENSUS_SQL,
    DERIVED_TARGET_COLUMNS,
    case_bins_sql,
    case_map_sql,
    census,
)
from tablewise.session import cut_lineage, workspace
from tablewise.sources.tables import CENSUS_CATEGORICALS, CENSUS_NUMERICS

BINARY_TARGETS = ["is_senior", "high_earner", "highly_educated"]
REGRESSION_TARGETS = ["education_years", "predicted_age", "capital_score"]
MULTICLASS_TARGETS = ["work_sector", "age_group", "education_tier"]

def training_vocabulary(cur: DataFrame) -> DataFrame:
    return encoding.fit_vocabulary(cur.where(F.col("split") == "train"), CENSUS_CATEGORICALS)

def index_categories(spark: SparkSession, base: str) -> DataFrame:
    """Category codes of each census categorical, fitted on the training rows."""
    return training_vocabulary(census(spark, base))

INDEX_CATEGORIES_SQL = (
    "WITH cur AS (" + CURRENT_CENSUS_SQL + "), tr AS (SELECT * FROM cur WHERE split = 'train'), "
    "l AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM tr" for c in CENSUS_CATEGORICALS)
    + "), c AS (SELECT column_name, value, count(*) AS n_train FROM l WHERE value IS NOT NULL GROUP BY ALL) "
    "SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code, "
    "n_train FROM c"
)

def apply_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Every current row's category codes under the training vocabulary."""
    cur = census(spark, base)
    # Written once, so that the join of each column reads it from files of known size.
    vocab = cut_lineage(training_vocabulary(cur))
    return encoding.apply_vocabulary(cur, vocab, CENSUS_CATEGORICALS).select("row_id", "codes", "unseen_count")

def census_with_targets(spark: SparkSession, base: str) -> DataFrame:
    return transforms.derive_targets(census(spark, base))

def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    """Label codes of the classification targets fitted on training rows."""
    tasks = {t: "binary" for t in BINARY_TARGETS}
    tasks.update({t: "multiclass" for t in MULTICLASS_TARGETS})
    return encoding.encode_labels(census_with_targets(spark, base), tasks)

def _encode_labels_sql() -> str:
    flags = {
        "is_senior": "CASE WHEN N_feature_0 >= 50 AND NOT isnan(N_feature_0) THEN 1 ELSE 0 END",
        "high_earner": "CASE WHEN target_col = 1 THEN 1 ELSE 0 END",
        "highly_educated": "CASE WHEN N_feature_2 >= 13 AND NOT isnan(N_feature_2) THEN 1 ELSE 0 END",
        "work_sector": case_map_sql("C_feature_1", transforms.WORK_SECTOR, "Other"),
        "age_group": case_bins_sql("N_feature_0", transforms.AGE_GROUP_EDGES, transforms.AGE_GROUP_LABELS),
        "education_tier": case_map_sql("C_feature_1", transforms.EDUCATION_TIER, "Basic"),
    }
    longs = " UNION ALL ".join(f"SELECT '{t}' AS task, split, CAST(({e}) AS VARCHAR) AS label FROM cur" for t, e in flags.items())
    binary = ", ".join(f"'{t}'" for t in BINARY_TARGETS)
    return (
        "WITH cur AS (" + CURRENT_CENSUS_SQL + "), l AS (" + longs + "), "
        "c AS (SELECT task, split, label, count(*) AS n FROM l GROUP BY ALL), "
        "tr AS (SELECT DISTINCT task, label FROM c WHERE split = 'train' AND label IS NOT NULL), "
        "codes AS (SELECT task, label, (row_number() OVER (PARTITION BY task ORDER BY label) - 1)::INTEGER AS code FROM tr), "
        "k AS (SELECT task, count(*)::INTEGER AS num_classes FROM codes GROUP BY task) "
        "SELECT c.task, c.split, c.label, c.n, codes.code, (c.label IS NOT NULL AND codes.code IS NULL) AS unseen, "
        "coalesce(k.num_classes, 0) AS num_classes, "
        f"CASE WHEN c.task IN ({binary}) THEN coalesce(k.num_classes, 0) <> 2 ELSE coalesce(k.num_classes, 0) < 2 END AS invalid "
        "FROM c LEFT JOIN codes ON c.task = codes.task AND c.label = codes.label LEFT JOIN k ON c.task = k.task"
    )


ENCODE_LABELS_SQL = _encode_labels_sql()


def _apply_vocabulary_sql() -> str:
    joins, codes, unseen = [], [], []
    for i, c in enumerate(CENSUS_CATEGORICALS):
        joins.append(
            f"LEFT JOIN (SELECT value, code FROM v WHERE column_name = '{c}') v{i} ON cur.{c} = v{i}.value"
        )
        codes.append(f"coalesce(v{i}.code, (SELECT count(*) FROM v WHERE column_name = '{c}'))::INTEGER")
        unseen.append(f"(CASE WHEN v{i}.code IS NULL THEN 1 ELSE 0 END)")
    return (
        "WITH cur AS (" + CURRENT_CENSUS_SQL + "), v AS (" + INDEX_CATEGORIES_SQL + ") "
        f"SELECT cur.row_id, [{', '.join(codes)}] AS codes, ({' + '.join(unseen)})::INTEGER AS unseen_count "
        "FROM cur " + " ".join(joins)
    )


APPLY_VOCABULARY_SQL = _apply_vocabulary_sql()


def _one_hot_sql() -> str:
    longs = " UNION ALL ".join(
        f"SELECT {i} AS i, {c} AS value FROM cur WHERE {c} IS NOT NULL" for i, c in enumerate(CENSUS_CATEGORICALS)
    )
    joins = " ".join(
        f"LEFT JOIN (SELECT value, pos FROM p WHERE i = {i}) p{i} ON cur.{c} = p{i}.value"
        for i, c in enumerate(CENSUS_CATEGORICALS)
    )
    picks = ", ".join(f"p{i}.pos" for i in range(len(CENSUS_CATEGORICALS)))
    return (
        "WITH cur AS (" + CURRENT_CENSUS_SQL + "), l AS (" + longs + "), "
        "v AS (SELECT i, value, row_number() OVER (PARTITION BY i ORDER BY value) - 1 AS code "
        "FROM (SELECT DISTINCT i, value FROM l)), "
        "sz AS (SELECT i, count(*) AS k FROM v GROUP BY i), "
        "off AS (SELECT i, coalesce(sum(k) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM sz), "
        "p AS (SELECT v.i, v.value, (off.o + v.code)::INTEGER AS pos FROM v JOIN off ON v.i = off.i) "
        f"SELECT cur.row_id, list_filter([{picks}], lambda x: x IS NOT NULL) AS indices, "
        "(SELECT count(*) FROM p)::INTEGER AS width FROM cur " + joins
    )


ONE_HOT_SQL = _one_hot_sql()


# ---------------------------------------------------------------------------
# One-hot indicators, standardisation and the PCA fit.

@dataclass
class FeatureSpace:
    rows: DataFrame  # current census with ``indices``
    layout: DataFrame  # (column_name, value, code, n_all, pos, feature)
    scaler: list[tuple[str, float, float]]
    names: list[str]

def feature_space(cur: DataFrame) -> FeatureSpace:
    vocab = encoding.fit_vocabulary(cur, CENSUS_CATEGORICALS, count_name="n_all")
    layout = cut_lineage(encoding.one_hot_layout(vocab, CENSUS_CATEGORICALS))
    rows = encoding.one_hot(cur, layout, CENSUS_CATEGORICALS)
    scaler = encoding.scaler_stats(cur, CENSUS_NUMERICS, layout)
    return FeatureSpace(rows, layout, scaler, [f for f, _, _ in scaler])

def one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Indicator positions per current row; the (pos, feature) table is written beside."""
    cur = census(spark, base)
    vocab = encoding.fit_vocabulary(cur, CENSUS_CATEGORICALS, count_name="n_all")
    layout = cut_lineage(encoding.one_hot_layout(vocab, CENSUS_CATEGORICALS))
    layout.select("pos", "feature").write.mode("overwrite").parquet(workspace(spark, "one_hot") + "/features")
    return encoding.one_hot(cur, layout, CENSUS_CATEGORICALS).select("row_id", "indices", "width")

def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Standardised numeric and indicator features per current row; the scaler is written beside."""
    space = feature_space(cut_lineage(census(spark, base)))
    spark.createDataFrame(space.scaler, "feature string, mean double, sd double").write.mode("overwrite").parquet(
        workspace(spark, "standardize") + "/scaler"
    )
    z = encoding.standardize_expr(CENSUS_NUMERICS, space.scaler, F.col("indices"))
    return space.rows.select("row_id", z.alias("z"))

def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Model-ready rows: numeric block, category codes and the nine targets."""
    cur = census(spark, base)
    vocab = cut_lineage(training_vocabulary(cur))
    coded = encoding.apply_vocabulary(transforms.derive_targets(cur), vocab, CENSUS_CATEGORICALS)
    num = F.array(*[F.coalesce(F.col(c), F.lit(float("nan"))) for c in CENSUS_NUMERICS])
    return coded.select("row_id", "split", num.alias("num"), "codes", *DERIVED_TARGET_COLUMNS[1:])

def fit_census_pca(space: FeatureSpace) -> pca.PCAFit:
    return pca.fit_pca(space.rows, CENSUS_NUMERICS, "indices", space.names, space.scaler)

def _fit(spark: SparkSession, base: str) -> tuple[FeatureSpace, pca.PCAFit]:
    """Feature space and PCA fit; the current census is materialised once
    because the fit reads it several times."""
    space = feature_space(cut_lineage(census(spark, base)))
    return space, fit_census_pca(space)

def pca_variance(spark: SparkSession, base: str) -> DataFrame:
    """Explained and cumulative variance of the first min(50, d) components."""
    _, fit = _fit(spark, base)
    return spark.createDataFrame(
        pca.variance_rows(fit), "component int, eigenvalue double, explained_ratio double, cumulative_ratio double"
    )

def components_for_variance(spark: SparkSession, base: str) -> DataFrame:
    """Fewest components reaching 80, 90, 95 and 99% of the variance."""
    _, fit = _fit(spark, base)
    return spark.createDataFrame(pca.components_for_variance(fit), "threshold double, components int")

def top_loadings(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest absolute loadings of each of the first ten components."""
    _, fit = _fit(spark, base)
    return spark.createDataFrame(
        pca.top_loadings(fit), "component int, rank int, feature string, loading double, explained_ratio double"
    )

def project(space: FeatureSpace, fit: pca.PCAFit, k: int = 10) -> DataFrame:
    return pca.component_scores(space.rows, "row_id", fit, CENSUS_NUMERICS, "indices", k)

def pca_project(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Scores of every current row on the first k components."""
    space, fit = _fit(spark, base)
    return project(space, fit, k)

def cluster_features(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k-means of the features on their first ten signed loadings."""
    _, fit = _fit(spark, base)
    m = min(10, fit.d)
    points = fit.components[:, :m]
    labels, cents, _ = pca.kmeans_features(points, k=k, seed=seed)
    first = {}
    for i, c in enumerate(labels):
        first.setdefault(int(c), i)
    renum = {c: r for r, c in enumerate(sorted(first, key=lambda c: first[c]))}
    rows = [
        (fit.features[i], i, renum[int(c)], float(((points[i] - cents[c]) ** 2).sum()))
        for i, c in enumerate(labels)
    ]
    return spark.createDataFrame(rows, "feature string, pos int, cluster int, sq_distance double")

def centroid_distances(scores: DataFrame) -> DataFrame:
    """Add centroid_sq_distance: squared distance from the mean score vector."""
    k = scores.select(F.max(F.size("scores"))).first()[0] or 0
    means = scores.agg(*[F.avg(F.col("scores")[j]).alias(f"m{j}") for j in range(k)]).first()
    dist = F.lit(0.0)
    for j in range(k):
        dist = dist + F.pow(F.col("scores")[j] - F.lit(means[f"m{j}"]), 2)
    return scores.withColumn("centroid_sq_distance", dist)

def flag_anomalies(dists: DataFrame, percentile: float = 95.0, approximate: bool = False) -> DataFrame:
    p = percentile / 100.0
    if approximate:
        threshold = dists.agg(F.percentile_approx("centroid_sq_distance", p, 100000)).first()[0]
    else:
        long = dists.select(F.lit("d").alias("column_name"), F.col("centroid_sq_distance").alias("value"),
                            F.xxhash64("row_id").alias("_tie"))
        threshold = stats.exact_quantiles(long, (p,)).first()["q0"]
    return dists.select(
        "row_id",
        "centroid_sq_distance",
        F.lit(threshold).cast("double").alias("threshold"),
        (F.col("centroid_sq_distance") > F.lit(threshold)).alias("is_anomaly"),
    )

def pca_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose squared distance from the score centroid exceeds the 95th percentile."""
    space, fit = _fit(spark, base)
    return flag_anomalies(centroid_distances(cut_lineage(project(space, fit, 10))))

def approx_pca_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """As ``pca_anomalies`` with a sketched percentile, for very large tables."""
    space, fit = _fit(spark, base)
    return flag_anomalies(centroid_distances(cut_lineage(project(space, fit, 10))), approximate=True)

def target_grid(scores: DataFrame, targets: DataFrame, bins: int = 20) -> DataFrame:
    """Per (target, cell_x, cell_y, class) counts, or the mean of regression targets."""
    s = scores.select("row_id", F.col("scores")[0].alias("x"), F.col("scores")[1].alias("y"))
    lim = s.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()

    def cell(c: str, lo: float, hi: float):
        if hi is None or lo is None or hi <= lo:
            return F.lit(1)
        raw = F.floor((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * bins).cast("int") + 1
        return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))

    cells = s.select("row_id", cell("x", lim[0], lim[1]).alias("cell_x"), cell("y", lim[2], lim[3]).alias("cell_y"))
    t = cells.join(targets, "row_id")
    cls = [F.struct(F.lit(c).alias("target"), F.col(c).cast("string").alias("class_label"),
                    F.lit(None).cast("double").alias("v")) for c in BINARY_TARGETS + MULTICLASS_TARGETS]
    reg = [F.struct(F.lit(c).alias("target"), F.lit(None).cast("string").alias("class_label"),
                    F.when(~F.isnan(F.col(c)), F.col(c)).alias("v")) for c in REGRESSION_TARGETS]
    long = t.select("cell_x", "cell_y", F.inline(F.array(*(cls + reg))))
    is_reg = F.col("target").isin(REGRESSION_TARGETS)
    long = long.where((is_reg & F.col("v").isNotNull()) | (~is_reg & F.col("class_label").isNotNull()))
    agg = long.groupBy("target", "cell_x", "cell_y", "class_label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean")
    )
    return agg.select(
        "target", "cell_x", "cell_y", "class_label", "n",
        F.when(F.col("target").isin(REGRESSION_TARGETS), F.col("mean")).otherwise(F.col("n").cast("double")).alias("value"),
    )

def pca_target_grid(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """The PC1/PC2 grid behind the target scatter plots."""
    cur = cut_lineage(census(spark, base))
    space = feature_space(cur)
    fit = fit_census_pca(space)
    targets = transforms.derive_targets(cur).select(*DERIVED_TARGET_COLUMNS)
    return target_grid(project(space, fit, 2), targets, bins)

SEPARATED_TARGETS = BINARY_TARGETS + MULTICLASS_TARGETS


def separability(scores: DataFrame, targets: DataFrame, names: list[str], widths: range = range(2, 10)) -> DataFrame:
    """Per target and number of components k: the mean silhouette with squared distances over all rows.

    A row's mean squared distance to a class follows from the class's count, vector sum and sum
    of squares, so every row counts and no pair of rows is formed.
    """
    spark = scores.sparkSession
    labels = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("string").alias("class")) for t in names])
    rows = cut_lineage(scores.join(targets.select("row_id", *names), "row_id").select("scores", F.inline(labels)).where("class is not null"))
    parts = rows.select("target", "class", F.posexplode("scores").alias("component", "score"))
    sums = parts.groupBy("target", "class", "component").agg(F.count("*").alias("n"), F.sum("score").alias("s"), F.sum(F.col("score") ** 2).alias("q"))
    classes: dict[str, dict] = {}
    for r in sums.orderBy("target", "class", "component").collect():
        classes.setdefault(r["target"], {}).setdefault(r["class"], []).append((r["n"], r["s"], r["q"]))

    def silhouettes(frames):
        for pdf in frames:
            for target, own in pdf.groupby("target"):
                names, sizes = sorted(classes[target]), np.array([classes[target][c][0][0] for c in sorted(classes[target])], float)
                _, s, q = np.moveaxis(np.array([classes[target][c] for c in names]), 2, 0)
                x, mine = np.stack(own["scores"].to_numpy()), np.searchsorted(names, own["class"].to_numpy(dtype=str))
                at = np.arange(len(x))
                for k in widths:
                    total = sizes * (x[:, :k] ** 2).sum(1)[:, None] - 2 * x[:, :k] @ s[:, :k].T + q[:, :k].sum(1)
                    total = np.maximum(total, 0)
                    a = total[at, mine] / np.maximum(sizes[mine] - 1, 1)
                    other = total / sizes
                    other[at, mine] = np.inf
                    b = other.min(1)
                    valid = (sizes[mine] > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
                    value = np.where(valid, (b - a) / np.where(valid, np.maximum(a, b), 1), 0) if len(names) > 1 else np.zeros(len(x))
                    yield pd.DataFrame({"target": [target], "k": [k], "total": [value.sum()], "n": [len(x)]})

    found = rows.mapInPandas(silhouettes, "target string, k int, total double, n long").groupBy("target", "k").agg((F.sum("total") / F.sum("n")).alias("silhouette"))
    every = spark.createDataFrame([(t, k) for t in names for k in widths], "target string, k int")
    best = Window.partitionBy("target").orderBy(F.desc("silhouette"), "k")
    return every.join(found, ["target", "k"], "left").na.fill({"silhouette": 0.0}).withColumn("is_best", F.row_number().over(best) == 1)


def target_separability(spark: SparkSession, base: str) -> DataFrame:
    """How well each classification target separates the current census in component space, and the best k."""
    cur = cut_lineage(census(spark, base))
    space = feature_space(cur)
    return separability(project(space, fit_census_pca(space), 10), transforms.derive_targets(cur), SEPARATED_TARGETS)


def pca_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole PCA analysis from one fit, as (section, item, value) rows.

    The standardised feature rows are materialised once in the shared
    folder and every section reads them.
    """
    cur = cut_lineage(census(spark, base))
    space = feature_space(cur)
    space.rows = cut_lineage(space.rows)
    fit = fit_census_pca(space)
    rows: list[tuple[str, str, float | None]] = [("features", "d", float(fit.d)), ("features", "rows", float(fit.n_rows))]
    rows += [("variance", f"component_{c}", r) for c, _, r, _ in pca.variance_rows(fit)]
    rows += [("thresholds", f"{t:.2f}", None if c is None else float(c)) for t, c in pca.components_for_variance(fit)]
    rows += [("loadings", f"component_{c}_rank_{r}:{f}", l) for c, r, f, l, _ in pca.top_loadings(fit)]
    m = min(10, fit.d)
    labels, _, wcss = pca.kmeans_features(fit.components[:, :m])
    rows.append(("feature_clusters", "wcss", wcss))
    rows += [("feature_clusters", f"size_{c}", float((labels == c).sum())) for c in sorted(set(labels.tolist()))]
    scores = cut_lineage(project(space, fit, 10))
    flagged = flag_anomalies(centroid_distances(scores))
    a = flagged.agg(F.count_if("is_anomaly").alias("n"), F.first("threshold").alias("t")).first()
    rows += [("anomalies", "flagged", float(a["n"])), ("anomalies", "threshold", a["t"])]
    targets = transforms.derive_targets(cur).select(*DERIVED_TARGET_COLUMNS)
    parted = separability(scores, targets, SEPARATED_TARGETS).collect()
    rows += [("separability", f"{r['target']}_k{r['k']}", r["silhouette"]) for r in parted]
    grid = target_grid(scores, targets).groupBy("target").agg(F.count(F.lit(1)).alias("cells")).collect()
    rows += [("grid", r["target"], float(r["cells"])) for r in grid]
    return spark.createDataFrame(rows, "section string, item string, value double")
