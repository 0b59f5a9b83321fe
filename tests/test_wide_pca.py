"""Leading components of many features, without a matrix of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablewise.operators import pca
from tablewise.operators.wide_pca import leading_components
from tablewise.plans import features
from tablewise.plans.census import census
from tablewise.session import cut_lineage
from tablewise.sources.tables import CENSUS_NUMERICS


def test_census_components_equal_the_full_solution(spark, sf001, monkeypatch):
    space = features.feature_space(cut_lineage(census(spark, sf001)))
    full = features.fit_census_pca(space)
    scores = {r["row_id"]: r["scores"] for r in features.project(space, full, 5).collect()}
    monkeypatch.setattr(pca, "WIDE", 10)
    fit = features.fit_census_pca(space)
    assert fit.n_rows == full.n_rows
    assert np.allclose(pca.variance_rows(fit), pca.variance_rows(full), atol=1e-9)
    assert pca.components_for_variance(fit) == pca.components_for_variance(full)
    assert np.allclose(np.abs((fit.components * full.components[:, :50]).sum(axis=0))[:10], 1, atol=1e-6)
    wide = {r["row_id"]: r["scores"] for r in features.project(space, fit, 5).collect()}
    assert wide.keys() == scores.keys()
    assert np.allclose(np.abs([wide[i] for i in scores]), np.abs(list(scores.values())), atol=1e-5)


def test_planted_groups_among_100_000_indicators(spark):
    """Two columns of 50,000 categories each; both hold the same category on every row, so each of
    the 50,000 pairs varies as one direction of variance 2, but for the one lost to the sum."""
    width = 50_000
    rows = spark.range(2 * width).select(F.array((F.col("id") % width).cast("int"), (F.col("id") % width + width).cast("int")).alias("hot"))
    p = 1 / width
    scaler = [(str(i), p, (p * (1 - p)) ** 0.5) for i in range(2 * width)]
    values, vectors, total, n = leading_components(rows, [], "hot", scaler, 50)
    assert n == 2 * width and total == 2 * width
    assert np.allclose(values, 2 * width / (width - 1), atol=1e-6)
    assert np.allclose(vectors[:width], vectors[width:], atol=1e-6)
