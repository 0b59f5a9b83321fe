"""PCA of standardised numeric and one-hot features.

The fit needs only the ``d x d`` covariance of the standardised features.
Every task adds up the products of its own rows, one matrix product per slice
of rows, and passes on one sum per feature pair, however many rows it read.
Only the ``d x d`` totals reach the driver, where NumPy solves the symmetric
eigenproblem.  Scores are then computed per row with
literal loading arrays, inside generated code.

Beyond ``WIDE`` features that matrix would outgrow tasks and driver; then only the leading
components are computed, by ``wide_pca``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.operators import wide_pca

# Rows that enter one matrix product.
SLICE_ROWS = 4096
# Features whose matrix of all pairs (200 MB) still fits every task, and the components found for more.
WIDE, LEADING = 5000, 50


@dataclass
class PCAFit:
    """A fitted PCA over ``features`` (numerics first, then indicators)."""

    features: list[str]
    n_numeric: int
    means: np.ndarray
    sds: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray  # column j is component j, signed; all d, or the leading ones of a wide fit
    n_rows: int
    total_variance: float

    @property
    def d(self) -> int:
        return len(self.features)

    @property
    def explained_ratio(self) -> np.ndarray:
        total = self.total_variance
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)


def partial_products(batches: Iterator[pa.RecordBatch], means: np.ndarray, d: int) -> Iterator[pa.RecordBatch]:
    """Sums over a task's rows of the products of every two features, as (a, b, s) with a <= b.

    The numeric columns come first and are centred by ``means``, a missing value counting as the
    mean; the last column holds the positions of the indicators that are 1.  Feature ``d`` is 1
    on every row, so its own product counts the rows.
    """
    k, gram = len(means), np.zeros((d + 1, d + 1))
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            x = np.zeros((part.num_rows, d + 1))
            x[:, d] = 1.0
            for i in range(k):
                value = part.column(i).to_numpy(zero_copy_only=False).astype(float)
                x[:, i] = np.where(np.isnan(value), 0.0, value - means[i])
            hot = part.column(k)
            on = np.repeat(np.arange(part.num_rows), hot.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            x[on, k + hot.flatten().to_numpy(zero_copy_only=False)] = 1.0
            gram += x.T @ x
    a, b = np.nonzero(np.triu(gram))
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(gram[a, b])], names=["a", "b", "s"])


def fit_pca(
    df: DataFrame,
    numerics: list[str],
    indices: str,
    feature_names: list[str],
    scaler: list[tuple[str, float, float]],
) -> PCAFit:
    """Eigen-decomposition of the population covariance of the standardised features.

    ``df`` holds the numeric columns and ``indices`` (one-hot positions).
    ``scaler`` gives (feature, mean, sd) for all ``d`` features; indicator
    means are their shares of rows.
    """
    d = len(feature_names)
    k = len(numerics)
    means = np.array([m for _, m, _ in scaler], dtype=float)
    sds = np.array([s for _, _, s in scaler], dtype=float)
    if d > WIDE:
        vals, vecs, total, n = wide_pca.leading_components(df, numerics, indices, scaler, LEADING)
        return PCAFit(feature_names, k, means, sds, vals, vecs, n, total)
    values = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(numerics)], F.col(indices).alias("hot"))
    products = values.mapInArrow(lambda batches: partial_products(batches, means[:k], d), "a int, b int, s double")
    gram = np.zeros((d + 1, d + 1))
    for a, b, s in products.groupBy("a", "b").agg(F.sum("s")).collect():
        gram[a, b] = gram[b, a] = s
    n, gram = int(gram[d, d]), gram[:d, :d]
    cov = gram / max(n, 1)
    p = means[k:]
    cov[k:, k:] -= np.outer(p, p)
    scale = np.where(sds > 0, 1.0 / np.where(sds > 0, sds, 1.0), 0.0)
    cov = cov * np.outer(scale, scale)
    cov = (cov + cov.T) / 2.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order]
    for j in range(vecs.shape[1]):
        col = vecs[:, j]
        top = int(np.argmax(np.abs(col)))
        if col[top] < 0:
            vecs[:, j] = -col
    return PCAFit(feature_names, k, means, sds, vals, vecs, n, float(vals.sum()))


def variance_rows(fit: PCAFit, max_components: int = 50) -> list[tuple[int, float, float, float]]:
    ratio = fit.explained_ratio
    m = min(max_components, len(fit.eigenvalues))
    cum = np.cumsum(ratio)
    return [(j + 1, float(fit.eigenvalues[j]), float(ratio[j]), float(cum[j])) for j in range(m)]


def components_for_variance(
    fit: PCAFit, thresholds: tuple[float, ...] = (0.80, 0.90, 0.95, 0.99), max_components: int = 50
) -> list[tuple[float, int | None]]:
    """Fewest components reaching each threshold (1e-9 slack), NULL when none does."""
    rows = variance_rows(fit, max_components)
    out = []
    for t in thresholds:
        hit = next((c for c, _, _, cum in rows if cum >= t - 1e-9), None)
        out.append((float(t), hit))
    return out


def top_loadings(fit: PCAFit, components: int = 10, top: int = 10) -> list[tuple[int, int, str, float, float]]:
    """Per component the features with the largest absolute loading."""
    ratio = fit.explained_ratio
    m = min(components, fit.d)
    t = min(top, fit.d)
    out = []
    for j in range(m):
        col = fit.components[:, j]
        order = sorted(range(fit.d), key=lambda i: (-abs(col[i]), i))[:t]
        for rank, i in enumerate(order, start=1):
            out.append((j + 1, rank, fit.features[i], float(col[i]), float(ratio[j])))
    return out


def score_exprs(fit: PCAFit, numerics: list[str], indices: Column, k: int) -> Column:
    """Array of the first ``k`` component scores of a row.

    score_j = sum over numerics of z_i V_ij + sum over all indicators of z_a V_aj,
    where an inactive indicator has z_a = -p_a / sd_a; that part is a constant
    per component, so only the active indicators are looked up.
    """
    k = min(k, fit.d)
    nk = fit.n_numeric
    sds = fit.sds
    inv = np.where(sds > 0, 1.0 / np.where(sds > 0, sds, 1.0), 0.0)
    zs = []
    for i, c in enumerate(numerics):
        v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        zs.append(F.coalesce((v - F.lit(float(fit.means[i]))) * F.lit(float(inv[i])), F.lit(0.0)))
    scores = []
    for j in range(k):
        vj = fit.components[:, j]
        p = fit.means[nk:]
        const = float(np.sum(-p * inv[nk:] * vj[nk:]))
        hot = inv[nk:] * vj[nk:]
        hot_lit = F.array(*[F.lit(float(x)) for x in hot]) if len(hot) else None
        expr = F.lit(const)
        for i in range(nk):
            expr = expr + zs[i] * F.lit(float(vj[i]))
        if hot_lit is not None:
            expr = expr + F.aggregate(indices, F.lit(0.0), lambda acc, pos: acc + F.element_at(hot_lit, pos + 1))
        scores.append(expr)
    return F.array(*scores)


def component_scores(df: DataFrame, key: str, fit: PCAFit, numerics: list[str], indices: str, k: int) -> DataFrame:
    """(``key``, scores) of every row: its first ``k`` component scores."""
    if fit.d > WIDE:
        return wide_pca.component_scores(df, key, numerics, indices, fit.means, fit.sds, fit.components[:, :k])
    return df.select(key, score_exprs(fit, numerics, F.col(indices), k).alias("scores"))


def kmeans_features(points: np.ndarray, k: int = 5, seed: int = 42, starts: int = 10, iters: int = 300):
    """Lloyd's k-means with k-means++ starts on a small matrix of feature points.

    Returns (labels, centroids, wcss) of the best start.
    """
    n = points.shape[0]
    k = min(k, n)
    best = None
    for s in range(starts):
        rng = np.random.default_rng(seed + s)
        cent = [points[rng.integers(n)]]
        for _ in range(1, k):
            d2 = np.min(((points[:, None, :] - np.array(cent)[None]) ** 2).sum(-1), axis=1)
            prob = d2 / d2.sum() if d2.sum() > 0 else np.full(n, 1.0 / n)
            cent.append(points[rng.choice(n, p=prob)])
        cent = np.array(cent)
        labels = None
        for _ in range(iters):
            dist = ((points[:, None, :] - cent[None]) ** 2).sum(-1)
            new = np.argmin(dist, axis=1)
            if labels is not None and np.array_equal(new, labels):
                break
            labels = new
            for c in range(k):
                members = points[labels == c]
                if len(members):
                    cent[c] = members.mean(axis=0)
        dist = ((points[:, None, :] - cent[None]) ** 2).sum(-1)
        labels = np.argmin(dist, axis=1)
        wcss = float(dist[np.arange(n), labels].sum())
        if best is None or wcss < best[2] - 1e-12:
            best = (labels.copy(), cent.copy(), wcss)
    return best
