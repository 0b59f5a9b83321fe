"""PCA of features that are too many for a matrix of all their pairs.

Only the leading components are computed.  A block of directions is improved step by step
(locally optimal block conjugate gradients): a step multiplies the covariance by one block, in
a single pass over the rows, and the best directions are then chosen among the old block, the
new one and the last change.  Tasks and the driver hold a few blocks of ``features x components``
numbers, and rows stay sparse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import cut_lineage

# Rows that are multiplied at a time.
SLICE_ROWS = 4096
# Directions carried along beyond those asked for; they speed up the last ones.
SPARE = 10


def sparse_rows(df: DataFrame, numerics: list[str], indices: str, *keep: str) -> DataFrame:
    """The columns that ``row_scores`` reads: x0, x1, ... and ``hot``, after those to ``keep``."""
    return df.select(*keep, *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(numerics)], F.col(indices).alias("hot"))


def _parts(part: pa.RecordBatch, means: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centred numerics (0 if missing), the row of each indicator that is 1, and its position."""
    x = np.zeros((part.num_rows, len(means)))
    for i, mean in enumerate(means):
        value = part.column(f"x{i}").to_numpy(zero_copy_only=False).astype(float)
        x[:, i] = np.where(np.isnan(value), 0.0, value - mean)
    hot = part.column("hot")
    on = np.repeat(np.arange(part.num_rows), hot.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return x, on, hot.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``total`` that ``at`` names."""
    if len(at):
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.diff(at[order], prepend=-1))
        total[at[order][first]] += np.add.reduceat(rows[order], first, axis=0)


def row_scores(part: pa.RecordBatch, means: np.ndarray, block: np.ndarray, k: int) -> tuple[np.ndarray, tuple]:
    """The products of standardised rows with ``block``, whose rows are divided by the features' deviations."""
    x, on, hot = parts = _parts(part, means[:k])
    scores = x @ block[:k] - means[k:] @ block[k:]
    _add_rows(scores, on, block[k + hot])
    return scores, parts


def _partial_sums(batches: Iterator[pa.RecordBatch], shared, k: int) -> Iterator[pa.RecordBatch]:
    means, block = shared.value
    total = np.zeros((len(means) + 1, block.shape[1]))
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            scores, (x, on, hot) = row_scores(batch.slice(at, SLICE_ROWS), means, block, k)
            total[:k] += x.T @ scores
            _add_rows(total, k + hot, scores[on])
            total[-1] += scores.sum(axis=0)
    used = np.flatnonzero(total.any(axis=1))
    columns = [pa.array(used.astype(np.int32)), *[pa.array(column) for column in total[used].T]]
    yield pa.RecordBatch.from_arrays(columns, names=["feature", *[f"v{j}" for j in range(block.shape[1])]])


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``block`` that are also orthogonal to those of ``against``."""
    for _ in range(2):
        size = np.linalg.norm(block, axis=0)
        block = block[:, size > 1e-13] / size[size > 1e-13]
        block = block - against @ (against.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-8]
    return block


def leading_components(
    df: DataFrame,
    numerics: list[str],
    indices: str,
    scaler: list[tuple[str, float, float]],
    count: int = 50,
    tolerance: float = 1e-7,
    max_steps: int = 300,
) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Eigenvalues and eigenvectors (columns), total variance and number of rows.

    ``df`` holds the numeric columns and ``indices`` (one-hot positions); ``scaler`` gives
    (feature, mean, deviation) of all features, numerics first.  Missing numbers count as the
    mean.  No component's residual exceeds ``tolerance`` times the largest eigenvalue; if
    ``max_steps`` passes over the rows do not reach that, an ArithmeticError says so.
    """
    d, k = len(scaler), len(numerics)
    means, sds = (np.array([row[i] for row in scaler], dtype=float) for i in (1, 2))
    scale = np.where(sds > 0, 1.0 / np.where(sds > 0, sds, 1.0), 0.0)
    rows = cut_lineage(sparse_rows(df, numerics, indices))
    squares = [F.sum(F.when(~F.isnan(f"x{i}"), F.pow((F.col(f"x{i}") - float(means[i])) * float(scale[i]), 2))) for i in range(k)]
    n, *squares = rows.agg(F.count(F.lit(1)), *squares).first()
    total_variance = sum(s or 0.0 for s in squares) / max(n, 1) + float((sds[k:] > 0).sum())

    def covariance_times(block: np.ndarray) -> np.ndarray:
        shared = df.sparkSession.sparkContext.broadcast((means, block * scale[:, None]))
        names = [f"v{j}" for j in range(block.shape[1])]
        sums = rows.mapInArrow(lambda batches: _partial_sums(batches, shared, k), "feature int, " + ", ".join(f"{v} double" for v in names))
        found = sums.groupBy("feature").agg(*[F.sum(v).alias(v) for v in names]).toArrow()
        shared.unpersist()
        total = np.zeros((d + 1, block.shape[1]))
        total[found["feature"].to_numpy()] = np.column_stack([found[v].to_numpy() for v in names])
        total[k:d] -= np.outer(means[k:], total[d])
        return total[:d] * scale[:, None] / max(n, 1)

    width = min(d, count + SPARE)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((d, width)), np.zeros((d, 0)))
    image, old = covariance_times(basis), 0
    for _ in range(max_steps):
        # The best directions within the basis, and what the last step changed in them.
        inner = basis.T @ image
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1][:width], mix[:, ::-1][:, :width]
        change = mix.copy()
        change[:old] = 0.0
        change = _orthonormal(change, mix) if old else change[:, :0]
        best, best_image = basis @ mix, image @ mix
        residual = best_image - best * values
        if np.linalg.norm(residual[:, :count], axis=0).max() <= tolerance * max(values[0], 1e-300):
            best = best[:, :count]
            signs = np.sign(best[np.abs(best).argmax(axis=0), np.arange(best.shape[1])])
            return np.clip(values[:count], 0.0, None), best * signs, total_variance, n
        kept = np.hstack([best, basis @ change])
        new = _orthonormal(residual, kept)
        if not new.shape[1]:
            raise ArithmeticError("the components cannot be improved to the tolerance asked for")
        basis, image = np.hstack([kept, new]), np.hstack([best_image, image @ change, covariance_times(new)])
        old = width
    raise ArithmeticError(f"{count} components did not settle in {max_steps} passes")


def component_scores(
    df: DataFrame, key: str, numerics: list[str], indices: str, means: np.ndarray, sds: np.ndarray, components: np.ndarray
) -> DataFrame:
    """(``key``, scores) of every row: the products of its standardised features with ``components``."""
    scale = np.where(sds > 0, 1.0 / np.where(sds > 0, sds, 1.0), 0.0)
    shared = df.sparkSession.sparkContext.broadcast((means, components * scale[:, None]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        means, block = shared.value
        for batch in batches:
            scores, _ = row_scores(batch, means, block, len(numerics))
            ends = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, scores.ravel())], names=[key, "scores"])

    return sparse_rows(df, numerics, indices, key).mapInArrow(score, f"`{key}` {df.schema[key].dataType.simpleString()}, scores array<double>")
