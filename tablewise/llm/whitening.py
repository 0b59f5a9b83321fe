"""Whitening of embeddings, fitted on distinct vectors.

Vectors are rounded to whole steps first, which makes many of them equal.  Equal ones become one
row with its number of copies; mean and covariance are taken over these rows, each of them is
whitened once, and the results are joined back to the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import cut_lineage

STEPS = 256
COMPONENTS = 4
# Steps at which an entry is cut off: far beyond any embedding, and small enough for exact sums in a task.
FARTHEST = 2**31
# Rows that enter one matrix product.
SLICE_ROWS = 4096
# A vector with more than this part of all rows is joined in as many portions as it has such parts.
HOT_SHARE = 0.001
# A component with less than this part of the variance is rounding error.
NO_VARIANCE = 1e-12

_SCHEMA = "{id} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors and the weights of up to ``SLICE_ROWS`` rows at a time."""
    for whole in batches:
        for at in range(0, len(whole), SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            yield batch["x"].flatten().to_numpy().reshape(len(batch), -1), batch["weight"].to_numpy()


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for x, weight in _matrices(batches):
        total = np.append((x * weight[:, None]).sum(0), weight.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["i", "s"])


def _products(batches: Iterator[pa.RecordBatch], mean: np.ndarray) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(mean), len(mean)))
    for x, weight in _matrices(batches):
        centred = x - mean
        gram += (centred * weight[:, None]).T @ centred
    i, j = np.triu_indices(len(mean))
    yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(gram[i, j])], names=["i", "j", "s"])


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """The weighted covariance of ``vectors`` (x, weight), centred before the products are formed."""
    cov = np.zeros((len(mean), len(mean)))
    for i, j, s in vectors.select("x", "weight").mapInArrow(partial(_products, mean=mean), "i int, j int, s double").groupBy("i", "j").agg(F.sum("s")).collect():
        cov[i, j] = cov[j, i] = s / n
    return cov


def _whiten(batches: Iterator[pa.RecordBatch], n: int, sums: list[int], mean: np.ndarray, directions: np.ndarray) -> Iterator[pa.RecordBatch]:
    wrapped = np.array([s & (2**64 - 1) for s in sums], np.uint64)
    for whole in batches:
        for at in range(0, len(whole), SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            # Whole numbers wrap around at 2**64, so a sum that fits is exact even if a part of it does not fit.
            apart = x.view(np.uint64) * np.uint64(n & (2**64 - 1)) - wrapped
            deviation = (apart * apart).sum(1).view(np.int64)
            fits = ((x - mean) ** 2).sum(1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            scores = (x - mean) @ directions
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * directions.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("one", "two", "copies", "weight")), pa.array(deviation, mask=~fits), pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()))],
                names=["one", "two", "copies", "weight", "deviation", "x"],
            )


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS, steps: int = STEPS, count_copies: bool = False) -> DataFrame:
    """One row per vector and principal component: how far the vector lies along it, at unit variance.

    An entry c counts as the whole number ``x = floor(steps * c)``.  The fit takes each distinct x
    vector once, or as often as it occurs with ``count_copies``: ``n`` is the number of vectors in
    it and S their sums.  ``whitened`` is ``x - S/n`` along the component over the square root of
    its variance, ``explained`` the component's share of the variance, ``deviation`` the sum of
    ``(n*x - S)**2``, and ``identity_error`` the largest entry of the covariance of all whitened
    vectors minus the identity.

    Rows whose vector is null or holds null, NaN or infinite entries are left out.  Shorter vectors
    are filled up with zeros.  Entries count as at most ``FARTHEST`` steps from zero.  ``deviation``
    is null where it exceeds a long.  Directions without variance are no components, so there may
    be fewer than asked for, and none if all vectors are equal.  Ids may repeat or be null; other
    columns are ignored.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_column].dataType.simpleString()
    nothing = spark.createDataFrame([], _SCHEMA.format(id=f"`{id_column}`", kind=kind))
    finite = F.forall(vector_column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(vector_column).isNotNull() & finite).select(F.col(id_column).alias("id"), F.col(vector_column).alias("c"))
    width = rows.agg(F.max(F.size("c"))).first()[0]
    if not width:
        return nothing
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST))))
    rows = rows.select("id", F.concat(F.transform("c", step), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("c"))).alias("x"))
    keys = F.xxhash64("x").alias("one"), F.xxhash64(F.lit(1), "x").alias("two")
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = cut_lineage(rows.groupBy("x").agg(F.count("*").alias("copies")).select("x", "copies", weight.alias("weight"), *keys))

    totals = distinct.select("x", "weight").mapInArrow(_sums, "i int, s long").groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")))
    *sums, n = (int(s) for _, s in sorted(totals.collect()))
    mean = np.array([s / n for s in sums])
    variances, directions = np.linalg.eigh(covariance(distinct, mean, n))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > NO_VARIANCE * max(variances.sum(), 0)]
    if not len(order):
        return nothing
    explained = variances[order] / variances.sum()
    fitted = partial(_whiten, n=n, sums=sums, mean=mean, directions=directions[:, order] / np.sqrt(variances[order]))
    whitened = cut_lineage(distinct.mapInArrow(fitted, "one long, two long, copies long, weight long, deviation long, x array<double>"))
    centre = whitened.agg(*(F.sum(F.col("x")[k] * F.col("weight")) / n for k in range(len(order))), F.sum("copies")).first()
    error = float(np.abs(covariance(whitened, np.array(centre[:-1]), n) - np.eye(len(order))).max())

    # At most 1 / HOT_SHARE vectors are hot, so they can always be broadcast.
    portions = F.ceil(F.col("copies") / (HOT_SHARE * centre[-1])).cast("int")
    hot = whitened.where(portions > 1).select("one", "two", portions.alias("portions"))
    dealt = rows.select("id", *keys).join(F.broadcast(hot), ["one", "two"], "left")
    dealt = dealt.select("id", "one", "two", F.pmod(F.xxhash64("id"), F.coalesce("portions", F.lit(1))).cast("int").alias("portion"))
    once = whitened.select("one", "two", "deviation", "x", F.explode(F.sequence(F.lit(0), portions - 1)).alias("portion"))
    return (
        dealt.join(once, ["one", "two", "portion"])
        .select("id", "deviation", F.posexplode("x").alias("k", "whitened"))
        .select(
            F.col("id").alias(id_column),
            (F.col("k") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.array(*map(F.lit, explained.tolist()))[F.col("k")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of the corpus along their four main directions, at unit variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
