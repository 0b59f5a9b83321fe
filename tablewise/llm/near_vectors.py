"""Near-duplicate embeddings by p-stable hashing.

Normalised vectors are projected on random directions, and the quantised projections put
close vectors into the same bucket of at least one of several tables.  Within a bucket every
pair is compared by its exact cosine, in blocks, so that a bucket of any size is spread over
many tasks and no pair is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.groups import connected_groups
from tablewise.llm.words import mix
from tablewise.session import workspace

COSINE = 0.98
# Vectors with a cosine of 0.98 (distance 0.2) share a bucket in one of the tables with a
# probability of 0.997, unrelated ones (distance 1.4) in one of 140 cases.
TABLES, PROJECTIONS, WIDTH = 10, 10, 2.0
BLOCK_ROWS = 1500


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def bucket_keys(unit: np.ndarray, seed: int = 7) -> np.ndarray:
    """One 64-bit key per vector and table."""
    random = np.random.default_rng([seed, unit.shape[1]])
    directions = random.normal(size=(unit.shape[1], TABLES * PROJECTIONS))
    cells = np.floor((unit @ directions + random.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH)
    cells = cells.astype(np.int64).view(np.uint64).reshape(len(unit), TABLES, PROJECTIONS)
    keys = np.zeros((len(unit), TABLES), np.uint64)
    for k in range(PROJECTIONS):
        keys = mix(keys * np.uint64(31) + cells[:, :, k])
    return keys.view(np.int64)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros((len(batch), TABLES), np.int64)
        sizes = batch["embedding"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            keys[own] = bucket_keys(_unit(_matrix(batch["embedding"].take(pa.array(own)))))
        lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * TABLES, pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])


def linked_pairs(unit: np.ndarray, keys: np.ndarray, table: int, block: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of close vectors that meet in ``table`` and in no table before it.

    If the rows come from two blocks, only pairs between the blocks count.
    """
    a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
    if block.min() != block.max():
        a, b = a[block[a] != block[b]], b[block[a] != block[b]]
    first = (keys[a] == keys[b]).argmax(1)
    here = (first == table) & (keys[a, table] == keys[b, table])
    return a[here], b[here]


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per cell of sorted rows: how many vectors each one is linked to, and the smallest id of its group."""

    def compared(cell: pa.Table) -> pa.RecordBatch:
        ids, n = cell["id"].to_numpy(), cell["n"].to_numpy()
        column = lambda name: _matrix(cell[name].combine_chunks())
        keys = cell["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        a, b = linked_pairs(_unit(column("embedding")), keys, cell["table"][0].as_py(), cell["block"].to_numpy(), cosine)
        links = np.bincount(a, n[b], len(ids)) + np.bincount(b, n[a], len(ids))
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
        linked = links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)), pa.array(ids[root[linked]])], names=["id", "links", "root"]
        )

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch["cell"].to_numpy()
        edges = np.flatnonzero(np.diff(cell)) + 1
        if rest and len(cell) and rest[-1]["cell"][0].as_py() != cell[0]:
            edges = np.concatenate([[0], edges])
        at = 0
        for edge in edges.tolist():
            rest.append(batch.slice(at, edge - at))
            yield compared(pa.Table.from_batches([x for x in rest if len(x)]))
            rest, at = [], edge
        if at < len(cell):
            rest.append(batch.slice(at))
    if rest:
        yield compared(pa.Table.from_batches(rest))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null and their cosine is at least
    ``cosine``.  ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks that vector.  A vector that is null, empty,
    zero or holds a null or a number that is not finite links with nothing, and neither does a row
    without an id.  Vectors of different length are never linked.  Rows that repeat an id, label
    and vector count once; other columns are ignored.
    """
    spark, folder = vectors.sparkSession, workspace(vectors.sparkSession, "near-vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", "embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    sound = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).distinct()
    texts = written(usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct")
    schema = "id long, n long, label string, embedding array<double>, keys array<long>"
    keyed = texts.select("id", "n", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(_hash, schema)
    keyed = written(keyed, "keys")
    entries = keyed.select("*", F.posexplode("keys").alias("table", "key")).withColumn("bucket", F.xxhash64("label", F.size("embedding"), "table", "key"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    placed = entries.join(sizes, "bucket").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Each pair of blocks is one cell; a row goes to the cells of its block with every block.
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "cell", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    )
    compared = (
        cells.select("cell", "id", "n", "embedding", "keys", "table", "block")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_compare, cosine=cosine), "id long, links long, root long")
    )
    compared = written(compared, "links")
    groups = connected_groups(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (
        texts.join(compared.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, "id", "left")
        .select("label", "embedding", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("group_id", "id").alias("group_id"))
    )
    alone = rows.where(~F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & sound, F.lit(False)))
    return (
        rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
        .join(found, ["label", "embedding"])
        .select("id", "links", "group_id")
        .union(alone.select("id", F.lit(0).cast("long"), "id"))
        .select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("group_id").alias("component_id"), F.coalesce(F.col("id") == F.col("group_id"), F.lit(True)).alias("kept"))
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of every vector of the corpus."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
