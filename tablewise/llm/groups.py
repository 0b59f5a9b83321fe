"""Connected groups of linked ids, found by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import workspace


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) for every id in ``links`` (columns a, b): the smallest id it is connected to.

    Each round lets every id point its neighbours to the smallest id it knows, first the
    larger neighbours and then the smaller ones, until each group is a star around its
    smallest id.  The number of rounds grows with the logarithm of the longest path.  Each
    round is a written table in the shared folder, so a lost executor costs one round.  An
    id with very many links is never gathered: minima are pre-aggregated, and the joins on
    ids may be split by adaptive execution.  Rows with a null are ignored.
    """
    spark, folder = links.sparkSession, workspace(links.sparkSession, "groups")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = written(links.where("a <> b").select(high, low).distinct(), "links")
    before, turn = state(edges), 0
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), f"round-{turn}")
        now, turn = state(edges), turn + 1
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("group_id")).union(edges.select("b", "b").distinct())
