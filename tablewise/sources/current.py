"""Resolve change feeds to their current state.

Both the census deliveries and the column catalog are append-only feeds in
which a key may come again with corrected values.  The current state keeps,
per key, the latest version.  ``row_number() = 1`` over a keyed window lets
Spark insert a partial group limit before the shuffle, so repeated copies are
dropped map-side and only one row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_latest_rank", F.row_number().over(w))
        .where(F.col("_latest_rank") == 1)
        .drop("_latest_rank")
    )


def current_census(census: DataFrame) -> DataFrame:
    """One row per ``row_id``: the version with the greatest ``loaded_at``.

    Rows equal in ``(row_id, loaded_at)`` are identical copies, so the choice
    among them does not matter.
    """
    return latest_per_key(census, ["row_id"], [F.col("loaded_at").desc()])


def latest_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Per ``(table_name, column_name)`` the newest entry, tombstones included.

    Newest is the greatest ``updated_at``, ties to the greater ``entry_id``.
    Keeping tombstones lets a later merge see that a column was removed.
    """
    return latest_per_key(
        catalog,
        ["table_name", "column_name"],
        [F.col("updated_at").desc(), F.col("entry_id").desc()],
    )


def current_catalog(catalog: DataFrame, table_name: str | None = None) -> DataFrame:
    """The live catalog: newest entry per column, deleted columns removed."""
    if table_name is not None:
        catalog = catalog.where(F.col("table_name") == table_name)
    live = latest_catalog_entries(catalog).where(~F.col("deleted"))
    return live.drop("deleted")
