"""A persistent current-catalog table fed by column-metadata change feeds.

The stored state keeps the newest entry of every ``(table_name, column_name)``,
tombstones included, so that merging a later feed cannot resurrect a removed
column.  Each merge writes a new numbered version beside the previous ones and
marks it complete only when the write succeeded; readers take the highest
complete version.  A merge that dies part-way leaves the earlier version in
force, and replaying a feed produces the same state again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources.current import latest_catalog_entries
from tablewise.sources.tables import CATALOG_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished (``_SUCCESS`` present)."""
    fs, jvm = _fs(spark, root)
    rpath = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(rpath):
        return []
    out = []
    for status in fs.listStatus(rpath):
        name = status.getPath().getName()
        if name.startswith("version=") and name[8:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[8:]))
    return sorted(out)


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    versions = complete_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{root}/version={versions[-1]}")


def merge_feed(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Merge ``feed`` into the catalog state at ``root``; return the new state."""
    state = read_state(spark, root)
    entries = feed.select(*CATALOG_SCHEMA.fieldNames())
    if state is not None:
        entries = state.unionByName(entries)
    merged = latest_catalog_entries(entries)
    versions = complete_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{root}/version={nxt}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(CATALOG_SCHEMA).parquet(target)


def live(state: DataFrame) -> DataFrame:
    """The current catalog: state entries that are not tombstones."""
    return state.where(~F.col("deleted"))
