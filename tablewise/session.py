"""Session helpers: shared-folder resolution and written intermediate tables.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session.  A local session without one gets a fresh private
    folder; a cluster session without one is an error, because a machine-local
    folder is not visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tablewise-ckpt-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
    )


def workspace(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{checkpoint_dir(spark)}/tablewise/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read only the columns they use, a lost executor does not recompute what
    came before, and Spark chooses joins by the size of the files.
    """
    path = workspace(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that a joined table may send to the driver and to every task.
BROADCAST_ROWS = 100_000


def join_side(df: DataFrame) -> DataFrame:
    """Written ``df`` as the smaller side of a join, shuffled if it has over ``BROADCAST_ROWS`` rows.

    Spark goes by the size of the files and broadcasts what seems small.  Tables of names and
    terms compress so well that millions of rows, or hundreds of MB in memory, seem small.
    """
    return df.hint("merge") if df.count() > BROADCAST_ROWS else df
