"""Session-level helpers: the shared work folder and table layout.

Jobs that write tables or cut lineage need a folder every executor can
reach. It is taken from the session's ``spark.checkpoint.dir``; the library
never invents a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# A task can sort this many raw rows, with their audit text, in the memory of a small executor.
ROWS_PER_TASK = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine ``local`` session without the setting gets a
    private temporary folder; a cluster session without it is an error,
    since a machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="hourcast-checkpoints-")
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables."""
    return os.path.join(checkpoint_root(spark), "hourcast", f"{label}-{uuid.uuid4().hex[:12]}")


def clustered_by_date(df: DataFrame, rows: int, date_col: str = "observation_date", then: str = "city_name") -> DataFrame:
    """Range-partition about ``rows`` rows on (date, city) before a write partitioned by date.

    Each task then holds a contiguous slice of days, so a day is written by
    one task or, when it is large, split by city across a few, instead of
    every task writing a small file into every day. The number of tasks grows
    with the rows, so that each can sort its own in memory.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    return df.repartitionByRange(n, date_col, then)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and read it back.

    Unlike a checkpoint it has a known size, so a join broadcasts it when it is
    small instead of shuffling the other side.
    """
    path = new_workspace(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike a cache or a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
