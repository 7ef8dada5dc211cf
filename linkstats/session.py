"""Where jobs keep the folders they create: under the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach (HDFS, object storage). Jobs that need a fresh output or state folder
and were not given one create a uniquely named folder below it, so nothing
lands on a machine-local temporary path.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, or else the checkpoint folder its context was given.

    When there is neither, a local-mode session (one machine, so a local folder is
    shared by every task) gets a new temporary folder as its checkpoint
    folder; any other session raises an error instead.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="linkstats-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under :func:`shared_root` that no earlier run has used."""
    return f"{shared_root(spark)}/linkstats/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back.

    Analyses that work in rounds store each round this way: a lost executor
    costs that round's tasks alone, and plans do not grow.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(df: DataFrame, key: str) -> DataFrame:
    """``df`` kept on the executors' disks, with its rows placed and sorted by ``key``.

    For a large table that every round joins on ``key``: it is shuffled once, and
    in each round only the other table moves. Unpersist it when the rounds end.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key).sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY)


def report_measures(measures: DataFrame, path: str) -> DataFrame:
    """Write a table of a few quality measures, one row, to the new folder ``path`` and log it."""
    stored = written(measures.coalesce(1), path)
    logging.getLogger(__name__).info("%s: %s", path, stored.first())
    return stored
