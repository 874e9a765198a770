"""Session settings the jobs rely on, read from the running Spark session."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Whole order lines that one task groups in memory, at two to three kB each.
PART_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session may fall
    back to a fresh temporary folder; a cluster must name a shared one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one run's intermediate data."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in the shared folder and read it back.

    Later steps then see the same rows however often they read them, and a lost
    executor costs no recomputation of what came before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_for(df: DataFrame, rows: int = PART_ROWS, least: int = 1) -> int:
    """Into how many partitions to deal ``df`` so that each has about ``rows`` rows, however large it is."""
    return max(least, -(-df.count() // rows))


def ship_package() -> None:
    """Send this package's functions to Python workers by value.

    Operators that run Python in tasks call this first, so workers need no copy
    of the package: each task carries the functions it runs.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
