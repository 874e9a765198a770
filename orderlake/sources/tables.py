"""Reading the landed Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
LANDING_FILES = "landing_files"
COLUMN_SPECS = "column_specs"
INPUT_PARTITIONS_CONF = "spark.orderlake.inputPartitions"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def spread_input(df: DataFrame) -> DataFrame:
    """Deal the rows out to as many partitions as ``spark.orderlake.inputPartitions`` names, if it is set.

    Parquet files split at row groups only, so one small file keeps one core busy. Set
    this to the number of cores when working on such files; large inputs need no shuffle.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
