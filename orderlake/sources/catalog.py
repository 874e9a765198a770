"""Layered tables (bronze, silver, gold) in Spark's catalog, stored as Parquet.

A table is a view of its latest version. A write stores a new version first and then
points the view to it, in one catalog operation, so a crash at any time leaves the old
table or the new one. The old version and its files are deleted last. Layers other than bronze refuse a
schema change unless asked, so a changed column type cannot slip through.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")


# Property of a table's view that names the version it shows.
_VERSION = "orderlake.version"


class SchemaChangeError(ValueError):
    """A write would change an existing table's columns or types."""


@dataclass
class Catalog:
    """One database per layer, named ``<prefix><layer>``, located under ``root``."""

    spark: SparkSession
    root: str
    prefix: str = ""
    table_format: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Catalog":
        """A catalog of its own for one run: a new folder under the shared checkpoint
        folder and a unique database prefix, with the layers created."""
        from orderlake.session import scratch_path

        catalog = cls(spark, scratch_path(spark, name), prefix=f"{name.replace('-', '_')}_{uuid.uuid4().hex[:8]}_")
        catalog.ensure_layers()
        return catalog

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def ensure_layers(self, layers: tuple[str, ...] = LAYERS) -> None:
        """Create each layer's database if absent (idempotent)."""
        for layer in layers:
            location = os.path.join(self.root, f"{self.database(layer)}.db")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{location}'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def schema(self, layer: str, table: str) -> StructType | None:
        return self.read(layer, table).schema if self.exists(layer, table) else None

    def write(self, df: DataFrame, layer: str, table: str, replace_schema: bool = False) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored table.

        Raises :class:`SchemaChangeError` before writing anything when the table
        exists with other columns or types and ``replace_schema`` is false.
        """
        target = self.name(layer, table)
        old = self.schema(layer, table)
        if old is not None and not replace_schema and _shape(old) != _shape(df.schema):
            raise SchemaChangeError(f"{target}: schema {old.simpleString()} -> {df.schema.simpleString()}")
        version = self.name(layer, f"{table}__{uuid.uuid4().hex[:12]}")
        # Most of a wide table is hashed keys, hex text that zstd halves and Spark's default, snappy, does not.
        df.write.format(self.table_format).option("compression", "zstd").mode("errorifexists").saveAsTable(version)
        outdated = self._version(target) if old is not None else None
        if outdated == target:  # a plain table, made by other means, cannot become a view
            self.spark.sql(f"DROP TABLE {target}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {target} TBLPROPERTIES ('{_VERSION}' = '{version}') AS SELECT * FROM {version}")
        if outdated not in (None, target):
            self.spark.sql(f"DROP TABLE IF EXISTS {outdated}")
        return self.read(layer, table)

    def _version(self, target: str) -> str:
        """Name of the table that holds the current rows of ``target``."""
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {target}").collect()}.get(_VERSION, target)

    def write_all(self, tables: dict[tuple[str, str], DataFrame], replace_schema: bool = False) -> dict[str, DataFrame]:
        """Write independent tables concurrently (one Spark job per table, submitted
        from separate threads) and return the stored tables by table name."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {
                table: pool.submit(self.write, df, layer, table, replace_schema)
                for (layer, table), df in tables.items()
            }
            return {table: f.result() for table, f in futures.items()}


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
