"""Layered table writes and the CSV landing reader, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlake.functions.keys import hash_key
from orderlake.plans import layers
from orderlake.sources.catalog import Catalog, SchemaChangeError
from tests.fixtures import GOLDEN_LINES, line_spec, raw_lines

STANDARD_HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,"
                   "State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit")


def _csv_field(v):
    if v is None:
        return ""
    return '"' + v.replace('"', '""') + '"'


def _write_csv(path, header, rows, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(",".join(_csv_field(v) for v in r) + "\n")


def test_catalog_refuses_schema_change(spark, scratch_dir):
    catalog = Catalog(spark, scratch_dir, prefix="schema_test_")
    catalog.ensure_layers()
    catalog.ensure_layers()  # idempotent
    catalog.write(spark.range(3).select(F.col("id").cast("int").alias("x")), "silver", "t")
    with pytest.raises(SchemaChangeError):
        catalog.write(spark.range(3).select(F.col("id").cast("string").alias("x")), "silver", "t")
    assert catalog.read("silver", "t").count() == 3  # the old table is intact
    catalog.write(spark.range(5).select(F.col("id").cast("string").alias("x")), "silver", "t", replace_schema=True)
    assert catalog.read("silver", "t").schema["x"].dataType.simpleString() == "string"


def test_silver_and_gold_reruns_give_same_tables(spark, scratch_dir):
    spec = line_spec(spark)
    catalog = Catalog(spark, scratch_dir, prefix="rerun_test_")
    catalog.ensure_layers()
    snapshots = []
    for _ in range(2):
        layers.silver_build(catalog, raw_lines(spark), spec)
        result = layers.gold_build(catalog)
        snapshots.append({n: sorted(map(tuple, df.collect()), key=repr) for n, df in result.tables.items()})
    assert snapshots[0] == snapshots[1]
    assert len(snapshots[0]["fact_sales"]) == 6


def test_silver_checks_from_one_pass(spark, scratch_dir):
    catalog = Catalog(spark, scratch_dir, prefix="checks_test_")
    catalog.ensure_layers()
    result = layers.silver_build(catalog, raw_lines(spark), line_spec(spark))
    assert tuple(result.checks["filter_audit"].first()) == (8, 6, 2)
    assert tuple(result.checks["null_counts"].first()) == (0, 0)
    assert tuple(result.checks["null_foreign_keys"].first()) == (0, 0)
    assert result.checks["duplicate_row_ids"].first().duplicates == 0
    counts = {r.table_name: r.row_count for r in result.checks["table_row_counts"].collect()}
    assert counts == {"fact_orders": 6, "dim_customers": 4, "dim_products": 3, "dim_date": 9}


def test_all_layers_twice_same_counts(spark, scratch_dir):
    """The whole run from a made-up landing folder, twice into the same layers."""
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _write_csv(os.path.join(landing, "golden.csv"), STANDARD_HEADER, GOLDEN_LINES)
    manifest = spark.createDataFrame(
        [("golden.csv", dt.datetime(2024, 1, 1), STANDARD_HEADER, "UTF-8", "test")],
        "file_name string, arrived_at timestamp, header_text string, encoding string, source_system string",
    )
    runs = [
        {r.table_name: r.row_count for r in layers.run_all_layers(
            spark, landing, manifest, line_spec(spark), os.path.join(scratch_dir, "wh"), prefix="twice_").collect()}
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    assert runs[0]["bronze.raw_order_lines"] == 8
    assert runs[0]["silver.fact_orders"] == 6 and runs[0]["gold.fact_sales"] == 6
    assert len(runs[0]) == 12


def test_stored_keys_take_half_their_text(spark):
    """A hashed key has 64 characters, each of which tells four bits."""
    catalog = Catalog.fresh(spark, "keys")
    stored = catalog.write(spark.range(20_000).select(hash_key(F.col("id").cast("string")).alias("key")), "gold", "keys")
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in stored.inputFiles())
    assert stored.count() == 20_000 and size < 45 * 20_000
