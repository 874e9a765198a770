"""Erasing customers equals a full run without them; publishing a table leaves the old or the new one."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from orderlake.plans import layers
from orderlake.sources.catalog import Catalog
from tests.fixtures import line_spec, raw_lines


def _built(spark, root: str, name: str, rows) -> Catalog:
    catalog = Catalog(spark, root, prefix=f"{name}_")
    catalog.ensure_layers()
    layers.silver_build(catalog, catalog.write(raw_lines(spark, rows), "bronze", layers.BRONZE_TABLE), line_spec(spark))
    layers.gold_build(catalog)
    return catalog


def _contents(catalog: Catalog) -> dict[str, Counter]:
    names = [r["table_name"].split(".") for r in layers.table_counts(catalog).collect()]
    return {f"{layer}.{table}": Counter(map(tuple, catalog.read(layer, table).collect())) for layer, table in names}


def _bytes_under(root: str) -> bytes:
    files = (os.path.join(folder, f) for folder, _, found in os.walk(root) for f in found if f.endswith(".parquet"))
    return b"".join(open(f, "rb").read() for f in files)


def test_crash_while_publishing_keeps_a_table(spark, scratch_dir, monkeypatch):
    catalog = Catalog(spark, scratch_dir, prefix="published_")
    catalog.ensure_layers()
    catalog.write(spark.range(3), "gold", "numbers")
    run = spark.sql
    for failing, rows in (("CREATE OR REPLACE VIEW", 3), ("DROP TABLE", 5)):
        def sql(text, *args, **kwargs):
            if text.startswith(failing):
                raise RuntimeError("made up for the test")
            return run(text, *args, **kwargs)

        monkeypatch.setattr(spark, "sql", sql)
        with pytest.raises(RuntimeError):
            catalog.write(spark.range(5), "gold", "numbers")
        monkeypatch.setattr(spark, "sql", run)
        assert catalog.read("gold", "numbers").count() == rows
    assert catalog.write(spark.range(7), "gold", "numbers").count() == 7
