"""A gold release is published as a whole, or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.plans import release
from orderlake.sources.catalog import Catalog
from tests.compare import bag
from tests.fixtures import line_spec, raw_lines


def rows(tables: dict) -> dict:
    return {name: bag(tuple(r) for r in df.collect()) for name, df in tables.items()}


def test_release_replaces_the_former_one_only_when_its_checks_pass(spark, monkeypatch):
    catalog, spec, lines = Catalog.fresh(spark, "release"), line_spec(spark), raw_lines(spark)
    assert release.current_release(catalog) == {}
    first = rows(release.release_gold(catalog, lines, spec))
    assert rows(release.current_release(catalog)) == first and set(first) == set(release.TABLES)
    # Lines 6 and 7 fail the quantity rule; every other line counts once.
    assert sorted(r[0] for r in first["fact_sales"]) == ["1", "2", "3", "4", "5", "8"]
    assert rows(release.release_gold(catalog, lines, spec)) == first

    with pytest.raises(release.ReleaseRejected, match="repeated_row_ids: expected 0.0, found 1.0"):
        release.release_gold(catalog, lines.unionByName(lines.where("row_id = '1'")), spec)
    assert rows(release.current_release(catalog)) == first

    def stop(*_):
        raise RuntimeError("stopped")

    fewer = lines.where("row_id != '1'")
    with monkeypatch.context() as broken:
        broken.setattr(release.marts, "top_customers", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            release.release_gold(catalog, fewer, spec)
    assert rows(release.current_release(catalog)) == first
    release.release_gold(catalog, fewer, spec)
    assert release.current_release(catalog)["fact_sales"].count() == 5


def test_lines_of_keys_with_several_rows_count_once(spark):
    """An invented product with two names, one of them missing."""
    lines = raw_lines(spark).withColumn("product_name", F.when(F.col("row_id") != "3", F.col("product_name")))
    tables = release.release_gold(Catalog.fresh(spark, "release"), lines, line_spec(spark))
    assert tables["fact_sales"].count() == 6
    assert {r.row_id for r in tables["fact_sales"].where("product_name IS NULL").collect()} == {"1", "3", "8"}


def test_release_without_lines(spark):
    tables = release.release_gold(Catalog.fresh(spark, "release"), raw_lines(spark).limit(0), line_spec(spark))
    assert all(df.count() == 0 for df in tables.values())
