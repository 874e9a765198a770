"""Every query with a DuckDB reference returns the same rows (as a bag) as Spark."""

from __future__ import annotations

import os

import pytest

from orderlake import jobs
from orderlake.reference import REFERENCE_SQL
from tests.compare import bag, diff, duckdb_rows, spark_rows

FOLDERS = ("sf0.01", "odd")
# Queries that run on the tables directly; jobs that first need files or a
# stream written from the tables are checked where those inputs are made.
TABLE_QUERIES = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_query_matches_reference(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    cols, actual = spark_rows(getattr(jobs, name)(spark, path))
    ref_cols, expected = duckdb_rows(path, REFERENCE_SQL[name])
    assert cols == ref_cols
    a, e = bag(actual), bag(expected)
    assert len(a) == len(e), f"{name}: {len(a)} rows, reference {len(e)}; {diff(e, a)}"
    assert a == e, diff(e, a)
