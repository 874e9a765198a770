"""Physical plan shape of the core queries: JVM-only, pruned scans, top-k before ranking."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from orderlake import jobs
from orderlake.operators import gold, silver
from orderlake.operators.deliveries import exact_duplicate_lines, record_fingerprints
from orderlake.operators.typed_lines import typed_order_lines
from orderlake.orders import OrderData
from orderlake.plans import layers
from orderlake.sources.catalog import Catalog
from tests.fixtures import GOLDEN_LINES, line_spec, raw_lines


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data(spark, data_root):
    return OrderData(spark, os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize(
    "build",
    [
        lambda d: d.fact,
        lambda d: d.customers,
    ],
)
def test_no_python_in_core_plans(data, build):
    text = plan_text(build(data))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.filter_audit(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<quantity:string>" in text


def test_row_counts_need_no_wide_join(spark, data_root):
    text = plan_text(jobs.table_row_counts(spark, os.path.join(data_root, "sf0.01")))
    assert "profit_margin_pct" not in text and "delivery_days" not in text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_records_are_brought_together_once(spark):
    plan = _plan(exact_duplicate_lines(raw_lines(spark, [tuple(r) for r in GOLDEN_LINES])))
    assert plan.count("Exchange ") == 1


def test_only_hashes_of_records_move_to_tell_files_apart(spark):
    plan = _plan(record_fingerprints(raw_lines(spark, [tuple(r) for r in GOLDEN_LINES])))
    assert "hashpartitioning(source_file" in plan and "product_name" not in plan.split("hashpartitioning")[1].split("\n")[0]


def test_gold_build_moves_lines_for_their_customers_only(spark, scratch_dir, monkeypatch):
    """Products and dates are sent to the lines, even when they are over Spark's own broadcast threshold."""
    catalog, plans = Catalog(spark, scratch_dir, prefix="gm_"), []
    catalog.ensure_layers()
    layers.silver_build(catalog, raw_lines(spark), line_spec(spark))
    joined = gold.fact_sales
    monkeypatch.setattr(gold, "fact_sales", lambda *a: plans.append(joined(*a)) or plans[-1])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        layers.gold_build(catalog)
        text = plan_text(plans[0])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("BroadcastHashJoin LeftOuter") >= 2 and "hashpartitioning(product_key" not in text


def test_sales_lines_compile_in_short_methods(spark):
    """The JVM leaves methods of over 8,000 bytes uncompiled, which makes every line several times slower."""
    spec = line_spec(spark)
    cleaned = silver.cleaned_lines(typed_order_lines(raw_lines(spark, GOLDEN_LINES), spec), spec.defaults)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        gold.sales_of_lines(cleaned).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) < 8000
