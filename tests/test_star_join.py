"""The wide fact from lines that carry their own attributes, on small made-up lines."""

from __future__ import annotations

from orderlake.operators import gold, silver
from orderlake.operators.typed_lines import typed_order_lines
from tests.fixtures import GOLDEN_LINES, RAW_COLUMNS, line_spec, raw_lines
from tests.test_plans import plan_text


def test_lines_stay_in_place_and_equal_the_star_join(spark):
    """Keys with several rows multiply lines, lines without a product have no product, and only the few shared keys move."""
    change = lambda row, **new: tuple(new.get(c, v) for c, v in zip(RAW_COLUMNS, row))
    lines = [tuple(r) for r in GOLDEN_LINES]
    lines += [
        change(lines[0], row_id="20", product_name="Renamed"), change(lines[0], row_id="21", customer_id="C-99", segment=None),
        change(lines[1], row_id="22", product_id=None), change(lines[1], row_id="23", product_id=None, product_name=None), lines[0],
    ]
    spec = line_spec(spark)
    cleaned = silver.cleaned_lines(typed_order_lines(raw_lines(spark, lines), spec), spec.defaults)
    dimensions = silver.dim_customers(cleaned), silver.dim_products(cleaned)
    joined = gold.fact_sales(silver.fact_orders(cleaned), *dimensions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = gold.sales_of_lines(cleaned, *map(gold.rows_of_shared_keys, dimensions))
        text = plan_text(sales)
        rows = lambda df: sorted(map(repr, df.collect()))
        assert rows(sales) == rows(joined) and len(rows(sales)) > cleaned.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in text and "hashpartitioning" not in text


def test_rows_of_shared_keys_come_from_repeated_lines(spark):
    """Repeats are no further rows, a NULL differs from a value beside it, and NULL keys are left out."""
    lines = [("a", "x", None), ("a", "x", None), ("b", "x", None), ("b", None, "x"), ("b", "x", None), (None, "x", "y"), (None, "y", "x")]
    found = gold.rows_of_shared_keys(spark.createDataFrame(lines, "key string, one string, two string"))
    assert sorted(map(tuple, found.collect()), key=repr) == [("b", "x", None), ("b", None, "x")]
