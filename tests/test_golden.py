"""The eight-line golden fixture through typing, silver, gold and the marts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators import gold, quality, silver
from orderlake.operators.typed_lines import typed_order_lines
from tests.fixtures import line_spec, raw_lines


@pytest.fixture(scope="module")
def star(spark):
    spec = line_spec(spark)
    typed = typed_order_lines(raw_lines(spark), spec)
    cleaned = silver.cleaned_lines(typed, spec.defaults)
    fact = silver.fact_orders(cleaned)
    customers, products, dates = silver.dim_customers(cleaned), silver.dim_products(cleaned), silver.dim_date(cleaned)
    sales = gold.fact_sales(fact, customers, products, dates)
    return {"typed": typed, "cleaned": cleaned, "fact": fact, "customers": customers, "products": products,
            "dates": dates, "sales": sales}


def test_silver_counts(star):
    assert star["typed"].count() == 8
    assert star["fact"].count() == 6
    assert star["customers"].count() == 4
    assert star["products"].count() == 3
    assert star["dates"].count() == 9


def test_keys(star):
    row4 = star["fact"].where("row_id = '4'").first()
    assert row4.customer_key == "6c35e5efcc452150670be87b2d7447acce617288131847161a7641c59cd634ac"
    p1 = star["products"].where("product_id_raw = 'P-1'").first()
    assert p1.product_key == "82988760f79ba0aea59cfd857ca63807741790cd42bd045dabe7e075914da212"


def test_calendar(star):
    d = {r.calendar_date.isoformat(): r for r in star["dates"].collect()}
    assert d["2019-12-30"].year == 2019 and d["2019-12-30"].week_of_year == 1
    weekend = sorted(k for k, r in d.items() if r.is_weekend)
    assert weekend == ["2020-03-07", "2020-06-06"]


def test_line_metrics(star):
    got = {r.row_id: (r.delivery_days, r.profit_margin_pct, r.discounted_sales_amount) for r in star["sales"].collect()}
    assert got == {
        "1": (3, 25.0, 80.0), "2": (3, -20.0, 50.0), "3": (0, 6.67, 270.0),
        "4": (5, 25.0, 200.0), "5": (2, 0.0, 0.0), "8": (-1, 0.0, None),
    }


def test_quality(star):
    assert tuple(quality.filter_audit(star["typed"]).first()) == (8, 6, 2)
    assert tuple(quality.null_counts(star["cleaned"]).first()) == (0, 0)
    assert tuple(quality.null_foreign_keys(star["fact"]).first()) == (0, 0)
    dup = {r.table_name: r.duplicates for r in quality.duplicate_row_ids(
        star["fact"], star["sales"], star["customers"], star["products"]).collect()}
    assert dup == {"fact_orders": 0, "fact_sales": 0, "dim_customers": 0, "dim_products": 0}


def test_impossible_date_keeps_row(spark):
    from tests.fixtures import GOLDEN_LINES

    rows = [tuple(r) for r in GOLDEN_LINES]
    rows[3] = rows[3][:2] + ("2/30/2020",) + rows[3][3:]
    spec = line_spec(spark)
    fact = silver.fact_orders(silver.cleaned_lines(typed_order_lines(raw_lines(spark, rows), spec), spec.defaults))
    r = fact.where("row_id = '4'").first()
    assert r.order_date is None and r.order_date_key is None


def test_number_parsing(spark):
    from orderlake.functions.parsing import parse_number

    # Made-up raw texts covering each accepted and rejected shape.
    texts = ["2", " 2.0 ", "-3", "+4.5", "1e2", ".5", "1,234.50", "20%", "n/a", "NaN", "Infinity", "-", "", None, "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number(F.col("t")).alias("v"))
    assert [r.v for r in df.collect()] == [2.0, 2.0, -3.0, 4.5, 100.0, 0.5, None, None, None, None, None, None, None,
                                          None, None]


def test_half_away_from_zero(spark):
    from orderlake.functions.money import rounded_quotient

    # (numerator, denominator, places) -> exact half-away-from-zero results.
    cases = [(1, 8, 2, 0.13), (-1, 8, 2, -0.13), (5, 2, 0, 3.0), (-5, 2, 0, -3.0), (1, 3, 1, 0.3), (7, 0, 1, None)]
    df = spark.createDataFrame([c[:3] for c in cases], "n long, d long, p int")
    got = [df.where(F.col("p") == p).where((F.col("n") == n) & (F.col("d") == d))
           .select(rounded_quotient(F.col("n"), F.col("d"), p)).first()[0] for n, d, p, _ in cases]
    assert got == [c[3] for c in cases]
