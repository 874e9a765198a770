"""Sums, margins and rounded figures against Python's decimal arithmetic, for amounts of any size."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from orderlake.functions import money
from orderlake.operators import analytics, gold, silver
from orderlake.operators.typed_lines import typed_order_lines
from tests.fixtures import GOLDEN_LINES, line_spec, raw_lines

WIDE = Context(prec=700, rounding=ROUND_HALF_UP)


def rounded(value: Decimal, places: int = 2) -> float:
    with localcontext(WIDE):
        return float(value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def percent(part: Decimal, whole: Decimal) -> float:
    with localcontext(WIDE):
        return rounded(100 * part / whole)


# Made-up (sales, profit) of lines, by the category that holds them.
AMOUNTS = {
    "tiny": [("0.00004", "0.00001"), ("0.00004", "0.00003")],
    "half cents": [("0.00125", "0.00005"), ("0.00375", "-0.00005")],
    "places": [("1e-10", "3e-11"), ("0.3333333333333333", "0.1")],
    "large": [("1e18", "125e15"), ("12.34", "0.01")],
    "absurd": [("1e300", "1e299"), ("0.01", "0.01")],
    "taken back": [("1e300", "1e299"), ("0.125", "0.05"), ("-1e300", "-1e299")],
    "rounding": [("8", "0.01"), ("1.005", "0.01")],
    "usual": [("1234567.89", "-0.0001"), ("0.1", "0.2"), ("0.2", "0.1")],
}


@pytest.fixture(scope="module")
def sales(spark):
    rows = []
    for category, amounts in AMOUNTS.items():
        for sale, profit in amounts:
            line = list(GOLDEN_LINES[0])
            line[0], line[1] = str(len(rows)), f"O-{category}"
            line[13], line[14], line[15] = f"P-{category}", category, category
            line[17], line[19], line[20] = sale, "0.2", profit
            rows.append(tuple(line))
    spec = line_spec(spark)
    cleaned = silver.cleaned_lines(typed_order_lines(raw_lines(spark, rows), spec), spec.defaults)
    return gold.fact_sales(silver.fact_orders(cleaned), silver.dim_customers(cleaned), silver.dim_products(cleaned)).cache()


def expected_totals() -> dict[str, tuple[Decimal, Decimal]]:
    with localcontext(WIDE):
        return {c: (sum(Decimal(s) for s, _ in a), sum(Decimal(p) for _, p in a)) for c, a in AMOUNTS.items()}


def test_line_figures(sales):
    got = sorted((r.product_category, r.sales_amount, r.profit_margin_pct, r.discounted_sales_amount) for r in sales.collect())
    with localcontext(WIDE):
        want = sorted(
            (c, float(s), percent(Decimal(p), Decimal(s)), rounded(Decimal(s) * Decimal("0.8"))) for c, a in AMOUNTS.items() for s, p in a
        )
    assert got == want


def test_running_spend(sales):
    running = analytics.customer_running_spend(sales.withColumn("customer_key", F.col("product_category")))
    last = {r[0]: r[1] for r in running.groupBy("customer_key").agg(F.max_by("running_sales", F.col("row_id"))).collect()}
    assert last == {c: float(s) for c, (s, _) in expected_totals().items()}


def test_random_amounts(spark):
    """Sums and ratios of random amounts of up to six places equal decimal arithmetic to the last digit."""
    rng = random.Random(7)
    rows = [
        (g, f"{rng.choice('+-')}{rng.randrange(10 ** rng.randrange(1, 10))}.{rng.randrange(10**6):06d}", str(rng.randrange(1, 10**9) / 10**4))
        for g in range(300) for _ in range(rng.randrange(1, 5))
    ]
    table = spark.createDataFrame(rows, "g int, a string, b string").withColumns(
        {c: F.col(c).cast("double") for c in "ab"}).groupBy("g").agg(
        money.exact_sum(F.col("a")).alias("a"), money.exact_sum(F.col("b")).alias("b"), money.exact_mean(F.col("a"), 2).alias("mean"))
    got = {r.g: tuple(r)[1:] for r in table.select(
        "g", money.to_double(F.col("a")), money.round_to_double(F.col("a")), money.percent(F.col("a"), F.col("b")), "mean").collect()}
    groups = defaultdict(list)
    for g, a, b in rows:
        groups[g].append((Decimal(a), Decimal(b)))
    for g, pairs in groups.items():
        a, b = sum(x for x, _ in pairs), sum(y for _, y in pairs)
        assert got[g] == (float(a), rounded(a), percent(a, b), rounded(a / len(pairs)))
