"""Returned units against a unit-by-unit replay, on the tables and on small invented lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from orderlake import jobs
from orderlake.operators.deliveries import current_order_lines
from orderlake.operators.returns import returns_matching
from orderlake.operators.typed_lines import typed_order_lines
from orderlake.orders import OrderData

COLUMNS = ["row_id", "customer_id_raw", "product_id_raw", "order_date", "order_quantity"]


def replay(lines: list[tuple]) -> dict:
    """Take every return in turn and cancel the oldest units still left."""
    left, found = defaultdict(list), {}
    for row_id, customer, product, day, n in lines:
        if n and n > 0 and None not in (customer, product, day):
            left[customer, product].append([day, row_id, n])
    for purchases in left.values():
        purchases.sort()
    for row_id, customer, product, day, n in sorted((x for x in lines if x[4] and x[4] < 0), key=lambda x: (x[3] or dt.date.min, x[0])):
        open_units = -n
        for purchase in left[customer, product] if None not in (customer, product, day) else []:
            used = min(open_units, purchase[2]) if purchase[0] <= day else 0
            if used:
                found[row_id, purchase[1], day, purchase[0]] = used
                purchase[2] -= used
                open_units -= used
        if open_units:
            found[row_id, None, day, None] = open_units
    return found


def matched(df) -> dict:
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:4]: r[4] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returns_of_the_tables(spark, data_root, folder):
    d = OrderData(spark, f"{data_root}/{folder}")
    lines = typed_order_lines(current_order_lines(d.raw, d.landing), d.spec).select(*COLUMNS).collect()
    expected = replay([tuple(r) for r in lines])
    assert matched(jobs.returns_matching(spark, f"{data_root}/{folder}")) == expected and expected


def test_returns_of_busy_customers(spark):
    """Invented lines: many returns and purchases of few products, some on one day, with NULLs."""
    rng = random.Random(8)
    day = lambda: rng.choice([None] + [dt.date(2024, 1, 1 + k) for k in range(20)])
    lines = [
        (f"{k}", rng.choice(["a", "b", None]), rng.choice(["x", "y", "y", None]), day(), rng.choice([1.0, 2.0, 5.0, 0.5, 0.0, None, -1.0, -2.0, -4.0, -0.5]))
        for k in range(900)
    ]
    schema = "row_id string, customer_id_raw string, product_id_raw string, order_date date, order_quantity double"
    df = spark.createDataFrame(lines, schema)
    assert matched(returns_matching(df)) == replay(lines)
    assert returns_matching(df.limit(0)).count() == 0
