"""Publish a checked gold layer in which every order line counts once.

A release has a database of its own with all seven gold tables and its check report. One view,
``gold.current_release``, names the release in force and is replaced in a single catalog step,
after the checks pass. So readers that open their tables through :func:`current_release` see one
release as a whole, and a run that stops or fails its checks leaves the former one in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum, to_double
from orderlake.operators import gold, marts, quality, silver
from orderlake.operators.typed_lines import LineSpec, typed_order_lines
from orderlake.plans.layers import GOLD_MARTS
from orderlake.session import materialize
from orderlake.sources.catalog import Catalog

POINTER = "current_release"
TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales", *GOLD_MARTS)


class ReleaseRejected(ValueError):
    """A new release failed a check and was not published."""


def one_row_per_key(tuples: DataFrame) -> DataFrame:
    """Of the rows that share the first column (NULL equals NULL), the smallest, NULL lowest."""
    key, *attributes = tuples.columns
    return tuples.groupBy(key).agg(F.min(F.struct(*attributes)).alias("_least")).select(key, "_least.*")


def current_release(catalog: Catalog) -> dict[str, DataFrame]:
    """The seven gold tables of the release in force, by name; empty before the first release."""
    if not catalog.exists("gold", POINTER):
        return {}
    database = catalog.read("gold", POINTER).first()["release"]
    return {table: catalog.spark.table(f"{database}.{table}") for table in TABLES}


def check_release(fact: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per check: (check_name, expected, found, passed). An absent sum equals an absent sum."""
    figures = lambda df: df.agg(F.count(F.lit(1)).cast("double").alias("n"), to_double(exact_sum(F.col("sales_amount"))).alias("total")).first()
    silver_side, gold_side = figures(fact), figures(sales)
    repeated = sales.groupBy("row_id").count().where("count > 1").count()
    nulls = quality.null_counts(customers).first()
    found = [
        ("fact_rows", silver_side.n, gold_side.n), ("sales_amount", silver_side.total, gold_side.total), ("repeated_row_ids", 0.0, float(repeated)),
        ("null_city", 0.0, float(nulls.null_city)), ("null_postal_code", 0.0, float(nulls.null_postal_code)),
    ]
    return fact.sparkSession.createDataFrame([(*f, f[1] == f[2]) for f in found], "check_name string, expected double, found double, passed boolean")


def release_gold(catalog: Catalog, current: DataFrame, spec: LineSpec) -> dict[str, DataFrame]:
    """Build gold from the current raw record of each row id, check it and publish it; return its tables.

    Raises :class:`ReleaseRejected` with the failed checks' figures if there are any; the report is
    also stored as table ``checks`` of the rejected release. Former releases stay stored, for
    readers that still use them.
    """
    cleaned = materialize(silver.cleaned_lines(typed_order_lines(current, spec), spec.defaults), "release-lines")
    layer = f"release_{uuid.uuid4().hex[:12]}"
    catalog.ensure_layers(("gold", layer))
    dimensions = {
        "dim_customer": one_row_per_key(silver.dim_customers(cleaned)), "dim_product": one_row_per_key(silver.dim_products(cleaned)),
        "dim_date": silver.dim_date(cleaned),
    }
    tables = catalog.write_all({(layer, name): df for name, df in dimensions.items()})
    fact = silver.fact_orders(cleaned)
    shared = [one_row_per_key(gold.rows_of_shared_keys(cleaned.select(*d))) for d in (silver.CUSTOMER_COLUMNS, silver.PRODUCT_COLUMNS)]
    tables["fact_sales"] = sales = catalog.write(gold.sales_of_lines(cleaned, *shared), layer, "fact_sales")
    spend = marts.customer_spend(marts.in_latest_year(sales, marts.latest_year(tables["dim_date"])))
    built = zip(GOLD_MARTS, (marts.profitability(sales), marts.shipping_performance(sales), marts.top_customers(spend)))
    tables |= catalog.write_all({(layer, name): df for name, df in built})

    checks = catalog.write(check_release(fact, sales, tables["dim_customer"]), layer, "checks")
    failed = checks.where("NOT passed").collect()
    if failed:
        raise ReleaseRejected("; ".join(f"{r.check_name}: expected {r.expected}, found {r.found}" for r in failed))
    catalog.spark.sql(f"CREATE OR REPLACE VIEW {catalog.name('gold', POINTER)} AS SELECT '{catalog.database(layer)}' AS release")
    return tables


def _release_sql() -> str:
    from orderlake.operators.deliveries import DELIVERIES_SQL
    from orderlake.operators.gold import FACT_SALES_COLUMNS, FACT_SALES_CTE
    from orderlake.operators.silver import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SILVER_CTES
    from orderlake.operators.typed_lines import typed_lines_sql

    least = lambda name, columns: (
        f"one_{name} AS (SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY {columns[0]} "
        f"ORDER BY {', '.join(f'{c} NULLS FIRST' for c in columns[1:])}) = 1)"
    )
    star = FACT_SALES_CTE.replace("JOIN customers", "JOIN one_customers").replace("JOIN products", "JOIN one_products")
    return f"""WITH cur AS ({DELIVERIES_SQL['current_order_lines']}),
{typed_lines_sql('cur')},
{SILVER_CTES},
{least('customers', CUSTOMER_COLUMNS)},
{least('products', PRODUCT_COLUMNS)},
{star}
SELECT {', '.join(FACT_SALES_COLUMNS)} FROM sales"""


# DuckDB reference for the released fact_sales.
TRUSTED_GOLD_RELEASE_SQL = _release_sql()
