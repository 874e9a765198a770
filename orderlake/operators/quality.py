"""Data-quality checks. They return DataFrames and never fail a job.

Counts that belong together are taken in one aggregate pass (``count_if``)
instead of one action per figure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.parsing import parse_number, parse_us_date
from orderlake.operators.silver import quantity_kept


def filter_audit(typed: DataFrame, quantity: str = "order_quantity") -> DataFrame:
    """Rows before, after and removed by the quantity rule, in one pass (0s on empty input)."""
    kept = F.count_if(quantity_kept(F.col(quantity)))
    return typed.agg(F.count(F.lit(1)).alias("rows_before"), kept.alias("rows_after")).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )


def quantity_reason(text: Column) -> Column:
    """Why a raw quantity fails the rule: return, zero, missing or unreadable (NULL if it passes)."""
    q = parse_number(text)
    return (
        F.when(text.isNull(), "missing")
        .when(q.isNull(), "unreadable")
        .when(q < 0, "return")
        .when(q == 0, "zero")
    )


def removed_lines(raw: DataFrame, quantity_col: str = "quantity") -> DataFrame:
    """Raw records the quantity rule removes, with the raw text and the reason."""
    reason = quantity_reason(F.col(quantity_col))
    return raw.select(
        "source_file", "row_id", "order_id", F.col(quantity_col).alias("quantity_text"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def line_quarantine(raw: DataFrame, spec, quantity: str = "order_quantity") -> DataFrame:
    """Raw records with ``reasons``: the typed fields that fail to parse and 'quantity'
    when the parsed quantity is NULL or not above 0, once each in ascending order.

    Records with an empty list are the accepted lines. One projection, no shuffle.
    """
    qty_raw = spec.raw_name_of(quantity)
    checks = {name: failed for name, failed in spec.parse_failures().items() if name != qty_raw}
    checks["quantity"] = ~quantity_kept(parse_number(F.col(qty_raw)))
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())])
    return raw.withColumn("reasons", F.filter(flagged, lambda r: r.isNotNull()))


def null_counts(cleaned: DataFrame, columns: tuple[str, ...] = ("city", "postal_code")) -> DataFrame:
    return cleaned.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])


def key_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows minus distinct key values, NULL counting as one value when present."""
    distinct = F.count_distinct(F.col(key)) + F.max(F.col(key).isNull()).cast("long")
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(distinct, F.lit(0)).alias("distinct_keys")).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        "row_count",
        "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("duplicates"),
    )


def duplicate_row_ids(fact: DataFrame, sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    checks = [
        key_duplicates(fact, "fact_orders", "row_id"),
        key_duplicates(sales, "fact_sales", "row_id"),
        key_duplicates(customers, "dim_customers", "customer_key"),
        key_duplicates(products, "dim_products", "product_key"),
    ]
    return reduce(DataFrame.unionByName, checks)


def null_foreign_keys(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count_if(F.col("customer_key").isNull()).alias("null_customer_keys"),
        F.count_if(F.col("product_key").isNull()).alias("null_product_keys"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named DataFrame."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def key_multiplicity(dim: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL key of a dimension."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("variants"))


def dimension_key_conflicts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Non-NULL keys with two or more dimension rows; these multiply lines in the star join."""
    parts = [
        key_multiplicity(dim, key).where(F.col("variants") > 1).select(
            F.lit(name).alias("dimension"), F.col(key).alias("key_value"), "variants"
        )
        for name, dim, key in (("customers", customers, "customer_key"), ("products", products, "product_key"))
    ]
    return parts[0].unionByName(parts[1])


def fact_sales_inflation_audit(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Extra star-join rows, computed from key multiplicities without building the wide fact.

    A line's fan-out is (customer rows for its key) x (product rows for its key),
    1 for a NULL or unmatched key; the date dimension has one row per key.
    """
    mc = key_multiplicity(customers, "customer_key").withColumnRenamed("variants", "_mc")
    mp = key_multiplicity(products, "product_key").withColumnRenamed("variants", "_mp")
    fan = (
        fact.select("customer_key", "product_key")
        .join(mc, "customer_key", "left")
        .join(mp, "product_key", "left")
        .select((F.coalesce(F.col("_mc"), F.lit(1)) * F.coalesce(F.col("_mp"), F.lit(1))).alias("fan_out"))
    )
    return fan.agg(
        F.count(F.lit(1)).alias("fact_orders_rows"),
        F.coalesce(F.sum("fan_out"), F.lit(0)).cast("long").alias("fact_sales_rows"),
        F.count_if(F.col("fan_out") > 1).alias("inflated_lines"),
    ).select(
        "fact_orders_rows",
        "fact_sales_rows",
        (F.col("fact_sales_rows") - F.col("fact_orders_rows")).alias("extra_rows"),
        "inflated_lines",
    )


def gold_row_counts(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame, top: int = 10) -> DataFrame:
    """Rows of the gold tables, as (table_name, row_count), without building the wide fact.

    The wide fact's size follows from key multiplicities. A mart has a row per group, and the
    groups follow from the distinct keys of the fact, each joined to its one dimension.
    """
    latest = dates.agg(F.max("year").alias("_latest"))
    recent = fact.join(F.broadcast(latest), F.year("order_date") == F.col("_latest"), "left_semi")
    subcategories = fact.select("product_key").distinct().join(products, "product_key", "left").select(
        "product_category", "product_sub_category")
    lanes = fact.select("customer_key", "shipping_mode").distinct().join(customers, "customer_key", "left").select(
        "region", "shipping_mode")
    buyers = recent.select("customer_key").distinct().join(customers, "customer_key", "left").select(
        "customer_key", "customer_name", "customer_segment", "region")
    sales = fact_sales_inflation_audit(fact, customers, products)
    return sales.select(F.lit("fact_sales").alias("table_name"), F.col("fact_sales_rows").alias("row_count")).unionByName(
        row_counts({
            "agg_profitability_by_subcategory": subcategories.distinct(),
            "agg_shipping_performance_by_region": lanes.distinct(),
            "agg_top_customers_by_spend": buyers.distinct().limit(top),
        })
    )


def unparseable_dates(raw: DataFrame, date_columns: tuple[str, ...] = ("order_date", "ship_date")) -> DataFrame:
    """One row per record and date field whose text is present but not a date."""
    fields = F.explode(
        F.array(*[F.struct(F.lit(c).alias("date_column"), F.col(c).alias("raw_text")) for c in date_columns])
    ).alias("f")
    return (
        raw.select("source_file", "row_id", fields)
        .select("source_file", "row_id", "f.date_column", "f.raw_text")
        .where(F.col("raw_text").isNotNull() & parse_us_date(F.col("raw_text")).isNull())
    )


def ship_before_order_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("ship_date") < F.col("order_date")).select(
        "row_id", "order_id", "order_date", "ship_date",
        F.datediff("ship_date", "order_date").alias("delivery_days"),
    )


def _present_not_date(column: str) -> Column:
    return F.count_if(F.col(column).isNotNull() & parse_us_date(F.col(column)).isNull())


def file_quality_scorecard(raw: DataFrame, landing: DataFrame, headers: DataFrame) -> DataFrame:
    """Per delivered file: record count and defect counts (files without records get 0s)."""
    per_file = raw.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines"),
        _present_not_date("order_date").alias("bad_order_dates"),
        _present_not_date("ship_date").alias("bad_ship_dates"),
        F.count_if(~quantity_kept(parse_number(F.col("quantity")))).alias("removed_by_quantity"),
        F.count_if(F.col("city").isNull()).alias("null_city"),
        F.count_if(F.col("postal_code").isNull()).alias("null_postal_code"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
    )
    header_ok = (
        (F.size("missing") == 0) & (F.size("extra") == 0) & (F.size("duplicated") == 0) & ~F.col("reordered")
    )
    counts = ["lines", "bad_order_dates", "bad_ship_dates", "removed_by_quantity", "null_city", "null_postal_code",
              "null_product_id"]
    return (
        landing.select("file_name", "arrived_at", "source_system")
        .join(per_file, "file_name", "left")
        .join(headers.select("file_name", header_ok.alias("header_ok")), "file_name", "left")
        .select("file_name", "arrived_at", "source_system", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
                "header_ok")
    )


def _quality_sql() -> dict[str, str]:
    from orderlake.functions.parsing import sql_parse_number, sql_parse_us_date
    from orderlake.operators.gold import with_star_sql

    qty = sql_parse_number("quantity")

    def bad_date(c: str) -> str:
        return f"({c} IS NOT NULL AND {sql_parse_us_date(c)} IS NULL)"

    def bad_number(c: str) -> str:
        return f"({c} IS NOT NULL AND {sql_parse_number(c)} IS NULL)"

    checks = [("discount", bad_number("discount")), ("order_date", bad_date("order_date")),
              ("profit", bad_number("profit")), ("quantity", f"NOT coalesce({qty} > 0, false)"),
              ("sales", bad_number("sales")), ("ship_date", bad_date("ship_date"))]
    reasons = "list_filter([" + ", ".join(f"CASE WHEN {c} THEN '{n}' END" for n, c in checks) + "], lambda x: x IS NOT NULL)"
    from orderlake.operators.deliveries import DELIVERIES_SQL

    def count_if(cond: str) -> str:
        return f"count(*) FILTER (WHERE {cond})"

    scorecard = f"""SELECT l.file_name, l.arrived_at, l.source_system, coalesce(c.lines, 0) AS lines,
  coalesce(c.bad_order_dates, 0) AS bad_order_dates, coalesce(c.bad_ship_dates, 0) AS bad_ship_dates,
  coalesce(c.removed_by_quantity, 0) AS removed_by_quantity, coalesce(c.null_city, 0) AS null_city,
  coalesce(c.null_postal_code, 0) AS null_postal_code, coalesce(c.null_product_id, 0) AS null_product_id,
  len(h.missing) = 0 AND len(h.extra) = 0 AND len(h.duplicated) = 0 AND NOT h.reordered AS header_ok
FROM landing_files l
LEFT JOIN (SELECT source_file, count(*) AS lines, {count_if(bad_date('order_date'))} AS bad_order_dates,
    {count_if(bad_date('ship_date'))} AS bad_ship_dates, {count_if(f'NOT coalesce({qty} > 0, false)')} AS removed_by_quantity,
    {count_if('city IS NULL')} AS null_city, {count_if('postal_code IS NULL')} AS null_postal_code,
    {count_if('product_id IS NULL')} AS null_product_id
  FROM order_lines GROUP BY source_file) c ON c.source_file = l.file_name
LEFT JOIN ({DELIVERIES_SQL['header_validation']}) h ON h.file_name = l.file_name"""
    spend_groups = ("(SELECT count(*) FROM (SELECT DISTINCT customer_key, customer_name, customer_segment, region "
                    "FROM sales WHERE order_year = (SELECT max(year) FROM dates)))")
    counts = [
        ("raw_order_lines", "(SELECT count(*) FROM order_lines)"),
        ("fact_orders", "(SELECT count(*) FROM fact)"),
        ("dim_customers", "(SELECT count(*) FROM customers)"),
        ("dim_products", "(SELECT count(*) FROM products)"),
        ("dim_date", "(SELECT count(*) FROM dates)"),
        ("fact_sales", "(SELECT count(*) FROM sales)"),
        ("agg_profitability_by_subcategory",
         "(SELECT count(*) FROM (SELECT DISTINCT product_category, product_sub_category FROM sales))"),
        ("agg_shipping_performance_by_region", "(SELECT count(*) FROM (SELECT DISTINCT region, shipping_mode FROM sales))"),
        ("agg_top_customers_by_spend", f"least(10, {spend_groups})"),
    ]
    row_counts_sql = " UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST({c} AS BIGINT) AS row_count" for t, c in counts)
    return {
        "table_row_counts": with_star_sql(row_counts_sql),
        "file_quality_scorecard": scorecard,
        "bad_line_quarantine": f"SELECT source_file, row_id, reasons FROM (SELECT *, {reasons} AS reasons "
        "FROM order_lines) WHERE len(reasons) > 0",
        "filter_audit": with_star_sql(
            "SELECT count(*) AS rows_before, count(*) FILTER (WHERE order_quantity > 0) AS rows_after, "
            "count(*) FILTER (WHERE NOT coalesce(order_quantity > 0, false)) AS rows_removed FROM typed"
        ),
        "removed_lines": f"""SELECT source_file, row_id, order_id, quantity AS quantity_text,
  CASE WHEN quantity IS NULL THEN 'missing' WHEN {qty} IS NULL THEN 'unreadable'
       WHEN {qty} < 0 THEN 'return' ELSE 'zero' END AS reason
FROM order_lines WHERE NOT coalesce({qty} > 0, false)""",
        "null_counts": with_star_sql(
            "SELECT count(*) FILTER (WHERE city IS NULL) AS null_city, "
            "count(*) FILTER (WHERE postal_code IS NULL) AS null_postal_code FROM cleaned"
        ),
        "duplicate_row_ids": with_star_sql(
            " UNION ALL ".join(
                f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS row_count, "
                f"count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS distinct_keys, "
                f"count(*) - count(DISTINCT {k}) - max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS duplicates "
                f"FROM {v}"
                for t, k, v in (("fact_orders", "row_id", "fact"), ("fact_sales", "row_id", "sales"),
                                ("dim_customers", "customer_key", "customers"),
                                ("dim_products", "product_key", "products"))
            )
        ),
        "null_foreign_keys": with_star_sql(
            "SELECT count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_keys, "
            "count(*) FILTER (WHERE product_key IS NULL) AS null_product_keys FROM fact"
        ),
        "dimension_key_conflicts": with_star_sql(
            "SELECT 'customers' AS dimension, customer_key AS key_value, count(*) AS variants FROM customers "
            "WHERE customer_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1 UNION ALL "
            "SELECT 'products', product_key, count(*) FROM products WHERE product_key IS NOT NULL "
            "GROUP BY ALL HAVING count(*) > 1"
        ),
        "fact_sales_inflation_audit": with_star_sql(
            """SELECT (SELECT count(*) FROM fact) AS fact_orders_rows, (SELECT count(*) FROM sales) AS fact_sales_rows,
  (SELECT count(*) FROM sales) - (SELECT count(*) FROM fact) AS extra_rows,
  (SELECT count(*) FROM fact f
     WHERE coalesce((SELECT count(*) FROM customers c WHERE c.customer_key = f.customer_key), 1)
         * coalesce(nullif((SELECT count(*) FROM products p WHERE p.product_key = f.product_key), 0), 1) > 1
  ) AS inflated_lines"""
        ),
        "unparseable_dates": f"""SELECT source_file, row_id, 'order_date' AS date_column, order_date AS raw_text
FROM order_lines WHERE {bad_date('order_date')}
UNION ALL SELECT source_file, row_id, 'ship_date', ship_date FROM order_lines WHERE {bad_date('ship_date')}""",
        "ship_before_order_lines": with_star_sql(
            "SELECT row_id, order_id, order_date, ship_date, "
            "CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS delivery_days "
            "FROM fact WHERE ship_date < order_date"
        ),
    }


# DuckDB reference queries for the quality checks, by query name.
QUALITY_SQL = _quality_sql()
