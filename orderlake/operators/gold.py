"""Gold layer: the star join into the wide sales fact, and its row metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import calendar_columns
from orderlake.functions.keys import content_hash
from orderlake.functions.money import discounted, line_margin_pct
from orderlake.session import materialize

# Up to so many rows (a few hundred MB) are sent to every executor rather than moving all lines.
BROADCAST_ROWS = 1_000_000

FACT_SALES_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "order_year",
    "order_quarter",
    "order_month_number",
    "order_month_name",
    "customer_key",
    "customer_name",
    "customer_segment",
    "city",
    "state",
    "region",
    "country",
    "product_key",
    "product_name",
    "product_category",
    "product_sub_category",
    "shipping_mode",
    "order_quantity",
    "sales_amount",
    "discount_rate",
    "discounted_sales_amount",
    "profit_amount",
    "profit_margin_pct",
    "delivery_days",
]

_ORDER_DATE_ROLE = {"year": "order_year", "quarter": "order_quarter", "month_number": "order_month_number",
                    "month_name": "order_month_name"}


def date_role(dates: DataFrame, key: str = "order_date_key") -> DataFrame:
    """Date-dimension attributes renamed for the order-date role of the fact."""
    return dates.select(F.col("date_key").alias(key), *[F.col(a).alias(r) for a, r in _ORDER_DATE_ROLE.items()])


def star_join(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Left-join the fact to its customer, product and order-date dimensions.

    A key with several dimension rows multiplies the line; a NULL or unknown key
    gets NULL attributes. No strategy is forced: the dimensions grow with the data,
    so Spark (with AQE's runtime sizes) picks broadcast or sort-merge per join.

    ``dates=None`` derives the order-date attributes from ``order_date`` itself.
    That equals the join whenever the date dimension was built from the same
    lines (every non-NULL order date is in it exactly once) and saves a join.
    """
    joined = fact.join(customers.drop("customer_id_raw"), "customer_key", "left").join(
        products.drop("product_id_raw"), "product_key", "left"
    )
    if dates is None:
        cal = calendar_columns(F.col("order_date"))
        return joined.withColumns({r: cal[a] for a, r in _ORDER_DATE_ROLE.items()})
    return joined.join(date_role(dates), "order_date_key", "left")


def with_line_metrics(df: DataFrame) -> DataFrame:
    """Delivery days, discounted sales and line margin, exact on decimal values."""
    return df.withColumns(
        {
            "delivery_days": F.datediff(F.col("ship_date"), F.col("order_date")),
            "discounted_sales_amount": discounted(F.col("sales_amount"), F.col("discount_rate")),
            "profit_margin_pct": line_margin_pct(F.col("profit_amount"), F.col("sales_amount")),
        }
    )


def fact_sales(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """The wide gold fact: one row per fact line and matching dimension combination."""
    return with_line_metrics(star_join(fact, customers, products, dates)).select(*FACT_SALES_COLUMNS)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """A stored table, to be sent to every executor in joins if it has up to ``BROADCAST_ROWS`` rows."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def rows_of_shared_keys(rows: DataFrame) -> DataFrame:
    """The distinct rows whose key, their first column, has further distinct rows; those of NULL keys are left out.

    ``rows`` may be a dimension or the lines it is made from. The keys are found by the least
    and the greatest 64-bit hash of their rows, so that only hashes move; then their rows are fetched.
    """
    key, *attributes = rows.columns
    keyed = rows.where(F.col(key).isNotNull()).withColumn("_key", F.xxhash64(key))
    hashes = keyed.select("_key", content_hash(attributes).alias("_row"))
    several = hashes.groupBy("_key").agg(F.min("_row").alias("_low"), F.max("_row").alias("_high")).where("_low < _high")
    keys = materialize(several.select("_key"), "several-rows")
    found = keyed.join(broadcast_if_small(keys), "_key", "left_semi").select(*rows.columns).distinct()
    # Two keys can have one hash, so the rows are counted by the key itself.
    return found.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(key))).where("_rows > 1").drop("_rows")


def sales_of_lines(cleaned: DataFrame, *shared: DataFrame) -> DataFrame:
    """The wide gold fact from cleaned lines, equal to joining them to their dimensions.

    A line carries its own attributes, which are its key's dimension row unless the key has
    several. So only those keys' rows, ``shared`` (see :func:`rows_of_shared_keys`), are joined.
    They are few and are stored first, which lets the lines stay where they are; if there are
    more than ``BROADCAST_ROWS``, Spark picks the join.
    """
    lines = cleaned
    for rows in shared:
        key, *attributes = rows.columns
        stored = materialize(rows, "shared-keys")
        others = broadcast_if_small(stored).select(key, F.lit(True).alias("_shared"), *[F.col(a).alias(f"_{a}") for a in attributes])
        own = F.col("_shared").isNull() & F.col(key).isNotNull()
        lines = lines.join(others, key, "left").withColumns(
            {a: F.when(own, F.col(a)).otherwise(F.col(f"_{a}")) for a in attributes}
        ).drop("_shared", *[f"_{a}" for a in attributes])
    cal = calendar_columns(F.col("order_date"))
    return with_line_metrics(lines.withColumns({r: cal[a] for a, r in _ORDER_DATE_ROLE.items()})).select(*FACT_SALES_COLUMNS)


def _fact_sales_cte() -> str:
    from orderlake.functions.money import sql_rounded_quotient, sql_round_money

    margin = sql_rounded_quotient("f.profit_dec * 100", "f.sales_dec", 2)
    return f"""sales AS (
  SELECT f.row_id, f.order_id, f.order_date, f.ship_date,
    d.year AS order_year, d.quarter AS order_quarter, d.month_number AS order_month_number,
    d.month_name AS order_month_name, f.customer_key, c.customer_name, c.customer_segment, c.city, c.state,
    c.region, c.country, f.product_key, p.product_name, p.product_category, p.product_sub_category,
    f.shipping_mode, f.order_quantity, f.sales_amount, f.discount_rate,
    {sql_round_money('f.sales_dec * (1 - f.discount_dec)')} AS discounted_sales_amount,
    f.profit_amount,
    CASE WHEN f.sales_dec IS NULL OR f.sales_dec = 0 THEN 0.0 ELSE {margin} END AS profit_margin_pct,
    CAST(date_diff('day', f.order_date, f.ship_date) AS INTEGER) AS delivery_days,
    f.sales_dec, f.profit_dec
  FROM cleaned f
  LEFT JOIN customers c ON f.customer_key = c.customer_key
  LEFT JOIN products p ON f.product_key = p.product_key
  LEFT JOIN dates d ON f.order_date_key = d.date_key)"""


# DuckDB reference for the star join, as a CTE ``sales`` after the silver CTEs;
# it also carries the exact decimal measures ``sales_dec`` and ``profit_dec``.
FACT_SALES_CTE = _fact_sales_cte()


def with_star_sql(select: str, recursive_ctes: str | None = None) -> str:
    """A DuckDB query over ``order_lines`` with the typed, silver and star CTEs in scope."""
    from orderlake.operators.silver import SILVER_CTES
    from orderlake.operators.typed_lines import TYPED_LINES_CTE

    if recursive_ctes:
        return f"WITH RECURSIVE {TYPED_LINES_CTE},\n{SILVER_CTES},\n{FACT_SALES_CTE},\n{recursive_ctes}\n{select}"
    return f"WITH {TYPED_LINES_CTE},\n{SILVER_CTES},\n{FACT_SALES_CTE}\n{select}"


FACT_SALES_SQL = with_star_sql(f"SELECT {', '.join(FACT_SALES_COLUMNS)} FROM sales")
