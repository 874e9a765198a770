"""Silver layer: valid lines, surrogate keys, the order-line fact and its dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.calendar import calendar_columns
from orderlake.functions.keys import date_key, hash_key, text_key

FACT_ORDER_COLUMNS = [
    "row_id",
    "order_id",
    "order_date_key",
    "ship_date_key",
    "customer_key",
    "product_key",
    "shipping_mode",
    "order_quantity",
    "sales_amount",
    "discount_rate",
    "profit_amount",
    "order_date",
    "ship_date",
]
CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_id_raw",
    "customer_name",
    "customer_segment",
    "city",
    "state",
    "region",
    "country",
    "postal_code",
]
PRODUCT_COLUMNS = ["product_key", "product_id_raw", "product_name", "product_category", "product_sub_category"]
DATE_COLUMNS = [
    "calendar_date",
    "date_key",
    "year",
    "quarter",
    "month_number",
    "month_name",
    "week_of_year",
    "day_of_month",
    "day_name",
    "is_weekend",
]
CUSTOMER_KEY_PARTS = ("customer_name", "city", "postal_code")


def quantity_kept(quantity: Column) -> Column:
    """The silver quantity rule: a line is kept when its parsed quantity is above 0.

    Returns, zero, NULL and unreadable quantities all fail (NULL > 0 is not true).
    """
    return F.coalesce(quantity > 0, F.lit(False))


def keep_positive(df: DataFrame, column: str = "order_quantity") -> DataFrame:
    return df.filter(quantity_kept(F.col(column)))


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULL by a default per column; blank-only text is left alone."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def with_keys(df: DataFrame, customer_parts: tuple[str, ...] = CUSTOMER_KEY_PARTS) -> DataFrame:
    """Add hashed customer and product keys and integer date keys."""
    return df.withColumns(
        {
            "customer_key": hash_key(*[F.col(c) for c in customer_parts]),
            "product_key": text_key(F.col("product_id_raw")),
            "order_date_key": date_key(F.col("order_date")),
            "ship_date_key": date_key(F.col("ship_date")),
        }
    )


def cleaned_lines(typed: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Typed lines that pass the quantity rule, with defaults filled and keys added.

    All typed columns are kept, so the fact and every dimension can be cut
    from this one projection (one scan when it is persisted or stored).
    """
    return with_keys(fill_defaults(keep_positive(typed), defaults))


def fact_orders(cleaned: DataFrame) -> DataFrame:
    """The order-line fact; repeats are kept."""
    return cleaned.select(*FACT_ORDER_COLUMNS)


def distinct_tuples(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct attribute tuples (NULL equals NULL), pre-aggregated map-side before the shuffle."""
    return df.select(*columns).distinct()


class DimensionKeyConflict(ValueError):
    """A surrogate key maps to more than one attribute tuple."""


def build_dimension(df: DataFrame, columns: list[str], on_conflict: str = "keep") -> DataFrame:
    """Distinct attribute tuples keyed by ``columns[0]``.

    ``keep`` (default) keeps every distinct tuple, so a key can have several rows;
    ``first`` keeps, per non-NULL key, the smallest tuple (a partial ``min`` over a
    struct, not a sort); ``error`` raises :class:`DimensionKeyConflict` when any
    non-NULL key has two tuples (this runs one aggregate).
    """
    tuples = distinct_tuples(df, columns)
    key, attrs = columns[0], columns[1:]
    if on_conflict == "keep":
        return tuples
    if on_conflict == "first":
        keyed = tuples.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*attrs)).alias("_t"))
        first = keyed.select(key, *[F.col(f"_t.{a}").alias(a) for a in attrs])
        return first.unionByName(tuples.where(F.col(key).isNull()))
    if on_conflict == "error":
        conflicts = tuples.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").limit(5).collect()
        if conflicts:
            raise DimensionKeyConflict(f"{key} values with several rows: {[r[0] for r in conflicts]}")
        return tuples
    raise ValueError(f"on_conflict must be keep, first or error, not {on_conflict!r}")


def dim_customers(cleaned: DataFrame, on_conflict: str = "keep") -> DataFrame:
    return build_dimension(cleaned, CUSTOMER_COLUMNS, on_conflict)


def dim_products(cleaned: DataFrame, on_conflict: str = "keep") -> DataFrame:
    return build_dimension(cleaned, PRODUCT_COLUMNS, on_conflict)


def observed_dates(cleaned: DataFrame, columns: tuple[str, ...] = ("order_date", "ship_date")) -> DataFrame:
    """Distinct non-NULL dates among the given columns, in a single scan."""
    day = F.explode(F.array(*[F.col(c) for c in columns])).alias("calendar_date")
    return cleaned.select(day).where(F.col("calendar_date").isNotNull()).distinct()


def dim_date(cleaned: DataFrame) -> DataFrame:
    """Calendar attributes of every observed order or ship date (not a gap-free calendar)."""
    dates = observed_dates(cleaned)
    return dates.select("calendar_date", *[v.alias(k) for k, v in calendar_columns(F.col("calendar_date")).items()])


# DuckDB reference for the silver layer, as CTEs ``cleaned``, ``fact``,
# ``customers``, ``products`` and ``dates`` after ``typed``.
SILVER_CTES = """cleaned AS (
  SELECT * EXCLUDE (city, postal_code),
    coalesce(city, 'Unknown City') AS city,
    coalesce(postal_code, '00000') AS postal_code,
    sha256(concat_ws('|', customer_name, coalesce(city, 'Unknown City'), coalesce(postal_code, '00000'))) AS customer_key,
    sha256(product_id_raw) AS product_key,
    CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key,
    CAST(year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date) AS INTEGER) AS ship_date_key
  FROM typed WHERE order_quantity > 0),
fact AS (
  SELECT row_id, order_id, order_date_key, ship_date_key, customer_key, product_key, shipping_mode,
    order_quantity, sales_amount, discount_rate, profit_amount, order_date, ship_date
  FROM cleaned),
customers AS (
  SELECT DISTINCT customer_key, customer_id_raw, customer_name, customer_segment, city, state, region,
    country, postal_code FROM cleaned),
products AS (
  SELECT DISTINCT product_key, product_id_raw, product_name, product_category, product_sub_category
  FROM cleaned),
dates AS (
  SELECT calendar_date,
    CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS INTEGER) AS date_key,
    CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
    CAST(month(calendar_date) AS INTEGER) AS month_number, monthname(calendar_date) AS month_name,
    CAST(weekofyear(calendar_date) AS INTEGER) AS week_of_year,
    CAST(day(calendar_date) AS INTEGER) AS day_of_month, dayname(calendar_date) AS day_name,
    isodow(calendar_date) >= 6 AS is_weekend
  FROM (SELECT order_date AS calendar_date FROM cleaned UNION SELECT ship_date FROM cleaned)
  WHERE calendar_date IS NOT NULL)"""


def _with_silver(select: str) -> str:
    from orderlake.operators.typed_lines import TYPED_LINES_CTE

    return f"WITH {TYPED_LINES_CTE},\n{SILVER_CTES}\n{select}"


FACT_ORDERS_SQL = _with_silver("SELECT * FROM fact")
DIM_CUSTOMERS_SQL = _with_silver("SELECT * FROM customers")
DIM_PRODUCTS_SQL = _with_silver("SELECT * FROM products")
DIM_DATE_SQL = _with_silver("SELECT * FROM dates")
