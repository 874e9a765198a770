"""Small hand-made inputs shared by tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.typed_lines import LineSpec

# The standard CSV layout: header, business name, type, date format, NULL default.
SPEC_ROWS = [
    (1, "Row ID", "row_id", "string", None, None),
    (2, "Order ID", "order_id", "string", None, None),
    (3, "Order Date", "order_date", "date", "M/d/yyyy", None),
    (4, "Ship Date", "ship_date", "date", "M/d/yyyy", None),
    (5, "Ship Mode", "shipping_mode", "string", None, None),
    (6, "Customer ID", "customer_id_raw", "string", None, None),
    (7, "Customer Name", "customer_name", "string", None, None),
    (8, "Segment", "customer_segment", "string", None, None),
    (9, "Country", "country", "string", None, None),
    (10, "City", "city", "string", None, "Unknown City"),
    (11, "State", "state", "string", None, None),
    (12, "Postal Code", "postal_code", "string", None, "00000"),
    (13, "Region", "region", "string", None, None),
    (14, "Product ID", "product_id_raw", "string", None, None),
    (15, "Category", "product_category", "string", None, None),
    (16, "Sub-Category", "product_sub_category", "string", None, None),
    (17, "Product Name", "product_name", "string", None, None),
    (18, "Sales", "sales_amount", "double", None, None),
    (19, "Quantity", "order_quantity", "double", None, None),
    (20, "Discount", "discount_rate", "double", None, None),
    (21, "Profit", "profit_amount", "double", None, None),
]

RAW_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
]

# Eight invented order lines: a return (-1), an unreadable quantity ('two'),
# zero sales, NULL city and postal code, a ship date before the order date,
# unreadable sales ('n/a') and a customer seen in two cities.
GOLDEN_LINES = [
    ("1", "O-1", "12/30/2019", "1/2/2020", "Standard", "C-1", "Ada Park", "Consumer", "US", "Austin", "Texas", "73301", "Central", "P-1", "Furniture", "Chairs", "Desk Chair", "100.00", "2", "0.2", "25.00"),
    ("2", "O-1", "12/30/2019", "1/2/2020", "Standard", "C-1", "Ada Park", "Consumer", "US", "Austin", "Texas", "73301", "Central", "P-2", "Technology", "Phones", "Phone Stand", "50.00", "1", "0", "-10.00"),
    ("3", "O-2", "3/7/2020", "3/7/2020", "Same Day", "C-1", "Ada Park", "Consumer", "US", "Boston", "Massachusetts", "02108", "East", "P-1", "Furniture", "Chairs", "Desk Chair", "300.00", "4", "0.1", "20.00"),
    ("4", "O-3", "6/1/2020", "6/6/2020", "Standard", "C-2", "Ben Ito", "Corporate", "US", None, "Ohio", None, "East", "P-2", "Technology", "Phones", "Phone Stand", "200.00", "1", "0", "50.00"),
    ("5", "O-4", "6/2/2020", "6/4/2020", "Standard", "C-3", "Cy Roe", "Home Office", "US", "Reno", "Nevada", "89501", "West", "P-3", "Furniture", "Chairs", "Sample Stool", "0", "1", "0", "-5.00"),
    ("6", "O-5", "6/3/2020", "6/5/2020", "Standard", "C-2", "Ben Ito", "Corporate", "US", None, "Ohio", None, "East", "P-2", "Technology", "Phones", "Phone Stand", "200.00", "-1", "0", "-50.00"),
    ("7", "O-6", "6/8/2020", "6/9/2020", "Standard", "C-3", "Cy Roe", "Home Office", "US", "Reno", "Nevada", "89501", "West", "P-1", "Furniture", "Chairs", "Desk Chair", "80.00", "two", "0", "8.00"),
    ("8", "O-7", "7/1/2020", "6/30/2020", "Standard", "C-3", "Cy Roe", "Home Office", "US", "Reno", "Nevada", "89501", "West", "P-1", "Furniture", "Chairs", "Desk Chair", "n/a", "1", "0", "3.00"),
]


def spec_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        SPEC_ROWS,
        "col_no int, source_header string, business_name string, business_type string, parse_format string, "
        "default_value string",
    )


def line_spec(spark: SparkSession) -> LineSpec:
    return LineSpec.from_table(spec_frame(spark))


def raw_lines(spark: SparkSession, rows=GOLDEN_LINES, source_file: str = "golden.csv") -> DataFrame:
    schema = "source_file string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame([(source_file, *r) for r in rows], schema)
