"""Raw order lines -> business names and types, driven by the column spec."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.parsing import US_DATE_FORMAT, parse_number, parse_us_date

# The column spec is a fixed list of CSV columns; anything much larger is not a spec.
MAX_SPEC_COLUMNS = 1000


def raw_column_name(source_header: str) -> str:
    """Column name of a CSV header in the raw order-line table ('Sub-Category' -> 'sub_category')."""
    return re.sub(r"[^0-9a-z]+", "_", source_header.lower()).strip("_")


@dataclass(frozen=True)
class ColumnSpec:
    col_no: int
    source_header: str
    business_name: str
    business_type: str
    parse_format: str | None
    default_value: str | None

    @property
    def raw_name(self) -> str:
        return raw_column_name(self.source_header)


@dataclass(frozen=True)
class LineSpec:
    """The standard CSV layout: columns in standard order with business names and types."""

    columns: tuple[ColumnSpec, ...]

    @classmethod
    def from_table(cls, specs: DataFrame) -> "LineSpec":
        """Read the (small, fixed) column spec table once on the driver."""
        rows = specs.orderBy("col_no").limit(MAX_SPEC_COLUMNS + 1).collect()
        if len(rows) > MAX_SPEC_COLUMNS:
            raise ValueError(f"column spec has more than {MAX_SPEC_COLUMNS} rows")
        return cls(
            tuple(
                ColumnSpec(
                    int(r["col_no"]),
                    r["source_header"],
                    r["business_name"],
                    r["business_type"],
                    r["parse_format"],
                    r["default_value"],
                )
                for r in rows
            )
        )

    @property
    def raw_names(self) -> list[str]:
        return [c.raw_name for c in self.columns]

    @property
    def business_names(self) -> list[str]:
        return [c.business_name for c in self.columns]

    def business_name(self, raw_name: str) -> str:
        return {c.raw_name: c.business_name for c in self.columns}[raw_name]

    def raw_name_of(self, business_name: str) -> str:
        return {c.business_name: c.raw_name for c in self.columns}[business_name]

    @property
    def source_headers(self) -> list[str]:
        """CSV headers in standard (col_no) order."""
        return [c.source_header for c in self.columns]

    def parse_failures(self) -> dict[str, Column]:
        """Per typed raw field: true when its text is present but does not parse."""
        return {
            c.raw_name: F.col(c.raw_name).isNotNull() & self.typed(c, F.col(c.raw_name)).isNull()
            for c in self.columns
            if c.business_type != "string"
        }

    @property
    def defaults(self) -> dict[str, str]:
        """Business column -> value that replaces NULL (city, postal code)."""
        return {c.business_name: c.default_value for c in self.columns if c.default_value is not None}

    def typed(self, c: ColumnSpec, raw: Column) -> Column:
        if c.business_type == "date":
            return parse_us_date(raw, c.parse_format or US_DATE_FORMAT)
        if c.business_type == "double":
            return parse_number(raw)
        if c.business_type == "string":
            return raw
        raise ValueError(f"unknown business type {c.business_type!r} for {c.source_header!r}")


def typed_order_lines(raw: DataFrame, spec: LineSpec, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Rename every field to its business name and type dates and measures.

    Text columns stay byte-for-byte; unreadable dates and numbers become NULL.
    A pure projection: no row is dropped and nothing is shuffled. A spec column
    missing from ``raw`` raises at once, naming it.
    """
    missing = [n for n in spec.raw_names if n not in raw.columns]
    if missing:
        raise ValueError(f"raw lines lack spec columns: {missing}")
    return raw.select(
        *[F.col(k) for k in keep],
        *[spec.typed(c, F.col(c.raw_name)).alias(c.business_name) for c in spec.columns],
    )


def typed_lines_sql(source: str = "order_lines") -> str:
    """DuckDB CTE ``typed`` over a relation with the raw order-line columns."""
    from orderlake.functions.parsing import sql_number_body, sql_parse_number, sql_parse_us_date

    return f"""typed AS (
  SELECT source_file, row_id, order_id,
    {sql_parse_us_date('order_date')} AS order_date,
    {sql_parse_us_date('ship_date')} AS ship_date,
    ship_mode AS shipping_mode, customer_id AS customer_id_raw, customer_name,
    segment AS customer_segment, country, city, state, postal_code, region,
    product_id AS product_id_raw, category AS product_category,
    sub_category AS product_sub_category, product_name,
    {sql_parse_number('sales')} AS sales_amount,
    {sql_parse_number('quantity')} AS order_quantity,
    {sql_parse_number('discount')} AS discount_rate,
    {sql_parse_number('profit')} AS profit_amount,
    TRY_CAST({sql_number_body('sales')} AS DECIMAL(18,4)) AS sales_dec,
    TRY_CAST({sql_number_body('profit')} AS DECIMAL(18,4)) AS profit_dec,
    TRY_CAST({sql_number_body('discount')} AS DECIMAL(18,4)) AS discount_dec
  FROM {source})"""


# DuckDB reference for typed_order_lines, as a CTE named ``typed``.
TYPED_LINES_CTE = typed_lines_sql()
TYPED_ORDER_LINES_SQL = f"WITH {TYPED_LINES_CTE}\nSELECT * EXCLUDE (sales_dec, profit_dec, discount_dec) FROM typed"
