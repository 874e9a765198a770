"""The retail order data of one folder, as lazily built silver and gold DataFrames.

Every attribute is a lazy DataFrame built once per instance. Only reading the fixed column
spec and finding the dimension keys with several rows, for ``sales``, run Spark actions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import gold, silver
from orderlake.operators.typed_lines import LineSpec, typed_order_lines
from orderlake.sources.tables import COLUMN_SPECS, LANDING_FILES, ORDER_LINES, read_table, spread_input


class OrderData:
    """Raw tables of a folder and the star schema derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def raw(self) -> DataFrame:
        return spread_input(read_table(self.spark, self.folder, ORDER_LINES))

    @cached_property
    def landing(self) -> DataFrame:
        return read_table(self.spark, self.folder, LANDING_FILES)

    @cached_property
    def specs(self) -> DataFrame:
        return read_table(self.spark, self.folder, COLUMN_SPECS)

    @cached_property
    def spec(self) -> LineSpec:
        return LineSpec.from_table(self.specs)

    @cached_property
    def typed(self) -> DataFrame:
        return typed_order_lines(self.raw, self.spec)

    @cached_property
    def cleaned(self) -> DataFrame:
        return silver.cleaned_lines(self.typed, self.spec.defaults)

    @cached_property
    def fact(self) -> DataFrame:
        return silver.fact_orders(self.cleaned)

    @cached_property
    def customers(self) -> DataFrame:
        return silver.dim_customers(self.cleaned)

    @cached_property
    def products(self) -> DataFrame:
        return silver.dim_products(self.cleaned)

    @cached_property
    def dates(self) -> DataFrame:
        return silver.dim_date(self.cleaned)

    def sales_of(self, lines: DataFrame) -> DataFrame:
        """fact_sales of some of the cleaned lines."""
        dimensions = silver.CUSTOMER_COLUMNS, silver.PRODUCT_COLUMNS
        return gold.sales_of_lines(lines, *(gold.rows_of_shared_keys(self.cleaned.select(*d)) for d in dimensions))

    @cached_property
    def sales(self) -> DataFrame:
        """fact_sales; order-date attributes come straight from the date (see star_join)."""
        return self.sales_of(self.cleaned)
