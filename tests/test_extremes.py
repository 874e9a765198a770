"""Absurd amounts, repeated builds and differently dealt input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.sources.catalog import Catalog

MARTS = [
    jobs.profitability_by_subcategory, jobs.customer_spend_latest_year, jobs.kpi_summary, jobs.monthly_sales_trend, jobs.margin_by_discount_rate,
    jobs.order_summary, jobs.customer_running_spend, jobs.year_over_year_category_sales, jobs.category_quarter_pivot, jobs.region_year_kpis,
]


def test_absurd_amounts_stop_nothing(spark, data_root, scratch_dir):
    """Two made-up lines of 1e15 and 1e300 leave every other group's figures as they were."""
    source = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{source}/order_lines.parquet")
    valid = lines.where("quantity = '2' AND order_date LIKE '%2024' AND product_id IS NOT NULL").orderBy("row_id").limit(1)
    for amount in ("1e15", "1e300"):
        odd = valid.withColumns({"sales": F.lit(amount), "profit": F.lit("-" + amount), "category": F.lit("Absurd"), "product_id": F.lit("ABS-1")})
        lines = lines.unionByName(odd)
    lines.write.parquet(f"{scratch_dir}/order_lines.parquet")
    for table in ("landing_files", "column_specs"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    for mart in MARTS:
        assert mart(spark, scratch_dir).toPandas().shape[0] > 0, mart.__name__
    before, after = (jobs.profitability_by_subcategory(spark, f) for f in (source, scratch_dir))
    assert before.exceptAll(after).count() == 0
    assert after.where("product_category = 'Absurd'").first().total_sales >= 1e15


def test_repeated_build_replaces_its_tables(spark, data_root, scratch_dir):
    catalog = Catalog(spark, root=scratch_dir, prefix="repeated_")
    catalog.ensure_layers()
    counts = [jobs.silver_build(spark, f"{data_root}/sf0.001", catalog).count() for _ in range(2)]
    assert counts[0] == counts[1]
    audit = catalog.read("silver", "check_filter_audit").first()
    assert audit.rows_after == counts[0] and audit.rows_before == audit.rows_after + audit.rows_removed
