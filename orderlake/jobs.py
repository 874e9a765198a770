"""Query entry points: each takes ``(spark, folder)`` and returns a lazy DataFrame.

``folder`` holds the landed Parquet tables (``order_lines``, ``landing_files``,
``column_specs``). Every query reads the whole tables; nothing is sampled,
capped or subset unless limiting is the query's purpose (top-k, sampling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import analytics, delays, deliveries, marts, quality, repairs, restatement, returns
from orderlake.operators.typed_lines import typed_order_lines as type_lines
from orderlake.orders import OrderData
from orderlake.sources.catalog import Catalog


def _stored(
    spark: SparkSession, job: str, layer: str, table: str, df: DataFrame, order: list | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Write ``df`` as ``layer.table`` and return the stored table.

    In a given ``catalog`` it replaces the table of an earlier run; without one, each run
    has a namespace of its own under the shared checkpoint folder.
    """
    stored = (catalog or Catalog.fresh(spark, job)).write(df, layer, table)
    return stored.orderBy(*order) if order else stored


def typed_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record with business names and typed dates and measures."""
    return OrderData(spark, folder).typed


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return OrderData(spark, folder).fact


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return OrderData(spark, folder).customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return OrderData(spark, folder).products


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return OrderData(spark, folder).dates.orderBy("calendar_date")


def fact_sales(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """The wide gold fact, stored as gold.fact_sales."""
    return _stored(spark, "fact-sales", "gold", "fact_sales", OrderData(spark, folder).sales, catalog=catalog)


def profitability_by_subcategory(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Stored as gold.agg_profitability_by_subcategory; presented worst margin first."""
    prof = marts.profitability(OrderData(spark, folder).sales)
    return _stored(spark, "profitability", "gold", "agg_profitability_by_subcategory", prof,
                   [F.col("profit_margin_pct").asc_nulls_first(), *marts.SUBCATEGORY], catalog=catalog)


def lowest_margin_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    return marts.lowest_margin_subcategories(marts.profitability(OrderData(spark, folder).sales))


def shipping_performance(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Stored as gold.agg_shipping_performance_by_region; presented by region, then mean days."""
    ship = marts.shipping_performance(OrderData(spark, folder).sales)
    return _stored(spark, "shipping", "gold", "agg_shipping_performance_by_region", ship,
                   [F.col("region").asc_nulls_first(), F.col("average_delivery_days").asc_nulls_first()], catalog=catalog)


def shipping_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return marts.shipping_by_region(OrderData(spark, folder).sales)


def latest_year(spark: SparkSession, folder: str) -> DataFrame:
    return marts.latest_year(OrderData(spark, folder).dates)


def _latest_year_spend(data: OrderData) -> DataFrame:
    """Spend per customer; the year is filtered before the star join."""
    latest = F.broadcast(marts.latest_year(data.dates))
    return marts.customer_spend(data.sales_of(data.cleaned.join(latest, F.year("order_date") == F.col("latest_year"), "left_semi")))


def customer_spend_latest_year(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_year_spend(OrderData(spark, folder))


def top_customers_latest_year(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Stored as gold.agg_top_customers_by_spend; presented by rank."""
    top = marts.top_customers(_latest_year_spend(OrderData(spark, folder)))
    return _stored(spark, "top-customers", "gold", "agg_top_customers_by_spend", top, ["rank"], catalog=catalog)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpi_summary(OrderData(spark, folder).sales)


# Data quality


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.filter_audit(OrderData(spark, folder).typed)


def removed_lines(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Lines the quantity rule removes, stored as the quarantine table silver.removed_lines."""
    data = OrderData(spark, folder)
    removed = quality.removed_lines(data.raw, data.spec.raw_name_of("order_quantity"))
    return _stored(spark, "removed-lines", "silver", "removed_lines", removed, catalog=catalog)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(OrderData(spark, folder).cleaned)


def duplicate_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    return quality.duplicate_row_ids(d.fact, d.sales, d.customers, d.products)


def null_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_foreign_keys(OrderData(spark, folder).fact)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw lines and of every silver and gold table."""
    d = OrderData(spark, folder)
    silver = {
        "raw_order_lines": d.raw, "fact_orders": d.fact, "dim_customers": d.customers, "dim_products": d.products,
        "dim_date": d.dates,
    }
    return quality.row_counts(silver).unionByName(quality.gold_row_counts(d.fact, d.customers, d.products, d.dates))


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    return quality.dimension_key_conflicts(d.customers, d.products)


def fact_sales_inflation_audit(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    return quality.fact_sales_inflation_audit(d.fact, d.customers, d.products)


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparseable_dates(OrderData(spark, folder).raw)


def ship_before_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ship_before_order_lines(OrderData(spark, folder).fact)


def file_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    headers = deliveries.header_validation(d.landing, d.spec.source_headers)
    return quality.file_quality_scorecard(d.raw, d.landing, headers)


# Deliveries


def header_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.header_names(OrderData(spark, folder).landing)


def header_validation(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    return deliveries.header_validation(d.landing, d.spec.source_headers)


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    return deliveries.current_order_lines(d.raw, d.landing)


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.exact_duplicate_lines(OrderData(spark, folder).raw)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    return deliveries.redelivered_files(d.raw, d.landing)


def restated_lines(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    return deliveries.restated_lines(d.raw, d.landing)


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.customer_name_variants(OrderData(spark, folder).raw)


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    d = OrderData(spark, folder)
    return deliveries.late_arriving_lines(d.typed, d.landing)


# Analytics


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_sales_trend(OrderData(spark, folder).sales)


def sales_by_region_segment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_region_segment(OrderData(spark, folder).sales)


def subcategory_margin_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.subcategory_margin_by_year(OrderData(spark, folder).sales)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_summary(OrderData(spark, folder).fact)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_rfm(OrderData(spark, folder).fact)


def customer_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_first_last_order(OrderData(spark, folder).cleaned)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_retention(OrderData(spark, folder).cleaned)


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_pair_affinity(OrderData(spark, folder).fact)


def margin_by_discount_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.margin_by_discount_rate(OrderData(spark, folder).fact)


def subcategory_margin_rank_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.subcategory_margin_rank_by_region(OrderData(spark, folder).sales)


def customer_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_running_spend(OrderData(spark, folder).fact)


def year_over_year_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.year_over_year_category_sales(OrderData(spark, folder).sales)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_per_category(OrderData(spark, folder).sales)


def ship_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ship_mode_mix(OrderData(spark, folder).sales)


def category_quarter_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_quarter_pivot(OrderData(spark, folder).sales)


def sales_rollup_geography(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_rollup_geography(OrderData(spark, folder).sales)


def weekend_weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekend_weekday_sales(OrderData(spark, folder).sales)


def region_year_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_year_kpis(OrderData(spark, folder).sales)


def delivery_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.delivery_days_histogram(OrderData(spark, folder).fact)


def shipping_by_order_week(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.shipping_by_order_week(OrderData(spark, folder).cleaned)


def bad_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines with parse or quantity failures; build silver from the accepted rest.

    Returns the stored quarantine (bronze.line_quarantine).
    """
    from orderlake.plans.layers import quarantine_then_build

    d = OrderData(spark, folder)
    catalog = Catalog.fresh(spark, "line-quarantine")
    quarantine, _ = quarantine_then_build(catalog, d.raw, d.spec)
    return quarantine


def month_close_restatement(spark: SparkSession, folder: str, close_days: int = 10) -> DataFrame:
    """Each order month's lines and sales at its close, ``close_days`` days into the next month, and now."""
    d = OrderData(spark, folder)
    return restatement.month_close_restatement(restatement.line_versions(d.raw, d.landing, d.spec), close_days)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How delivered sales become the wide fact's revenue, year by year."""
    d = OrderData(spark, folder)
    current = type_lines(deliveries.current_order_lines(d.raw, d.landing), d.spec)
    return restatement.revenue_reconciliation(d.typed, d.sales, current)


def shipping_delay_alerts(spark: SparkSession, folder: str, baseline_weeks: int = 8, min_rise: float = 1) -> DataFrame:
    """Weeks in which a region's deliveries by one ship mode were clearly slower than in those before."""
    return delays.shipping_delay_alerts(OrderData(spark, folder).cleaned, baseline_weeks, min_rise)


def returns_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Which earlier purchase each returned unit takes back, over current lines."""
    d = OrderData(spark, folder)
    return returns.returns_matching(type_lines(deliveries.current_order_lines(d.raw, d.landing), d.spec))


def repaired_order_lines(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """All lines with more of their fields read, stored as bronze.repaired_order_lines for the silver build."""
    d = OrderData(spark, folder)
    return _stored(spark, "repaired-lines", "bronze", "repaired_order_lines", repairs.repaired_order_lines(d.raw, d.spec), catalog=catalog)


def customer_history_scd2(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    from orderlake.operators.history import customer_history

    history = customer_history(OrderData(spark, folder).cleaned)
    return _stored(spark, "customer-history", "silver", "customer_history", history, catalog=catalog)


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.graph import customer_identity_resolution as resolve

    return resolve(OrderData(spark, folder).cleaned)


def approx_distinct_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.approx import approx_distinct_orders_by_month as estimate

    return estimate(OrderData(spark, folder).fact)


def approx_delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.approx import approx_delivery_days_quantiles as estimate

    return estimate(OrderData(spark, folder).fact)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.approx import top_products_by_lines

    return top_products_by_lines(OrderData(spark, folder).fact)


def stratified_line_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    from orderlake.operators.approx import stratified_line_sample as sample
    from orderlake.operators.silver import FACT_ORDER_COLUMNS

    return sample(OrderData(spark, folder).cleaned.select("region", *FACT_ORDER_COLUMNS), fraction, seed)


def _model_path(spark: SparkSession, name: str) -> str:
    from orderlake.session import scratch_path

    return scratch_path(spark, name)


def loss_line_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.learning import loss_line_classifier as classify

    scored = classify(OrderData(spark, folder).cleaned, model_path=_model_path(spark, "loss-line-classifier"))
    return _stored(spark, "loss-line-classifier", "gold", "loss_line_scores", scored)


def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.learning import delivery_days_model as predict

    predicted = predict(OrderData(spark, folder).cleaned, model_path=_model_path(spark, "delivery-days-model"))
    return _stored(spark, "delivery-days-model", "gold", "delivery_day_predictions", predicted)


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.learning import customer_kmeans_segments as segment

    return segment(OrderData(spark, folder).fact, model_path=_model_path(spark, "customer-segments"))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.forecast import monthly_sales_forecast as forecast

    return forecast(OrderData(spark, folder).cleaned)


def customer_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from orderlake.operators.forecast import customer_spend_forecast as forecast

    return forecast(OrderData(spark, folder).fact, model_path=_model_path(spark, "customer-spend-forecast"))


# Jobs that write tables. Pass a catalog to the builds to keep them: each run then
# replaces the tables of the one before. Without one, a run writes to a namespace of
# its own under the shared checkpoint folder.


def silver_build(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Write the silver star from the raw lines (standing in for bronze); return the stored fact."""
    from orderlake.plans.layers import silver_build as build

    data = OrderData(spark, folder)
    return build(catalog or Catalog.fresh(spark, "silver-build"), data.raw, data.spec).tables["fact_orders"]


def gold_build(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Write silver, then gold from the stored silver tables; return the stored fact_sales."""
    from orderlake.plans.layers import gold_build as build_gold
    from orderlake.plans.layers import silver_build as build_silver

    data = OrderData(spark, folder)
    catalog = catalog or Catalog.fresh(spark, "gold-build")
    build_silver(catalog, data.raw, data.spec)
    return build_gold(catalog).tables["fact_sales"]


def trusted_gold_release(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Publish a checked gold layer of the current lines, each counted once; return its fact_sales."""
    from orderlake.plans.release import release_gold

    d = OrderData(spark, folder)
    current = deliveries.current_order_lines(d.raw, d.landing)
    return release_gold(catalog or Catalog.fresh(spark, "gold-release"), current, d.spec)["fact_sales"]


# Incremental merges: files are replayed in arrival order, one batch per arrival year.


def silver_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed lines batch by batch into a row_id-keyed fact; return the final fact."""
    from orderlake.plans.incremental import FactMerge, replay

    data = OrderData(spark, folder)
    merger = FactMerge(Catalog.fresh(spark, "fact-upsert"), data.spec)
    replay(spark, data.raw, data.landing, "year", lambda batch: merger.merge(batch, data.landing))
    skipped = spark.createDataFrame([(merger.null_row_ids,)], "null_row_ids bigint")
    merger.catalog.write(skipped, "silver", "check_null_row_ids")
    return merger.fact()


def dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed lines batch by batch into the stored dimensions; return customers."""
    from orderlake.plans.incremental import DimensionMerge, replay

    data = OrderData(spark, folder)
    merger = DimensionMerge(Catalog.fresh(spark, "dimension-upsert"), data.spec)
    replay(spark, data.raw, data.landing, "year", merger.merge)
    return merger.customers()


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Append silver and refresh gold batch by batch; return the final profitability mart."""
    from orderlake.plans.incremental import IncrementalStar, replay

    data = OrderData(spark, folder)
    star = IncrementalStar(Catalog.fresh(spark, "gold-refresh"), data.spec)
    replay(spark, data.raw, data.landing, "year", star.add_batch)
    return star.catalog.read("gold", "agg_profitability_by_subcategory")
