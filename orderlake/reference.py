"""All DuckDB reference queries by query name (each lives beside its operator)."""

from __future__ import annotations

from orderlake.operators.analytics import ANALYTICS_SQL
from orderlake.operators.approx import APPROX_TOP_PRODUCTS_TAIL
from orderlake.operators.delays import SHIPPING_DELAY_ALERTS_SQL
from orderlake.operators.deliveries import DELIVERIES_SQL
from orderlake.operators.gold import FACT_SALES_SQL, with_star_sql
from orderlake.operators.graph import CUSTOMER_IDENTITY_RESOLUTION_CTES, CUSTOMER_IDENTITY_RESOLUTION_TAIL
from orderlake.operators.history import CUSTOMER_HISTORY_SCD2_TAIL
from orderlake.operators.marts import MART_SQL
from orderlake.operators.quality import QUALITY_SQL
from orderlake.operators.repairs import REPAIRED_ORDER_LINES_SQL
from orderlake.operators.restatement import RESTATEMENT_SQL
from orderlake.operators.silver import DIM_CUSTOMERS_SQL, DIM_DATE_SQL, DIM_PRODUCTS_SQL, FACT_ORDERS_SQL
from orderlake.operators.typed_lines import TYPED_ORDER_LINES_SQL
from orderlake.plans.incremental import MERGE_SQL
from orderlake.plans.release import TRUSTED_GOLD_RELEASE_SQL
from orderlake.streaming.customer_spend import STREAMING_CUSTOMER_SPEND_SQL
from orderlake.streaming.intake import STREAMING_SQL

REFERENCE_SQL: dict[str, str] = {
    "typed_order_lines": TYPED_ORDER_LINES_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "silver_build": FACT_ORDERS_SQL,
    "gold_build": FACT_SALES_SQL,
    "trusted_gold_release": TRUSTED_GOLD_RELEASE_SQL,
    **MART_SQL,
    **QUALITY_SQL,
    **ANALYTICS_SQL,
    **DELIVERIES_SQL,
    **MERGE_SQL,
    **STREAMING_SQL,
    "streaming_customer_spend": STREAMING_CUSTOMER_SPEND_SQL,
    **RESTATEMENT_SQL,
    "repaired_order_lines": REPAIRED_ORDER_LINES_SQL,
    "shipping_delay_alerts": SHIPPING_DELAY_ALERTS_SQL,
    "customer_history_scd2": with_star_sql(CUSTOMER_HISTORY_SCD2_TAIL),
    "approx_top_products": with_star_sql(APPROX_TOP_PRODUCTS_TAIL),
    "customer_identity_resolution": with_star_sql(
        CUSTOMER_IDENTITY_RESOLUTION_TAIL, recursive_ctes=CUSTOMER_IDENTITY_RESOLUTION_CTES
    ),
}
