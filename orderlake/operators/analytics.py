"""Business analytics over the silver fact and the wide sales fact.

Aggregates are exact decimal sums rounded half away from zero; grouping keeps
NULL as its own group and compares text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import week_start
from orderlake.functions.money import (
    add_totals, as_total, exact_mean, exact_sum, has_value, negated, percent, rounded_quotient, round_to_double, sum_totals,
    to_double,
)


def _rounded_sum(column: str) -> F.Column:
    return round_to_double(exact_sum(F.col(column)), 2)


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_year", "order_month_number").agg(
        _rounded_sum("sales_amount").alias("total_sales"),
        _rounded_sum("profit_amount").alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def sales_by_region_segment(sales: DataFrame) -> DataFrame:
    return sales.groupBy("region", "customer_segment").agg(
        _rounded_sum("sales_amount").alias("total_sales"),
        _rounded_sum("profit_amount").alias("total_profit"),
        F.count_distinct("customer_key").alias("distinct_customers"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def margin_table(df: DataFrame, by: list[str]) -> DataFrame:
    """Unrounded sales and profit sums and margin of sums per group."""
    return df.groupBy(*by).agg(
        exact_sum(F.col("sales_amount")).alias("_s"), exact_sum(F.col("profit_amount")).alias("_p")
    ).select(
        *by,
        to_double(F.col("_s")).alias("total_sales"),
        to_double(F.col("_p")).alias("total_profit"),
        percent(F.col("_p"), F.col("_s")).alias("profit_margin_pct"),
    )


def subcategory_margin_by_year(sales: DataFrame) -> DataFrame:
    return margin_table(sales, ["order_year", "product_category", "product_sub_category"])


def margin_by_discount_rate(fact: DataFrame) -> DataFrame:
    return fact.groupBy("discount_rate").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum(F.col("sales_amount")).alias("_s"),
        exact_sum(F.col("profit_amount")).alias("_p"),
    ).select(
        "discount_rate", "lines",
        to_double(F.col("_s")).alias("total_sales"),
        to_double(F.col("_p")).alias("total_profit"),
        percent(F.col("_p"), F.col("_s")).alias("profit_margin_pct"),
    )


def subcategory_margin_rank_by_region(sales: DataFrame) -> DataFrame:
    """Margin per (region, sub-category), ranked worst first within the region; NULL margins last.

    ``rank()`` over ascending margin with NULLs last gives exactly 1 + the number of
    strictly lower non-NULL margins, and 1 + the non-NULL count for every NULL.
    """
    table = margin_table(sales, ["region", "product_category", "product_sub_category"])
    by_region = Window.partitionBy("region").orderBy(F.col("profit_margin_pct").asc_nulls_last())
    return table.withColumn("margin_rank", F.rank().over(by_region).cast("int"))


def order_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_quantity").alias("total_quantity"),
        _rounded_sum("sales_amount").alias("total_sales"),
        _rounded_sum("profit_amount").alias("total_profit"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("last_ship_date"),
    )


def customer_rfm(fact: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency (days to ``as_of``), frequency (orders) and monetary value per customer key.

    Without ``as_of`` the reference day is the latest order date of the fact,
    joined in as a one-row broadcast rather than collected to the driver.
    """
    per_customer = fact.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        _rounded_sum("sales_amount").alias("monetary"),
    )
    if as_of is None:
        ref = fact.agg(F.max("order_date").alias("_as_of")).withColumn("_one", F.lit(1))
        per_customer = per_customer.withColumn("_one", F.lit(1)).join(F.broadcast(ref), "_one")
    else:
        per_customer = per_customer.withColumn("_as_of", F.lit(as_of).cast("date"))
    return per_customer.select(
        "customer_key", "last_order_date", F.datediff("_as_of", "last_order_date").alias("recency_days"),
        "frequency", "monetary",
    )


def customer_first_last_order(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("customer_id_raw").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("customer_key").alias("customer_keys"),
    )


def cohort_retention(cleaned: DataFrame) -> DataFrame:
    """Active customers per first-order month cohort and months since.

    Lines are first reduced to distinct (customer, month) pairs; the cohort is the
    customer's earliest month, found with a window over that small per-customer set.
    """
    months = (
        cleaned.where(F.col("customer_id_raw").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id_raw", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = Window.partitionBy("customer_id_raw")
    active = months.withColumn("cohort_month", F.min("month").over(first)).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    sizes = active.where(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_customers", "cohort_size")


def product_pair_affinity(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products bought in the same orders, with co-occurrence and single counts.

    Pairs are generated per order from its distinct products (a self-join on
    order_id), so the work is the sum of squared basket sizes, not all pairs of
    products. A pair can only reach ``min_orders`` if each of its products does,
    so rarer products are dropped before pairing (exact pruning). Pair counts are
    partially aggregated before their shuffle.
    """
    baskets = fact.where(F.col("order_id").isNotNull() & F.col("product_key").isNotNull()).select(
        "order_id", "product_key"
    ).distinct()
    singles = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    frequent = baskets.join(singles.where(F.col("orders") >= min_orders).select("product_key"), "product_key", "left_semi")
    a = frequent.select("order_id", F.col("product_key").alias("product_key_a"))
    b = frequent.select("order_id", F.col("product_key").alias("product_key_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_key_a") < F.col("product_key_b"))
        .groupBy("product_key_a", "product_key_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    sa = singles.select(F.col("product_key").alias("product_key_a"), F.col("orders").alias("orders_a"))
    sb = singles.select(F.col("product_key").alias("product_key_b"), F.col("orders").alias("orders_b"))
    return pairs.join(sa, "product_key_a").join(sb, "product_key_b").select(
        "product_key_a", "product_key_b", "orders_together", "orders_a", "orders_b"
    )


def customer_running_spend(fact: DataFrame) -> DataFrame:
    """Cumulative exact sales per customer key in (order_date, row_id) order, ties sharing a value.

    A whole customer in one ordered window would put a hot account into one
    task. The scan is split by customer-day instead: a window inside each
    (customer, day) gives the running sum within the day, and a window over
    per-day totals (one row per calendar day of a customer) gives the offset
    of all earlier days. NULL order dates form the first "day".
    """
    lines = fact.select(
        "customer_key", "row_id", "order_date", "sales_amount",
        as_total(F.col("sales_amount")).alias("_s"),
    )
    in_day = (
        Window.partitionBy("customer_key", "order_date")
        .orderBy(F.col("row_id").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lines = lines.withColumn("_in_day", sum_totals(F.col("_s"), in_day))
    days = lines.groupBy("customer_key", "order_date").agg(sum_totals(F.col("_s")).alias("_day_total"))
    earlier = (
        Window.partitionBy("customer_key")
        .orderBy(F.col("order_date").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = days.withColumn("_before", sum_totals(F.col("_day_total"), earlier)).drop("_day_total")
    same_day = [lines["customer_key"].eqNullSafe(days["customer_key"]), lines["order_date"].eqNullSafe(days["order_date"])]
    joined = lines.join(days, same_day).drop(days["customer_key"]).drop(days["order_date"])
    running = add_totals(F.col("_before"), F.col("_in_day"))
    return joined.select(
        "customer_key", "row_id", "order_date", "sales_amount", to_double(running).alias("running_sales")
    )


def year_over_year_category_sales(sales: DataFrame) -> DataFrame:
    """Sales per category and year with the previous calendar year's sales (by value, not by row)."""
    yearly = (
        sales.where(F.col("order_year").isNotNull())
        .groupBy("product_category", "order_year")
        .agg(exact_sum(F.col("sales_amount")).alias("_s"))
    )
    prior = yearly.select(
        F.col("product_category").alias("_cat"), (F.col("order_year") + 1).alias("_year"), F.col("_s").alias("_prior")
    )
    joined = yearly.join(
        prior,
        F.col("product_category").eqNullSafe(F.col("_cat")) & (F.col("order_year") == F.col("_year")),
        "left",
    )
    change = add_totals(F.col("_s"), negated(F.col("_prior")))
    return joined.select(
        "product_category", "order_year",
        to_double(F.col("_s")).alias("total_sales"),
        to_double(F.col("_prior")).alias("prior_year_sales"),
        F.when(has_value(F.col("_s")), percent(change, F.col("_prior"))).alias("yoy_change_pct"),
    )


def top_products_per_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k most profitable products of each category, ranked without ties."""
    totals = (
        sales.where(F.col("product_key").isNotNull())
        .groupBy("product_category", "product_key")
        .agg(exact_sum(F.col("profit_amount")).alias("_p"))
    )
    w = Window.partitionBy("product_category").orderBy(to_double(F.col("_p")).desc_nulls_last(), F.col("product_key"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("product_category", "rank", "product_key", to_double(F.col("_p")).alias("total_profit"))
    )


def ship_mode_mix(sales: DataFrame) -> DataFrame:
    pairs = sales.groupBy("region", "shipping_mode").agg(F.count(F.lit(1)).alias("lines"))
    region_total = F.sum("lines").over(Window.partitionBy("region"))
    return pairs.select(
        "region", "shipping_mode", "lines", rounded_quotient(F.col("lines") * 100, region_total, 2).alias("share_pct")
    )


def category_quarter_pivot(sales: DataFrame) -> DataFrame:
    """Sales per category and year, one column per quarter (a fixed pivot, so no value scan)."""
    pivot = (
        sales.where(F.col("order_year").isNotNull())
        .groupBy("product_category", "order_year")
        .pivot("order_quarter", [1, 2, 3, 4])
        .agg(exact_sum(F.col("sales_amount")))
    )
    return pivot.select(
        "product_category", "order_year",
        *[round_to_double(F.col(str(q)), 2).alias(f"q{q}_sales") for q in (1, 2, 3, 4)],
    )


def sales_rollup_geography(sales: DataFrame) -> DataFrame:
    """City, state, region and grand-total rows in one ``rollup`` pass; the level comes
    from ``grouping_id`` so a NULL in the data is not mistaken for a rolled-up NULL."""
    levels = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").when(
        F.col("_gid") == 3, "region").otherwise("total")
    return (
        sales.rollup("region", "state", "city")
        .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("lines"), _rounded_sum("sales_amount").alias("total_sales"))
        .select(levels.alias("level"), "region", "state", "city", "lines", "total_sales")
    )


def weekend_weekday_sales(sales: DataFrame) -> DataFrame:
    """Sales by weekend flag of the order date (dayofweek Sunday=1, Saturday=7)."""
    flagged = sales.withColumn("is_weekend", F.dayofweek("order_date").isin(1, 7))
    return flagged.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("lines"),
        _rounded_sum("sales_amount").alias("total_sales"),
        exact_mean(F.col("sales_amount"), 2).alias("avg_line_sales"),
    )


def region_year_kpis(sales: DataFrame) -> DataFrame:
    return sales.groupBy("region", "order_year").agg(
        exact_sum(F.col("sales_amount")).alias("_s"),
        exact_sum(F.col("profit_amount")).alias("_p"),
        F.count_distinct("order_id").alias("distinct_orders"),
        exact_mean(F.col("delivery_days"), 1, integral=True).alias("avg_delivery_days"),
    ).select(
        "region", "order_year",
        round_to_double(F.col("_s"), 2).alias("total_revenue"),
        round_to_double(F.col("_p"), 2).alias("total_profit"),
        percent(F.col("_p"), F.col("_s")).alias("profit_margin_pct"),
        "distinct_orders", "avg_delivery_days",
    )


def with_delivery_days(fact: DataFrame) -> DataFrame:
    """Lines with both dates and their delivery days (ship minus order, negative allowed)."""
    return fact.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()).withColumn(
        "delivery_days", F.datediff("ship_date", "order_date")
    )


def delivery_days_histogram(fact: DataFrame) -> DataFrame:
    return with_delivery_days(fact).groupBy("shipping_mode", "delivery_days").agg(F.count(F.lit(1)).alias("lines"))


def shipping_by_order_week(cleaned: DataFrame) -> DataFrame:
    """Lines and mean delivery days per region and order week (Monday start)."""
    return (
        with_delivery_days(cleaned)
        .groupBy("region", week_start(F.col("order_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("lines"),
             exact_mean(F.col("delivery_days"), 1, integral=True).alias("average_delivery_days"))
    )


def _analytics_sql() -> dict[str, str]:
    from orderlake.functions.money import sql_round_money, sql_rounded_quotient
    from orderlake.operators.gold import with_star_sql

    def margin(p: str = "sum(profit_dec)", s: str = "sum(sales_dec)") -> str:
        return sql_rounded_quotient(f"{p} * 100", s, 2)

    rs = sql_round_money("sum(sales_dec)")
    rp = sql_round_money("sum(profit_dec)")
    mean_days = sql_rounded_quotient("sum(delivery_days)", "count(delivery_days)", 1)
    margin_cols = f"CAST(sum(sales_dec) AS DOUBLE) AS total_sales, CAST(sum(profit_dec) AS DOUBLE) AS total_profit, {margin()} AS profit_margin_pct"
    return {
        "monthly_sales_trend": with_star_sql(
            f"SELECT order_year, order_month_number, {rs} AS total_sales, {rp} AS total_profit, count(*) AS lines, "
            "count(DISTINCT order_id) AS distinct_orders FROM sales GROUP BY ALL"
        ),
        "sales_by_region_segment": with_star_sql(
            f"SELECT region, customer_segment, {rs} AS total_sales, {rp} AS total_profit, "
            "count(DISTINCT customer_key) AS distinct_customers, count(DISTINCT order_id) AS distinct_orders "
            "FROM sales GROUP BY ALL"
        ),
        "subcategory_margin_by_year": with_star_sql(
            f"SELECT order_year, product_category, product_sub_category, {margin_cols} FROM sales GROUP BY ALL"
        ),
        "margin_by_discount_rate": with_star_sql(
            f"SELECT discount_rate, count(*) AS lines, {margin_cols} FROM cleaned GROUP BY ALL"
        ),
        "subcategory_margin_rank_by_region": with_star_sql(
            f"""SELECT *, CAST(CASE WHEN profit_margin_pct IS NULL
      THEN 1 + count(profit_margin_pct) OVER (PARTITION BY region)
      ELSE rank() OVER (PARTITION BY region ORDER BY profit_margin_pct ASC NULLS LAST) END AS INTEGER) AS margin_rank
FROM (SELECT region, product_category, product_sub_category, {margin_cols} FROM sales GROUP BY ALL)"""
        ),
        "order_summary": with_star_sql(
            f"SELECT order_id, count(*) AS lines, sum(order_quantity) AS total_quantity, {rs} AS total_sales, "
            f"{rp} AS total_profit, min(order_date) AS order_date, max(ship_date) AS last_ship_date "
            "FROM cleaned GROUP BY ALL"
        ),
        "customer_rfm": with_star_sql(
            f"SELECT customer_key, max(order_date) AS last_order_date, "
            "CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM cleaned)) AS INTEGER) AS recency_days, "
            f"count(DISTINCT order_id) AS frequency, {rs} AS monetary FROM cleaned GROUP BY ALL"
        ),
        "customer_first_last_order": with_star_sql(
            "SELECT customer_id_raw, min(order_date) AS first_order_date, max(order_date) AS last_order_date, "
            "count(DISTINCT order_id) AS distinct_orders, count(DISTINCT customer_key) AS customer_keys "
            "FROM cleaned GROUP BY ALL"
        ),
        "cohort_retention": with_star_sql(
            """SELECT cohort_month, months_since, count(*) AS active_customers,
  max(cohort_size) AS cohort_size FROM (
  SELECT m.customer_id_raw, c.cohort_month,
    CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
    (SELECT count(*) FROM (SELECT customer_id_raw, min(date_trunc('month', order_date)) AS cm FROM cleaned
       WHERE customer_id_raw IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL) z WHERE z.cm = c.cohort_month) AS cohort_size
  FROM (SELECT DISTINCT customer_id_raw, CAST(date_trunc('month', order_date) AS DATE) AS month FROM cleaned
        WHERE customer_id_raw IS NOT NULL AND order_date IS NOT NULL) m
  JOIN (SELECT customer_id_raw, CAST(min(date_trunc('month', order_date)) AS DATE) AS cohort_month FROM cleaned
        WHERE customer_id_raw IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL) c USING (customer_id_raw))
GROUP BY ALL"""
        ),
        "product_pair_affinity": with_star_sql(
            """SELECT a.product_key AS product_key_a, b.product_key AS product_key_b,
  count(*) AS orders_together, any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b
FROM (SELECT DISTINCT order_id, product_key FROM cleaned WHERE order_id IS NOT NULL AND product_key IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, product_key FROM cleaned WHERE order_id IS NOT NULL AND product_key IS NOT NULL) b
  ON a.order_id = b.order_id AND a.product_key < b.product_key
JOIN (SELECT product_key, count(DISTINCT order_id) AS n FROM cleaned WHERE order_id IS NOT NULL GROUP BY ALL) sa
  ON sa.product_key = a.product_key
JOIN (SELECT product_key, count(DISTINCT order_id) AS n FROM cleaned WHERE order_id IS NOT NULL GROUP BY ALL) sb
  ON sb.product_key = b.product_key
GROUP BY a.product_key, b.product_key HAVING count(*) >= 2"""
        ),
        "customer_running_spend": with_star_sql(
            """SELECT customer_key, row_id, order_date, sales_amount,
  CAST(sum(sales_dec) OVER (PARTITION BY customer_key ORDER BY order_date ASC NULLS FIRST, row_id ASC NULLS FIRST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_sales FROM cleaned"""
        ),
        "year_over_year_category_sales": with_star_sql(
            f"""SELECT a.product_category, a.order_year, CAST(a.s AS DOUBLE) AS total_sales,
  CAST(b.s AS DOUBLE) AS prior_year_sales, {sql_rounded_quotient('(a.s - b.s) * 100', 'b.s', 2)} AS yoy_change_pct
FROM (SELECT product_category, order_year, sum(sales_dec) AS s FROM sales WHERE order_year IS NOT NULL GROUP BY ALL) a
LEFT JOIN (SELECT product_category, order_year, sum(sales_dec) AS s FROM sales WHERE order_year IS NOT NULL GROUP BY ALL) b
  ON a.product_category IS NOT DISTINCT FROM b.product_category AND b.order_year = a.order_year - 1"""
        ),
        "top_products_per_category": with_star_sql(
            """SELECT product_category, CAST(row_number() OVER (PARTITION BY product_category
    ORDER BY p DESC NULLS LAST, product_key) AS INTEGER) AS rank, product_key, CAST(p AS DOUBLE) AS total_profit
FROM (SELECT product_category, product_key, sum(profit_dec) AS p FROM sales WHERE product_key IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5"""
        ),
        "ship_mode_mix": with_star_sql(
            f"""SELECT region, shipping_mode, lines,
  {sql_rounded_quotient('lines * 100', 'sum(lines) OVER (PARTITION BY region)', 2)} AS share_pct
FROM (SELECT region, shipping_mode, count(*) AS lines FROM sales GROUP BY ALL)"""
        ),
        "category_quarter_pivot": with_star_sql(
            "SELECT product_category, order_year, "
            + ", ".join(
                f"{sql_round_money(f'sum(sales_dec) FILTER (WHERE order_quarter = {q})')} AS q{q}_sales" for q in (1, 2, 3, 4)
            )
            + " FROM sales WHERE order_year IS NOT NULL GROUP BY ALL"
        ),
        "sales_rollup_geography": with_star_sql(
            f"""SELECT CASE grouping(region, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region'
  ELSE 'total' END AS level, region, state, city, count(*) AS lines, {rs} AS total_sales
FROM sales GROUP BY ROLLUP (region, state, city)"""
        ),
        "weekend_weekday_sales": with_star_sql(
            f"SELECT isodow(order_date) >= 6 AS is_weekend, count(*) AS lines, {rs} AS total_sales, "
            f"{sql_rounded_quotient('sum(sales_dec)', 'count(sales_dec)', 2)} AS avg_line_sales FROM sales GROUP BY ALL"
        ),
        "region_year_kpis": with_star_sql(
            f"SELECT region, order_year, {rs} AS total_revenue, {rp} AS total_profit, {margin()} AS profit_margin_pct, "
            f"count(DISTINCT order_id) AS distinct_orders, {mean_days} AS avg_delivery_days FROM sales GROUP BY ALL"
        ),
        "delivery_days_histogram": with_star_sql(
            "SELECT shipping_mode, CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS delivery_days, "
            "count(*) AS lines FROM cleaned WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL"
        ),
    }


# DuckDB reference queries for the analytics, by query name.
ANALYTICS_SQL = _analytics_sql()
