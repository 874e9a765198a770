"""Slowly changing customer history (type 2) from dated order lines.

A version is a maximal run of consecutive lines (by order date, row id, then
attributes) carrying the same attribute tuple. Ordering a whole customer in one
window would put a hot account (a large share of all lines) into one task, so
the scan is split by day: per-(customer, day) windows find changes inside a
day, and a window over per-day summaries (at most one row per calendar day of
a customer) links each day to the previous one and numbers the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_ATTRIBUTES = ["customer_name", "customer_segment", "city", "state", "region", "country", "postal_code"]


def customer_history(cleaned: DataFrame, attributes: list[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    lines = cleaned.where(F.col("customer_id_raw").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id_raw", "order_date", "row_id", F.struct(*attributes).alias("tup")
    )
    # Inside one customer-day: order by row_id, then the tuple, NULL first.
    in_day = Window.partitionBy("customer_id_raw", "order_date").orderBy(
        F.col("row_id").asc_nulls_first(), F.col("tup").asc_nulls_first()
    )
    lines = lines.withColumn("_prev", F.lag("tup").over(in_day)).withColumn("_seq", F.row_number().over(in_day))
    lines = lines.withColumn("_change_in_day", (F.col("_seq") > 1) & ~F.col("tup").eqNullSafe(F.col("_prev")))

    # One summary row per customer-day: first and last tuple, changes inside the day.
    days = lines.groupBy("customer_id_raw", "order_date").agg(
        F.min(F.struct(F.col("row_id"), F.col("tup"))).getField("tup").alias("_first"),
        F.max(F.struct(F.col("row_id"), F.col("tup"))).getField("tup").alias("_last"),
        F.count_if("_change_in_day").alias("_inner_changes"),
    )
    by_day = Window.partitionBy("customer_id_raw").orderBy("order_date")
    days = days.withColumn("_day_starts", ~F.coalesce(F.col("_first").eqNullSafe(F.lag("_last").over(by_day)), F.lit(False)))
    days = days.withColumn("_starts", F.col("_inner_changes") + F.col("_day_starts").cast("long"))
    days = days.withColumn(
        "_offset", F.coalesce(F.sum("_starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # The next day (after this one) on which some version starts.
    later_start = F.when(F.col("_starts") > 0, F.col("order_date"))
    days = days.withColumn(
        "_next_start_day", F.min(later_start).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    ).select("customer_id_raw", "order_date", "_day_starts", "_offset", "_next_start_day")

    starts = (
        lines.join(days, ["customer_id_raw", "order_date"])
        .where(F.col("_change_in_day") | ((F.col("_seq") == 1) & F.col("_day_starts")))
    )
    start_in_day = Window.partitionBy("customer_id_raw", "order_date").orderBy("_seq")
    starts = starts.withColumn("_k", F.row_number().over(start_in_day)).withColumn(
        "_last_in_day", F.col("_k") == F.count(F.lit(1)).over(Window.partitionBy("customer_id_raw", "order_date"))
    )
    valid_to = F.when(F.col("_last_in_day"), F.col("_next_start_day")).otherwise(F.col("order_date"))
    return starts.select(
        "customer_id_raw",
        (F.col("_offset") + F.col("_k")).cast("int").alias("version_no"),
        F.col("order_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *[F.col("tup").getField(a).alias(a) for a in attributes],
    )


# DuckDB reference: the same versions from one window over each whole customer.
CUSTOMER_HISTORY_SCD2_TAIL = """SELECT customer_id_raw, CAST(version_no AS INTEGER) AS version_no, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id_raw ORDER BY version_no) AS valid_to,
  lead(valid_from) OVER (PARTITION BY customer_id_raw ORDER BY version_no) IS NULL AS is_current,
  customer_name, customer_segment, city, state, region, country, postal_code
FROM (
  SELECT *, sum(CAST(is_start AS INTEGER)) OVER w AS version_no, order_date AS valid_from FROM (
    SELECT *, (lag(t) OVER w IS NULL OR lag(t) OVER w IS DISTINCT FROM t) AS is_start FROM (
      SELECT *, (customer_name, customer_segment, city, state, region, country, postal_code) AS t FROM cleaned
      WHERE customer_id_raw IS NOT NULL AND order_date IS NOT NULL)
    WINDOW w AS (PARTITION BY customer_id_raw ORDER BY order_date, row_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, customer_segment ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, region ASC NULLS FIRST, country ASC NULLS FIRST, postal_code ASC NULLS FIRST))
  WINDOW w AS (PARTITION BY customer_id_raw ORDER BY order_date, row_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, customer_segment ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, region ASC NULLS FIRST, country ASC NULLS FIRST, postal_code ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE is_start"""
