"""Weeks in which deliveries became clearly slower than in the weeks before."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlake.functions.calendar import week_start
from orderlake.functions.money import rounded_quotient
from orderlake.operators.analytics import with_delivery_days

_WHOLE = DecimalType(18, 0)


def shipping_delay_alerts(cleaned: DataFrame, baseline_weeks: int = 8, min_rise: float | str = 1) -> DataFrame:
    """Weeks of a (region, ship mode) whose mean delivery days lie ``min_rise`` or more above its baseline.

    The baseline is the mean over all lines of the ``baseline_weeks`` calendar weeks before;
    without lines in them there is no alert. Lines are summed per week first, so the window
    runs over weeks. Both means are compared as fractions of whole numbers, without rounding.
    """
    group = ["region", "shipping_mode"]
    weekly = with_delivery_days(cleaned).groupBy(*group, week_start(F.col("order_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("delivery_days").cast("long")).alias("days")
    )
    before = Window.partitionBy(*group).orderBy(F.unix_date("week_start")).rangeBetween(-7 * baseline_weeks, -7)
    weekly = weekly.withColumns({"base_lines": F.sum("lines").over(before), "base_days": F.sum("days").over(before)})
    lines, days, base_lines, base_days = (F.col(c).cast(_WHOLE) for c in ("lines", "days", "base_lines", "base_days"))
    # The least rise as a fraction p / q turns the comparison of means into one of products.
    p, q = Decimal(str(min_rise)).as_integer_ratio()
    slower = (days * base_lines - base_days * lines) * F.lit(q) >= lines * base_lines * F.lit(p)
    return weekly.where(slower).select(
        *group, "week_start", "lines", rounded_quotient(F.col("days"), F.col("lines"), 2).alias("average_delivery_days"),
        rounded_quotient(F.col("base_days"), F.col("base_lines"), 2).alias("baseline_days"),
    )


def _alerts_sql() -> str:
    from orderlake.functions.money import sql_rounded_quotient
    from orderlake.operators.gold import with_star_sql

    return with_star_sql(f"""SELECT a.region, a.shipping_mode, a.week_start, a.lines,
  {sql_rounded_quotient('a.days', 'a.lines', 2)} AS average_delivery_days,
  {sql_rounded_quotient('sum(b.days)', 'sum(b.lines)', 2)} AS baseline_days
FROM weekly a JOIN weekly b ON a.region IS NOT DISTINCT FROM b.region AND a.shipping_mode IS NOT DISTINCT FROM b.shipping_mode
  AND b.week_start < a.week_start AND b.week_start >= a.week_start - 56
GROUP BY a.region, a.shipping_mode, a.week_start, a.lines, a.days
HAVING a.days * sum(b.lines) - sum(b.days) * a.lines >= a.lines * sum(b.lines)""").replace("SELECT a.region", """, weekly AS (
  SELECT region, shipping_mode, CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS lines,
    sum(date_diff('day', order_date, ship_date)) AS days
  FROM cleaned WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL)
SELECT a.region""", 1)


# DuckDB reference query of the delay alerts.
SHIPPING_DELAY_ALERTS_SQL = _alerts_sql()
