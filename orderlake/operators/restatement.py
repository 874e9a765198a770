"""What late and corrected deliveries change: lines as known at some time against what is known now."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum, round_to_double
from orderlake.operators.deliveries import RECORD_FIELDS, with_arrival
from orderlake.operators.silver import quantity_kept
from orderlake.operators.typed_lines import LineSpec, typed_order_lines

_DAY_MICROS = 86_400_000_000


def line_versions(raw: DataFrame, landing: DataFrame, spec: LineSpec) -> DataFrame:
    """Every version a line has had, typed, with the time it held: from ``arrived_at`` up to ``replaced_at``.

    ``replaced_at`` and ``is_current`` tell what the next arrival did to the line. Records of
    one row id that arrive together give one version, the greatest, so a row id has at most
    as many versions as there are files. Lines without row id have no versions.
    """
    record = F.struct("source_file", *RECORD_FIELDS[1:])
    latest = with_arrival(raw.where(F.col("row_id").isNotNull()), landing).groupBy("row_id", "arrived_at").agg(F.max(record).alias("v"))
    typed = typed_order_lines(latest.select("row_id", "arrived_at", "v.*"), spec, keep=("arrived_at",))
    next_one = Window.partitionBy("row_id").orderBy(F.col("arrived_at").asc_nulls_first())
    return typed.withColumns({
        "replaced_at": F.lead("arrived_at").over(next_one), "is_current": F.lead(F.lit(True)).over(next_one).isNull(),
    })


def _sales(condition: F.Column | None = None) -> F.Column:
    amount = F.col("sales_amount") if condition is None else F.when(condition, F.col("sales_amount"))
    return F.coalesce(round_to_double(exact_sum(amount)), F.lit(0.0))


def month_close_restatement(versions: DataFrame, close_days: int = 10) -> DataFrame:
    """Lines and sales of each order month at its own close, ``close_days`` days into the next month, and now."""
    month = F.trunc("order_date", "month")
    close = (F.unix_date(F.date_add(F.add_months("order_month", 1), close_days))).cast("long") * F.lit(_DAY_MICROS)
    known = F.unix_micros("arrived_at") <= close
    at_close = F.coalesce(known & (F.col("is_current") | (F.unix_micros("replaced_at") > close)), F.lit(False))
    valid = versions.where(quantity_kept(F.col("order_quantity")) & F.col("order_date").isNotNull())
    lines = valid.withColumn("order_month", month).withColumn("at_close", at_close).where("at_close OR is_current")
    return lines.groupBy("order_month").agg(
        F.count_if("at_close").alias("lines_at_close"), _sales(F.col("at_close")).alias("sales_at_close"),
        F.count_if("is_current").alias("lines_now"), _sales(F.col("is_current")).alias("sales_now"),
    ).withColumn("sales_change", F.round(F.col("sales_now") - F.col("sales_at_close"), 2))


STATES = ["delivered", "silver", "gold", "current"]


def revenue_reconciliation(typed: DataFrame, fact_sales: DataFrame, current: DataFrame) -> DataFrame:
    """Per order year, the sales of all delivered lines, the valid ones, the wide fact and the
    current lines, and what lies between them. ``current`` holds typed current lines."""
    by_year = F.year("order_date").alias("order_year")
    valid = quantity_kept(F.col("order_quantity"))
    lines = typed.groupBy(by_year).agg(
        _sales().alias("delivered_sales"), F.count(F.lit(1)).alias("delivered_lines"),
        _sales(valid).alias("silver_sales"), F.count_if(valid).alias("silver_lines"),
    )
    gold = fact_sales.groupBy(by_year).agg(_sales().alias("gold_sales"), F.count(F.lit(1)).alias("gold_lines"))
    now = current.where(valid).groupBy(by_year).agg(_sales().alias("current_sales"), F.count(F.lit(1)).alias("current_lines"))
    # One row per year and state: stacking them treats the year NULL as any other.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [lines, gold, now])
    totals = stacked.groupBy("order_year").agg(*[
        F.coalesce(F.max(f"{s}_{what}"), F.lit(zero)).alias(f"{s}_{what}") for what, zero in (("sales", 0.0), ("lines", 0)) for s in STATES
    ])
    less = lambda a, b: F.round(F.col(f"{a}_sales") - F.col(f"{b}_sales"), 2)
    return totals.select(
        "order_year", "delivered_sales", less("delivered", "silver").alias("removed_sales"), "silver_sales",
        less("gold", "silver").alias("join_extra_sales"), "gold_sales", less("silver", "current").alias("not_current_sales"),
        "current_sales", *[F.col(f"{s}_lines").cast("long").alias(f"{s}_lines") for s in STATES],
    )


def _restatement_sql() -> dict[str, str]:
    from orderlake.functions.money import sql_round_money
    from orderlake.operators.deliveries import DELIVERIES_SQL
    from orderlake.operators.gold import with_star_sql
    from orderlake.operators.typed_lines import typed_lines_sql

    total = lambda where="": f"coalesce({sql_round_money(f'sum(sales_dec) {where}')}, 0.0)"
    # The state at each month's close, found by ranking the versions known then.
    at_close = f"""WITH stamped AS (
  SELECT o.*, l.arrived_at, row_number() OVER (PARTITION BY row_id ORDER BY arrived_at NULLS FIRST, source_file,
    {', '.join(f'{c} NULLS FIRST' for c in RECORD_FIELDS[1:])}) AS version
  FROM order_lines o LEFT JOIN landing_files l ON o.source_file = l.file_name WHERE row_id IS NOT NULL),
{typed_lines_sql('stamped').replace('SELECT source_file,', "SELECT arrived_at, version, source_file,", 1)},
months AS (
  SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m,
    CAST(date_trunc('month', order_date) AS DATE) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS close
  FROM typed WHERE order_date IS NOT NULL),
closed AS (
  SELECT m, t.* FROM months, typed t WHERE t.arrived_at AT TIME ZONE 'UTC' <= close
  QUALIFY row_number() OVER (PARTITION BY m, row_id ORDER BY version DESC) = 1),
now AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY version DESC) = 1),
a AS (SELECT m, count(*) AS n, {total()} AS s FROM closed
  WHERE order_quantity > 0 AND date_trunc('month', order_date) = m GROUP BY m),
b AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS n, {total()} AS s FROM now
  WHERE order_quantity > 0 AND order_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.m, b.m) AS order_month, coalesce(a.n, 0) AS lines_at_close, coalesce(a.s, 0) AS sales_at_close,
  coalesce(b.n, 0) AS lines_now, coalesce(b.s, 0) AS sales_now, round(coalesce(b.s, 0) - coalesce(a.s, 0), 2) AS sales_change
FROM a FULL JOIN b ON a.m = b.m"""
    current = typed_lines_sql(f"({DELIVERIES_SQL['current_order_lines']})").replace("typed AS", "now AS", 1)
    year = "CAST(year(order_date) AS INTEGER)"
    state = lambda name, source, where="": (
        f"SELECT {year} AS y, '{name}' AS state, {total()} AS s, count(*) AS n FROM {source} {where} GROUP BY ALL"
    )
    pick = lambda name, what: f"coalesce(max({what}) FILTER (WHERE state = '{name}'), 0)"
    reconciled = f"""SELECT y AS order_year, {pick('delivered', 's')} AS delivered_sales,
  round({pick('delivered', 's')} - {pick('silver', 's')}, 2) AS removed_sales, {pick('silver', 's')} AS silver_sales,
  round({pick('gold', 's')} - {pick('silver', 's')}, 2) AS join_extra_sales, {pick('gold', 's')} AS gold_sales,
  round({pick('silver', 's')} - {pick('current', 's')}, 2) AS not_current_sales, {pick('current', 's')} AS current_sales,
  {', '.join(f"{pick(s, 'n')} AS {s}_lines" for s in STATES)}
FROM ({state('delivered', 'typed')} UNION ALL {state('silver', 'cleaned')} UNION ALL {state('gold', 'sales')}
  UNION ALL {state('current', 'now', 'WHERE order_quantity > 0')}) GROUP BY y"""
    return {
        "month_close_restatement": at_close,
        "revenue_reconciliation": with_star_sql(reconciled).replace("WITH ", f"WITH {current},\n", 1),
    }


# DuckDB reference queries, by query name.
RESTATEMENT_SQL = _restatement_sql()
