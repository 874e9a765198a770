"""Each customer's yearly spend, kept current while order files stream in.

A later file can restate a line: its older version then has to leave the totals again,
perhaps from another customer or year. Each micro-batch therefore stores the lines whose
current version it changes, with the version they replace. From these it derives additions
and withdrawals, stores them as parts of the totals, and writes the totals of the customers
and years they touch anew. Lines, parts and totals lie in one folder per micro-batch, which a
replay after a crash writes again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from orderlake.functions.money import exact_sum, round_to_double, sum_totals
from orderlake.operators.deliveries import RECORD_FIELDS
from orderlake.operators.silver import keep_positive
from orderlake.operators.typed_lines import LineSpec, typed_order_lines
from orderlake.session import path_exists
from orderlake.streaming.intake import STREAM_SCHEMA, StreamRun, latest_rows, line_stream

GROUP = ["customer_id_raw", "order_year"]
# Versions of a line compare by arrival, then file, then fields, NULL lowest.
_VERSION = StructType([STREAM_SCHEMA[c] for c in ("arrived_at", "source_file", *RECORD_FIELDS[1:])])
_CHANGES = StructType([
    StructField("row_id", StringType()), StructField("version", _VERSION), StructField("replaced", _VERSION), StructField("_batch", LongType()),
])
_PART = (
    "customer_id_raw string, order_id string, order_date date, lines long, priced long, "
    "sales struct<exact: decimal(38,12), rest: double>, _batch long, order_year int"
)
TOTALS = StructType([
    StructField("customer_id_raw", StringType()), StructField("order_year", IntegerType()), StructField("spend", DoubleType()),
    StructField("distinct_orders", LongType()), StructField("last_order_date", DateType()), StructField("lines", LongType()),
])


def changed_lines(lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Row ids to which ``lines`` bring a newer ``version`` than any in ``stored``, and the one it replaces."""
    version = F.struct(*_VERSION.fieldNames())
    versions = lines.where("row_id IS NOT NULL").select("row_id", version.alias("new"), F.lit(None).cast(_VERSION).alias("old"))
    if stored is not None:
        versions = versions.unionByName(stored.select("row_id", F.lit(None).cast(_VERSION).alias("new"), F.col("version").alias("old")))
    latest = versions.groupBy("row_id").agg(F.max("new").alias("version"), F.max("old").alias("replaced"))
    return latest.where("version IS NOT NULL AND (replaced IS NULL OR version > replaced)")


def signed_lines(changes: DataFrame, spec: LineSpec) -> DataFrame:
    """Typed valid lines that the changes add to the totals (``sign`` 1) or withdraw from them (-1)."""
    both = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(c).alias("line")) for sign, c in ((1, "version"), (-1, "replaced"))])
    lines = changes.select("row_id", F.explode(both).alias("_c")).where("_c.line IS NOT NULL").select("row_id", "_c.sign", "_c.line.*")
    return keep_positive(typed_order_lines(lines, spec, keep=("sign",)))


def _totals(parts: DataFrame) -> DataFrame:
    """Totals per customer and year from all their parts; a group without lines left has 0 ``lines``."""
    orders = parts.groupBy(*GROUP, "order_id", "order_date").agg(
        F.sum("lines").alias("lines"), F.sum("priced").alias("priced"), sum_totals(F.col("sales")).alias("sales"))
    present = F.col("lines") > 0
    return orders.groupBy(*GROUP).agg(
        F.when(F.sum("priced") > 0, round_to_double(sum_totals(F.col("sales")))).alias("spend"),
        F.count_distinct(F.when(present, F.col("order_id"))).alias("distinct_orders"),
        F.max(F.when(present, F.col("order_date"))).alias("last_order_date"), F.sum("lines").alias("lines"),
    )


def _update_totals(lines_path: str, parts_path: str, totals_path: str, spec: LineSpec):
    def update(lines: DataFrame, batch_id: int) -> None:
        spark, sign = lines.sparkSession, F.col("sign")
        changes = spark.read.schema(_CHANGES)
        stored = changes.parquet(lines_path).where(F.col("_batch") < batch_id) if path_exists(spark, lines_path) else None
        changed_lines(lines, stored).write.mode("overwrite").parquet(f"{lines_path}/_batch={batch_id}")
        signed_lines(changes.parquet(f"{lines_path}/_batch={batch_id}"), spec).groupBy("customer_id_raw", "order_id", "order_date", F.year("order_date").alias("order_year")).agg(
            F.sum(sign.cast("long")).alias("lines"), F.sum(F.when(F.col("sales_amount").isNotNull(), sign).cast("long")).alias("priced"),
            exact_sum(sign * F.col("sales_amount")).alias("sales"),
        ).write.mode("overwrite").partitionBy("order_year").parquet(f"{parts_path}/_batch={batch_id}")
        parts = spark.read.schema(_PART).parquet(parts_path).where(F.col("_batch") <= batch_id)
        touched = parts.where(F.col("_batch") == batch_id).select(*[F.col(c).alias(f"_{c}") for c in GROUP]).distinct()
        # Parts lie by order year, so only the years that this batch touches are read.
        years = [r[0] for r in touched.select("_order_year").distinct().collect()]
        of_years = F.col("order_year").isin([y for y in years if y is not None]) | (F.col("order_year").isNull() & F.lit(None in years))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
        _totals(parts.where(of_years).join(touched, same, "left_semi")).write.mode("overwrite").parquet(f"{totals_path}/_batch={batch_id}")

    return update


def run_customer_spend(
    spark: SparkSession, source: str, run: StreamRun, spec: LineSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Process all available drops (resuming from the checkpoint); return the current totals.

    One row per raw customer id and order year with lines, NULL being a value of its own:
    ``spend`` (NULL when no line has a sales amount), ``distinct_orders`` and
    ``last_order_date``. The result is the same for any batching, order of drops and restarts.
    """
    lines, parts, totals = (run.output(f"customer_spend{part}") for part in ("_lines", "_parts", ""))
    query = (
        line_stream(spark, source, files_per_batch)
        .writeStream.option("checkpointLocation", run.checkpoint("customer_spend"))
        .foreachBatch(_update_totals(lines, parts, totals, spec))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_rows(spark, totals, GROUP, TOTALS).where("lines > 0").drop("lines")


def _customer_spend_sql() -> str:
    from orderlake.functions.money import sql_round_money
    from orderlake.operators.deliveries import DELIVERIES_SQL
    from orderlake.operators.typed_lines import typed_lines_sql

    return f"""WITH {typed_lines_sql(f"({DELIVERIES_SQL['current_order_lines']})")}
SELECT customer_id_raw, CAST(year(order_date) AS INTEGER) AS order_year, {sql_round_money('sum(sales_dec)')} AS spend,
  count(DISTINCT order_id) AS distinct_orders, max(order_date) AS last_order_date
FROM typed WHERE order_quantity > 0 GROUP BY ALL"""


# DuckDB reference query of the final totals.
STREAMING_CUSTOMER_SPEND_SQL = _customer_spend_sql()
