"""Streaming intake of landed order-line records.

The source is a folder that receives one Parquet drop per delivered file, each
record stamped with its file's ``arrived_at``; Spark's file source takes new
drops in modification-time (arrival) order. Every query keeps its progress and
state in a checkpoint folder, so a restart resumes where it stopped without
losing or repeating records:

* running aggregates (per arrival day, per region and order week) live in the
  state store; each micro-batch emits the rows it changed to an append-only
  update log, and the current table is the latest logged row per key. A
  replayed micro-batch logs identical rows under the same batch id;
* de-duplication keeps, per record content (keyed by a 32-byte hash), its
  earliest arrival in the state store and appends contents first seen in a
  micro-batch to per-batch folders, so replays rewrite rather than repeat;
* the quarantine split is stateless and writes two exactly-once file sinks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from orderlake.functions.calendar import week_start
from orderlake.functions.money import exact_mean, exact_sum, round_to_double
from orderlake.functions.parsing import parse_number, parse_us_date
from orderlake.operators.deliveries import RECORD_FIELDS, utc_date
from orderlake.operators.quality import line_quarantine
from orderlake.operators.silver import quantity_kept
from orderlake.operators.typed_lines import LineSpec
from orderlake.session import path_exists

STREAM_SCHEMA = StructType(
    [StructField("source_file", StringType()), *[StructField(c, StringType()) for c in RECORD_FIELDS],
     StructField("arrived_at", TimestampType())]
)


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of stamped raw records, oldest drop first.

    By default Spark skips files more than a week older than the newest one it has seen;
    late drops must still be taken in, so that age is set beyond any delivery's.
    """
    reader = spark.readStream.schema(STREAM_SCHEMA).option("latestFirst", False).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoints and outputs."""

    root: str

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)

    def output(self, name: str) -> str:
        return os.path.join(self.root, "out", name)


def _log_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_rows(spark: SparkSession, log_path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Current table from an update log: per key, the row of the latest micro-batch."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)  # no micro-batch has produced a row
    log = spark.read.parquet(log_path)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*schema.fieldNames())


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def arrival_kpis(lines: DataFrame) -> DataFrame:
    """Running intake per UTC arrival day: received, kept, exact sales of kept lines."""
    kept = quantity_kept(parse_number(F.col("quantity")))
    return lines.groupBy(utc_date(F.col("arrived_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines_received"),
        F.count_if(kept).alias("lines_kept"),
        round_to_double(exact_sum(F.when(kept, parse_number(F.col("sales")))), 2).alias("kept_sales"),
    )


ARRIVAL_SCHEMA = StructType(
    [StructField("arrival_date", DateType()), StructField("lines_received", LongType()),
     StructField("lines_kept", LongType()), StructField("kept_sales", DoubleType())]
)


def run_arrival_kpis(spark: SparkSession, source: str, run: StreamRun, files_per_batch: int | None = None) -> DataFrame:
    """Process all available drops (resuming from the checkpoint); return the current table."""
    out = run.output("arrival_kpis")
    query = (
        arrival_kpis(line_stream(spark, source, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint("arrival_kpis"))
        .foreachBatch(_log_updates(out))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return latest_rows(spark, out, ["arrival_date"], ARRIVAL_SCHEMA)


def shipping_by_order_week(lines: DataFrame, spec: LineSpec) -> DataFrame:
    """Running delivery figures per region and order week over kept lines with both dates.

    No watermark: a late file can still update an old week, and the state is one
    row per (region, week), bounded by the calendar, not by the data volume.
    """
    order_date = parse_us_date(F.col("order_date"))
    ship_date = parse_us_date(F.col("ship_date"))
    valid = lines.where(quantity_kept(parse_number(F.col(spec.raw_name_of("order_quantity")))))
    dated = valid.select(
        "region", week_start(order_date).alias("week_start"), F.datediff(ship_date, order_date).alias("days")
    ).where(F.col("days").isNotNull())
    return dated.groupBy("region", "week_start").agg(
        F.count(F.lit(1)).alias("lines"), exact_mean(F.col("days"), 1, integral=True).alias("average_delivery_days")
    )


WEEK_SCHEMA = StructType(
    [StructField("region", StringType()), StructField("week_start", DateType()), StructField("lines", LongType()),
     StructField("average_delivery_days", DoubleType())]
)


def run_shipping_by_order_week(
    spark: SparkSession, source: str, run: StreamRun, spec: LineSpec, files_per_batch: int | None = None
) -> DataFrame:
    out = run.output("shipping_by_order_week")
    query = (
        shipping_by_order_week(line_stream(spark, source, files_per_batch), spec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint("shipping_by_order_week"))
        .foreachBatch(_log_updates(out))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return latest_rows(spark, out, ["region", "week_start"], WEEK_SCHEMA)


def content_hash(fields: list[str] = RECORD_FIELDS) -> Column:
    """SHA-256 (32 bytes) of a record's fields as JSON, which names each present field,
    so NULL and every text value stay apart."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in fields])), 256))


DEDUP_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("arrived_at", TimestampType()),
     *[StructField(c, StringType()) for c in RECORD_FIELDS]]
)


def _append_new_contents(out: str):
    """Sink that appends each record content once, whatever the order and batching of drops.

    What was stored by earlier micro-batches decides, by content hash, what is new; within
    a micro-batch the first arriving file counts. Every micro-batch has its own folder,
    so a replayed one rewrites its own rows and nothing is emitted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        record = F.struct("arrived_at", "source_file", *RECORD_FIELDS)
        rows = batch.groupBy(content_hash().alias("content")).agg(F.min(record).alias("first"))
        if path_exists(spark, out):
            stored = spark.read.schema("content binary, batch long").parquet(out)
            rows = rows.join(stored.where(F.col("batch") < batch_id), "content", "left_anti")
        rows.select("content", "first.*").write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    return write


def run_line_dedup(spark: SparkSession, source: str, run: StreamRun, files_per_batch: int | None = None) -> DataFrame:
    """Append each record content once, from its first arriving file, for any batching.

    The stream itself keeps no state: a micro-batch reads the 32-byte hashes of the contents
    stored so far, and only those.
    """
    out = run.output("deduplicated_lines")
    query = (
        line_stream(spark, source, files_per_batch)
        .writeStream.option("checkpointLocation", run.checkpoint("deduplicated_lines"))
        .foreachBatch(_append_new_contents(out))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    if not path_exists(spark, out):
        return spark.createDataFrame([], DEDUP_SCHEMA)
    return spark.read.schema(DEDUP_SCHEMA).parquet(out).drop("batch")


def run_quarantine(
    spark: SparkSession, source: str, run: StreamRun, spec: LineSpec, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the stream into accepted lines and a quarantine with reasons (two file sinks)."""
    flagged = line_quarantine(line_stream(spark, source, files_per_batch), spec)
    sinks = {
        "quarantine": flagged.where(F.size("reasons") > 0).select("source_file", "row_id", "reasons"),
        "accepted_lines": flagged.where(F.size("reasons") == 0).drop("reasons"),
    }
    for name, df in sinks.items():
        _run(
            df.writeStream.format("parquet")
            .option("path", run.output(name))
            .option("checkpointLocation", run.checkpoint(name))
            .trigger(availableNow=True)
            .start()
        )
    return spark.read.parquet(run.output("quarantine")), spark.read.parquet(run.output("accepted_lines"))


def _streaming_sql() -> dict[str, str]:
    from orderlake.functions.money import sql_round_money, sql_rounded_quotient
    from orderlake.functions.parsing import sql_number_body, sql_parse_number
    from orderlake.operators.gold import with_star_sql
    from orderlake.operators.quality import QUALITY_SQL

    kept = f"coalesce({sql_parse_number('quantity')} > 0, false)"
    sales_dec = f"TRY_CAST({sql_number_body('sales')} AS DECIMAL(18,4))"
    fields = ", ".join(RECORD_FIELDS)
    weekly = with_star_sql(
        "SELECT region, CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS lines, "
        f"{sql_rounded_quotient('sum(date_diff(\'day\', order_date, ship_date))', 'count(*)', 1)} AS average_delivery_days "
        "FROM cleaned WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL"
    )
    return {
        "streaming_arrival_kpis": f"""SELECT CAST(timezone('UTC', l.arrived_at) AS DATE) AS arrival_date,
  count(*) AS lines_received, count(*) FILTER (WHERE {kept}) AS lines_kept,
  {sql_round_money(f'sum({sales_dec}) FILTER (WHERE {kept})')} AS kept_sales
FROM order_lines o JOIN landing_files l ON o.source_file = l.file_name GROUP BY ALL""",
        "streaming_line_dedup": f"""SELECT arg_min(o.source_file, (l.arrived_at, o.source_file)) AS source_file,
  min(l.arrived_at) AS arrived_at, {', '.join(f'o.{c}' for c in RECORD_FIELDS)}
FROM order_lines o JOIN landing_files l ON o.source_file = l.file_name
GROUP BY {', '.join(f'o.{c}' for c in RECORD_FIELDS)}""",
        "streaming_quarantine": QUALITY_SQL["bad_line_quarantine"],
        "streaming_shipping_by_order_week": weekly,
        "shipping_by_order_week": weekly,
    }


# DuckDB reference queries for the streaming jobs' final results, by query name.
STREAMING_SQL = _streaming_sql()
