"""The batch jobs: bronze ingest, silver build, gold build, and all three in order.

Each job writes whole tables through :class:`~orderlake.sources.catalog.Catalog`
(staged, then swapped in) and reads back what it wrote, so later steps and
checks scan stored Parquet instead of recomputing the plan that made it:
the CSV is scanned once, the star join runs once, and the marts read the
stored wide fact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import gold, marts, quality, silver
from orderlake.operators.typed_lines import LineSpec, typed_order_lines
from orderlake.sources.catalog import Catalog
from orderlake.sources.landing import read_landing, with_lineage

BRONZE_TABLE = "raw_order_lines"
SILVER_TABLES = ("fact_orders", "dim_customers", "dim_products", "dim_date")
GOLD_DIMENSIONS = {"dim_customers": "dim_customer", "dim_products": "dim_product", "dim_date": "dim_date"}
GOLD_MARTS = ("agg_profitability_by_subcategory", "agg_shipping_performance_by_region", "agg_top_customers_by_spend")


@dataclass
class JobResult:
    """Stored tables by name and the job's check results (small DataFrames)."""

    tables: dict[str, DataFrame]
    checks: dict[str, DataFrame] = field(default_factory=dict)


def bronze_ingest(catalog: Catalog, landing_path: str, manifest: DataFrame | None, spec: LineSpec) -> DataFrame:
    """Load every delivered CSV record by column name, with lineage, replacing bronze.

    Bronze keeps the raw text of the 21 standard columns (named as in the raw
    order-line table), the file name and the load time. Its schema may change
    from load to load, so the write replaces it.
    """
    records = with_lineage(read_landing(catalog.spark, landing_path, manifest, spec))
    return catalog.write(records, "bronze", BRONZE_TABLE, replace_schema=True)


def store_checks(catalog: Catalog, layer: str, checks: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write a job's reports as tables ``check_<name>`` beside the tables they describe."""
    stored = catalog.write_all({(layer, f"check_{name}"): df for name, df in checks.items()}, replace_schema=True)
    return {name: stored[f"check_{name}"] for name in checks}


def silver_build(catalog: Catalog, bronze: DataFrame, spec: LineSpec, replace_schema: bool = False) -> JobResult:
    """Clean, type and key the bronze lines into the silver star, and run its checks.

    Bronze is scanned once: every typed line, keyed and flagged with the
    quantity rule, is cached (spilling to disk), and the fact, the three
    dimensions and the checks are cut from that cache. The counts are exact
    aggregates over the cache, so a stage re-run after a lost executor cannot
    inflate them. Checks report and never fail the job.
    """
    spark = catalog.spark
    typed = typed_order_lines(bronze, spec)
    flagged = silver.with_keys(silver.fill_defaults(typed, spec.defaults)).withColumn(
        "_kept", silver.quantity_kept(F.col("order_quantity"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit = flagged.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("_kept").alias("rows_after")).first()
        cleaned = flagged.where("_kept")
        nulls = quality.null_counts(cleaned).first()
        built = {
            "fact_orders": silver.fact_orders(cleaned),
            "dim_customers": silver.dim_customers(cleaned),
            "dim_products": silver.dim_products(cleaned),
            "dim_date": silver.dim_date(cleaned),
        }
        tables = catalog.write_all({("silver", n): df for n, df in built.items()}, replace_schema=replace_schema)
    finally:
        flagged.unpersist()
    fact = tables["fact_orders"]
    before, after = int(audit["rows_before"]), int(audit["rows_after"])
    checks = {
        "filter_audit": spark.createDataFrame(
            [(before, after, before - after)], "rows_before bigint, rows_after bigint, rows_removed bigint"
        ),
        "null_counts": spark.createDataFrame(
            [(int(nulls["null_city"]), int(nulls["null_postal_code"]))], "null_city bigint, null_postal_code bigint"
        ),
        "duplicate_row_ids": quality.key_duplicates(fact, "fact_orders", "row_id"),
        "null_foreign_keys": quality.null_foreign_keys(fact),
        "table_row_counts": quality.row_counts(tables),
    }
    return JobResult(tables, store_checks(catalog, "silver", checks))


def promote_dimensions(
    catalog: Catalog, mapping: dict[str, str] = GOLD_DIMENSIONS, replace_schema: bool = False
) -> dict[str, DataFrame]:
    """Copy silver dimensions to gold unchanged (silver name -> gold name), concurrently."""
    return catalog.write_all({("gold", dst): catalog.read("silver", src) for src, dst in mapping.items()}, replace_schema)


def gold_build(catalog: Catalog, replace_schema: bool = False) -> JobResult:
    """Star-join the stored silver tables into fact_sales and build the marts and KPIs.

    Products and dates are broadcast up to ``gold.BROADCAST_ROWS`` rows, so that lines move
    once at most, for their customers. Of larger dimensions the planner knows the stored size.
    """
    tables = promote_dimensions(catalog, GOLD_DIMENSIONS, replace_schema)
    small = [gold.broadcast_if_small(tables[t]) for t in ("dim_product", "dim_date")]
    sales = gold.fact_sales(catalog.read("silver", "fact_orders"), tables["dim_customer"], *small)
    tables["fact_sales"] = sales = catalog.write(sales, "gold", "fact_sales", replace_schema=replace_schema)
    latest = marts.latest_year(tables["dim_date"])
    built = {
        "agg_profitability_by_subcategory": marts.profitability(sales),
        "agg_shipping_performance_by_region": marts.shipping_performance(sales),
        "agg_top_customers_by_spend": marts.top_customers(marts.customer_spend(marts.in_latest_year(sales, latest))),
    }
    tables.update(catalog.write_all({("gold", n): df for n, df in built.items()}, replace_schema))
    checks = {"kpi_summary": marts.kpi_summary(sales), "table_row_counts": quality.row_counts(tables)}
    return JobResult(tables, store_checks(catalog, "gold", checks))


def run_all_layers(
    spark: SparkSession, landing_path: str, manifest: DataFrame | None, spec: LineSpec, root: str, prefix: str = ""
) -> DataFrame:
    """Create the layer namespaces, then run bronze, silver and gold in order.

    Returns one row per written table: ``layer.table`` and its stored row count.
    """
    catalog = Catalog(spark, root, prefix)
    catalog.ensure_layers()
    silver_build(catalog, bronze_ingest(catalog, landing_path, manifest, spec), spec)
    gold_build(catalog)
    return table_counts(catalog)


def table_counts(catalog: Catalog) -> DataFrame:
    """Row counts of the twelve tables that a full run writes, by ``layer.table``."""
    tables = {"bronze": (BRONZE_TABLE,), "silver": SILVER_TABLES, "gold": (*GOLD_DIMENSIONS.values(), "fact_sales", *GOLD_MARTS)}
    stored = {f"{layer}.{name}": catalog.read(layer, name) for layer, names in tables.items() for name in names}
    return quality.row_counts(stored).select("table_name", F.col("row_count").cast("long"))


QUARANTINE_TABLE = "rejected_file_records"
LINE_QUARANTINE_TABLE = "line_quarantine"


def quarantine_then_build(catalog: Catalog, bronze: DataFrame, spec: LineSpec) -> tuple[DataFrame, JobResult]:
    """Write the lines that fail parsing or the quantity rule to a quarantine with their
    reasons, then build silver from the accepted lines only.

    Accepted plus quarantined equals the input: both come from one flagged
    projection, split by whether its reason list is empty.
    """
    from orderlake.operators.quality import line_quarantine

    flagged = line_quarantine(bronze, spec)
    quarantine = catalog.write(
        flagged.where(F.size("reasons") > 0).select("source_file", "row_id", "reasons"), "bronze", LINE_QUARANTINE_TABLE
    )
    accepted = flagged.where(F.size("reasons") == 0).drop("reasons")
    return quarantine, silver_build(catalog, accepted, spec)


def file_status(manifest: DataFrame, spec: LineSpec) -> DataFrame:
    """Accept or reject each delivered file from its header alone.

    A file is rejected when a standard column is missing or a name repeats;
    extra columns and another column order are fine, since loading is by name.
    """
    from orderlake.operators.deliveries import header_validation

    checked = header_validation(manifest, spec.source_headers)
    reasons = F.concat(
        F.transform("missing", lambda x: F.concat(F.lit("missing:"), x)),
        F.transform("duplicated", lambda x: F.concat(F.lit("duplicated:"), x)),
    )
    return checked.select(
        "file_name",
        F.when(F.size(reasons) > 0, "rejected").otherwise("accepted").alias("status"),
        reasons.alias("reasons"),
    )


def validated_file_ingest(catalog: Catalog, landing_path: str, manifest: DataFrame, spec: LineSpec) -> DataFrame:
    """Load accepted files into bronze by column name; set rejected files' records aside.

    The decision is made from the manifest header before any record is
    written. Rejected records keep their raw positional fields and reasons in
    a quarantine table. Returns one row per manifest file with its status and
    the number of its records loaded into bronze.
    """
    from orderlake.sources.landing import header_width, read_raw_csv, records_by_name

    status = file_status(manifest, spec)
    raw = read_raw_csv(catalog.spark, landing_path, header_width(manifest))
    flagged = raw.join(status.withColumnRenamed("file_name", "source_file"), "source_file", "inner")
    accepted = records_by_name(flagged.where(F.col("status") == "accepted").select("source_file", "_fields"), manifest, spec)
    bronze = catalog.write(with_lineage(accepted), "bronze", BRONZE_TABLE, replace_schema=True)
    rejected = flagged.where(F.col("status") == "rejected").select(
        F.col("source_file").alias("file_name"), "reasons", F.col("_fields").alias("fields")
    )
    catalog.write(rejected, "bronze", QUARANTINE_TABLE, replace_schema=True)
    loaded = bronze.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_n"))
    return status.join(loaded, "file_name", "left").select(
        "file_name", "status", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("lines_loaded")
    )
