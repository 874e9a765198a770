"""Audits of what was delivered: headers, repeats, restatements, late files.

They work on the raw record text, compared exactly with NULL equal to NULL.
Per-key choices (latest version, earliest file) use ``max``/``min`` over
structs, which aggregate partially map-side instead of sorting whole groups.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.parsing import normalize_header_name, normalize_header_text
from orderlake.session import parts_for, ship_package

# The 21 raw record fields in standard CSV order (the record content).
RECORD_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
]


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def with_arrival(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Stamp each record with its file's arrival time (files without a manifest row get NULL)."""
    files = landing.select(F.col("file_name").alias("source_file"), "arrived_at")
    return raw.join(files, "source_file", "left")


def header_names(landing: DataFrame) -> DataFrame:
    """Each file's header split at commas: position, raw and normalized name."""
    return landing.select("file_name", F.posexplode(F.split("header_text", ",", -1)).alias("pos", "raw_name")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("col_no"), "raw_name",
        normalize_header_name(F.col("raw_name")).alias("normalized_name"),
    )


def header_validation(landing: DataFrame, standard_headers: list[str]) -> DataFrame:
    """Missing, extra and duplicated normalized names and reordering per file.

    ``standard_headers`` is the spec's header list in col_no order (fixed, small),
    so every check is an array expression on one row: no shuffle.
    """
    std_names = [normalize_header_text(h) for h in standard_headers]
    std = F.array(*[F.lit(n) for n in std_names])
    names = F.transform(F.split("header_text", ",", -1), normalize_header_name)
    present_positions = F.transform(
        F.filter(F.col("_names"), lambda x: F.array_contains(std, x)), lambda x: F.array_position(std, x)
    )
    duplicated = F.filter(
        F.array_distinct(F.col("_names")), lambda x: F.size(F.filter(F.col("_names"), lambda y: y == x)) > 1
    )
    return landing.select("file_name", names.alias("_names")).select(
        "file_name",
        F.array_sort(F.array_except(std, F.col("_names"))).alias("missing"),
        F.array_sort(F.array_except(F.col("_names"), std)).alias("extra"),
        F.array_sort(duplicated).alias("duplicated"),
        (present_positions != F.array_sort(present_positions)).alias("reordered"),
    )


def current_order_lines(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """One current record per non-NULL row_id: from the latest-arriving file (ties: greater name),
    and within that file the greatest record (fields in standard order, NULL lowest)."""
    stamped = with_arrival(raw.where(F.col("row_id").isNotNull()), landing)
    version = F.struct("arrived_at", "source_file", *RECORD_FIELDS[1:])
    latest = stamped.groupBy("row_id").agg(F.max(version).alias("v"))
    return latest.select("row_id", "v.source_file", "v.arrived_at", *[f"v.{c}" for c in RECORD_FIELDS[1:]])


def exact_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Record contents delivered two or more times, with copies and distinct files.

    Equal records are brought together once, in parts that one task can hold, and both counts are taken there.
    """
    return (
        raw.repartition(parts_for(raw), *RECORD_FIELDS)
        .groupBy(*RECORD_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") >= 2)
    )


def _null_marked(c: str) -> Column:
    """Field text with NULL told apart from every string (for hashing a record)."""
    return F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n"))


def record_fingerprints(raw: DataFrame) -> DataFrame:
    """Distinct records per file as two independent 64-bit hashes of their content.

    Records are told apart by the 128 bits, so only these move, not the text.
    """
    marked = [_null_marked(c) for c in RECORD_FIELDS]
    return raw.select(
        "source_file",
        F.xxhash64(*marked).alias("h1"),
        F.xxhash64(F.lit("second"), *marked).alias("h2"),
    ).distinct()


def redelivered_files(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Files whose set of distinct records equals that of an earlier file.

    A file's content is summarised as (record count, sum of h1, sum of h2), an
    order-free 128-bit set fingerprint built by a partial aggregate per file;
    equal fingerprints group equal contents, and the earliest file of a group
    is the one every later file repeats.
    """
    fp = record_fingerprints(raw).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"),
    )
    files = fp.join(landing.select("file_name", "arrived_at"), "file_name", "inner")
    group = Window.partitionBy("records", "s1", "s2").orderBy("arrived_at", "file_name")
    return (
        files.withColumn("earlier_file", F.first("file_name").over(group))
        .withColumn("_n", F.row_number().over(group))
        .where(F.col("_n") > 1)
        .select("file_name", "earlier_file", "records")
    )


def restated_lines(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Row ids seen with two or more distinct contents, with their first and latest files."""
    stamped = with_arrival(raw.where(F.col("row_id").isNotNull()), landing)
    content = F.struct(*RECORD_FIELDS[1:])
    arrival = F.struct("arrived_at", "source_file")
    return (
        stamped.groupBy("row_id")
        .agg(
            F.count_distinct(content).alias("versions"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
        .where(F.col("versions") >= 2)
        .select("row_id", "versions", F.col("first.source_file").alias("first_file"),
                F.col("last.source_file").alias("last_file"))
    )


@F.pandas_udf(StringType())
def _normalized_name(names: pd.Series) -> pd.Series:
    """NFC, trim white space at both ends, full Unicode lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def customer_name_variants(raw: DataFrame) -> DataFrame:
    """Raw customer names that collapse to one normalized form with other raw names.

    Names are first reduced to distinct raw texts with their line counts (a
    partial aggregate), so the Python normalizer sees each text once.
    """
    ship_package()
    names = raw.where(F.col("customer_name").isNotNull()).groupBy(F.col("customer_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    normalized = names.withColumn("normalized_name", _normalized_name("raw_name"))
    group = Window.partitionBy("normalized_name")
    return (
        normalized.withColumn("_variants", F.count(F.lit(1)).over(group))
        .where(F.col("_variants") >= 2)
        .select("normalized_name", "raw_name", "lines")
    )


def late_arriving_lines(typed: DataFrame, landing: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Records whose file arrived more than ``max_lag_days`` after the order date (UTC day)."""
    files = landing.select(F.col("file_name").alias("source_file"), "arrived_at")
    return (
        typed.where(F.col("order_date").isNotNull())
        .join(files, "source_file", "inner")
        .select("source_file", "row_id", "order_date", "arrived_at",
                F.datediff(utc_date(F.col("arrived_at")), F.col("order_date")).alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
    )


def _deliveries_sql() -> dict[str, str]:
    from orderlake.functions.parsing import sql_parse_us_date

    fields = ", ".join(RECORD_FIELDS)
    norm = "replace(trim(x, ' '), ' ', '_')"
    std = ("(SELECT list(replace(trim(source_header, ' '), ' ', '_') ORDER BY col_no) FROM column_specs)")
    names = f"list_transform(string_split(header_text, ','), lambda x: {norm})"
    validation = f"""SELECT file_name,
  list_sort(list_filter(s, lambda x: NOT list_contains(n, x))) AS missing,
  list_sort(list_distinct(list_filter(n, lambda x: NOT list_contains(s, x)))) AS extra,
  list_sort(list_distinct(list_filter(n, lambda x: len(list_filter(n, lambda y: y = x)) > 1))) AS duplicated,
  list_transform(list_filter(n, lambda x: list_contains(s, x)), lambda x: list_position(s, x))
    <> list_sort(list_transform(list_filter(n, lambda x: list_contains(s, x)), lambda x: list_position(s, x))) AS reordered
FROM (SELECT file_name, {names} AS n, {std} AS s FROM landing_files)"""
    return {
        "header_validation": validation,
        "customer_name_variants": """SELECT normalized_name, raw_name, lines FROM (
  SELECT lower(trim(nfc_normalize(raw_name))) AS normalized_name, raw_name, lines FROM (
    SELECT customer_name AS raw_name, count(*) AS lines FROM order_lines WHERE customer_name IS NOT NULL GROUP BY ALL))
QUALIFY count(*) OVER (PARTITION BY normalized_name) >= 2""",
        "header_normalization": f"""SELECT file_name, CAST(i AS INTEGER) AS col_no, x AS raw_name, {norm} AS normalized_name
FROM (SELECT file_name, unnest(string_split(header_text, ',')) AS x,
             unnest(range(1, len(string_split(header_text, ',')) + 1)) AS i FROM landing_files)""",
        "current_order_lines": f"""SELECT row_id, source_file, arrived_at, {', '.join(RECORD_FIELDS[1:])} FROM (
  SELECT o.*, l.arrived_at, row_number() OVER (PARTITION BY row_id ORDER BY l.arrived_at DESC NULLS LAST,
    source_file DESC, {', '.join(f'{c} DESC NULLS LAST' for c in RECORD_FIELDS[1:])}) AS rn
  FROM order_lines o LEFT JOIN landing_files l ON o.source_file = l.file_name WHERE row_id IS NOT NULL)
WHERE rn = 1""",
        "exact_duplicate_lines": f"""SELECT {fields}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM order_lines GROUP BY ALL HAVING count(*) >= 2""",
        "restated_lines": f"""SELECT row_id, count(DISTINCT ({', '.join(RECORD_FIELDS[1:])})) AS versions,
  arg_min(source_file, (arrived_at, source_file)) AS first_file, arg_max(source_file, (arrived_at, source_file)) AS last_file
FROM order_lines o LEFT JOIN landing_files l ON o.source_file = l.file_name WHERE row_id IS NOT NULL
GROUP BY row_id HAVING count(DISTINCT ({', '.join(RECORD_FIELDS[1:])})) >= 2""",
        "redelivered_files": f"""WITH c AS (SELECT DISTINCT source_file, {fields} FROM order_lines),
n AS (SELECT source_file, count(*) AS records FROM c GROUP BY ALL),
pairs AS (
  SELECT a.source_file AS f, b.source_file AS g FROM n a JOIN n b ON a.records = b.records AND a.source_file <> b.source_file
  WHERE (SELECT count(*) FROM c x JOIN c y ON x.source_file = a.source_file AND y.source_file = b.source_file
         AND ({' AND '.join(f'x.{c} IS NOT DISTINCT FROM y.{c}' for c in RECORD_FIELDS)})) = a.records)
SELECT p.f AS file_name, arg_min(p.g, (lg.arrived_at, p.g)) AS earlier_file, any_value(n.records) AS records
FROM pairs p JOIN landing_files lf ON lf.file_name = p.f JOIN landing_files lg ON lg.file_name = p.g
JOIN n ON n.source_file = p.f
WHERE (lg.arrived_at, lg.file_name) < (lf.arrived_at, lf.file_name) GROUP BY p.f""",
        "late_arriving_lines": f"""SELECT o.source_file, o.row_id, {sql_parse_us_date('o.order_date')} AS order_date, l.arrived_at,
  CAST(date_diff('day', {sql_parse_us_date('o.order_date')}, CAST(timezone('UTC', l.arrived_at) AS DATE)) AS INTEGER) AS lag_days
FROM order_lines o JOIN landing_files l ON o.source_file = l.file_name
WHERE {sql_parse_us_date('o.order_date')} IS NOT NULL
  AND date_diff('day', {sql_parse_us_date('o.order_date')}, CAST(timezone('UTC', l.arrived_at) AS DATE)) > 30""",
    }


# DuckDB reference queries for the delivery audits, by query name.
DELIVERIES_SQL = _deliveries_sql()
