"""Strict text parsers for raw order-line fields.

Every parser is a Spark built-in expression, so it runs inside whole-stage
codegen and never drops a row: text that does not match becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with 1- or 2-digit month and day and a 4-digit year, nothing
# around it. Calendar validity (no 2/30) is then checked by the date parser.
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"

# A plain or exponent decimal number with an optional sign; blanks around it
# are allowed. Thousands separators, '%', words and NaN/Infinity do not match.
NUMBER_SHAPE = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

_MAX_FINITE = 1.7976931348623157e308


def parse_us_date(text: Column, fmt: str = US_DATE_FORMAT) -> Column:
    """Date from ``M/d/yyyy`` text; NULL for any other shape or an impossible date."""
    return F.when(text.rlike(US_DATE_SHAPE), F.try_to_date(text, fmt))


def parse_number(text: Column) -> Column:
    """Finite double spelled by the text, else NULL (never raises)."""
    # The cast trims the surrounding blanks the shape allows; a huge exponent
    # overflows to infinity, which is not a finite number.
    value = F.when(text.rlike(NUMBER_SHAPE), text.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_MAX_FINITE), value)


def normalize_header_name(name: Column) -> Column:
    """Trim blanks at both ends and turn each remaining space into '_'.

    Case, hyphens, dots and other characters are kept, so ' Order Date' and
    'Order_Date' both become 'Order_Date'.
    """
    return F.replace(F.trim(name), F.lit(" "), F.lit("_"))


def normalize_header_text(name: str) -> str:
    """Python twin of :func:`normalize_header_name` for driver-side column names."""
    return name.strip(" ").replace(" ", "_")


def sql_parse_us_date(text: str) -> str:
    """DuckDB twin of :func:`parse_us_date`."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END)"
    )


def sql_number_body(text: str) -> str:
    """DuckDB: the number text without surrounding blanks, NULL when not a number."""
    shape = r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*"
    return f"(CASE WHEN regexp_full_match({text}, '{shape}') THEN regexp_extract({text}, '{shape}', 1) END)"


def sql_parse_number(text: str) -> str:
    """DuckDB twin of :func:`parse_number`."""
    v = f"TRY_CAST({sql_number_body(text)} AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"
