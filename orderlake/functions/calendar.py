"""Calendar attributes of a date, all from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.keys import date_key


def calendar_columns(day: Column) -> dict[str, Column]:
    """Date-dimension attributes of ``day`` in dimension column order.

    ``week_of_year`` is the ISO-8601 week (2021-01-01 is week 53) while
    ``year`` is the calendar year; ``is_weekend`` is true on Saturday and Sunday.
    """
    return {
        "date_key": date_key(day),
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month_number": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "week_of_year": F.weekofyear(day),
        "day_of_month": F.dayofmonth(day),
        "day_name": F.date_format(day, "EEEE"),
        "is_weekend": F.dayofweek(day).isin(1, 7),
    }


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")
