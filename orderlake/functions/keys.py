"""Deterministic surrogate keys.

Keys are hashes of business text, so every executor computes the same key for
the same text without a lookup table or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def hash_key(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text of the non-NULL parts joined by '|'.

    Never NULL: NULL parts are skipped, as ``concat_ws`` does.
    """
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def text_key(value: Column) -> Column:
    """SHA-256 of one text value; NULL when the value is NULL."""
    return F.sha2(value, 256)


def content_hash(columns: list[str], seed: int = 0) -> Column:
    """64-bit hash of a row's columns that tells NULL from every value, wherever it stands."""
    return F.xxhash64(F.lit(seed), *[F.col(c).isNull() for c in columns], *columns)


def date_key(day: Column) -> Column:
    """A date as the integer yyyymmdd (NULL for NULL)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
