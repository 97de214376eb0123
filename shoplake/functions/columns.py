"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Revenue of an item line: price plus freight, null when either is null."""
    return _col(price) + _col(freight)


def round_quotient(total: Column, count: Column, places: int = 2) -> Column:
    """``total`` / ``count`` rounded half up; null for a count of zero.

    Spark's ``avg`` on decimals rounds to six places first; dividing the exact
    sum by the count keeps enough digits that the half-up rounding is exact.
    """
    return F.round(F.try_divide(total, count.cast("decimal(19,0)")), places)


def mean_half_up(c: str | Column, places: int = 2) -> Column:
    """Mean of the non-null values rounded half up; null for no values."""
    c = _col(c)
    return round_quotient(F.sum(c), F.count(c), places)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def normalized_status(c: str | Column = "order_status") -> Column:
    """Status with surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def null_safe_count_distinct(c: str | Column) -> Column:
    """Distinct values of a column, a null counting as one more value."""
    c = _col(c)
    has_null = F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
    return (F.count_distinct(c) + has_null).cast("bigint")
