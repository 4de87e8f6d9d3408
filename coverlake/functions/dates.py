"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of hire-date text accepted by the ETL: an ISO day, or an ISO day with a time.
ISO_DAY_OR_DATETIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2})?$"
ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any script."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def parse_iso_date(c, allow_time: bool = True) -> Column:
    """Trimmed text as a date when it is ``yyyy-MM-dd`` (optionally ``THH:mm:ss``) and a real day.

    Anything else, including impossible days such as 02-30, is NULL.
    """
    text = strip_ws(c)
    shape = ISO_DAY_OR_DATETIME if allow_time else ISO_DAY
    return F.when(text.rlike(shape), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d) -> Column:
    return F.trunc(col_(d), "month")


def each_month(first, last) -> Column:
    """The first day of every month from ``first`` to ``last``, both of them first days."""
    return F.sequence(col_(first), col_(last), F.expr("INTERVAL 1 MONTH"))


def day_number(d) -> Column:
    """Days since 1970-01-01; an integer ordering key for range frames."""
    return F.unix_date(col_(d))
