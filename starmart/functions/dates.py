"""Date arithmetic that is independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column

YEARS = "decimal(5,1)"
DAYS_PER_YEAR = 365


def date_literal(value: date) -> Column:
    """Return a DATE literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def time_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def fill_open_end(end: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return the end date, or ``fallback`` cast to a date if the period is still open."""
    return F.coalesce(end, as_column(fallback).cast("date"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start)


def calendar_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar years, so 31 December to 1 January counts as one year."""
    return F.year(end) - F.year(start)


def tenure_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return tenure in 365-day years, rounded to one decimal place. Rounding ties cannot occur."""
    return (days_between(start, end) / DAYS_PER_YEAR).cast(YEARS)


def month_of(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_index_to_date(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    index = as_column(index)
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))
