"""Conversions between dates and the yyyymmdd integers used by the CRM and the date dimension."""

from calendar import SATURDAY
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc, weekday

from tallyhouse.functions.text import quoted

OnInvalid = Literal["raise", "null"]


def date_from_number(column: str, on_invalid: OnInvalid = "raise") -> Column:
    """Convert a yyyymmdd integer column to a date using arithmetic rather than string parsing.

    Values other than positive eight-digit integers are placeholders and return null. Invalid
    eight-digit dates, such as 20230231, fail the job, or return null if ``on_invalid="null"``.
    """
    number = quoted(column)
    year = f"{number} div 10000"
    month = f"{number} div 100 % 100"
    day = f"{number} % 100"
    date_sql = f"make_date({year}, {month}, {day})"
    days_in_month = f"day(last_day(make_date({year}, {month}, 1)))"
    # In ANSI mode, make_date raises on invalid dates. Relying on that keeps the whole-stage
    # generated code for sales below the JVM's size limit for JIT compilation.
    parse_sql = {
        "raise": f"coalesce({date_sql}, raise_error('Impossible yyyymmdd date'))",
        "null": f"IF({month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND {days_in_month}, {date_sql}, NULL)",
    }[on_invalid]
    return expr(f"IF({number} >= 10000000 AND {number} <= 99999999, {parse_sql}, NULL)")


def date_key(column: str) -> Column:
    """Convert a date to its yyyymmdd integer key in the date dimension."""
    date_col = quoted(column)
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month as a date, avoiding time zone conversion."""
    return trunc(date_col, "month")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date_col) >= SATURDAY
