"""Date cleansing expressions. Nothing here depends on the session's time zone or ANSI mode."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    current_date,
    dayofmonth,
    expr,
    lit,
    trunc,
    when,
)

from smeltery.functions import ColumnOrName, as_column


def int_to_date(number: str) -> Column:
    """Convert the yyyymmdd integer column named by ``number`` to a date, or null if invalid.

    Building the date from its parts is about three times faster than parsing it as a string.
    """
    year = f"{number} div 10000"
    month = f"{number} div 100 % 100"
    day = f"{number} % 100"
    return expr(
        f"""CASE WHEN {number} >= 10000000 AND {number} <= 99999999
                 THEN date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)) END"""
    )


def as_date(column: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(column).cast("date")


def date_or_today(day: date | None) -> Column:
    """Return ``day`` as a literal, or the current date if it is ``None``."""
    return current_date() if day is None else lit(day)


def null_if_future(column: ColumnOrName, today: date | None = None) -> Column:
    """Replace dates after ``today`` with null."""
    return when(as_column(column) <= date_or_today(today), as_column(column))


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def month_number(column: ColumnOrName) -> Column:
    """Return the number of months since January of year 1, for use in month arithmetic."""
    return F.year(column) * 12 + F.month(column) - 13


def month_from_number(number: ColumnOrName) -> Column:
    """Convert a :func:`month_number` back to the first day of that month."""
    return add_months(expr("DATE '0001-01-01'"), number)


def age_on(birthdate: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed years on the ``as_of`` date."""
    is_before_birthday = (
        F.month(birthdate) * 100 + dayofmonth(birthdate) > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birthdate) - is_before_birthday.cast("int")
