"""Calendar keys and labels that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    element_at,
    explode,
    floor,
    format_string,
    get,
    lit,
    month,
    sequence,
    substring,
    transform,
    unix_date,
    weekday,
    year,
)

# Look up names by index, because date formatting depends on the session time zone.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def date_id(date_col: Column | str) -> Column:
    """Return the date dimension key as a yyyyMMdd integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_label(date_col: str) -> Column:
    """Format a date as yyyy-MM."""
    return substring(col(date_col).cast("string"), 1, 7)


def year_week(date_col: Column | str) -> Column:
    """Format a date as yyyy-ww, where week 01 starts on the year's first Monday.

    Earlier dates fall in week 00, so unlike ISO weeks, a week never spans two years.
    """
    week = floor((dayofyear(date_col) + 6 - weekday(date_col)) / 7)
    return format_string("%04d-%02d", year(date_col), week)


def month_name(date_col: str) -> Column:
    """Return the full English month name."""
    return element_at(lit(MONTH_NAMES), month(date_col))


def day_name(date_col: str) -> Column:
    """Return the full English weekday name."""
    return get(lit(DAY_NAMES), weekday(date_col))


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date in the inclusive range, or no rows if either bound is null."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date))
    return explode(transform(epoch_days, date_from_unix_date))
