"""Calendar labels and period boundaries for DATE columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_sub,
    dayofweek,
    dayofyear,
    floor,
    greatest,
    lit,
    lpad,
    month,
    quarter,
    substring,
    trunc,
    when,
)


def year_label(date: Column) -> Column:
    """Format the date as a year label, e.g. 2024."""
    return substring(date.cast("string"), 1, 4)


def quarter_label(date: Column) -> Column:
    """Format the date as a quarter label, e.g. 2024-Q1."""
    return concat(year_label(date), lit("-Q"), quarter(date).cast("string"))


def month_label(date: Column) -> Column:
    """Format the date as a month label, e.g. 2024-02."""
    return substring(date.cast("string"), 1, 7)


def next_month_label(label: Column) -> Column:
    """Return the label of the calendar month after the given `month_label`."""
    return month_label(add_months(concat(label, lit("-01")).cast("date"), 1))


def week_label(date: Column) -> Column:
    """Format the date as a week label, e.g. 2024-W07.

    Weeks start on Sunday. Days before the first Sunday of the year are in week 00.
    """
    week = floor((dayofyear(date) + 7 - dayofweek(date)) / 7)
    return concat(year_label(date), lit("-W"), lpad(week.cast("string"), 2, "0"))


def week_start(date: Column) -> Column:
    """Return the first day with the same `week_label`: Sunday, or 1 January if that is later."""
    return greatest(date_sub(date, dayofweek(date) - 1), trunc(date, "year"))


def half_year(date: Column) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return when(month(date) <= 6, 1).when(date.isNotNull(), 2)


def is_period_start(date: Column, period: str) -> Column:
    """Check whether the date is the first calendar day of its month, quarter or year."""
    return date == trunc(date, period)


def is_period_end(date: Column, period: str) -> Column:
    """Check whether the date is the last calendar day of its month, quarter or year."""
    return is_period_start(date_add(date, 1), period)
