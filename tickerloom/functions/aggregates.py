"""Aggregates over two-decimal values that do not depend on row order or partitioning.

Sums use decimal arithmetic and are cast to double only for a final division of integer values, so
groups with equal statistics produce identical doubles and rankings break ties deterministically.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, floor, max_by, sqrt, try_divide, when


def latest_non_null(col_name: str) -> Column:
    """Return the non-null value with the latest `date`."""
    return max_by(col_name, when(col(col_name).isNotNull(), col("date")))


def mean_from_total(total: Column, count: Column) -> Column:
    """Divide a two-decimal total by a count, giving the nearest double or NULL for a count of 0."""
    return try_divide((total * 100).cast("double"), count * 100.0)


def exact_mean(col_name: str) -> Column:
    """Return the mean of the non-null values."""
    return mean_from_total(F.sum(col_name), F.count(col_name))


def exact_stddev(col_name: str) -> Column:
    """Return the sample standard deviation of non-null values, or NULL for fewer than two."""
    numerator, denominator = _variance_fraction(col_name)
    return sqrt(try_divide(numerator.cast("double"), denominator)) / 100


def rounded_mean(value: Column) -> Column:
    """Return the mean of a decimal column, rounded half to even to four decimal places."""
    return bround(try_divide(F.sum(value), F.count(value)), 4).cast("double")


def rounded_stddev(col_name: str) -> Column:
    """Return `exact_stddev` rounded half to even to four decimal places.

    The square root is inexact, so rounding compares the exact variance with the squared midpoint.
    """
    numerator, denominator = _variance_fraction(col_name)
    scaled_floor = floor(exact_stddev(col_name) * 10_000)
    midpoint = (scaled_floor * 2 + 1).cast("DECIMAL(14,0)")
    difference = numerator * 40_000 - midpoint * midpoint * denominator
    increment = (
        when(difference > 0, 1).when(difference == 0, scaled_floor % 2).otherwise(0)
    )
    return (scaled_floor + increment) / 10_000


def _variance_fraction(col_name: str) -> tuple[Column, Column]:
    """Return the sample variance, scaled by 10,000, as an integer numerator and denominator."""
    count = F.count(col_name)
    total = F.sum(col_name)
    sum_squares = F.sum(col(col_name) * col(col_name))
    numerator = ((sum_squares * count - total * total) * 10_000).cast("DECIMAL(38,0)")
    return numerator, count * (count - 1)
