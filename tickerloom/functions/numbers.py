"""Arithmetic on prices and returns. Missing values are always NULL, never NaN or infinity."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from tickerloom.schemas import (
    METRIC_SCALE,
    PERCENT_TYPE,
    PRICE_SCALE,
    DECIMAL_PRECISION,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with NULL (Spark orders NaN above infinity)."""
    return when(F.abs(value) < math.inf, value)


def stored_price(value: Column) -> Column:
    """Convert to the stored price type, returning NULL on overflow.

    Rounds the shortest decimal representation half away from zero, so 1.005 becomes 1.01.
    """
    return _to_decimal(value, PRICE_SCALE)


def stored_metric(value: Column) -> Column:
    """Round to four decimal places using the same rules as `stored_price`."""
    return _to_decimal(value, METRIC_SCALE)


def as_percent(fraction: Column) -> Column:
    """Convert a stored four-decimal fraction to an exact two-decimal percentage."""
    return (fraction * 100).cast(PERCENT_TYPE)


def to_cents(price: Column) -> Column:
    """Convert a stored price to integer cents for fast, exact sums and comparisons."""
    return (price * 100).cast("long")


def to_basis_points(percent: Column) -> Column:
    """Convert a two-decimal percentage to basis points.

    The result is an integer-valued double, so its sums and squares are exact.
    """
    return rint(percent.cast("double") * 100)


def relative_change(value: Column, previous: Column) -> Column:
    """Return `value / previous - 1`, or NULL if `previous` is NULL or zero."""
    return try_divide(value, previous) - 1


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or NULL if `total` is NULL or zero."""
    return try_divide(part * 100.0, total)


def clip_or_zero(value: Column, bound: float) -> Column:
    """Clip the value to `[-bound, bound]`, treating NULL as 0."""
    return greatest(lit(-bound), least(lit(bound), zeroifnull(value)))


def gain(change: Column) -> Column:
    """Return the change if positive, otherwise 0 (including for NULL)."""
    return when(change > 0, change).otherwise(0)


def loss(change: Column) -> Column:
    """Return the absolute value of a negative change, otherwise 0 (including for NULL)."""
    return when(change < 0, -change).otherwise(0)


def relative_strength_index(gains: Column, losses: Column) -> Column:
    """Return the RSI, from 0 (only losses) to 100 (only gains), or NULL if both are zero."""
    return try_divide(gains, gains + losses) * 100


def _to_decimal(value: Column, scale: int) -> Column:
    """Round to a decimal with the given scale.

    Spark's cast converts through a string, which is slow, so it is only used near a rounding tie.
    """
    scaled = value * 10**scale
    decimal_type = DecimalType(DECIMAL_PRECISION, scale)
    units = rint(scaled)
    decimal_units = units.try_cast("long").try_cast(DecimalType(DECIMAL_PRECISION, 0))
    rounded = (decimal_units * Decimal(1).scaleb(-scale)).cast(decimal_type)
    return when(F.abs(scaled - units) < 0.499, rounded).otherwise(
        value.try_cast(decimal_type)
    )
