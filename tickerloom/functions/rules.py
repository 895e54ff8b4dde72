"""Validation rules that a bar must pass to be stored, shared by loads, streams and audits."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickerloom.functions.numbers import finite_or_null
from tickerloom.schemas import PRICE_COLUMNS, PRICE_LIMIT


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def has_ticker() -> Column:
    """Check whether the ticker is non-null and non-empty."""
    return col("ticker").isNotNull() & (col("ticker") != "")


def has_key() -> Column:
    """Check whether the record has both a ticker and a `bar_time`."""
    return has_ticker() & col("bar_time").isNotNull()


def has_missing_price() -> Column:
    """Check whether any OHLC price is NULL, NaN or infinite."""
    return any_of(finite_or_null(col(price)).isNull() for price in PRICE_COLUMNS)


def has_price_overflow() -> Column:
    """Check whether any finite price overflows the stored decimal type."""
    return any_of(
        F.abs(finite_or_null(col(price))) >= PRICE_LIMIT for price in PRICE_COLUMNS
    )


def key_rejection_reason() -> Column:
    """Return the rejection reason for a missing ticker or timestamp, or NULL for a valid key."""
    return when(~has_ticker(), "no_ticker").when(col("bar_time").isNull(), "no_date")


def value_rejection_reason() -> Column:
    """Return the rejection reason for invalid prices or volume, or NULL if they are valid."""
    is_missing = has_missing_price() | col("volume").isNull()
    return when(is_missing, "missing_value").when(has_price_overflow(), "price_range")
