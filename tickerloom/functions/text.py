r"""Strict parsing of source strings into typed values. Malformed input becomes NULL.

Patterns end in \z because Java's $ also matches before a final line break.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    split,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
    year,
    zeroifnull,
)

from tickerloom.functions.numbers import clip_or_zero, finite_or_null

# YAML null literals, in lower case.
NULL_LITERALS = ("", "~", "null")

_TRIM_PATTERN = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"^([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"
_BIGINT_DIGITS = 19


def ticker_of_symbol(symbol: Column) -> Column:
    """Extract the ticker (second field) from a `<company>: <ticker>` label and trim whitespace."""
    field = get(split(symbol, ":", 3), 1)
    return nullif(regexp_replace(field, _TRIM_PATTERN, ""), lit(""))


def parse_text(text: Column) -> Column:
    """Convert YAML null literals to NULL and leave other strings unchanged."""
    return when(~lower(text).isin(*NULL_LITERALS), text)


def parse_timestamp(text: Column, date_format: str | None = None) -> Column:
    """Parse a valid yyyy-MM-dd date, optionally followed by a space or T and HH:mm:ss.

    `date_format` is an optional fallback Spark datetime pattern, such as dd.MM.yyyy.
    """
    iso_timestamp = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if date_format is None:
        return iso_timestamp
    pattern = lit(date_format)
    is_parseable = year(try_to_timestamp(text, pattern)).between(1, 9_999)
    return coalesce(iso_timestamp, when(is_parseable, to_timestamp_ntz(text, pattern)))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Allows exponents but not digit separators."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal number as a BIGINT, truncating toward zero. Returns NULL on overflow.

    The decimal point is shifted in the string because a double loses precision above 2**53.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = regexp_replace(concat(integer_part, fraction), "^0+", "")
    width = length(digits) - length(fraction) + zeroifnull(exponent.try_cast("double"))
    # rpad also truncates. One digit beyond the BIGINT limit is enough to trigger overflow.
    integer_digits = rpad(
        digits, clip_or_zero(width, _BIGINT_DIGITS + 1).cast("int"), "0"
    )
    truncated = concat(sign, lit("0"), integer_digits)
    return (
        when(text.rlike(_INTEGER_PATTERN), text)
        .when(text.rlike(_NUMBER_PATTERN), truncated)
        .try_cast("long")
    )
