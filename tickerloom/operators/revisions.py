"""Revision history, point-in-time queries and source reconciliation for daily bars."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tickerloom.operators.bars import (
    FEED_PRECEDENCE,
    get_dated_records,
    with_finite_prices,
)
from tickerloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS, PRICE_SCALE


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of daily bars, each version valid until the next one arrives.

    The current bar at any time is the highest-precedence record received so far. A new `version`
    starts whenever its prices or volume change. Records with the same arrival time are deduplicated
    by precedence before the shuffle, and a ticker's dates are distributed across all tasks.
    """
    arrivals = (
        with_finite_prices(get_dated_records(feed))
        .groupBy(*BAR_KEY, col("received_at").alias("valid_from"))
        .agg(
            F.max(
                struct(*FEED_PRECEDENCE, struct(*BAR_VALUE_COLUMNS).alias("values"))
            ).alias("bar")
        )
    )
    arrival_window = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    return (
        arrivals.withColumn("bar", F.max("bar").over(arrival_window))
        .withColumn("before", lag("bar.values").over(arrival_window))
        .filter(~col("bar.values").eqNullSafe(col("before")))
        .select(
            *BAR_KEY,
            row_number().over(arrival_window).alias("version"),
            "valid_from",
            lead("valid_from").over(arrival_window).alias("valid_to"),
            "bar.bar_id",
            "bar.values.*",
        )
    )


def filter_as_of(history: DataFrame, clock: dt.datetime) -> DataFrame:
    """Return the rows from `build_revision_history` that were current as of `clock`."""
    as_of = lit(clock.isoformat()).cast("timestamp_ntz")
    still_valid = isnull("valid_to") | (col("valid_to") > as_of)
    return history.filter((col("valid_from") <= as_of) & still_valid)


def reconcile_bars(feed_bars: DataFrame, file_bars: DataFrame) -> DataFrame:
    """Full-join feed and file bars on ticker and date, adding `status` and the `differing` fields.

    Prices are compared at their stored scale of two decimals, and all comparisons are null-safe.
    """

    def prefix_columns(bars: DataFrame, side: str, source_column: str) -> DataFrame:
        return bars.select(
            *BAR_KEY,
            source_column,
            *(col(c).alias(f"{side}_{c}") for c in BAR_VALUE_COLUMNS),
        )

    def values_match(column: str) -> Column:
        feed = col(f"feed_{column}")
        file = col(f"file_{column}")
        if column not in PRICE_COLUMNS:
            return feed.eqNullSafe(file)
        rounded_feed, rounded_file = (
            F.round(side, PRICE_SCALE) for side in (feed, file)
        )
        return feed.eqNullSafe(file) | rounded_feed.eqNullSafe(rounded_file)

    joined = prefix_columns(feed_bars, "feed", "bar_id").join(
        prefix_columns(file_bars, "file", "path"), list(BAR_KEY), "full"
    )
    differing = concat_ws(
        ",", *(when(~values_match(column), column) for column in BAR_VALUE_COLUMNS)
    )
    status = (
        when(isnull("path"), "feed_only")
        .when(isnull("bar_id"), "file_only")
        .when(differing == "", "equal")
        .otherwise("different")
    )
    return joined.select(
        *BAR_KEY,
        status.alias("status"),
        when(status == "different", differing).alias("differing"),
        *joined.columns[len(BAR_KEY) :],
    )
