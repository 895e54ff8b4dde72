"""Deduplicate raw records (snapshots, corrections, duplicates) into one bar per ticker and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    when,
)

from tickerloom.functions.numbers import finite_or_null
from tickerloom.functions.rules import (
    has_key,
    key_rejection_reason,
    value_rejection_reason,
)
from tickerloom.operators.keyed import first_per_key, union_by_name
from tickerloom.operators.series import by_series
from tickerloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from tickerloom.storage.scratch import materialize

# For each ticker and day, deduplication keeps the record that sorts highest on these columns.
FEED_PRECEDENCE = ("bar_time", "bar_id")
FILE_PRECEDENCE = ("bar_time", "path", "position")
# A ticker with more records than this is deduplicated before being shuffled to a single task.
SKEW_THRESHOLD_RECORDS = 100_000


def get_dated_records(records: DataFrame) -> DataFrame:
    """Keep records that have a ticker and a timestamp, and derive `date` from `bar_time`."""
    return records.filter(has_key()).withColumn("date", col("bar_time").cast("date"))


def get_trading_dates(records: DataFrame) -> DataFrame:
    """Return the distinct (ticker, date) pairs."""
    return get_dated_records(records).select(*BAR_KEY).distinct()


def get_traded_tickers(records: DataFrame) -> DataFrame:
    """Return the distinct tickers that have at least one bar."""
    return records.filter(has_key()).select("ticker").distinct()


def summarise_ticker_activity(records: DataFrame) -> DataFrame:
    """Return the latest `bar_time` and the record count (`records`) for each traded ticker."""
    aggregations = F.max("bar_time").alias("bar_time"), count("*").alias("records")
    return get_dated_records(records).groupBy("ticker").agg(*aggregations)


def get_latest_versions(
    df: DataFrame,
    precedence: Sequence[str] = FEED_PRECEDENCE,
    key: Sequence[str] = BAR_KEY,
) -> DataFrame:
    """Return the latest row per key, ordered by `precedence` descending with nulls last."""
    return first_per_key(df, key, [desc_nulls_last(column) for column in precedence])


def merge_versions(
    stored: DataFrame,
    incoming: DataFrame,
    precedence: Sequence[str] = FEED_PRECEDENCE,
    key: Sequence[str] = BAR_KEY,
) -> DataFrame:
    """Keep the latest version per key of stored and incoming rows, regardless of arrival order."""
    return get_latest_versions(union_by_name(stored, incoming), precedence, key)


def daily_bars(
    records: DataFrame, precedence: Sequence[str] = FEED_PRECEDENCE
) -> DataFrame:
    """Return the latest record per ticker and date, with non-finite prices set to NULL."""
    return with_finite_prices(
        get_latest_versions(get_dated_records(records), precedence)
    )


def build_daily_series(
    records: DataFrame,
    precedence: Sequence[str] = FEED_PRECEDENCE,
    skew_threshold: int = SKEW_THRESHOLD_RECORDS,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Compute `daily_bars` within the shuffle by series that downstream windows already need.

    Records are counted per ticker first, and only tickers above `skew_threshold` are deduplicated
    to one record per day in a separate shuffle. Pass the output of `summarise_ticker_activity` as
    `activity` if it has already been computed for these records.
    """
    dated = get_dated_records(records)
    activity = summarise_ticker_activity(records) if activity is None else activity
    skewed_tickers = activity.filter(col("records") > skew_threshold).select("ticker")
    if not (skewed_tickers := materialize(skewed_tickers)).isEmpty():
        non_skewed, skewed = (
            dated.join(skewed_tickers, "ticker", how) for how in ("anti", "semi")
        )
        dated = union_by_name(
            non_skewed, get_latest_versions(skewed, precedence)
        ).select(dated.columns)
    return with_finite_prices(get_latest_versions(by_series(dated), precedence))


def get_daily_bars_with_version_counts(feed: DataFrame) -> DataFrame:
    """Return the feed's daily bars, each with its number of distinct record versions."""
    latest_record = F.max(struct(*FEED_PRECEDENCE, *BAR_VALUE_COLUMNS))
    bars = (
        get_dated_records(feed)
        .groupBy(*BAR_KEY)
        .agg(latest_record.alias("bar"), count_distinct("bar_id").alias("versions"))
    )
    fields = [f"bar.{column}" for column in ("bar_id", "bar_time", *BAR_VALUE_COLUMNS)]
    return with_finite_prices(bars.select(*BAR_KEY, *fields, "versions"))


def validate_latest_records(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the latest raw record per ticker and day, with its rejection `reason`, if any."""
    listed_tickers = listings.select("ticker", lit(True).alias("listed"))
    reason = when(col("listed").isNull(), "unlisted").otherwise(
        value_rejection_reason()
    )
    return (
        get_latest_versions(get_dated_records(feed))
        .join(listed_tickers, "ticker", "left")
        .select(*feed.columns, reason.alias("reason"))
    )


def get_rejected_records(feed: DataFrame, validated_records: DataFrame) -> DataFrame:
    """Return the distinct feed records a load would reject, given `validate_latest_records` output.

    The join key is `bar_id`, so records skewed towards one ticker and day still spread across all
    tasks. A left outer join is used because Spark may run an anti join before deduplication.
    """
    validation_results = validated_records.select(
        "bar_id", "reason", lit(True).alias("won")
    )
    reason = coalesce(
        key_rejection_reason(), when(isnull("won"), "superseded"), "reason"
    )
    return (
        feed.dropDuplicates(["bar_id"])
        .join(validation_results.hint("merge"), "bar_id", "left")
        .select(*feed.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with NULL."""
    price_columns = [name for name in PRICE_COLUMNS if name in bars.columns]
    return bars.withColumns({name: finite_or_null(col(name)) for name in price_columns})
