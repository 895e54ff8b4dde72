"""Queries over the feed of decoded records. Returns are fractions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import exports
from tickerloom.operators import audits, metrics
from tickerloom.operators.bars import daily_bars
from tickerloom.operators.calendar import trading_gaps
from tickerloom.operators.listings import current_listings, unmatched, with_sector
from tickerloom.operators.revisions import filter_as_of
from tickerloom.plans.inputs import read_feed, read_listings, resolve_target
from tickerloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from tickerloom.sources.tables import read_table


def daily_bar_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the bars, deduplicated and sorted by ticker and date."""
    target = resolve_target(spark, target, "daily-bars")
    return exports.write_daily_bars(read_feed(spark, data_dir), target).read(
        "daily_bars"
    )


def bar_revision_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Publish every revision of each daily bar and return them, filtered as of `clock` if given."""
    target = resolve_target(spark, target, "revisions")
    snapshot = exports.write_revision_history(read_feed(spark, data_dir), target)
    history = snapshot.read("bar_revisions")
    return filter_as_of(history, clock) if clock else history


def price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous close, returns, volatility and two moving averages for each daily bar."""
    closes = daily_bars(read_feed(spark, data_dir)).select(*BAR_KEY, "close")
    return metrics.with_price_metrics(closes)


def relative_strength_index(
    spark: SparkSession, data_dir: str, window: int = metrics.RSI_BARS
) -> DataFrame:
    """Compute the relative strength index (RSI) of each daily bar over the last `window` bars."""
    return metrics.with_rsi(daily_bars(read_feed(spark, data_dir)), window).select(
        *BAR_KEY, "rsi"
    )


def ingest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bar count and the first ten bars with metrics, to spot-check a load."""
    return metrics.preview_daily_bars(read_feed(spark, data_dir))


def sector_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars of listed tickers, enriched with company and sector."""
    listings = current_listings(read_listings(spark, data_dir))
    enriched_bars = with_sector(daily_bars(read_feed(spark, data_dir)), listings)
    return enriched_bars.select(*BAR_KEY, "company", "sector", *BAR_VALUE_COLUMNS)


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers with no listing (dropped by enrichment) and listings with no bars."""
    return unmatched(
        read_feed(spark, data_dir), current_listings(read_listings(spark, data_dir))
    )


def trading_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a ticker has no bars for one or more market sessions."""
    return trading_gaps(read_feed(spark, data_dir))


def load_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed and listing rows that violate each warehouse constraint, before loading."""
    listing_violations = audits.count_listing_violations(read_listings(spark, data_dir))
    return audits.count_feed_violations(read_feed(spark, data_dir)).unionByName(
        listing_violations
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct ticker and daily bar counts, by month and overall."""
    return audits.estimate_feed_coverage(read_feed(spark, data_dir))


def bar_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish valid and rejected records separately; return the rejected records with reasons."""
    feed = read_feed(spark, data_dir)
    listings = read_listings(spark, data_dir)
    snapshot = exports.screen_feed(
        feed, listings, resolve_target(spark, target, "screened-feed")
    )
    return snapshot.read("rejected_bars").select(
        "bar_id", "ticker", "bar_time", "reason"
    )


def calendar_table_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export 21 calendar features per bar to CSV, then read the export back."""
    target = resolve_target(spark, target, "calendar")
    return exports.export_calendar(read_feed(spark, data_dir), target).read(
        "calendar_table.csv"
    )


def fact_csv_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export unrounded prices and metrics by stock id to CSV, then read both back and join them."""
    feed = read_feed(spark, data_dir)
    stocks = read_table(spark, data_dir, "stocks")
    snapshot = exports.export_facts(
        feed, stocks, resolve_target(spark, target, "facts")
    )
    exported_metrics = snapshot.read("performance_metrics.csv").hint("merge")
    return snapshot.read("daily_prices.csv").join(exported_metrics, ["id", "date"])
