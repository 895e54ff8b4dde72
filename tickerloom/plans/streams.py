"""Streaming jobs backfilled from the archived tables. Each query returns its job's final table."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.inputs import resolve_target, prepare_warehouse
from tickerloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS, FACT_KEY
from tickerloom.storage.publishing import Snapshot
from tickerloom.streaming.ingest import merge_feed_prices, merge_price_files
from tickerloom.streaming.metrics import update_latest_metrics, update_monthly_movers
from tickerloom.streaming.monitoring import count_deliveries, track_spells
from tickerloom.streaming.replay import replay
from tickerloom.streaming.runner import BatchHandler


def stream_yaml_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update daily bars incrementally as YAML price files arrive."""
    target = resolve_target(spark, target, "stream")
    snapshot = replay(spark, data_dir, "price_files", merge_price_files, target)
    return snapshot.read("daily_bars").select(*BAR_KEY, *BAR_VALUE_COLUMNS, "path")


def stream_prices_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the live feed into the stored prices; a late record never overwrites a newer bar."""
    warehouse = prepare_warehouse(spark, data_dir, target)
    snapshot = _replay_feed(spark, data_dir, merge_feed_prices, warehouse)
    return snapshot.read("daily_prices").select(*FACT_KEY, *BAR_VALUE_COLUMNS)


def stream_latest_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each ticker's latest return, volatility and moving averages."""
    return _replay_feed(spark, data_dir, update_latest_metrics, target).read(
        "latest_metrics"
    )


def stream_monthly_movers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each month's top gainers and losers, updating them as late bars arrive."""
    return _replay_feed(spark, data_dir, update_monthly_movers, target).read(
        "monthly_movers"
    )


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count delivered, distinct, late and invalid feed records per arrival date."""
    return _replay_feed(spark, data_dir, count_deliveries, target).read("feed_counts")


def stream_trading_spells(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each ticker's trading activity, allowing gaps of at most seven days."""
    return _replay_feed(spark, data_dir, track_spells, target).read("trading_spells")


def _replay_feed(
    spark: SparkSession, data_dir: str, step: BatchHandler, target: str | None
) -> Snapshot:
    return replay(
        spark, data_dir, "price_bars", step, resolve_target(spark, target, "stream")
    )
