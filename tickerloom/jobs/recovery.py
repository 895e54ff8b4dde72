"""Simulate failure recovery: interrupt a load, inspect the visible snapshot, and rerun the load."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickerloom.jobs.load import load_feed
from tickerloom.sources.tables import StarSchema, read_star_snapshot
from tickerloom.storage.publishing import Snapshot


class LoadInterrupted(Exception):
    """Raised during a load to simulate a failure."""


def simulate_restart(feed: DataFrame, listings: DataFrame, warehouse: str) -> DataFrame:
    """Interrupt a load between its two fact table writes, then rerun it without cleanup.

    Returns the `compute_control_totals` result for the snapshot visible to readers in each phase.
    """

    def fail_after_prices(table: str) -> None:
        if table == "daily_prices":
            raise LoadInterrupted(table)

    with suppress(LoadInterrupted):
        load_feed(feed, listings, warehouse, fail_after_prices)
    failure_snapshot = Snapshot(feed.sparkSession, warehouse)
    restart_snapshot = load_feed(feed, listings, warehouse)
    totals_before, totals_after = (
        compute_control_totals(read_star_snapshot(snapshot)).select(
            lit(phase).alias("phase"), "*"
        )
        for phase, snapshot in (
            ("after_stop", failure_snapshot),
            ("after_restart", restart_snapshot),
        )
    )
    return totals_before.unionByName(totals_after)


def compute_control_totals(star: StarSchema) -> DataFrame:
    """Return each stock's fact table row counts, latest price date and sum of closing prices."""
    prices = star.daily_prices.groupBy("stock_id").agg(
        count("*").alias("price_rows"),
        F.max("date").alias("last_date"),
        F.sum("close").alias("close_sum"),
    )
    metrics = star.performance_metrics.groupBy("stock_id").agg(
        count("*").alias("metric_rows")
    )
    return (
        star.stocks.select(col("id").alias("stock_id"), "ticker")
        .join(prices, "stock_id", "left")
        .join(metrics, "stock_id", "left")
        .fillna(0, ["price_rows", "metric_rows"])
        .select(
            "stock_id", "ticker", "price_rows", "metric_rows", "last_date", "close_sum"
        )
    )
