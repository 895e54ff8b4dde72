"""Transform bars into rows for the warehouse's dimension and fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when, zeroifnull

from tickerloom.functions.numbers import stored_metric, stored_price
from tickerloom.functions.rules import value_rejection_reason
from tickerloom.operators.keyed import with_row_number
from tickerloom.schemas import (
    BAR_VALUE_COLUMNS,
    FACT_KEY,
    METRIC_COLUMNS,
    PRICE_COLUMNS,
)
from tickerloom.sources.tables import StarSchema


def join_star_tables(star: StarSchema) -> DataFrame:
    """Inner-join the three tables into one row per stock and date, with all stored values."""
    stocks, prices, metrics = star
    if (
        stocks.sparkSession.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
        == "false"
    ):
        # Both joins reuse one shuffle, and per-ticker aggregates reduce map-side before the next.
        prices = prices.repartition("stock_id")
        metrics = metrics.repartition("stock_id")
    # Both fact tables grow with the data and compress well, so neither should be broadcast.
    facts = prices.join(metrics.hint("merge"), list(FACT_KEY))
    return facts.join(stocks.withColumnRenamed("id", "stock_id"), "stock_id").select(
        "stock_id",
        "ticker",
        "name",
        "sector",
        "date",
        *BAR_VALUE_COLUMNS,
        *METRIC_COLUMNS,
    )


def append_new_stocks(
    stocks: DataFrame, listings: DataFrame, traded_tickers: DataFrame
) -> DataFrame:
    """Append new tickers that are both listed and traded, leaving existing stocks unchanged.

    New ids are assigned consecutively after the current maximum, in ticker order.
    """
    new_listings = (
        listings.select("ticker", col("company").alias("name"), "sector")
        .join(traded_tickers, "ticker", "left_semi")
        .join(stocks, "ticker", "left_anti")
    )
    max_id = stocks.agg(zeroifnull(F.max("id"))).scalar()
    new_stocks = with_row_number(new_listings, ["ticker"], "id").withColumn(
        "id", col("id") + max_id
    )
    return stocks.unionByName(new_stocks)


def with_stock_id(bars: DataFrame, stocks: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each ticker's `stock_id`; by default, bars of unknown tickers are dropped."""
    return bars.join(
        stocks.select("ticker", col("id").alias("stock_id")), "ticker", how
    )


def storable(bars: DataFrame) -> DataFrame:
    """Return bars that have a stock id and whose values are all present and fit the stored types."""
    return bars.filter(_rejection_reason().isNull())


def get_rejected_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that `storable` filters out, each with its rejection `reason`."""
    return bars.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def price_rows(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Project storable bars to the `daily_prices` schema, followed by any `extra_columns`."""
    prices = [stored_price(col(price)).alias(price) for price in PRICE_COLUMNS]
    return bars.select(*FACT_KEY, *prices, "volume", *extra_columns)


def metric_rows(bars: DataFrame) -> DataFrame:
    """Project bars with returns to the `performance_metrics` schema; overflows become NULL."""
    metrics = [stored_metric(col(metric)).alias(metric) for metric in METRIC_COLUMNS]
    return bars.select(*FACT_KEY, *metrics)


def diff_prices(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the inserts and updates that an upsert would apply to stored prices."""
    old = stored.select(*FACT_KEY, struct(*BAR_VALUE_COLUMNS).alias("old"))
    new = incoming.select(*FACT_KEY, struct(*BAR_VALUE_COLUMNS).alias("new"))
    return (
        new.join(old.hint("merge"), list(FACT_KEY), "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            *FACT_KEY,
            when(isnull("old"), "insert").otherwise("update").alias("action"),
            col("old.close").alias("old_close"),
            col("new.close").alias("new_close"),
            col("old.volume").alias("old_volume"),
            col("new.volume").alias("new_volume"),
        )
    )


def _rejection_reason() -> Column:
    return when(isnull("stock_id"), "unlisted").otherwise(value_rejection_reason())
