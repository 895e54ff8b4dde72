"""Batch handlers that merge incoming files and feed rows into daily bar tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, trunc, when

from tickerloom.functions.rules import key_rejection_reason, value_rejection_reason
from tickerloom.operators.bars import (
    FEED_PRECEDENCE,
    FILE_PRECEDENCE,
    get_dated_records,
    get_latest_versions,
    merge_versions,
)
from tickerloom.operators.skew import is_broadcastable, salted_left_join
from tickerloom.operators.star import price_rows, with_stock_id
from tickerloom.schemas import FACT_KEY
from tickerloom.session import run_concurrently
from tickerloom.sources.price_files import (
    accepted_records,
    get_rejects,
    spooled_records,
)
from tickerloom.storage.publishing import Draft


def merge_price_files(draft: Draft, files: DataFrame) -> None:
    """Merge YAML files into `daily_bars`; invalid files and records go to `rejected_input`."""
    merge_fn = partial(merge_versions, precedence=FILE_PRECEDENCE)
    with spooled_records(files) as parsed:
        run_concurrently(
            draft.spark,
            partial(
                draft.merge,
                "daily_bars",
                get_dated_records(accepted_records(parsed)),
                merge_fn,
            ),
            partial(draft.append, "rejected_input", get_rejects(parsed)),
        )


def merge_feed_prices(draft: Draft, feed: DataFrame) -> None:
    """Merge feed rows into a warehouse's `daily_prices`; invalid rows go to `rejected_rows`.

    Prices retain their source row's timestamp and ID, so a late snapshot cannot overwrite a newer
    bar. Prices from batch loads have neither and are overwritten by any valid row.
    """
    stocks = draft.read("stocks")
    stock_ids = stocks.select("ticker", col("id").alias("stock_id"))
    valid_df = get_dated_records(feed.filter(value_rejection_reason().isNull()))
    if broadcast := is_broadcastable(stock_ids):
        bars = ticker_months = valid_df
    else:
        # The joins shuffle by ticker, so deduplicate or salt first to avoid skew from hot tickers.
        bars = get_latest_versions(valid_df)
        ticker_months = valid_df.select(
            "ticker", trunc("date", "month").alias("date")
        ).distinct()
    prices = price_rows(with_stock_id(bars, stocks), *FEED_PRECEDENCE)
    partitions = draft.cells_to_merge(
        ["daily_prices"], with_stock_id(ticker_months, stocks)
    )
    merge_fn = partial(merge_versions, key=FACT_KEY)
    ticker_reason = when(isnull("stock_id"), "unknown_ticker")
    flagged_df = salted_left_join(
        feed, stock_ids, "ticker", ["bar_id"], small=broadcast
    ).withColumn(
        "reason",
        coalesce(key_rejection_reason(), ticker_reason, value_rejection_reason()),
    )
    run_concurrently(
        draft.spark,
        partial(draft.merge, "daily_prices", prices, merge_fn, cells=partitions),
        partial(draft.append, "rejected_rows", flagged_df.dropna(subset="reason")),
    )
