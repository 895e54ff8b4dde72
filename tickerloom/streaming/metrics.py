"""Batch handlers that update per-ticker metrics and monthly movers, including corrections."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, min_by, row_number, when

from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators import digests
from tickerloom.operators.bars import FEED_PRECEDENCE, get_dated_records, merge_versions
from tickerloom.operators.metrics import MOVING_AVERAGE_BARS
from tickerloom.operators.movers import top_movers
from tickerloom.schemas import BAR_KEY
from tickerloom.session import run_concurrently
from tickerloom.storage.publishing import BY_MONTH_AND_STOCK, BY_STOCK, Partition, Draft


def update_latest_metrics(draft: Draft, feed: DataFrame) -> None:
    """Update `latest_metrics` with the latest bar, total return, volatility and moving averages.

    Only tickers present in the batch are recomputed.
    """
    closes = _extract_close_prices(feed)
    partitions = draft.cells_in(closes, BY_MONTH_AND_STOCK)
    tickers = closes.select("ticker").distinct()
    run_concurrently(
        draft.spark,
        partial(_update_month_digests, draft, closes, partitions),
        partial(
            draft.merge, "recent_closes", closes, _get_recent_bars, BY_STOCK, partitions
        ),
    )
    recent_closes, history = (
        draft.read(table, partitions).join(tickers, "ticker", "left_semi")
        for table in ("recent_closes", "month_digests")
    )
    latest_df = recent_closes.groupBy("ticker").agg(
        F.max("date").alias("date"),
        min_by("close", "age").alias("close"),
        *map(_latest_moving_average, MOVING_AVERAGE_BARS),
    )
    ma_columns = (f"ma{bars}" for bars in MOVING_AVERAGE_BARS)
    columns = [
        "ticker",
        "bars",
        "date",
        "close",
        "total_return",
        "volatility",
        *ma_columns,
    ]
    metrics = (
        digests.compute_history_totals(history)
        .join(latest_df, "ticker")
        .select(columns)
    )
    draft.upsert("latest_metrics", metrics, ["ticker"], BY_STOCK, partitions)


def update_monthly_movers(draft: Draft, feed: DataFrame) -> None:
    """Update `monthly_movers`, revising past months when late bars arrive.

    Rankings are stored per ticker bucket, so only the affected buckets are re-ranked.
    """
    closes = _extract_close_prices(feed)
    partitions = draft.cells_in(closes, BY_MONTH_AND_STOCK)
    _update_month_digests(draft, closes, partitions)
    returns = digests.compute_monthly_returns(draft.read("month_digests", partitions))
    rankings = top_movers(
        returns.withColumn("bucket", draft.bucket_of(returns)), within=["bucket"]
    )
    draft.merge(
        "bucket_movers",
        rankings,
        lambda _existing, updates: updates,
        BY_STOCK,
        partitions,
    )
    candidates = draft.read("bucket_movers").select(*returns.columns).distinct()
    draft.replace("monthly_movers", top_movers(candidates))


def _extract_close_prices(feed: DataFrame) -> DataFrame:
    close = finite_or_null(col("close")).alias("close")
    return get_dated_records(feed).select(*BAR_KEY, *FEED_PRECEDENCE, close)


def _update_month_digests(
    draft: Draft, closes: DataFrame, cells: set[Partition]
) -> None:
    draft.merge("daily_closes", closes, merge_versions, BY_MONTH_AND_STOCK, cells)
    updated_digests = digests.month_digests(draft.read("daily_closes", cells))
    draft.upsert("month_digests", updated_digests, BAR_KEY, BY_STOCK, cells)


def _get_recent_bars(stored: DataFrame, closes: DataFrame) -> DataFrame:
    """Merge new closes and return each ticker's bars within the longest moving average window.

    Bars are never deleted, so older bars cannot re-enter the window.
    """
    recency_rank = row_number().over(Window.partitionBy("ticker").orderBy(desc("date")))
    merged_df = merge_versions(stored, closes).withColumn("age", recency_rank)
    return merged_df.filter(col("age") <= max(MOVING_AVERAGE_BARS))


def _latest_moving_average(bars: int) -> Column:
    closes = when(col("age") <= bars, col("close"))
    return when(count(closes) == bars, avg(closes)).alias(f"ma{bars}")
