"""Technical indicators over stored prices. Threshold comparisons use whole cents to stay exact."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    when,
)

from tickerloom.functions.numbers import (
    to_cents,
    gain,
    loss,
    relative_change,
    relative_strength_index,
)
from tickerloom.functions.windows import by_date, cumulative_window
from tickerloom.operators.metrics import (
    MOVING_AVERAGE_BARS,
    RSI_BARS,
    VOLATILITY_BARS,
    with_gains_and_losses,
)
from tickerloom.operators.packing import days_of, pack_series, sliced, unpack
from tickerloom.operators.panel import YEAR_DAYS
from tickerloom.operators.series import by_series

OVERBOUGHT = 70
OVERSOLD = 30


def find_crossovers(
    series: DataFrame, window_sizes: tuple[int, int] = MOVING_AVERAGE_BARS
) -> DataFrame:
    """Find the dates of moving average crossovers.

    The direction is 'up' when the fast average rises above the slow one, and 'down' when it falls
    back to or below it.
    """
    fast, slow = window_sizes
    running_total = col("running")
    # A difference of running totals gives each moving sum in constant time.
    moving_sums = {
        f"sum{n}": running_total - lag(running_total, n, 0).over(by_date())
        for n in window_sizes
    }
    is_above = when(
        col("bar") >= slow, col(f"sum{fast}") * slow > col(f"sum{slow}") * fast
    )
    return (
        by_series(series)
        .select(
            "ticker",
            "date",
            "close",
            row_number().over(by_date()).alias("bar"),
            F.sum(to_cents(col("close"))).over(cumulative_window()).alias("running"),
        )
        .withColumns(moving_sums)
        .withColumns({"above": is_above, "was_above": lag(is_above).over(by_date())})
        .where(col("above") != col("was_above"))
        .select(
            "ticker",
            "date",
            when(col("above"), "up").otherwise("down").alias("direction"),
            "close",
            *((col(f"sum{n}") / (100 * n)).alias(f"ma{n}") for n in window_sizes),
        )
    )


def compute_latest_indicators(series: DataFrame) -> DataFrame:
    """Return each stock's latest close with its moving averages, RSI and recent volatility.

    Only the bars within the longest lookback window are shuffled.
    """
    newest_first = Window.partitionBy("ticker").orderBy(desc("date"))
    max_lookback = max(*MOVING_AVERAGE_BARS, RSI_BARS + 1, VOLATILITY_BARS + 1)
    price = col("price")
    prev_price = col("previous")
    recent_bars = (
        series.select("ticker", "sector", "date", "close")
        .withColumn("age", row_number().over(newest_first))
        .where(col("age") <= max_lookback)
        .withColumn("price", to_cents(col("close")))
        .withColumn("previous", lead(price).over(newest_first))
    )

    def limit_to_lookback(num_bars: int, value: Column) -> Column:
        return when(col("age") <= num_bars, value)

    gains, losses = (
        F.sum(limit_to_lookback(RSI_BARS, func(price - prev_price)))
        for func in (gain, loss)
    )
    returns = limit_to_lookback(
        VOLATILITY_BARS, relative_change(price, prev_price) * 100
    )
    volatility = when(count(returns) == VOLATILITY_BARS, stddev_samp(returns))
    return recent_bars.groupBy("ticker", "sector").agg(
        F.max("date").alias("date"),
        min_by("close", "age").alias("close"),
        *(
            when(count("*") >= n, F.sum(limit_to_lookback(n, price)) / (100 * n)).alias(
                f"ma{n}"
            )
            for n in MOVING_AVERAGE_BARS
        ),
        relative_strength_index(gains, losses).alias("rsi"),
        volatility.alias(f"volatility_{VOLATILITY_BARS}"),
    )


def find_extreme_rsi_episodes(
    series: DataFrame, overbought: int = OVERBOUGHT, oversold: int = OVERSOLD
) -> DataFrame:
    """Find runs of consecutive bars whose RSI is above `overbought` or below `oversold`."""
    prices = series.select(
        "ticker", "date", "close", to_cents(col("close")).alias("price")
    )
    scaled_gains = col("gains") * 100
    total_movement = col("gains") + col("losses")
    zone = when(scaled_gains > total_movement * overbought, "overbought").when(
        scaled_gains < total_movement * oversold, "oversold"
    )
    return (
        with_gains_and_losses(prices, "price")
        .withColumn("zone", zone)
        .withColumn("changed", ~col("zone").eqNullSafe(lag("zone").over(by_date())))
        .dropna(subset="zone")
        .withColumn(
            "start_date",
            F.max(when(col("changed"), col("date"))).over(cumulative_window()),
        )
        .groupBy("ticker", "start_date", "zone")
        .agg(
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("bars"),
            min_by("close", "date").alias("start_close"),
            max_by("close", "date").alias("end_close"),
        )
        .select(
            "ticker",
            "start_date",
            "end_date",
            "zone",
            "bars",
            "start_close",
            "end_close",
        )
    )


def compute_trailing_range(
    series: DataFrame, lookback_days: int = YEAR_DAYS
) -> DataFrame:
    """Compute the rolling high and low close over `lookback_days` calendar days, flagging new ones.

    A sliding frame would rescan the whole window for every row. With dates split into blocks of
    `lookback_days`, each window is a prefix of the current block plus a suffix of the previous one,
    and both need only a running min and max (van Herk, 1992). Each row is therefore also replicated
    into the next block (`lent` = 1).
    """
    day_index = datediff("date", lit("0001-01-01").cast("date"))
    replicated = (
        by_series(series)
        .select("ticker", "date", "close", explode(lit([0, 1])).alias("lent"))
        .withColumns(
            {
                "block": floor(day_index / lookback_days) + col("lent"),
                "offset": day_index % lookback_days,
            }
        )
    )
    block_window = Window.partitionBy("ticker", "block")
    prefix_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    close = col("close")
    block_close = when(col("lent") == 0, close)
    prev_block_close = when(col("lent") == 1, close)
    prior_extremes = {
        "high": greatest(
            F.max(block_close).over(prefix_window),
            F.max(prev_block_close).over(suffix_window),
        ),
        "low": least(
            F.min(block_close).over(prefix_window),
            F.min(prev_block_close).over(suffix_window),
        ),
    }
    return (
        replicated.withColumns(prior_extremes)
        .where(col("lent") == 0)
        .select(
            "ticker",
            "date",
            greatest(close, "high").alias("year_high"),
            least(close, "low").alias("year_low"),
            coalesce(close > col("high"), lit(False)).alias("new_high"),
            coalesce(close < col("low"), lit(False)).alias("new_low"),
        )
    )


def compute_smoothed_indicators(series: DataFrame) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI over each ticker's full history.

    Each value depends on the previous one, which window functions cannot express, so pandas
    evaluates the recurrence on the executors, vectorized across tickers.
    """
    ema_schema = ", ".join(f"ema{n} DOUBLE" for n in MOVING_AVERAGE_BARS)
    return (
        pack_series(by_series(series), value="close")
        .mapInArrow(
            _smooth_batches,
            f"ticker STRING, date DATE, {ema_schema}, gains DOUBLE, losses DOUBLE",
        )
        .withColumn(
            "smoothed_rsi", relative_strength_index(col("gains"), col("losses"))
        )
        .drop("gains", "losses")
    )


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        calendar = days_of(batch["points"])
        closes = pd.DataFrame(unpack(batch["points"], calendar).T)
        change = closes.ffill().diff().fillna(0.0).where(closes.notna())
        ticker_idx, day_idx = np.nonzero(closes.notna().to_numpy().T)
        yield pa.record_batch(
            {
                "ticker": batch["key"].take(ticker_idx),
                "date": pa.array(calendar[day_idx]).cast(pa.date32()),
                **{
                    f"ema{n}": _compute_ema(closes, 2 / (n + 1))[day_idx, ticker_idx]
                    for n in MOVING_AVERAGE_BARS
                },
                "gains": _compute_ema(change.clip(lower=0), 1 / RSI_BARS)[
                    day_idx, ticker_idx
                ],
                "losses": _compute_ema(change.clip(upper=0).abs(), 1 / RSI_BARS)[
                    day_idx, ticker_idx
                ],
            }
        )


def _compute_ema(values: pd.DataFrame, alpha: float) -> np.ndarray:
    """Compute the exponential moving average of each column, skipping dates without a bar."""
    return values.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
