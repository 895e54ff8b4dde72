"""Returns, volatility, moving averages and relative strength index (RSI) of daily bars.

Input has one row per ticker and date. Any chain of these operators costs one shuffle by ticker.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    last,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from tickerloom.functions.numbers import (
    gain,
    loss,
    relative_change,
    relative_strength_index,
)
from tickerloom.functions.windows import (
    before,
    by_date,
    rolling_window,
    cumulative_window,
    unbounded_window,
)
from tickerloom.operators.bars import daily_bars, get_traded_tickers, get_trading_dates
from tickerloom.operators.series import by_series, with_moving_sums
from tickerloom.schemas import BAR_KEY, METRIC_COLUMNS

# Window sizes, in bars, for the moving averages, RSI and rolling volatility.
MOVING_AVERAGE_BARS = (20, 50)
RSI_BARS = 14
VOLATILITY_BARS = 30


def with_returns(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Add `daily_return`, `volatility` and `cumulative_return` as fractions.

    A missing close is forward-filled, so its return is 0 and the next return spans the gap. Returns
    are summed, not compounded. Volatility is the sample standard deviation of returns over the
    whole series, repeated on every row.
    """
    close = col("close").cast("double")
    daily_return = col("daily_return")
    prev_close = col("_previous")
    running_total = F.sum(daily_return).over(cumulative_window(key))
    return (
        by_series(bars, key)
        .withColumn("_previous", last(close, ignorenulls=True).over(before(key)))
        .withColumn(
            "daily_return", relative_change(coalesce(close, prev_close), prev_close)
        )
        .withColumns(
            {
                "volatility": stddev_samp(daily_return).over(unbounded_window(key)),
                "cumulative_return": when(daily_return.isNotNull(), running_total),
            }
        )
        .drop("_previous")
    )


def with_moving_averages(
    bars: DataFrame, window_sizes: Sequence[int] = MOVING_AVERAGE_BARS
) -> DataFrame:
    """Add `ma<n>`, the mean of the last n closes, or NULL if any of them is missing."""
    moving_sums = with_moving_sums(bars, {"close": col("close")}, window_sizes)
    averages = [(col(f"last{n}.close") / n).alias(f"ma{n}") for n in window_sizes]
    return moving_sums.select(*bars.columns, *averages)


def with_price_metrics(bars: DataFrame) -> DataFrame:
    """Add `prev_close` (not forward-filled), return metrics and moving averages."""
    with_prev_close = by_series(bars).withColumn(
        "prev_close", lag("close").over(by_date())
    )
    return with_moving_averages(with_returns(with_prev_close))


def with_gains_and_losses(
    bars: DataFrame, value_col: str, window_size: int = RSI_BARS
) -> DataFrame:
    """Add rolling sums of the increases (`gains`) and decreases (`losses`) in `value_col`."""
    change = col(value_col) - lag(value_col).over(by_date())
    return (
        by_series(bars)
        .withColumn("_change", change)
        .withColumns({"gains": gain(col("_change")), "losses": loss(col("_change"))})
        .withColumns(
            {
                name: F.sum(name).over(rolling_window(window_size))
                for name in ("gains", "losses")
            }
        )
        .drop("_change")
    )


def with_rsi(bars: DataFrame, window_size: int = RSI_BARS) -> DataFrame:
    """Add the unsmoothed relative strength index `rsi`; early bars use a partial window."""
    return (
        with_gains_and_losses(bars, "close", window_size)
        .withColumn("rsi", relative_strength_index(col("gains"), col("losses")))
        .drop("gains", "losses")
    )


def preview_daily_bars(feed: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` daily bars with their metrics and the total daily bar count.

    These bars span at most the first `n` tickers, so only those series are computed.
    """
    first_tickers = get_traded_tickers(feed).orderBy("ticker").limit(n)
    bars = with_returns(
        daily_bars(feed.join(broadcast(first_tickers), "ticker", "left_semi"))
    )
    first_bars = (
        bars.select(*BAR_KEY, "close", *METRIC_COLUMNS).orderBy(*BAR_KEY).limit(n)
    )
    sorted_bars = sort_array(collect_list(struct("*")))
    total_bars = get_trading_dates(feed).agg(count("*")).scalar()
    return first_bars.select(posexplode(sorted_bars).alias("index", "bar")).select(
        (col("index") + 1).alias("position"), "bar.*", total_bars.alias("total_bars")
    )
