"""Backtest of a trend-following portfolio against an equal-weighted market benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from tickerloom.functions.numbers import to_cents, percent_of
from tickerloom.functions.windows import before, by_date
from tickerloom.operators.market import running_totals
from tickerloom.operators.metrics import MOVING_AVERAGE_BARS
from tickerloom.operators.series import by_series
from tickerloom.schemas import FACT_KEY


def backtest_trend_portfolio(
    stocks: DataFrame,
    prices: DataFrame,
    window_sizes: tuple[int, int] = MOVING_AVERAGE_BARS,
) -> DataFrame:
    """Compute daily holding, entry and exit counts, with portfolio and market returns.

    Returns are reported per day and as cumulative sums. A stock is held on a day if the fast moving
    average of its earlier positive closes is above the slow one. Positions are equally weighted and
    have no transaction costs. If `prices` has an `id`, duplicate dates keep the highest `id`.
    """
    fast, slow = window_sizes
    stock_ids = stocks.select(col("id").alias("stock_id"))
    valid_prices = prices.filter(col("close") > 0).join(
        stock_ids, "stock_id", "left_semi"
    )
    close = max_by(to_cents(col("close")), "id" if "id" in prices.columns else "close")
    series = (
        by_series(valid_prices, "stock_id").groupBy(*FACT_KEY).agg(close.alias("close"))
    )

    stock_window = by_date("stock_id")
    prefix_sum = col("earlier")

    def sum_prior_closes(num_bars: int) -> Column:
        return prefix_sum - zeroifnull(lag(prefix_sum, num_bars).over(stock_window))

    prev_close = lag("close").over(stock_window)
    is_held = col("held")
    was_held = col("was_held")
    positions = (
        series.withColumns(
            {
                "earlier": F.sum("close").over(before("stock_id")),
                "tradable": row_number().over(stock_window) > slow,
                "return": percent_of(col("close") - prev_close, prev_close),
            }
        )
        .withColumn(
            "held",
            col("tradable")
            & (sum_prior_closes(fast) * slow > sum_prior_closes(slow) * fast),
        )
        .withColumn("was_held", lag("held").over(stock_window))
        .filter("tradable")
    )
    daily_stats = positions.groupBy("date").agg(
        count("*").alias("tradable"),
        count_if(is_held).alias("held"),
        count_if(is_held & ~was_held).alias("entries"),
        count_if(was_held & ~is_held).alias("exits"),
        zeroifnull(avg(when(is_held, col("return")))).alias("portfolio_return"),
        avg("return").alias("market_return"),
    )
    sums = {
        f"{prefix}_cumulative": col(f"{prefix}_return")
        for prefix in ("portfolio", "market")
    }
    return running_totals(daily_stats.withColumns(sums), list(sums)).select(
        *daily_stats.columns, *sums
    )
