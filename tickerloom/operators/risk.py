"""Risk metrics: rolling volatility, outliers, beta, drawdown and return quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    isnull,
    lag,
    lead,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickerloom.functions.aggregates import exact_mean
from tickerloom.functions.numbers import to_basis_points, to_cents, percent_of
from tickerloom.functions.windows import by_date, cumulative_window
from tickerloom.operators.metrics import VOLATILITY_BARS
from tickerloom.operators.panel import cast_to_double
from tickerloom.operators.series import by_series, null_to_nan, over_full_window

PERCENTILES = (1, 5, 50, 95, 99)


def with_rolling_volatility(panel: DataFrame, bars: int = VOLATILITY_BARS) -> DataFrame:
    """Add the sample standard deviation of the last `bars` returns, NULL unless all are present."""
    stddev = stddev_samp(null_to_nan(to_basis_points(col("daily_return"))))
    return by_series(panel).withColumn(
        "rolling_volatility", over_full_window(stddev, bars) / 100
    )


def find_outliers(
    panel: DataFrame, threshold: float = 3.0, bars: int = VOLATILITY_BARS
) -> DataFrame:
    """Find returns whose magnitude exceeds `threshold` times the prior `bars` rows' volatility."""
    daily_return = col("daily_return")
    prior_volatility = col("prior_volatility")
    return (
        with_rolling_volatility(panel, bars)
        .select(
            "ticker",
            "date",
            daily_return.cast("double"),
            lag("rolling_volatility").over(by_date()).alias("prior_volatility"),
        )
        .filter(
            (prior_volatility > 0)
            & (F.abs(daily_return) > threshold * prior_volatility)
        )
        .withColumn("score", try_divide(daily_return, prior_volatility))
    )


def compute_betas(panel: DataFrame) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on the equal-weighted market return."""
    # Safe to broadcast: there is only one row per date.
    market = panel.groupBy("date").agg(exact_mean("daily_return").alias("market"))
    stock_return = col("daily_return")
    market_return = when(stock_return.isNotNull(), col("market"))
    moments = (
        cast_to_double(panel, "daily_return")
        .join(broadcast(market), "date")
        .groupBy("ticker")
        .agg(
            count(stock_return).alias("observations"),
            avg(stock_return).alias("own_mean"),
            avg(market_return).alias("market_mean"),
            covar_pop(stock_return, market_return).alias("covariance"),
            # Merging partial variances of a constant can give slightly above 0, so check min < max.
            when(
                F.min(stock_return) < F.max(stock_return), var_pop(stock_return)
            ).alias("own_spread"),
            when(
                F.min(market_return) < F.max(market_return), var_pop(market_return)
            ).alias("market_spread"),
        )
    )
    covariance = when(isnull("own_spread"), 0.0).otherwise(col("covariance"))
    beta = try_divide(covariance, "market_spread")
    return moments.select(
        "ticker",
        "observations",
        (col("own_mean") - beta * col("market_mean")).alias("alpha"),
        beta.alias("beta"),
        (beta * try_divide(covariance, "own_spread")).alias("r_squared"),
    )


def compute_max_drawdowns(series: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown and its dates, ignoring non-positive closes.

    Every close at the running peak starts an episode, so the next episode's start is the recovery.
    """
    at_peak = col("close") == F.max("close").over(cumulative_window())
    episodes = (
        series.filter(col("close") > 0)
        .select("ticker", "date", to_cents(col("close")).alias("close"))
        .transform(by_series)
        .withColumn("start", when(at_peak, col("date")))
        .withColumn("start", F.max("start").over(cumulative_window()))
        .groupBy("ticker", "start")
        .agg(
            F.max("close").alias("peak"), F.min(struct("close", "date")).alias("trough")
        )
    )
    episode_window = Window.partitionBy("ticker").orderBy("start")
    peak = col("peak")
    trough = col("trough.close")
    dates = struct(
        F.min("start").over(Window.partitionBy("ticker", "peak")).alias("peak_date"),
        col("trough.date").alias("trough_date"),
        lead("start").over(episode_window).alias("recovery_date"),
    )
    # 23 decimal places are enough to distinguish any two ratios of ten-digit numbers.
    trough_to_peak_ratio = trough.cast("DECIMAL(10,0)") / peak.cast("DECIMAL(22,0)")
    drawdown = struct(
        trough_to_peak_ratio,
        "start",
        percent_of(peak - trough, peak).alias("drawdown_pct"),
        when(trough < peak, dates).alias("dates"),
    )
    return (
        episodes.select("ticker", drawdown.alias("fall"))
        .groupBy("ticker")
        .agg(F.min("fall").alias("worst"))
        .select("ticker", "worst.drawdown_pct", "worst.dates.*")
    )


def estimate_sector_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each sector's return percentiles using mergeable sketches.

    The relative rank error is 1 / `accuracy`.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col("daily_return").cast("double"), fractions, accuracy
    )
    return (
        panel.dropna(subset="daily_return")
        .groupBy("sector")
        .agg(count("*").alias("observations"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "daily_return"))
        .withColumn("percentile", lit(list(percentiles))[col("index")])
        .select("sector", "percentile", "observations", "daily_return")
    )
