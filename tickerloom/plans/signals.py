"""Technical indicators and risk metrics per stock. Returns are in percent."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import backtest, indicators, risk
from tickerloom.operators.metrics import VOLATILITY_BARS
from tickerloom.plans.inputs import read_panel, read_series
from tickerloom.schemas import BAR_KEY
from tickerloom.sources.tables import read_star_with_row_ids


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a stock's 20-bar and 50-bar moving averages cross."""
    return indicators.find_crossovers(read_series(spark, data_dir))


def trend_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily backtest of holding stocks with MA20 above MA50 against an all-stock benchmark."""
    star = read_star_with_row_ids(spark, data_dir)
    return backtest.backtest_trend_portfolio(star.stocks, star.daily_prices)


def indicator_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest close, moving averages, RSI and volatility."""
    return indicators.compute_latest_indicators(read_series(spark, data_dir))


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars in which a stock is overbought or oversold."""
    return indicators.find_extreme_rsi_episodes(read_series(spark, data_dir))


def trailing_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 365-day highest and lowest close, and flag new highs and lows."""
    return indicators.compute_trailing_range(read_series(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the smoothed relative strength index."""
    return indicators.compute_smoothed_indicators(read_series(spark, data_dir))


def rolling_volatility(
    spark: SparkSession, data_dir: str, window: int = VOLATILITY_BARS
) -> DataFrame:
    """Compute rolling volatility over the last `window` bars for each stock and date."""
    volatility_df = risk.with_rolling_volatility(read_panel(spark, data_dir), window)
    return volatility_df.select(*BAR_KEY, "rolling_volatility")


def return_outliers(
    spark: SparkSession, data_dir: str, window: int = VOLATILITY_BARS
) -> DataFrame:
    """Find outlier returns relative to recent volatility, e.g. bad quotes or unadjusted splits."""
    return risk.find_outliers(read_panel(spark, data_dir), bars=window)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and recovery date."""
    return risk.compute_max_drawdowns(read_series(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta and R-squared against the equal-weighted market."""
    return risk.compute_betas(read_panel(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each sector's daily returns."""
    return risk.estimate_sector_quantiles(read_panel(spark, data_dir))
