"""Trend queries at the market, sector and stock level. Returns are percentages."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import calendar, market, movers, performance, sectors
from tickerloom.operators.panel import filter_trailing_days
from tickerloom.plans.inputs import read_panel, read_series


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into weekly, monthly, quarterly and yearly bars."""
    return calendar.roll_up(read_series(spark, data_dir))


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily returns by weekday, month and trading day of the month."""
    return calendar.seasonality(read_panel(spark, data_dir))


def daily_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners and green/red percentages by cumulative return."""
    return market.daily_breadth(read_panel(spark, data_dir))


def quarterly_rankings(
    spark: SparkSession, data_dir: str, n: int = performance.DEFAULT_TOP_N
) -> DataFrame:
    """Return the `n` best, worst and most volatile stocks for each calendar quarter."""
    return performance.build_quarterly_leaderboards(read_panel(spark, data_dir), n)


def rebased_past_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks over the last year of data, reporting summed and compounded returns."""
    return performance.compute_rebased_returns(
        filter_trailing_days(read_panel(spark, data_dir))
    )


def mover_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each month's gainers and losers continue their trend the next month."""
    return movers.persistence(movers.returns_by_month(read_panel(spark, data_dir)))


def sector_leaders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top `n` stocks per sector with their excess return over the sector average."""
    return sectors.leaders(read_panel(spark, data_dir), n)


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors within each month and compute the month-over-month rank change."""
    return sectors.rotation(read_panel(spark, data_dir))


def sector_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns and traded value by sector, year and quarter, with subtotals."""
    return sectors.period_rollup(read_panel(spark, data_dir))
