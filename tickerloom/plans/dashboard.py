"""Queries for the market dashboard. Returns are in percent.

Date ranges are inclusive, and an omitted bound is unbounded. `n` is the row limit per ranking.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.report import chart_rows, write_report
from tickerloom.operators import market, movers, performance, sectors
from tickerloom.operators.movers import MOVERS_PER_SIDE
from tickerloom.operators.panel import (
    PANEL_NUMERIC_COLUMNS,
    cast_to_double,
    get_lookback_start,
    month_bounds,
    profile_panel,
)
from tickerloom.operators.performance import DEFAULT_TOP_N
from tickerloom.plans.inputs import (
    copy_to_embedded_database,
    read_panel,
    resolve_target,
)
from tickerloom.sources.tables import read_star
from tickerloom.storage.database import Database, read_database


def market_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Publish all ten dashboard sections and return them as one long-format table.

    The date range filters every section except the three headline sections.
    """
    target = resolve_target(spark, target, "report")
    return chart_rows(write_report(read_star(spark, data_dir), target, start, end, n))


def database_report(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    target: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Publish and return the market report using only a SQL database's three star schema tables.

    If `database` is omitted, a local session first loads `data_dir` into an embedded database.
    """
    star = read_database(
        spark,
        database or copy_to_embedded_database(read_star(spark, data_dir), data_dir),
    )
    return chart_rows(
        write_report(star, resolve_target(spark, target, "report"), start, end, n)
    )


def analysis_panel(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return one row per stock and date that has both a price and metrics."""
    return cast_to_double(
        read_panel(spark, data_dir, start, end), *PANEL_NUMERIC_COLUMNS
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's size, date bounds and months, used to populate the filter options."""
    return profile_panel(read_panel(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily return and the percentages of stocks up and down overall."""
    return market.overview(_read_ticker_totals(spark, data_dir))


def market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green and red stock percentages as two rows for the sentiment chart."""
    return market.sentiment(_read_ticker_totals(spark, data_dir))


def top_performers(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `n` stocks with the highest cumulative return."""
    return performance.rank_best_performers(_read_ticker_totals(spark, data_dir), n)


def worst_performers(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `n` stocks with the lowest cumulative return."""
    return performance.rank_worst_performers(_read_ticker_totals(spark, data_dir), n)


def past_year_ranking(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the best and worst stocks among those traded in the last year of data."""
    return performance.rank_recent_best_and_worst(
        _read_ticker_totals(spark, data_dir), n
    )


def date_range_ranking(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank the best and worst stocks by cumulative return as of the end of a date range."""
    return performance.rank_best_and_worst(
        _read_ticker_totals(spark, data_dir, start, end), n
    )


def as_of_ranking(
    spark: SparkSession,
    data_dir: str,
    clock: dt.datetime | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank the best and worst stocks traded since one year before `clock` (default: now)."""
    return date_range_ranking(spark, data_dir, get_lookback_start(clock=clock), n=n)


def top_volatile_stocks(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `n` stocks with the highest daily return volatility."""
    return performance.rank_most_volatile(_read_ticker_totals(spark, data_dir), n)


def top_performer_history(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the full cumulative return history of the top `n` stocks."""
    panel = read_panel(spark, data_dir)
    return performance.get_best_performer_history(
        panel, performance.compute_ticker_totals(panel), n
    )


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by average daily return, in ascending order."""
    return sectors.weakest_first(sectors.daily_totals(read_panel(spark, data_dir)))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each stock's daily returns for every month in which it traded."""
    return movers.returns_by_month(read_panel(spark, data_dir))


def monthly_movers(
    spark: SparkSession, data_dir: str, n: int = MOVERS_PER_SIDE
) -> DataFrame:
    """Return the top gainers and losers for each month."""
    return movers.top_movers(monthly_returns(spark, data_dir), n)


def movers_for_month(
    spark: SparkSession,
    data_dir: str,
    month: str | None = None,
    n: int = MOVERS_PER_SIDE,
) -> DataFrame:
    """Return the top gainers and losers for a yyyy-MM month (default: the latest in the data)."""
    if month is None:
        (latest_date,) = read_panel(spark, data_dir).agg(F.max("date")).first()
        month = f"{latest_date or dt.date.today():%Y-%m}"
    monthly_returns_df = movers.returns_by_month(
        read_panel(spark, data_dir, *month_bounds(month))
    )
    return movers.top_movers(monthly_returns_df, n).drop("month")


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility, total return, and average price, return and volume."""
    return performance.summary(_read_ticker_totals(spark, data_dir))


def _read_ticker_totals(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    return performance.compute_ticker_totals(read_panel(spark, data_dir, start, end))
