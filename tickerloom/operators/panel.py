"""The per-stock, per-day views that reports read, and their date filters.

No join here forces a broadcast: Spark broadcasts `stocks` while it is under the session's size
threshold and shuffles it otherwise.
"""

import datetime as dt
from calendar import monthrange

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    lit,
    trunc,
    zeroifnull,
)

from tickerloom.functions.dates import month_label
from tickerloom.functions.numbers import as_percent
from tickerloom.operators.keyed import union_by_name
from tickerloom.operators.star import join_star_tables
from tickerloom.schemas import BAR_VALUE_COLUMNS
from tickerloom.sources.tables import StarSchema

PANEL_NUMERIC_COLUMNS = ("close", "volume", "daily_return", "cumulative_return")
PANEL_COLUMNS = ("ticker", "name", "sector", "date", *PANEL_NUMERIC_COLUMNS)
YEAR_DAYS = 365


def build_panel(star: StarSchema) -> DataFrame:
    """Join stocks, prices and metrics, converting daily and cumulative returns to percent.

    Values remain exact decimals so that sums and ties do not depend on row order; downstream
    operators cast their results to double.
    """
    percent_columns = {
        name: as_percent(col(name)) for name in ("daily_return", "cumulative_return")
    }
    return join_star_tables(star).select(*PANEL_COLUMNS).withColumns(percent_columns)


def build_price_series(star: StarSchema) -> DataFrame:
    """Join stored prices with each stock's ticker and sector."""
    prices = star.daily_prices.join(
        star.stocks.withColumnRenamed("id", "stock_id"), "stock_id"
    )
    return prices.select("ticker", "sector", "date", *BAR_VALUE_COLUMNS)


def register_views(star: StarSchema) -> None:
    """Register the three tables as temp views under their own names, and their join as `panel`."""
    for name, df in (star._asdict() | {"panel": build_panel(star)}).items():
        df.createOrReplaceTempView(name)


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to DOUBLE, keeping their names and positions."""
    return df.withColumns({column: col(column).cast("double") for column in columns})


def in_date_range(start: dt.date | None = None, end: dt.date | None = None) -> Column:
    """Build a predicate for `start` <= `date` <= `end`; either bound may be omitted."""
    if start and end and start > end:
        raise ValueError(f"the date range starts on {start}, after its end on {end}")
    start_filter = col("date") >= _date_literal(start) if start else lit(True)
    end_filter = col("date") <= _date_literal(end) if end else lit(True)
    return start_filter & end_filter


def filter_date_range(
    df: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Return the rows that satisfy `in_date_range`."""
    return df.filter(in_date_range(start, end))


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """Return the first and last day of a yyyy-MM month."""
    first_day = dt.date.fromisoformat(f"{month}-01")
    return first_day, first_day.replace(
        day=monthrange(first_day.year, first_day.month)[1]
    )


def filter_trailing_days(df: DataFrame, days: int = YEAR_DAYS) -> DataFrame:
    """Return the rows dated at most `days` before the latest date in `df`."""
    return df.filter(col("date") >= df.agg(date_sub(F.max("date"), days)).scalar())


def get_lookback_start(
    days: int = YEAR_DAYS, clock: dt.datetime | None = None
) -> dt.date:
    """Return the first date whose midnight is at most `days` before `clock` (default: now)."""
    cutoff = (clock or dt.datetime.now()) - dt.timedelta(days)
    return cutoff.date() + dt.timedelta(1 if cutoff.time() > dt.time.min else 0)


def profile_panel(panel: DataFrame) -> DataFrame:
    """Compute row counts, ticker counts and date bounds per month, and overall as month 'all'."""
    ticker_months = panel.groupBy("ticker", trunc("date", "month").alias("start")).agg(
        count("*").alias("rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    months = explode(array(month_label(col("start")), lit("all")))
    total_placeholder = panel.sparkSession.sql("SELECT 'all' AS month")
    return (
        union_by_name(ticker_months.withColumn("month", months), total_placeholder)
        .groupBy("month")
        .agg(
            zeroifnull(F.sum("rows")).alias("row_count"),
            count_distinct("ticker").alias("tickers"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )


def _date_literal(date: dt.date) -> Column:
    """Build a DATE literal that is independent of the time zone."""
    return lit(date.isoformat()).cast("date")
