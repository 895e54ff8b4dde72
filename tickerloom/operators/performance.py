"""Rankings and summaries of stocks over the panel.

Performance is a stock's latest cumulative return, measured from its first-ever bar. Filtering by
date selects an earlier value or excludes stale stocks; only `compute_rebased_returns` resets the
baseline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    desc,
    isnotnull,
    product,
    trunc,
    when,
)

from tickerloom.functions.aggregates import (
    exact_stddev,
    latest_non_null,
    rounded_mean,
    rounded_stddev,
)
from tickerloom.functions.dates import quarter_label
from tickerloom.operators.keyed import with_row_number
from tickerloom.operators.panel import YEAR_DAYS, cast_to_double
from tickerloom.operators.ranking import (
    rank_top_and_bottom,
    highest,
    build_leaderboards,
)
from tickerloom.storage.scratch import checkpoint

DEFAULT_TOP_N = 10
_SIDES = ("best", "worst")


def get_latest_cumulative_returns(
    panel: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Return each ticker's latest non-null `cumulative_return`, or NULL if it has none."""
    latest_return = latest_non_null("cumulative_return").alias("cumulative_return")
    return panel.groupBy("ticker", *extra_group_columns).agg(latest_return)


def compute_ticker_totals(panel: DataFrame) -> DataFrame:
    """Aggregate to one row per ticker with the metrics used by the rankings and summaries.

    Spark prunes any columns that are not used.
    """
    return panel.groupBy("ticker").agg(
        latest_non_null("cumulative_return").alias("cumulative_return"),
        F.max(when(isnotnull("cumulative_return"), col("date"))).alias("standing_date"),
        F.max("date").alias("last_date"),
        count("daily_return").alias("returns"),
        F.sum("daily_return").alias("total"),
        exact_stddev("daily_return").alias("volatility"),
        rounded_stddev("daily_return").alias("rounded_volatility"),
        rounded_mean(col("close")).alias("avg_price"),
        rounded_mean(col("daily_return")).alias("avg_daily_return"),
        rounded_mean(col("volume").cast("DECIMAL(19,0)")).alias("avg_volume"),
    )


def rank_best_performers(totals: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the top `n` tickers by cumulative return, given `compute_ticker_totals` output."""
    return highest(_select_cumulative_returns(totals), col("cumulative_return"), n)


def rank_worst_performers(totals: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the bottom `n` tickers by cumulative return, given `compute_ticker_totals` output."""
    return highest(_select_cumulative_returns(totals), -col("cumulative_return"), n)


def rank_best_and_worst(totals: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the `n` best and `n` worst performers in one pass, labelled by `side`."""
    return rank_top_and_bottom(
        _select_cumulative_returns(totals), "cumulative_return", n, _SIDES
    )


def rank_recent_best_and_worst(
    totals: DataFrame, n: int = DEFAULT_TOP_N, days: int = YEAR_DAYS
) -> DataFrame:
    """Apply `rank_best_and_worst` to the last `days` of the data.

    The cutoff is applied to one summary row per ticker, which avoids a second scan of the panel
    to find its latest date.
    """
    tickers = checkpoint(
        totals.select("ticker", "cumulative_return", "standing_date", "last_date")
    )
    cutoff = tickers.agg(date_sub(F.max("last_date"), days)).scalar()
    latest_return = when(col("standing_date") >= cutoff, col("cumulative_return"))
    recent = tickers.filter(col("last_date") >= cutoff)
    return rank_best_and_worst(recent.withColumn("cumulative_return", latest_return), n)


def rank_most_volatile(totals: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the top `n` tickers by daily return volatility, given `compute_ticker_totals` output."""
    return highest(totals.select("ticker", "volatility"), col("volatility"), n)


def get_best_performer_history(
    panel: DataFrame, totals: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the full cumulative return history of the `n` best performers, with their ranks."""
    top_tickers = rank_best_performers(totals, n).select("rank", "ticker")
    history = panel.join(broadcast(top_tickers), "ticker")
    return history.select(
        "rank", "ticker", "date", col("cumulative_return").cast("double")
    )


def summary(totals: DataFrame) -> DataFrame:
    """Select five summary statistics from `compute_ticker_totals` output.

    Each is rounded from its exact value to four decimals.
    """
    return totals.select(
        "ticker",
        "avg_price",
        "avg_daily_return",
        col("rounded_volatility").alias("volatility"),
        col("cumulative_return").cast("double").alias("total_return"),
        "avg_volume",
    )


def build_quarterly_leaderboards(panel: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the best, worst and most volatile tickers in each calendar quarter."""
    quarters = panel.groupBy(trunc("date", "quarter").alias("start"), "ticker").agg(
        latest_non_null("cumulative_return").cast("double").alias("standing"),
        exact_stddev("daily_return").alias("volatility"),
    )
    latest_return = col("standing")
    volatility = col("volatility")
    scores = {"best": latest_return, "worst": -latest_return, "volatile": volatility}
    return build_leaderboards(quarters, scores, n, ["start"], "board").select(
        quarter_label(col("start")).alias("quarter"),
        "board",
        "rank",
        "ticker",
        when(col("board") == "volatile", volatility)
        .otherwise(latest_return)
        .alias("value"),
    )


def compute_rebased_returns(panel: DataFrame) -> DataFrame:
    """Sum and compound each ticker's returns over only the given rows, and rank all by the sum."""
    growth = product(1 + col("daily_return").cast("double") / 100)
    period_returns = (
        panel.dropna(subset="daily_return")
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            F.sum("daily_return").cast("double").alias("added_return"),
            ((growth - 1) * 100).alias("compounded_return"),
        )
    )
    return with_row_number(period_returns, [desc("added_return"), "ticker"], "rank")


def _select_cumulative_returns(totals: DataFrame) -> DataFrame:
    return cast_to_double(
        totals.select("ticker", "cumulative_return"), "cumulative_return"
    )
