"""Monthly partial aggregates (digests) of each ticker's closes, used for full-history metrics.

A late-arriving bar affects only one digest, so a stream recomputes the months in each batch and
reads one row per ticker and month for the rest. Results match `metrics.with_returns`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    last,
    min_by,
    sqrt,
    trunc,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickerloom.functions.aggregates import latest_non_null
from tickerloom.functions.dates import month_label
from tickerloom.functions.numbers import relative_change
from tickerloom.functions.windows import before


def month_digests(bars: DataFrame) -> DataFrame:
    """Aggregate first and last closes and intra-month return statistics per ticker and month.

    `date` is the first day of the month.
    """
    month_window = Window.partitionBy("ticker", "start").orderBy("date")
    filled_close = col("carried")
    intra_month_return = col("inner")
    return (
        bars.withColumn("start", trunc("date", "month"))
        .withColumn("carried", last("close", ignorenulls=True).over(month_window))
        .withColumn(
            "inner", relative_change(filled_close, lag(filled_close).over(month_window))
        )
        .groupBy("ticker", "start")
        .agg(
            count("*").alias("bars"),
            count_if(filled_close.isNull()).alias("bars_before_first_close"),
            min_by("close", when(isnotnull("close"), col("date"))).alias("first_close"),
            latest_non_null("close").alias("last_close"),
            count(intra_month_return).alias("returns"),
            F.sum(intra_month_return).alias("total"),
            var_pop(intra_month_return).alias("variance"),
        )
        .withColumnRenamed("start", "date")
    )


def compute_monthly_returns(digests: DataFrame) -> DataFrame:
    """Sum daily returns per ticker and month, in percent."""
    total_return = zeroifnull("link") + zeroifnull("total")
    return _with_prior_close_and_return(digests).select(
        month_label(col("date")).alias("month"),
        "ticker",
        (total_return * 100).alias("monthly_return"),
    )


def compute_history_totals(digests: DataFrame) -> DataFrame:
    """Compute each ticker's bar count and the sum and sample standard deviation of its returns."""
    # Each month has three groups of returns: intra-month returns, the return across the month
    # boundary (`link`), and zero returns for the bars before the first close.
    return_groups = expr("""stack(3,
            bars, returns, total, variance,
            0L, bigint(link IS NOT NULL), link, 0D,
            0L, if(prior != 0, bars_before_first_close, 0L), 0D, 0D
        ) AS (bars, returns, total, variance)""")
    group_size = col("returns")
    ticker_window = Window.partitionBy("ticker")
    overall_mean = try_divide(
        F.sum("total").over(ticker_window), F.sum(group_size).over(ticker_window)
    )
    sum_of_squares = group_size * (
        col("variance") + (try_divide("total", group_size) - overall_mean) ** 2
    )
    return_count = F.sum(group_size)
    return (
        _with_prior_close_and_return(digests)
        .select("ticker", return_groups)
        .withColumn("squares", sum_of_squares)
        .groupBy("ticker")
        .agg(
            F.sum("bars").alias("bars"),
            when(return_count > 0, F.sum("total")).alias("total_return"),
            when(return_count > 1, sqrt(F.sum("squares") / (return_count - 1))).alias(
                "volatility"
            ),
        )
    )


def _with_prior_close_and_return(digests: DataFrame) -> DataFrame:
    """Add the last close before each month (`prior`) and its return to `first_close` (`link`)."""
    with_prior = digests.withColumn(
        "prior", last("last_close", ignorenulls=True).over(before())
    )
    return with_prior.withColumn(
        "link", relative_change(col("first_close"), col("prior"))
    )
