"""Continuous trading periods (spells), used to detect halts and delistings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit

MAX_GAP_DAYS = 7


def build_single_day_spells(ticker_dates: DataFrame) -> DataFrame:
    """Convert already distinct (ticker, date) rows into single-day spells."""
    return ticker_dates.select(
        "ticker",
        col("date").alias("start_date"),
        col("date").alias("end_date"),
        lit(1).cast("long").alias("trading_days"),
    )


def merge_spells(spells: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge each ticker's spells that overlap or are at most `max_gap_days` apart.

    Trading days are summed, so no date may be counted in more than one input spell.
    """
    window = Window.partitionBy("ticker").orderBy("start_date")
    max_prior_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_halt", datediff("start_date", max_prior_end) > max_gap_days
        )
        .withColumn("spell", count_if("after_halt").over(window))
        .groupBy("ticker", "spell")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("trading_days").alias("trading_days"),
        )
        .drop("spell")
    )
