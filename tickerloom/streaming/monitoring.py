"""Batch handlers that monitor feed deliveries and each ticker's active trading intervals.

Both deduplicate against an append-only state table and add only its new rows to their results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, when, zeroifnull

from tickerloom.functions.rules import has_key
from tickerloom.operators.bars import get_dated_records
from tickerloom.operators.keyed import union_by_name
from tickerloom.operators.spells import build_single_day_spells, merge_spells
from tickerloom.schemas import BAR_KEY
from tickerloom.storage.publishing import (
    BY_MONTH,
    BY_MONTH_AND_STOCK,
    BY_STOCK,
    Draft,
    Layout,
)

_COUNT_COLUMNS = ("deliveries", "records", "unusable", "late")


def count_deliveries(draft: Draft, feed: DataFrame) -> None:
    """Update `feed_counts` with total, distinct, late and unusable record counts per arrival date.

    A redelivered record keeps its arrival time, so deduplication reads only that month's partition.
    """
    arrival_date = col("received_at").cast("date")
    delay_days = when(has_key(), datediff(arrival_date, col("bar_time").cast("date")))
    df = feed.select(
        "bar_id", arrival_date.alias("date"), delay_days.alias("max_delay_days")
    )
    new_records = _append_new_rows(
        draft, "seen_records", df, ["bar_id"], BY_MONTH
    ).withColumns(
        {
            "records": lit(1),
            "unusable": isnull("max_delay_days").cast("int"),
            "late": (col("max_delay_days") > 0).cast("int"),
        }
    )
    deliveries = df.select("date", lit(1).alias("deliveries"))
    increments = union_by_name(new_records, deliveries).withColumnRenamed(
        "date", "received_date"
    )
    draft.create_if_absent("feed_counts", increments.schema)
    sum_exprs = [zeroifnull(F.sum(column)).alias(column) for column in _COUNT_COLUMNS]
    counts = (
        union_by_name(draft.read("feed_counts"), increments)
        .groupBy("received_date")
        .agg(*sum_exprs, F.max("max_delay_days").alias("max_delay_days"))
    )
    draft.replace("feed_counts", counts)


def track_spells(draft: Draft, feed: DataFrame) -> None:
    """Update `trading_spells`. A late bar can extend a trading interval or merge two intervals."""
    days = get_dated_records(feed).select(*BAR_KEY)
    added = build_single_day_spells(
        _append_new_rows(draft, "seen_days", days, BAR_KEY, BY_MONTH_AND_STOCK)
    )
    draft.merge("trading_spells", added, _merge_new_intervals, BY_STOCK)


def _merge_new_intervals(spells: DataFrame, added: DataFrame) -> DataFrame:
    tickers = added.select("ticker").distinct()
    matched, unmatched = (
        spells.join(tickers, "ticker", how) for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(merge_spells(matched.unionByName(added)))


def _append_new_rows(
    draft: Draft, table: str, df: DataFrame, key: Sequence[str], layout: Layout
) -> DataFrame:
    """Append and return the distinct rows whose key is not already in the state table."""
    draft.create_if_absent(table, df.schema)
    existing_df = draft.read(table, draft.cells_in(df, layout))
    return draft.append(
        table, df.distinct().join(existing_df, list(key), "left_anti"), layout
    )
