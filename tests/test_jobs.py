"""Test batch job outputs, idempotency and recovery from interruptions."""

import datetime as dt
import re
import statistics
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, current_date, lit, raise_error

from tests import plain_files
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_rewritten_partitions,
    collect_rows,
)
from tests.markets import make_single_bar_feed
from tests.plain_market import Market, to_stored_values
from tickerloom.jobs import load
from tickerloom.jobs.recovery import LoadInterrupted
from tickerloom.jobs.refresh import refresh_and_report
from tickerloom.operators import audits, matrices
from tickerloom.plans import (
    dashboard,
    dashboard_sql,
    files,
    warehouse_sql,
)
from tickerloom.plans import feed as feed_queries
from tickerloom.plans.inputs import read_feed, read_listings
from tickerloom.schemas import STAR_TABLES
from tickerloom.sources.tables import StarSchema, read_star, read_table
from tickerloom.storage.publishing import Snapshot

EXPORT_HEADERS = {
    "stocks.csv": "id,ticker,name,sector",
    "daily_prices.csv": "id,date,open,high,low,close,volume",
    "performance_metrics.csv": "id,date,daily_return,volatility,cumulative_returns",
}


def expected_refresh_rows(data_dir):
    tables = (
        plain_files.read_file_contents(data_dir, name)
        for name in ("price_files", "sector_files")
    )
    return plain_files.compute_refresh_rows(*tables)


def read_export_headers(snapshot, export_name):
    (export_dir,) = snapshot.folders(export_name)
    part_files = Path(export_dir.removeprefix("file:")).glob("part-*")
    return {path.read_text().partition("\n")[0] for path in part_files}


def test_full_refresh_overwrites_all_tables_and_matches_reference(
    spark, data_dir, target
):
    load.attach_tables(spark, data_dir, target)
    assert_same_rows(
        files.full_refresh_ingest(spark, data_dir, target),
        expected_refresh_rows(data_dir),
    )
    snapshot = Snapshot(spark, target)
    extra_tables = [
        "calendar_table.csv",
        "rejected_bars",
        "rejected_input",
        *EXPORT_HEADERS,
    ]
    assert snapshot.tables == sorted([*STAR_TABLES, *extra_tables])
    for export_name, header in EXPORT_HEADERS.items():
        assert read_export_headers(snapshot, export_name) == {header}
    price_files = plain_files.read_file_contents(data_dir, "price_files")
    bar_keys = [bar[:2] for bar in plain_files.daily_bars(price_files)]
    assert_same_rows(
        snapshot.read("calendar_table.csv").select("ticker", "date"), bar_keys
    )
    stored_count, rejected_count = (
        snapshot.read(name).count() for name in ("daily_prices", "rejected_bars")
    )
    assert stored_count + rejected_count == len(bar_keys)


def test_failed_ingest_publishes_neither_warehouse_nor_report(spark, odd_dir, target):
    price_files_df, sector_files_df = (
        read_table(spark, odd_dir, name) for name in ("price_files", "sector_files")
    )
    unreadable_df = sector_files_df.withColumn(
        "content", raise_error("made-up read failure").cast("string")
    )
    output_dirs = [f"{target}/warehouse", f"{target}/report"]
    with pytest.raises(PySparkException, match="made-up read failure"):
        refresh_and_report(price_files_df, unreadable_df, *output_dirs)
    assert [Snapshot(spark, output_dir).tables for output_dir in output_dirs] == [
        [],
        [],
    ]


def test_load_is_atomic_and_idempotent(spark, odd_dir, target):
    feed_df = read_feed(spark, odd_dir)
    listings_df = read_listings(spark, odd_dir)
    initial_snapshot = load.attach_tables(spark, odd_dir, target)

    def interrupt_after_prices(table):
        if table == "daily_prices":
            raise LoadInterrupted(table)

    with pytest.raises(LoadInterrupted):
        load.load_feed(feed_df, listings_df, target, interrupt_after_prices)
    written_dirs = {path.name for path in Path(target).iterdir()}
    assert written_dirs & set(STAR_TABLES) == {"stocks", "daily_prices"}
    assert not list(Path(target).rglob("*.csv"))
    assert Snapshot(spark, target).version == initial_snapshot.version

    first_snapshot = load.load_feed(feed_df, listings_df, target)
    first_run_rows = {
        table: collect_rows(first_snapshot.read(table))
        for table in first_snapshot.tables
    }
    second_snapshot = load.load_feed(feed_df, listings_df, target)
    assert set(EXPORT_HEADERS) < set(first_snapshot.tables)
    for table in first_snapshot.tables:
        assert_same_rows(second_snapshot.read(table), first_run_rows[table])
    reasons = {
        reason
        for (reason,) in collect_rows(
            first_snapshot.read("rejected_bars").select("reason")
        )
    }
    assert reasons == {"unlisted", "missing_value", "price_range"}


def test_load_creates_missing_tables(spark, odd_dir, target):
    snapshot = load.load_feed(
        read_feed(spark, odd_dir), read_listings(spark, odd_dir), target
    )
    ids, tickers = zip(
        *sorted(collect_rows(snapshot.read("stocks").select("id", "ticker")))
    )
    assert list(ids) == list(range(1, len(ids) + 1)) and list(tickers) == sorted(
        tickers
    )
    for name, df in read_star(spark, target)._asdict().items():
        assert df.dtypes == read_table(spark, odd_dir, name).dtypes


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (load.upsert_prices, "daily_prices", "DAILY_PRICES_UPSERT"),
        (load.upsert_metrics, "performance_metrics", "PERFORMANCE_METRICS_UPSERT"),
        (
            load.refresh_touched_stocks,
            "performance_metrics",
            "INCREMENTAL_METRICS_REFRESH",
        ),
    ],
)
def test_incremental_jobs_are_idempotent(spark, odd_dir, target, job, table, statement):
    load.attach_tables(spark, odd_dir, target)
    job(read_feed(spark, odd_dir), target)
    rerun_snapshot = job(read_feed(spark, odd_dir), target)
    assert_matches_sql(
        rerun_snapshot.read(table), getattr(warehouse_sql, statement), odd_dir
    )


@pytest.mark.parametrize("job", [load.upsert_prices, load.refresh_touched_stocks])
def test_single_bar_rewrites_only_affected_bucket(spark, odd_dir, target, job):
    before = load.import_tables(read_star(spark, odd_dir), target)
    after = job(make_single_bar_feed(spark), target)
    ((month, bucket),) = get_rewritten_partitions(before, after, "daily_prices")
    assert (
        month == "2023-11"
        and len({partition.bucket for partition in after.cells("daily_prices")}) > 1
    )
    metric_partitions = get_rewritten_partitions(before, after, "performance_metrics")
    assert {partition.bucket for partition in metric_partitions} <= {bucket}


def test_single_month_query_prunes_partitions(spark, odd_dir, target):
    load.import_tables(read_star(spark, odd_dir), target)
    movers_df = dashboard.movers_for_month(spark, target, "2023-06")
    assert set(re.findall(r"month_of=([\d-]+)", " ".join(movers_df.inputFiles()))) == {
        "2023-06"
    }
    assert_matches_sql(movers_df, dashboard_sql.MOVERS_FOR_MONTH, odd_dir)


def test_daily_bars_are_sorted_by_ticker_and_date_across_files(
    spark, odd_dir, target, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    feed_queries.daily_bar_dedup(spark, odd_dir, target)
    part_files = sorted(Path(target).glob("daily_bars/*/part-*"))
    keys = [
        row
        for path in part_files
        for row in collect_rows(pq.read_table(path, columns=["ticker", "date"]))
    ]
    assert len(part_files) > 1 and keys == [
        bar("ticker", "date") for bar in Market(odd_dir).bars
    ]


def test_each_record_is_either_loadable_or_quarantined(spark, odd_dir, target):
    market = Market(odd_dir)
    rejected_df = feed_queries.bar_quarantine(spark, odd_dir, target)
    valid_bars = [
        b
        for b in market.bars
        if b.ticker in market.listings and None not in to_stored_values(b)
    ]
    loadable_df = Snapshot(spark, target).read("loadable_bars")
    assert_same_rows(loadable_df, [bar(*loadable_df.columns) for bar in valid_bars])
    expected_rejected_ids = {row("bar_id") for row in market.price_bars} - {
        bar("bar_id") for bar in valid_bars
    }
    assert_same_rows(rejected_df.select("bar_id"), expected_rejected_ids)


def test_audit_counts_duplicate_keys_and_missing_values(spark, odd_dir):
    stocks_df, prices_df, metrics_df = read_star(spark, odd_dir)
    null_volume_df = prices_df.limit(3).withColumn("volume", lit(None).cast("long"))
    invalid_star = StarSchema(
        stocks_df.union(stocks_df.limit(1)), prices_df.union(null_volume_df), metrics_df
    )
    violations_df = (
        audits.count_key_violations(invalid_star)
        .filter("violations > 0")
        .drop("rows_checked")
    )
    expected = [("daily_prices", rule, 3) for rule in ("missing_value", "repeated_key")]
    assert_same_rows(violations_df, [*expected, ("stocks", "repeated_key", 1)])


def test_sector_pivot_handles_high_cardinality(spark):
    sector = col("id").cast("string").alias("sector")
    sector_returns_df = spark.range(1_100).select(
        current_date().alias("date"), sector, col("id").alias("avg_return")
    )
    (row,) = matrices.pivot_sectors(sector_returns_df).drop("date").collect()
    assert row.asDict() == {str(sector_id): sector_id for sector_id in range(1_100)}
