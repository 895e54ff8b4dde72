"""Scan and shuffle counts for batch and streaming loads. All stocks and prices are synthetic."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.compare import (
    assert_same_rows,
    get_rewritten_partitions,
    count_scanned_rows,
    measure_shuffle_bytes,
)
from tests.markets import write_tables
from tickerloom.jobs import load
from tickerloom.operators.skew import is_broadcastable
from tickerloom.plans.inputs import read_feed, read_listings
from tickerloom.schemas import FACT_KEY, FACT_TABLES, TABLE_SCHEMAS
from tickerloom.sources.tables import read_star
from tickerloom.storage.publishing import Draft
from tickerloom.storage.scratch import materialize
from tickerloom.streaming.ingest import merge_feed_prices

STOCKS, STORED_DAYS, FEED_DAYS = 20, 100, 30
STORED_ROWS = STOCKS * STORED_DAYS
BARS = STOCKS * FEED_DAYS
FACT_SCHEMA = "stock_id BIGINT, date DATE, value INT"


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write a uniform dataset: every stock trades daily, and the feed has two records per bar."""
    start = dt.datetime(2024, 1, 1)
    ids = range(1, STOCKS + 1)
    keys = [
        (n, start.date() + dt.timedelta(day)) for n in ids for day in range(STORED_DAYS)
    ]
    times = [
        start + dt.timedelta(90 + half_days / 2) for half_days in range(2 * FEED_DAYS)
    ]
    records = [(f"T{n}", time, *[2.0] * 4, 5, time) for n in ids for time in times]
    return write_tables(
        tmp_path_factory.mktemp("even"),
        stocks=[(n, f"T{n}", None, None) for n in ids],
        sector_listings=[(n, None, None, f"Company: T{n}") for n in ids],
        daily_prices=[
            (row_id, *key, *[Decimal(1)] * 4, 1) for row_id, key in enumerate(keys)
        ],
        performance_metrics=[
            (row_id, *key, *[Decimal(0)] * 3) for row_id, key in enumerate(keys)
        ],
        price_bars=[(bar_id, *record) for bar_id, record in enumerate(records)],
    )


def count_load_scans(spark, data_dir, target):
    """Run a load and return its stage counts, keyed by the number of rows scanned."""
    feed = read_feed(spark, data_dir)
    listings = read_listings(spark, data_dir)
    return Counter(
        count_scanned_rows(spark, lambda: load.load_feed(feed, listings, target))
    )


def test_load_scans_each_stored_fact_table_once(spark, even_dir, target):
    load.attach_tables(spark, even_dir, target)
    assert count_load_scans(spark, even_dir, target)[STORED_ROWS + BARS] == 2


def test_load_scans_for_tickers_and_partitions_once(spark, even_dir, target):
    load.import_tables(read_star(spark, even_dir), target)
    scan_counts = count_load_scans(spark, even_dir, target)
    # The feed is counted and loaded; partitions, rejects and two exports scan only the daily bars.
    assert (scan_counts[2 * BARS], scan_counts[BARS]) == (2, 4)


def test_dirty_feed_adds_only_traded_stocks_and_rewrites_only_upserted_partitions(
    spark, even_dir, target
):
    january = dt.datetime(2024, 1, 5)
    march = dt.datetime(2024, 3, 5)
    records = [(1, "T1", march, 3.0)] * 2 + [
        (2, "T2", january, None),
        (3, "BLANK", march, None),
    ]
    records += [
        (4, "UNDATED", None, 3.0),
        (5, None, january, 3.0),
        (6, "", january, 3.0),
    ]
    rows = [(*key, *[price] * 4, 1, march) for *key, price in records]
    listing_rows = [
        (n, None, None, f"Co: {t}")
        for n, t in enumerate(["T1", "T2", "BLANK", "UNDATED"])
    ]
    listings = spark.createDataFrame(listing_rows, TABLE_SCHEMAS["sector_listings"])
    before = load.import_tables(read_star(spark, even_dir), target)
    for feed in (rows, []):
        after = load.load_feed(
            spark.createDataFrame(feed, TABLE_SCHEMAS["price_bars"]), listings, target
        )
        new_stocks = after.read("stocks").filter(col("id") > STOCKS)
        assert_same_rows(new_stocks, [(STOCKS + 1, "BLANK", None, None)])
        for table in FACT_TABLES:
            assert [
                partition.month
                for partition in get_rewritten_partitions(before, after, table)
            ] == ["2024-03"]
            assert after.read(table).count() == STORED_ROWS


@pytest.mark.parametrize("stock_count", [None, 3, 1_000_000])
def test_upsert_matches_null_keys_and_preserves_duplicate_keys(
    spark, target, stock_count
):
    day = dt.date(2024, 1, 5)
    max_date = dt.date(9999, 12, 31)
    unmatched = [
        (1, day, 1),
        (1, day, 1),
        (1, None, 1),
        (None, max_date, 1),
        (None, None, 1),
    ]
    matched = [(2, day, 1), (2, day, 2), (2, None, 1), (None, day, 1)]
    incoming = [
        (2, day, None),
        (2, None, 3),
        (None, day, 3),
        (3, max_date, 3),
        (3, max_date, 4),
    ]
    draft = Draft(spark, target)
    draft.replace("facts", spark.createDataFrame(unmatched + matched, FACT_SCHEMA))
    for rows in (incoming, []):
        draft.upsert(
            "facts",
            spark.createDataFrame(rows, FACT_SCHEMA),
            FACT_KEY,
            stock_count=stock_count,
        )
        assert_same_rows(draft.read("facts"), unmatched + incoming)


@pytest.mark.parametrize(("stocks", "days", "files"), [(400, 366, 48), (1_600, 31, 8)])
def test_upsert_uses_one_balanced_shuffle_for_many_days_or_many_stocks(
    spark, target, monkeypatch, stocks, days, files
):
    monkeypatch.setattr("tickerloom.storage.publishing.SLICE_STOCKS", 100)
    monkeypatch.setattr("tickerloom.storage.publishing.task_count", lambda _spark: 8)
    date = date_add(lit(dt.date(2024, 1, 1)), (col("id") / stocks).cast("int"))
    df = spark.range(stocks * days).select(col("id") % stocks, date).toDF(*FACT_KEY)
    draft = Draft(spark, target)
    draft.replace("facts", df)
    rows_per_stage = count_scanned_rows(
        spark, lambda: draft.upsert("facts", df, FACT_KEY, stock_count=stocks)
    )
    assert rows_per_stage == [2 * stocks * days, 0]
    part_files = list(Path(target).glob("facts/*/month_of=*/*/part-*"))
    rows_per_task = Counter()
    for part_file in part_files:
        rows_per_task[part_file.name.split("-")[1]] += pq.read_metadata(
            part_file
        ).num_rows
    assert (
        len(part_files) == files
        and max(rows_per_task.values()) < 1.25 * stocks * days / 8
    )


def test_batch_is_scanned_once_each_for_partitions_prices_and_rejects(
    spark, even_dir, target
):
    load.import_tables(read_star(spark, even_dir), target)
    draft = Draft(spark, target)
    feed = read_feed(spark, even_dir)
    rows_per_stage = count_scanned_rows(spark, lambda: merge_feed_prices(draft, feed))
    assert sum(row_count >= 2 * BARS for row_count in rows_per_stage) == 3


def test_hot_key_in_batch_is_deduplicated_before_shuffle(spark, even_dir, target):
    load.import_tables(read_star(spark, even_dir), target)
    record = read_feed(spark, even_dir).filter("bar_id = 5").drop("bar_id")
    skewed_batch = materialize(
        spark.range(0, 100_000, 1, 4).toDF("bar_id").crossJoin(record)
    )
    draft = Draft(spark, target)
    assert (
        measure_shuffle_bytes(spark, lambda: merge_feed_prices(draft, skewed_batch))
        < 100_000
    )
    assert_same_rows(draft.read("daily_prices").select("bar_id").dropna(), [(99_999,)])


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_dirty_batches_merge_identically_with_and_without_broadcast(
    spark, tmp_path, target, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    morning, evening, may = (
        dt.datetime(2024, *time) for time in ((3, 5, 9), (3, 5, 17), (5, 6))
    )
    stocks = [(1, "A"), (1, "ALIAS"), (2, "B"), (2, "B"), (3, None)]
    existing_keys = [(1, morning.date()), (2, may.date())]
    records = [(1, "A", evening, 2.0)] * 2 + [
        (2, "ALIAS", morning, 3.0),
        (3, "A", evening, None),
    ]
    records += [(4, "B", morning, 4.0), (5, "B", may, None), (6, None, may, 5.0)]
    records += [(7, "", may, 5.0), (8, "A", None, 5.0)] + [(9, "UNKNOWN", may, 5.0)] * 2
    data_dir = write_tables(
        tmp_path / "tables",
        stocks=[(*stock, None, None) for stock in stocks],
        daily_prices=[
            (row_id, *key, *[Decimal(1)] * 4, 1)
            for row_id, key in enumerate(existing_keys)
        ],
        price_bars=[(*key, *[price] * 4, 1, may) for *key, price in records],
    )
    before = load.import_tables(read_star(spark, data_dir), target)
    draft = Draft(spark, target)
    feed = read_feed(spark, data_dir)
    assert is_broadcastable(draft.read("stocks")) == (threshold != -1)
    for batch in (feed, feed.filter("bar_id < 0")):
        merge_feed_prices(draft, batch)
    expected_closes = [
        (1, morning.date(), 2),
        (2, morning.date(), 4),
        (2, may.date(), 1),
    ]
    assert_same_rows(
        draft.read("daily_prices").select(*FACT_KEY, "close"), expected_closes
    )
    assert {
        partition.month
        for partition in get_rewritten_partitions(before, draft, "daily_prices")
    } == {"2024-03"}
    expected_rejects = [
        (3, 1, "missing_value"),
        (6, 3, "no_ticker"),
        (7, None, "no_ticker"),
    ]
    expected_rejects += [(8, 1, "no_date")] + [
        (5, 2, "missing_value"),
        (9, None, "unknown_ticker"),
    ] * 2
    assert_same_rows(
        draft.read("rejected_rows").select("bar_id", "stock_id", "reason"),
        expected_rejects,
    )
