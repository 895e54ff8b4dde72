"""Tests on a five-day market dataset and other inputs small enough to verify by hand."""

import datetime as dt
import statistics

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, collect_rows
from tickerloom.operators import metrics, performance, risk
from tickerloom.operators import panel as filters
from tickerloom.operators.keyed import union_by_name
from tickerloom.operators.star import metric_rows, price_rows, with_stock_id
from tickerloom.schemas import TABLE_SCHEMAS
from tickerloom.sources.tables import StarSchema
from tickerloom.storage.scratch import checkpoint

DAYS = [dt.date(2024, 1, 30) + dt.timedelta(n) for n in (0, 1, 2, 3, 6)]
CLOSES = {
    "AAA": dict(zip(DAYS, [100, 110, 99, 99, 108.9])),
    "BBB": dict(zip([*DAYS[:3], DAYS[4]], [50, 45, 49.5, 39.6])),
    "CCC": dict.fromkeys(DAYS, 20),
    "DDD": {DAYS[4]: 10},
    "UNLISTED": dict(zip(DAYS, [1, 2])),
}
SECTORS = {"AAA": "TECH", "BBB": "TECH", "CCC": "BANK", "DDD": "BANK"}


def make_bars(spark, closes_by_ticker):
    rows = [
        (ticker, date, *[None if close is None else float(close)] * 4, 100)
        for ticker, closes in closes_by_ticker.items()
        for date, close in closes.items()
    ]
    price_schema = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE"
    return spark.createDataFrame(
        rows, f"ticker STRING, date DATE, {price_schema}, volume BIGINT"
    )


def make_single_series(spark, closes):
    return make_bars(
        spark, {"A": {DAYS[0] + dt.timedelta(n): c for n, c in enumerate(closes)}}
    )


def collect_column(df, col_name, order_by="date"):
    return [value for (value,) in collect_rows(df.orderBy(order_by).select(col_name))]


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        (n, ticker, None, sector) for n, (ticker, sector) in enumerate(SECTORS.items())
    ]
    stocks = spark.createDataFrame(rows, TABLE_SCHEMAS["stocks"])
    bars = with_stock_id(metrics.with_returns(make_bars(spark, CLOSES)), stocks)
    return checkpoint(
        filters.build_panel(StarSchema(stocks, price_rows(bars), metric_rows(bars)))
    )


def test_returns_forward_fill_missing_closes_and_are_null_on_division_by_zero(spark):
    bars = metrics.with_price_metrics(make_single_series(spark, [10, None, 12, 0, 5]))
    assert collect_column(bars, "daily_return") == pytest.approx(
        [None, 0, 0.2, -1, None]
    )
    assert collect_column(bars, "cumulative_return") == pytest.approx(
        [None, 0, 0.2, -0.8, None]
    )
    assert collect_column(bars, "prev_close") == [None, 10, None, 12, 0]


@pytest.mark.parametrize("length", [1, 7, 20, 50])
def test_moving_average_requires_full_window(spark, length):
    closes = [*range(1, 61), None, *range(25)]
    bars = metrics.with_moving_averages(make_single_series(spark, closes), [length])
    averages = collect_column(bars, f"ma{length}")
    windows = [
        ([None] * length + closes)[n + 1 : n + 1 + length] for n in range(len(closes))
    ]
    assert averages == [
        None if None in window else sum(window) / length for window in windows
    ]


def test_rsi_allows_partial_windows(spark):
    bars = metrics.with_rsi(make_bars(spark, CLOSES))
    expected = {
        "AAA": [None, 100, 47.6190, 47.6190, 64.4013],
        "BBB": [None, 0, 47.3684, 23.1959],
        "CCC": [None] * 5,
    }
    for ticker, values in expected.items():
        actual = collect_column(bars.where(col("ticker") == ticker), "rsi")
        assert actual == pytest.approx(values, abs=1e-4)


def test_rolling_volatility_uses_row_based_window(panel):
    rolling = risk.with_rolling_volatility(panel, bars=3).dropna(
        subset="rolling_volatility"
    )
    expected = [("AAA", 10), ("AAA", 10), ("BBB", 15.2753), ("CCC", 0), ("CCC", 0)]
    assert_same_rows(
        rolling.select("ticker", "rolling_volatility"), expected, tolerance=1e-5
    )


def test_one_year_lookback_filter_boundaries(spark):
    latest = dt.date(2024, 7, 2)
    bars = make_bars(
        spark, {"A": {latest - dt.timedelta(age): age for age in (0, 364, 365, 366)}}
    )
    midnight = dt.datetime(2024, 7, 2)
    noon = dt.datetime(2024, 7, 2, 12)
    assert collect_column(filters.filter_trailing_days(bars), "close") == [365, 364, 0]
    for as_of, expected_ages in ((midnight, [365, 364, 0]), (noon, [364, 0])):
        start = filters.get_lookback_start(clock=as_of)
        assert (
            collect_column(filters.filter_date_range(bars, start), "close")
            == expected_ages
        )
    assert (dt.date.today() - filters.get_lookback_start()).days in (364, 365)
    with pytest.raises(ValueError, match="after its end"):
        filters.filter_date_range(bars, latest, latest - dt.timedelta(1))


def test_recent_ranking_looks_back_365_days_from_latest_date(spark):
    cases = [
        ("NEW", 0, 1),
        ("EDGE", 365, 2),
        ("OLD", 366, 3),
        ("FADED", 366, 4),
        ("FADED", 9, None),
    ]
    rows = [
        (ticker, dt.date(2024, 7, 2) - dt.timedelta(age), value)
        for ticker, age, value in cases
    ]
    panel = spark.createDataFrame(
        rows, "ticker STRING, date DATE, cumulative_return INT"
    )
    totals = performance.compute_ticker_totals(
        panel.withColumns(dict.fromkeys(["close", "volume", "daily_return"], lit(0)))
    )
    best = (
        performance.rank_recent_best_and_worst(totals)
        .where("side = 'best'")
        .drop("side")
    )
    assert_same_rows(best, [(1, "EDGE", 2), (2, "NEW", 1), (3, "FADED", None)])


def test_union_aligns_columns_by_name(spark):
    first = spark.createDataFrame([("A", 5)] * 2, "ticker STRING, volume BIGINT")
    second = spark.createDataFrame([(1.5, "B")], "close DOUBLE, ticker STRING")
    assert_same_rows(
        union_by_name(first, second), [("A", 5, None), ("A", 5, None), ("B", None, 1.5)]
    )
