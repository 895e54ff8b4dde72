"""Small market datasets for tests. All tickers, companies, prices and malformed files are synthetic."""

import datetime as dt
import math
import random
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date

from tickerloom.schemas import (
    METRIC_COLUMNS,
    PERCENT_TYPE,
    PRICE_COLUMNS,
    TABLE_SCHEMAS,
)

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FILE_COLUMNS = {"path": _TEXT, "modified_at": _TIME, "content": _TEXT}
_FACT_COLUMNS = {"id": _LONG, "stock_id": _LONG, "date": pa.date32()}
_TABLE_SCHEMAS = {
    "price_files": _FILE_COLUMNS,
    "sector_files": _FILE_COLUMNS,
    "vendor_files": _FILE_COLUMNS,
    "price_bars": {
        "bar_id": _LONG,
        "ticker": _TEXT,
        "bar_time": _TIME,
        **dict.fromkeys(PRICE_COLUMNS, pa.float64()),
        "volume": _LONG,
        "received_at": _TIME,
    },
    "sector_listings": {
        "listing_id": _LONG,
        "company": _TEXT,
        "sector": _TEXT,
        "symbol": _TEXT,
    },
    "stocks": {"id": _LONG, "ticker": _TEXT, "name": _TEXT, "sector": _TEXT},
    "daily_prices": _FACT_COLUMNS
    | dict.fromkeys(PRICE_COLUMNS, pa.decimal128(10, 2))
    | {"volume": _LONG},
    "performance_metrics": _FACT_COLUMNS
    | dict.fromkeys(METRIC_COLUMNS, pa.decimal128(10, 4)),
}

# Tickers that differ in case or padding only, need quoting, or sort differently in UTF-16.
EDGE_CASE_TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    " B",
    "M&M",
    'Q"T,',
    "L\nF",
    "0042",
    "Ｚ",
    "𝔸",
    "LONG-TICKER",
]
EDGE_CASE_SECTORS = ["TECH", "tech", "TECH ", None, "", "date", "A.B `C`"]


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in _TABLE_SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_single_bar_feed(spark: SparkSession) -> DataFrame:
    """Build a single-record feed for a stock that exists in the edge-case market."""
    bar_time = dt.datetime(2023, 11, 15, 20)
    return spark.createDataFrame(
        [(9_999, "AAA", bar_time, *[1.0] * 4, 1, bar_time)], TABLE_SCHEMAS["price_bars"]
    )


def make_panel(
    spark: SparkSession, returns: pd.DataFrame, sectors: dict | None = None
) -> DataFrame:
    """Unpivot a day-by-ticker table of percent returns into a panel, converting NaN to null."""
    long_returns = (
        returns.rename_axis("day")
        .melt(var_name="ticker", ignore_index=False)
        .reset_index()
    )
    table = pa.table(long_returns).append_column(
        "sector",
        pa.array(
            [(sectors or {}).get(ticker) for ticker in long_returns.ticker], _TEXT
        ),
    )
    return spark.createDataFrame(table).select(
        "ticker",
        "sector",
        date_from_unix_date((col("day") + 19_000).cast("int")).alias("date"),
        col("value").cast(PERCENT_TYPE).alias("daily_return"),
    )


def make_correlated_returns(
    groups: int, size: int, days: int, noise: float, seed: int = 0
) -> pd.DataFrame:
    """Generate returns for `groups * size` tickers, with one common factor per group."""
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(days, groups)).repeat(size, axis=1)
    tickers = [
        f"G{group:03d}-{member:03d}"
        for group in range(groups)
        for member in range(size)
    ]
    return pd.DataFrame(
        factors + noise * rng.normal(size=factors.shape), columns=tickers
    ).round(2)


def make_edge_case_market(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates, gaps, constants, orphan rows and extreme values."""
    rng = random.Random(seed)
    return (
        _make_edge_case_warehouse(rng)
        | _make_edge_case_feed(rng)
        | _make_edge_case_files(rng)
    )


def _make_edge_case_warehouse(rng: random.Random) -> dict[str, list[tuple]]:
    days = [
        dt.date(2022, 6, 20) + dt.timedelta(n) for n in range(590) if rng.random() < 0.4
    ]
    days = [day for day in days if (day.year, day.month) != (2023, 3)]
    market_returns = {day: rng.gauss(0, 150) for day in days}

    def make_history(
        dates: list[dt.date], noise: float, null_rate: float = 0.01
    ) -> list[tuple]:
        """Generate rows of date, close in cents, and daily and cumulative returns in basis points."""
        close = rng.choice([12, 5_000])
        cumulative_bps = 0
        rows = []
        for day in dates:
            return_bps = int(market_returns[day] + rng.gauss(0, noise))
            close = max(close + rng.randint(-2, 2) * (1 + close // 500), 1)
            cumulative_bps = cumulative_bps + return_bps
            has_return = rng.random() > null_rate
            stored_close = (
                close if rng.random() > 0.01 else rng.choice([0, -7, 9_999_999_999])
            )
            rows.append(
                (
                    day,
                    stored_close,
                    return_bps if has_return else None,
                    cumulative_bps if has_return else None,
                )
            )
        return rows

    series = {
        ticker: make_history(days, rng.choice([40, 300]))
        for ticker in EDGE_CASE_TICKERS
    }
    series |= {
        "FLAT": [(day, 1_000, 0, 0) for day in days],
        "FLAT2": [(day, 1_000, 0, 0) for day in days[::2]],
        "DRIFT": [(day, 1_000 + n, 7, 7 * n) for n, day in enumerate(days)],
        "BLANK": make_history(days[:70], 100, null_rate=1),
        "GONE": make_history(days[:65], 100, null_rate=0),
        "FADED": make_history(days[:20], 100)
        + make_history(days[20:], 100, null_rate=1),
        "NEW": make_history(days[-40:], 100),
        "THIN": make_history(days[::3], 200, null_rate=0.1),
        "ONCE": make_history(days[100:101], 100),
        "WILD": [
            (days[5], 1, 9_999_999_999, -9_999_999_999),
            (days[-5], 2, -10_000, None),
        ],
        "NOBARS": [],
        "ORPHAN": make_history(days[:5], 100),
    }
    stocks, prices, metrics = [], [], []
    for index, (ticker, rows) in enumerate(series.items()):
        stock_id = 3 * index + 2
        if ticker != "ORPHAN":
            sector = (
                "ALONE"
                if ticker == "DRIFT"
                else EDGE_CASE_SECTORS[index % len(EDGE_CASE_SECTORS)]
            )
            stocks.append(
                (
                    stock_id,
                    ticker,
                    rng.choice([None, " Müller 商会 ", "x" * 300]),
                    sector,
                )
            )
        for day, close, return_bps, cumulative_bps in rows:
            ohlc = [
                Decimal(cents).scaleb(-2)
                for cents in (rng.randint(1, 99), close, 10, close)
            ]
            volume = rng.choice([-1, 0, 25, 2**40])
            if rng.random() > 0.01:
                prices.append((len(prices), stock_id, day, *ohlc, volume))
            metric_values = [
                None if n is None else Decimal(n).scaleb(-4)
                for n in (return_bps, 5, cumulative_bps)
            ]
            if rng.random() > 0.01:
                metrics.append((len(metrics), stock_id, day, *metric_values))
    rng.shuffle(prices)
    rng.shuffle(metrics)
    return {"stocks": stocks, "daily_prices": prices, "performance_metrics": metrics}


def _make_edge_case_feed(rng: random.Random) -> dict[str, list[tuple]]:
    edge_case_prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -2.675,
        1.005,
        99999999.995,
        1e-3,
    ]
    tickers = [*EDGE_CASE_TICKERS, "FRESH", "fresh", "UNLISTED", "NEW", "", None]
    weights = [12, *[3] * (len(EDGE_CASE_TICKERS) - 1), 2, 1, 1, 0.05, 0.2, 0.2]

    def make_price() -> float | None:
        return (
            rng.choice(edge_case_prices)
            if rng.random() < 0.03
            else rng.randint(9_000, 11_000) / 1_000
        )

    bars = []
    for bar_id in rng.sample(range(-50, 5_000), 2_500):
        event_time = dt.datetime(2023, 11, 1, rng.choice([0, 0, 16])) + dt.timedelta(
            rng.randrange(435)
        )
        received_at = event_time + dt.timedelta(rng.choice([0, 0, 0, -1, 1, 90]), 3_600)
        (ticker,) = rng.choices(tickers, weights)
        # Give one ticker a full month of null closes and another a full month of zero closes.
        close_overrides = {("M&M", 2): None, ("0042", 4): 0.0}
        close = close_overrides.get((ticker, event_time.month), make_price())
        volume = rng.choice([None, -1, 2**40, *range(30)])
        bar_time = event_time if rng.random() > 0.01 else None
        bar = (
            bar_id,
            ticker,
            bar_time,
            make_price(),
            make_price(),
            make_price(),
            close,
            volume,
            received_at,
        )
        bars += [bar] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(bars)
    symbols = [f"Made-up Co: {ticker}" for ticker in EDGE_CASE_TICKERS[:-1]] * 2
    symbols += [
        "x:\u00a0FRESH\t:EQ",
        ":fresh\u2003",
        "y: IDLE",
        "no colon",
        "z: ",
        None,
    ]
    listings = [
        (
            listing_id,
            rng.choice([None, "é" * 101, "Made-up Co"]),
            rng.choice(EDGE_CASE_SECTORS),
            symbol,
        )
        for listing_id, symbol in zip(rng.sample(range(100), len(symbols)), symbols)
    ]
    return {
        "price_bars": bars,
        "sector_listings": [*listings, (100, None, "s" * 51, "w: NEW")],
    }


def _make_edge_case_files(rng: random.Random) -> dict[str, list[tuple]]:
    edge_case_numbers = [
        "~",
        "''",
        ".nan",
        "n/a",
        "[1]",
        "'1,5'",
        "0",
        "1e9",
        "1.005",
        "-.5",
        "1e999",
    ]
    invalid_dates = [
        "2024-02-30",
        "2024/01/02",
        "null",
        "2024-01-02 24:00:00",
        "2024-1-2",
    ]

    def make_yaml_record() -> str:
        date = f"{dt.date(2024, 1, 20) + dt.timedelta(rng.randrange(45))}"
        date += rng.choice(["", " 16:30:00", "T16:30:00"])
        ticker = rng.choice(["AAA", "OFF", "0042", "M&M", "UNLISTED", "AAA", "NULL"])
        fields = [f"{rng.choice(['ticker', 'Ticker'])}: {ticker}"]
        fields.append(
            f"DATE: {rng.choice(invalid_dates) if rng.random() < 0.05 else date}"
        )
        for key in (*PRICE_COLUMNS, "volume"):
            valid_value = rng.randint(9_000, 11_000) / 1_000
            fields.append(
                f"{key}: {rng.choice(edge_case_numbers) if rng.random() < 0.04 else valid_value}"
            )
        flow_style = "{" + ", ".join(fields) + "}"
        block_style = "\n  ".join(fields)
        return f"- {flow_style if rng.random() < 0.5 else block_style}\n"

    price_files = {
        f"d {n % 3}/{n}.yaml": "".join(make_yaml_record() for _ in range(15))
        for n in range(25)
    }
    price_files |= {
        "copy.yml": price_files["d 0/0.yaml"].replace("\n", "\r\n"),
        "single.yml": "ticker: LONE\ndate: 2024-01-02\nclose: 5\nclose: 6\nflags: {a: b}\n",
        "cut.yaml": make_yaml_record() + "- ticker: 'CUT",
        "twice.yaml": f"{make_yaml_record()}---\n{make_yaml_record()}",
        "mixed.yaml": make_yaml_record() + "- just text\n",
        "empty.yaml": "",
        "none.yaml": "[]",
        "ignored.YAML": make_yaml_record(),
    }
    sector_files = {
        "b.csv": "COMPANY,sector,Symbol\nLater Co,BANK,Later Co: AAA\nLone Co,,x:LONE\n\nShort\n",
        "a.csv": '\ufeffCOMPANY,sector,Symbol\r\n"A, ""Co""\r\nLtd",TECH,a:\tAAA \r\n'
        "Again,BANK,a: AAA\r\n,BANK,o: OFF :EQ,surplus\r\nZero,TECH ,z:0042\r\nM,BANK,M&M: M&M",
    }

    def to_file_rows(files: dict[str, str]) -> list[tuple]:
        base_time = dt.datetime(2024, 4, 1)
        return [
            (path, base_time + dt.timedelta(rng.randrange(30)), files[path])
            for path in files
        ]

    return {
        "price_files": to_file_rows(price_files),
        "sector_files": to_file_rows(sector_files),
    }
