"""Single-process reference implementation of raw file ingestion, used to verify the Spark jobs."""

import csv
import datetime as dt
import io
import math
import re
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import yaml

from tickerloom.schemas import PRICE_COLUMNS
from tickerloom.sources.tables import table_location


def read_file_contents(data_dir: str, table: str) -> dict[str, str]:
    rows = pq.read_table(table_location(data_dir, table)).to_pylist()
    return {row["path"]: row["content"] for row in rows}


def parse_yaml_mappings(files: dict[str, str]) -> dict[str, list[dict] | str]:
    """Return the parsed mappings or the rejection reason for each YAML file, keyed by path."""
    results = {}
    for path in filter(lambda name: name.endswith((".yaml", ".yml")), files):
        try:
            root = yaml.load(files[path], yaml.CBaseLoader)
        except yaml.YAMLError:
            results[path] = "syntax"
            continue
        items = root if isinstance(root, list) else [root]
        results[path] = (
            items if all(isinstance(item, dict) for item in items) else "structure"
        )
    return results


def parse_yaml_records(files: dict[str, str]) -> list[tuple]:
    records = []
    for path, mappings in parse_yaml_mappings(files).items():
        for position, mapping in enumerate(
            [] if isinstance(mappings, str) else mappings, 1
        ):
            fields = defaultdict(
                lambda: None, {k.lower(): text(v) for k, v in mapping.items()}
            )
            prices = [number(fields[column]) for column in PRICE_COLUMNS]
            key = (fields["ticker"], timestamp(fields["date"]))
            records.append(
                (path, position, *key, *prices, whole_number(fields["volume"]))
            )
    return records


def find_yaml_rejects(files: dict[str, str]) -> list[tuple]:
    file_rejects = [
        (path, 0, reason)
        for path, reason in parse_yaml_mappings(files).items()
        if isinstance(reason, str)
    ]
    return file_rejects + [
        (path, position, "bad_date" if ticker else "no_ticker")
        for path, position, ticker, bar_time, *_ in parse_yaml_records(files)
        if not (ticker and bar_time)
    ]


def daily_bars(files: dict[str, str]) -> list[tuple]:
    """Return the latest (ticker, date, *OHLCV, path) record per ticker and date, sorted by that key."""
    valid_records = [
        record for record in parse_yaml_records(files) if record[2] and record[3]
    ]
    latest_by_key = {}
    for path, _, ticker, bar_time, *values in sorted(
        valid_records, key=lambda r: (r[3], r[0], r[1])
    ):
        latest_by_key[ticker, bar_time.date()] = (*values, path)
    return [(*key, *latest_by_key[key]) for key in sorted(latest_by_key)]


def parse_sector_records(files: dict[str, str]) -> list[tuple]:
    records = []
    for path, content in files.items():
        rows = filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        )
        for position, row in list(enumerate(rows))[1:]:
            company, sector, symbol = (field or None for field in [*row, "", ""][:3])
            ticker = f"{symbol or ''}:".split(":")[1].strip() or None
            records.append((path, position, company, sector, symbol, ticker))
    return records


def compute_refresh_rows(
    price_files: dict[str, str], sector_files: dict[str, str]
) -> list[tuple]:
    """Return the joined stock, price and metric rows expected from a full refresh."""
    listings = {
        r[5]: r[2:4] for r in sorted(parse_sector_records(sector_files), reverse=True)
    }
    bars_by_ticker = defaultdict(list)
    for ticker, *bar, _ in daily_bars(price_files):
        if ticker in listings:
            bars_by_ticker[ticker].append(bar)
    rows = []
    for stock_id, (ticker, bars) in enumerate(bars_by_ticker.items(), 1):
        for (date, *prices, volume), metrics in zip(
            bars, compute_metrics([bar[4] for bar in bars])
        ):
            values = [*(rounded(price, 2) for price in prices), volume]
            if None not in values:
                stored_metrics = [rounded(metric, 4) for metric in metrics]
                rows.append(
                    (
                        stock_id,
                        ticker,
                        *listings[ticker],
                        date,
                        *values,
                        *stored_metrics,
                    )
                )
    return rows


def text(value) -> str | None:
    return (
        value
        if isinstance(value, str) and value.lower() not in ("", "~", "null")
        else None
    )


def timestamp(value: str | None) -> dt.datetime | None:
    pattern = re.sub("[0-9]", "9", value or "")
    if pattern not in ("9999-99-99", "9999-99-99 99:99:99", "9999-99-99T99:99:99"):
        return None
    try:
        return dt.datetime(*map(int, re.findall("[0-9]+", value)))
    except ValueError:
        return None


def number(value: str | None) -> float | None:
    try:
        has_valid_chars = set(value) <= set("0123456789+-.eE")
        return float(value) if has_valid_chars and math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def whole_number(value: str | None) -> int | None:
    truncated = None if number(value) is None else int(Decimal(value))
    return (
        truncated if truncated is not None and -(2**63) <= truncated < 2**63 else None
    )


def rounded(value: float | None, scale: int) -> Decimal | None:
    if value is None or abs(value) >= 1e10:
        return None
    result = Decimal(repr(value)).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return result if abs(result) < 10 ** (10 - scale) else None


def compute_metrics(closes: list[float | None]) -> list[tuple]:
    returns, cumulative_returns, previous_close, cumulative = [], [], None, 0.0
    for close in closes:
        filled_close = previous_close if close is None else close
        returns.append(filled_close / previous_close - 1 if previous_close else None)
        cumulative += returns[-1] or 0.0
        cumulative_returns.append(None if returns[-1] is None else cumulative)
        previous_close = filled_close
    non_null_returns = [value for value in returns if value is not None]
    volatility = (
        statistics.stdev(non_null_returns) if len(non_null_returns) > 1 else None
    )
    return [
        (value, volatility, cumulative)
        for value, cumulative in zip(returns, cumulative_returns)
    ]
