"""Single-process reference model of the market tables, used to verify the Spark queries."""

import math
import statistics
from collections import defaultdict
from fractions import Fraction
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.plain_files import compute_metrics, rounded
from tickerloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS, TABLE_SCHEMAS
from tickerloom.sources.tables import table_location


class Row(SimpleNamespace):
    def __call__(self, *names):
        """Return the values of the named fields as a tuple."""
        return tuple(getattr(self, name) for name in names)

    def but(self, **changes):
        return Row(**vars(self) | changes)


class Market:
    """The tables in a data directory as lists of rows, plus views shared by several queries."""

    def __init__(self, data_dir):
        for name in TABLE_SCHEMAS:
            rows = pq.read_table(table_location(data_dir, name)).to_pylist()
            setattr(self, name, [Row(**row) for row in rows])
        self.ids = {stock.ticker: stock.id for stock in self.stocks}
        self.prices = {row("stock_id", "date"): row for row in self.daily_prices}
        self.metrics = {
            row("stock_id", "date"): row for row in self.performance_metrics
        }

    @cached_property
    def series(self):
        """Price rows grouped by ticker and sorted by date."""
        stocks_by_id = {stock.id: stock for stock in self.stocks}
        rows = (
            self.prices[key].but(ticker=stock.ticker, sector=stock.sector)
            for key in sorted(self.prices)
            if (stock := stocks_by_id.get(key[0]))
        )
        return group_rows(rows, lambda row: row.ticker)

    @cached_property
    def panel(self):
        """Prices joined to metrics, with one row per ticker and date.

        `move` is the daily return and `standing` the cumulative return, both as exact percentages.
        """

        def to_percent(fraction):
            return None if fraction is None else 100 * Fraction(fraction)

        return [
            row.but(
                move=to_percent(metrics.daily_return),
                standing=to_percent(metrics.cumulative_return),
            )
            for rows in self.series.values()
            for row in rows
            if (metrics := self.metrics.get(row("stock_id", "date")))
        ]

    @cached_property
    def histories(self):
        return group_rows(self.panel, lambda row: row.ticker)

    @cached_property
    def records(self):
        """Feed rows with a ticker and timestamp, with non-finite prices set to null.

        Rows are sorted by `bar_time` and `bar_id`, so deduplication keeps the last row per key.
        """
        valid_rows = [row for row in self.price_bars if row.ticker and row.bar_time]
        return [
            row.but(
                date=row.bar_time.date(), **{p: finite(*row(p)) for p in PRICE_COLUMNS}
            )
            for row in sorted(valid_rows, key=lambda row: row("bar_time", "bar_id"))
        ]

    @cached_property
    def bars(self):
        """Deduplicated daily bars sorted by ticker and date, with `metrics` computed from the feed."""
        latest_by_key = {row("ticker", "date"): row for row in self.records}
        return [
            bar.but(metrics=metrics)
            for bars in group_rows(
                map(latest_by_key.get, sorted(latest_by_key)), lambda bar: bar.ticker
            ).values()
            for bar, metrics in zip(bars, compute_metrics([bar.close for bar in bars]))
        ]

    @cached_property
    def listings(self):
        """The listing with the lowest `listing_id` for each ticker."""
        rows = sorted(self.sector_listings, key=lambda row: -row.listing_id)
        return {ticker: row for row in rows if (ticker := listed_ticker(row))}

    def storable(self, rows):
        """Return the stored values of the last loadable row for each (stock_id, date) key."""
        return {
            (self.ids[row.ticker], row.date): values
            for row in rows
            if None not in (values := to_stored_values(row)) and row.ticker in self.ids
        }


def to_stored_values(bar):
    *prices, volume = bar(*BAR_VALUE_COLUMNS)
    return (*(rounded(price, 2) for price in prices), volume)


def listed_ticker(listing):
    return f"{listing.symbol or ''}:".split(":")[1].strip()


def finite(value):
    return value if value is not None and math.isfinite(value) else None


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def non_null_values(rows, column="move"):
    return [value for row in rows if (value := getattr(row, column)) is not None]


def standing(rows):
    return (non_null_values(rows, "standing") or [None])[-1]


def mean(values):
    return sum(map(Fraction, values)) / len(values) if values else None


def stdev(values):
    return float(statistics.stdev(values)) if len(values) > 1 else None


def covariance(xs, ys):
    return mean([x * y for x, y in zip(xs, ys)]) - mean(xs) * mean(ys)


def pearson(xs, ys):
    if len(set(xs)) < 2 or len(set(ys)) < 2:
        return None
    return covariance(xs, ys) / math.sqrt(covariance(xs, xs) * covariance(ys, ys))


def rank_top_n(values, n=None, sign=1):
    """Return (rank, key, value) for the top `n` values, with nulls last and ties by ascending key."""

    def sort_key(key):
        return values[key] is None, -sign * (values[key] or 0), key is None, key

    return [
        (rank, key, values[key])
        for rank, key in enumerate(sorted(values, key=sort_key)[:n], 1)
    ]


def month_of(row):
    return f"{row.date:%Y-%m}"


def quarter_of(row):
    return f"{row.date.year}-Q{(row.date.month + 2) // 3}"


def add_months(label, months=1):
    year, month = divmod(12 * int(label[:4]) + int(label[5:]) - 1 + months, 12)
    return f"{year}-{month + 1:02d}"
