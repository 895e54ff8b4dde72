"""Tests for bar revision history and feed-to-file reconciliation. All bars are synthetic."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from tests import plain_files
from tests.compare import assert_same_rows
from tests.markets import write_tables
from tests.plain_market import Market, Row
from tickerloom.plans.feed import bar_revision_history
from tickerloom.plans.files import feed_file_reconciliation
from tickerloom.schemas import BAR_VALUE_COLUMNS
from tickerloom.storage.publishing import Snapshot


def at(hour):
    return dt.datetime(2024, 1, 2, hour)


def test_new_version_is_created_only_when_current_values_change(spark, tmp_path):
    def make_record(bar_id, event_hour, received_hour, close):
        return (
            bar_id,
            "A",
            at(event_hour),
            None,
            None,
            None,
            close,
            None,
            at(received_hour),
        )

    feed = [
        make_record(1, 9, 10, 5.0),
        make_record(2, 10, 11, 5.0),
        make_record(3, 8, 12, 1.0),
    ]
    feed += [
        make_record(4, 11, 13, 9.0),
        make_record(5, 11, 13, 6.0),
        *[make_record(6, 12, 14, 5.0)] * 2,
    ]
    data_dir = write_tables(tmp_path / "tables", price_bars=feed)
    history = bar_revision_history(spark, data_dir)[
        "version", "valid_from", "valid_to", "bar_id"
    ]
    assert_same_rows(
        history, [(1, at(10), at(13), 1), (2, at(13), at(14), 5), (3, at(14), None, 6)]
    )
    assert_same_rows(
        bar_revision_history(spark, data_dir, clock=at(13)).select("close"), [(6,)]
    )


def test_reconciliation_compares_prices_rounded_to_cents(spark, tmp_path, target):
    def make_record(ticker, close, volume="7", date="2024-01-02"):
        return f"- {{ticker: {ticker}, date: {date}, open: 1, close: {close}, volume: {volume}}}\n"

    closes = {
        "TIE": 1.005,
        "NEG": -2.675,
        "HUGE": 1e300,
        "OFF": 1.004,
        "GAP": float("nan"),
        "FEED": 1,
    }
    feed = [
        (n, t, at(0), 1.0, None, None, closes[t], 7, at(1))
        for n, t in enumerate(closes)
    ]
    files = {
        "_late/[a] 15:30.yaml": make_record("TIE", 9)
        + make_record("NEG", -2.68)
        + make_record("HUGE", "1e300"),
        "b.yml": make_record("TIE", 1.01, date="02.01.2024")
        + make_record("OFF", 1.005, "8"),
        ".c/d.yaml": make_record("GAP", 0)
        + make_record("feed", 1)
        + make_record("FEED", 1, date="31.02.2024"),
        "cut.yaml": "- ticker: 'FEED",
    }
    file_rows = [(path, at(2), content) for path, content in files.items()]
    data_dir = write_tables(
        tmp_path / "tables", price_bars=feed, vendor_files=file_rows
    )
    result = feed_file_reconciliation(spark, data_dir, target, date_format="dd.MM.yyyy")
    assert_same_rows(
        result["ticker", "status", "differing"],
        [
            *((ticker, "equal", None) for ticker in ("TIE", "NEG", "HUGE")),
            ("OFF", "different", "close,volume"),
            ("GAP", "different", "close"),
            ("FEED", "feed_only", None),
            ("feed", "file_only", None),
        ],
    )
    rejected = Snapshot(spark, target).read("rejected_input")["path", "reason"]
    assert_same_rows(rejected, [("cut.yaml", "syntax"), (".c/d.yaml", "bad_date")])

    vendor_dir = tmp_path / "g[2024]"
    for path, content in files.items():
        (vendor_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (vendor_dir / path).write_text(content)
    assert_same_rows(
        feed_file_reconciliation(spark, data_dir, None, str(vendor_dir), "dd.MM.yyyy"),
        result,
    )


def test_reconciliation_matches_python_reference(spark, sample_dir):
    files = {
        path: re.sub(r"\b(\d\d)\.(\d\d)\.(\d{4})\b(?![ T]\d)", r"\3-\2-\1", content)
        for path, content in plain_files.read_file_contents(
            sample_dir, "vendor_files"
        ).items()
    }
    feed_bars = {bar("ticker", "date"): bar for bar in Market(sample_dir).bars}
    file_bars = {
        (ticker, date): Row(path=path, **dict(zip(BAR_VALUE_COLUMNS, values)))
        for ticker, date, *values, path in plain_files.daily_bars(files)
    }

    def round_to_cents(price):
        return price and Decimal(repr(price)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(400)
        )

    def compare_bars(feed_bar, file_bar):
        if not (feed_bar and file_bar):
            return "feed_only" if feed_bar else "file_only", None
        differing = [
            name
            for name in BAR_VALUE_COLUMNS
            if round_to_cents(*feed_bar(name)) != round_to_cents(*file_bar(name))
        ]
        return ("different", ",".join(differing)) if differing else ("equal", None)

    def select_values(bar, lineage_column):
        return bar(lineage_column, *BAR_VALUE_COLUMNS) if bar else [None] * 6

    expected = [
        (
            *key,
            *compare_bars(feed_bar, file_bar),
            *select_values(feed_bar, "bar_id"),
            *select_values(file_bar, "path"),
        )
        for key in feed_bars | file_bars
        for feed_bar, file_bar in [(feed_bars.get(key), file_bars.get(key))]
    ]
    result = feed_file_reconciliation(spark, sample_dir, date_format="dd.MM.yyyy")
    assert_same_rows(result, expected, tolerance=0)
