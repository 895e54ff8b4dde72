"""Explicit schemas and limits for all input and output tables. Schema inference is not used."""

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
METRIC_COLUMNS = ("daily_return", "volatility", "cumulative_return")

BAR_KEY = ("ticker", "date")
FACT_KEY = ("stock_id", "date")

DECIMAL_PRECISION = 10
PRICE_SCALE = 2
METRIC_SCALE = 4

PRICE_TYPE = f"DECIMAL({DECIMAL_PRECISION},{PRICE_SCALE})"
METRIC_TYPE = f"DECIMAL({DECIMAL_PRECISION},{METRIC_SCALE})"
PERCENT_TYPE = f"DECIMAL({DECIMAL_PRECISION},{METRIC_SCALE - 2})"

# Smallest absolute value that overflows PRICE_TYPE after rounding.
PRICE_LIMIT = 99_999_999.995

# Column widths expected by downstream SQL consumers. Longer values are audited, not truncated.
TICKER_WIDTH = 10
NAME_WIDTH = 100
SECTOR_WIDTH = 50

_FILE_SCHEMA = "path STRING, modified_at TIMESTAMP_NTZ, content STRING"

TABLE_SCHEMAS = {
    "price_files": _FILE_SCHEMA,
    "sector_files": _FILE_SCHEMA,
    "vendor_files": _FILE_SCHEMA,
    "price_bars": (
        "bar_id BIGINT, ticker STRING, bar_time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, "
        "low DOUBLE, close DOUBLE, volume BIGINT, received_at TIMESTAMP_NTZ"
    ),
    "sector_listings": "listing_id BIGINT, company STRING, sector STRING, symbol STRING",
    "stocks": "id BIGINT, ticker STRING, name STRING, sector STRING",
    "daily_prices": (
        f"stock_id BIGINT, date DATE, open {PRICE_TYPE}, high {PRICE_TYPE}, low {PRICE_TYPE}, "
        f"close {PRICE_TYPE}, volume BIGINT"
    ),
    "performance_metrics": (
        f"stock_id BIGINT, date DATE, daily_return {METRIC_TYPE}, volatility {METRIC_TYPE}, "
        f"cumulative_return {METRIC_TYPE}"
    ),
}

FACT_TABLES = ("daily_prices", "performance_metrics")
STAR_TABLES = ("stocks", *FACT_TABLES)
STAR_KEYS = {
    "stocks": ("ticker",),
    "daily_prices": FACT_KEY,
    "performance_metrics": FACT_KEY,
}
REQUIRED_COLUMNS = {
    "stocks": ("id", "ticker"),
    "daily_prices": (*FACT_KEY, *BAR_VALUE_COLUMNS),
    "performance_metrics": FACT_KEY,
}

SECTOR_RECORD_SCHEMA = "company STRING, sector STRING, symbol STRING"
