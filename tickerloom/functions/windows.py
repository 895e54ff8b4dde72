"""Window specs over each ticker's daily series.

Input must be deduplicated to one row per ticker and date. Partition size is then bounded by the
number of dates, regardless of raw record count, and parallelism scales with the number of tickers.
"""

from pyspark.sql import Window, WindowSpec


def by_date(key: str = "ticker") -> WindowSpec:
    """Return a window partitioned by `key` and ordered by date."""
    return Window.partitionBy(key).orderBy("date")


def cumulative_window(key: str = "ticker") -> WindowSpec:
    """Return a window over all preceding rows and the current row."""
    return by_date(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(key: str = "ticker") -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return by_date(key).rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(key: str = "ticker") -> WindowSpec:
    """Return a full-partition window, ordered so it shares one pass with the other windows."""
    return by_date(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def rolling_window(window_size: int) -> WindowSpec:
    """Return a window of up to `window_size` rows ending at the current row, ignoring date gaps."""
    if window_size < 1:
        raise ValueError(f"a window needs at least one bar, got {window_size}")
    return by_date().rowsBetween(1 - window_size, Window.currentRow)
