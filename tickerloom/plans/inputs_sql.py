"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

PANEL = """
panel AS (
    SELECT s.ticker, s.name, s.sector, p.date, p.close, p.volume,
           m.daily_return * 100 AS daily_return, m.cumulative_return * 100 AS cumulative_return
    FROM stocks s
    JOIN daily_prices p ON p.stock_id = s.id
    JOIN performance_metrics m ON m.stock_id = s.id AND m.date = p.date
)"""

SERIES = """
series AS (
    SELECT s.ticker, s.sector, p.date, p.open, p.high, p.low, p.close, p.volume,
           row_number() OVER by_date AS bar, lag(p.close) OVER by_date AS previous
    FROM stocks s JOIN daily_prices p ON p.stock_id = s.id
    WINDOW by_date AS (PARTITION BY s.ticker ORDER BY p.date)
)"""

RECORDS = """
records AS (
    SELECT ticker, bar_time::DATE AS date, bar_id, bar_time,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           volume
    FROM price_bars WHERE ticker <> '' AND bar_time IS NOT NULL
)"""

BARS = f"""{RECORDS},
bars AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_time DESC, bar_id DESC) = 1
)"""

BARS_WITH_METRICS = f"""{BARS},
filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS carried
    FROM bars
),
returns AS (
    SELECT *, carried / nullif(lag(carried) OVER (PARTITION BY ticker ORDER BY date), 0) - 1
              AS daily_return
    FROM filled
),
measured AS (
    SELECT *, lag(close) OVER by_date AS prev_close,
           stddev_samp(daily_return) OVER (PARTITION BY ticker) AS volatility,
           CASE WHEN daily_return IS NOT NULL THEN sum(daily_return) OVER by_date END
               AS cumulative_return,
           CASE WHEN count(close) OVER last_20 = 20 THEN avg(close) OVER last_20 END AS ma20,
           CASE WHEN count(close) OVER last_50 = 50 THEN avg(close) OVER last_50 END AS ma50
    FROM returns
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date),
           last_20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING)
)"""

LISTINGS = r"""
symbols AS (
    SELECT *, nullif(regexp_replace(split_part(symbol, ':', 2),
                                    '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS ticker
    FROM sector_listings
),
listings AS (
    SELECT * FROM symbols WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY listing_id) = 1
)"""

MONTHLY = f"""{PANEL},
monthly AS (
    SELECT strftime(date, '%Y-%m') AS month, ticker, count(*) AS bars,
           coalesce(sum(daily_return), 0)::DOUBLE AS monthly_return
    FROM panel GROUP BY ALL
)"""

# Requires a preceding `monthly` CTE.
MOVERS = """
movers AS (
    SELECT month, side,
           row_number() OVER (PARTITION BY month, side
                              ORDER BY if(side = 'gainers', -monthly_return, monthly_return), ticker
                             )::INT AS rank,
           ticker, monthly_return
    FROM (SELECT *, unnest(['gainers', 'losers']) AS side FROM monthly)
    QUALIFY rank <= 5
)"""

SECTOR_DAILY_RETURNS = f"""{PANEL},
sector_days AS (
    SELECT date, sector, count(daily_return) AS stock_count,
           (sum(daily_return) * 100)::DOUBLE / (count(daily_return) * 100) AS avg_return
    FROM panel GROUP BY ALL
)"""
