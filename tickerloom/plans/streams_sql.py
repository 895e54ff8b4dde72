"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from tickerloom.plans.inputs_sql import BARS, BARS_WITH_METRICS, MOVERS, RECORDS
from tickerloom.plans.warehouse_sql import ROUNDED_PRICES

STREAM_PRICES_UPSERT = f"""
WITH {RECORDS},
rounded AS (
    SELECT id AS stock_id, date, {ROUNDED_PRICES}, volume, bar_time, bar_id
    FROM records JOIN stocks USING (ticker)
),
winners AS (
    SELECT * EXCLUDE (bar_time, bar_id) FROM rounded
    WHERE open + high + low + close + volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY bar_time DESC, bar_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT stock_id, date, open, high, low, close, volume
FROM daily_prices ANTI JOIN winners USING (stock_id, date)"""

STREAM_LATEST_METRICS = f"""
WITH {BARS_WITH_METRICS}
SELECT ticker, count(*) OVER history AS bars, date, close,
       sum(daily_return) OVER history AS total_return, volatility, ma20, ma50
FROM measured WINDOW history AS (PARTITION BY ticker)
QUALIFY date = max(date) OVER history"""

STREAM_MONTHLY_MOVERS = f"""
WITH {BARS_WITH_METRICS},
monthly AS (
    SELECT strftime(date, '%Y-%m') AS month, ticker,
           100 * coalesce(sum(daily_return), 0) AS monthly_return
    FROM returns GROUP BY ALL
), {MOVERS}
SELECT * FROM movers"""

STREAM_FEED_MONITOR = """
SELECT received_date, count(*) AS deliveries, count(DISTINCT bar_id) AS records,
       count(DISTINCT bar_id) FILTER (delay IS NULL) AS unusable,
       count(DISTINCT bar_id) FILTER (delay > 0) AS late, max(delay)::INT AS max_delay_days
FROM (SELECT bar_id, received_at::DATE AS received_date,
             CASE WHEN ticker <> '' THEN received_date - bar_time::DATE END AS delay
      FROM price_bars)
GROUP BY received_date"""

STREAM_TRADING_SPELLS = f"""
WITH {BARS},
pauses AS (
    SELECT ticker, date, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS pause
    FROM bars
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS trading_days
FROM (SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY ticker ORDER BY date) AS spell
      FROM pauses)
GROUP BY ticker, spell"""
