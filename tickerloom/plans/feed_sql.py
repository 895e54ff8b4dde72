"""Expected results of the feed queries, in DuckDB SQL."""

from tickerloom.plans.inputs_sql import BARS, LISTINGS, BARS_WITH_METRICS

DAILY_BAR_DEDUP = f"""
WITH {BARS}
SELECT * FROM bars
JOIN (SELECT ticker, date, count(DISTINCT bar_id) AS versions FROM records GROUP BY ALL)
USING (ticker, date)"""

PRICE_METRICS = f"""
WITH {BARS_WITH_METRICS}
SELECT ticker, date, close, prev_close, daily_return, volatility, cumulative_return, ma20, ma50
FROM measured"""

RELATIVE_STRENGTH_INDEX = f"""
WITH {BARS},
changes AS (
    SELECT *, coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS change
    FROM bars
)
SELECT ticker, date,
       100 * sum(greatest(change, 0)) OVER recent / nullif(sum(abs(change)) OVER recent, 0) AS rsi
FROM changes WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)"""

INGEST_PREVIEW = f"""
WITH {BARS_WITH_METRICS}
SELECT row_number() OVER (ORDER BY ticker, date)::INT AS position, ticker, date, close,
       daily_return, volatility, cumulative_return, count(*) OVER () AS total_bars
FROM measured QUALIFY position <= 10"""

SECTOR_ENRICHMENT = f"""
WITH {BARS}, {LISTINGS}
SELECT ticker, date, company, sector, open, high, low, close, volume
FROM bars JOIN listings USING (ticker)"""

UNMATCHED_TICKERS = f"""
WITH {BARS}, {LISTINGS}
SELECT ticker, 'no_listing' AS problem, count(*) AS days, NULL::BIGINT AS listing_id
FROM bars ANTI JOIN listings USING (ticker) GROUP BY ticker
UNION ALL
SELECT ticker, 'no_bars', 0, listing_id FROM listings ANTI JOIN bars USING (ticker)"""

TRADING_GAP_REPORT = f"""
WITH {BARS},
steps AS (
    SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_trading_date
    FROM bars
)
SELECT ticker, date, prev_trading_date, (date - prev_trading_date)::INT AS days_since_last_trade,
       count(*)::INT AS missed_sessions
FROM steps JOIN (SELECT DISTINCT date AS session FROM bars)
ON session > prev_trading_date AND session < date
GROUP BY ALL"""

LOAD_CONSTRAINT_AUDIT = f"""
WITH {BARS}, {LISTINGS},
feed_counts AS (
    SELECT 'price_bars' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (coalesce(ticker, '') = '') AS no_ticker,
           count(*) FILTER (bar_time IS NULL) AS no_date,
           count(*) FILTER (len(finite) < 4) AS no_price,
           count(*) FILTER (volume IS NULL) AS no_volume,
           count(*) FILTER (list_max(finite) >= 99999999.995::DOUBLE) AS price_range,
           count(*) FILTER (length(ticker) > 10) AS ticker_length,
           (SELECT count(*) FROM records) - (SELECT count(*) FROM bars) AS repeated_key
    FROM (SELECT *, [abs(p) FOR p IN [open, high, low, close] IF isfinite(p)] AS finite
          FROM price_bars)
),
listing_counts AS (
    SELECT 'sector_listings' AS table_name, count(*) AS rows_checked,
           count(*) - count(ticker) AS no_ticker,
           count(ticker) - count(DISTINCT ticker) AS repeated_key,
           count(*) FILTER (length(company) > 100) AS name_length,
           count(*) FILTER (length(sector) > 50) AS sector_length
    FROM symbols
)
SELECT table_name, rule, violations, rows_checked
FROM (FROM feed_counts UNION ALL BY NAME FROM listing_counts)
UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name, rows_checked))))"""

BAR_QUARANTINE = f"""
WITH {BARS}, {LISTINGS}
SELECT DISTINCT feed.bar_id, feed.ticker, feed.bar_time,
       CASE WHEN coalesce(feed.ticker, '') = '' THEN 'no_ticker'
            WHEN feed.bar_time IS NULL THEN 'no_date'
            WHEN b.bar_id IS NULL THEN 'superseded'
            WHEN b.ticker NOT IN (SELECT ticker FROM listings) THEN 'unlisted'
            WHEN list_count([b.open, b.high, b.low, b.close, b.volume]) < 5 THEN 'missing_value'
            WHEN greatest(abs(b.open), abs(b.high), abs(b.low), abs(b.close))
                 >= 99999999.995::DOUBLE THEN 'price_range'
       END AS reason
FROM price_bars feed LEFT JOIN bars b ON b.bar_id = feed.bar_id
WHERE reason IS NOT NULL"""

CALENDAR_TABLE_EXPORT = f"""
WITH {BARS}
SELECT ticker, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       (isodow(date) - 1)::INT AS day_of_week, week(date)::INT AS week_of_year,
       quarter(date)::INT AS quarter, if(month(date) <= 6, 1, 2) AS semester,
       day(date) = 1 AS is_month_start, date = last_day(date) AS is_month_end,
       is_month_start AND month(date) % 3 = 1 AS is_quarter_start,
       is_month_end AND month(date) % 3 = 0 AS is_quarter_end,
       is_month_start AND month(date) = 1 AS is_year_start,
       is_month_end AND month(date) = 12 AS is_year_end,
       strftime(date, '%Y-%m') AS year_month, strftime(date, '%Y-W%U') AS year_week,
       row_number() OVER (PARTITION BY ticker, year(date), week(date) ORDER BY date)::INT
           AS trading_day_of_week,
       row_number() OVER (PARTITION BY ticker, year(date), month(date) ORDER BY date)::INT
           AS trading_day_of_month,
       row_number() OVER (PARTITION BY ticker, year(date), quarter(date) ORDER BY date)::INT
           AS trading_day_of_quarter,
       row_number() OVER (PARTITION BY ticker, year(date) ORDER BY date)::INT
           AS trading_day_of_year,
       lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_trading_date,
       (date - prev_trading_date)::INT AS days_since_last_trade
FROM bars"""

FACT_CSV_EXPORTS = f"""
WITH {BARS_WITH_METRICS}
SELECT id, date, open, high, low, close, volume, daily_return, volatility,
       cumulative_return AS cumulative_returns
FROM measured JOIN stocks USING (ticker)"""
