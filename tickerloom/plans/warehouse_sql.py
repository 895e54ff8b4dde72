"""DuckDB SQL equivalents of the warehouse loads and audits.

Doubles are cast to DECIMAL via VARCHAR, so rounding applies to their shortest decimal form.
"""

from tickerloom.plans.inputs_sql import LISTINGS, BARS_WITH_METRICS

ROUNDED_PRICES = """
    try_cast(open::VARCHAR AS DECIMAL(10,2)) AS open,
    try_cast(high::VARCHAR AS DECIMAL(10,2)) AS high,
    try_cast(low::VARCHAR AS DECIMAL(10,2)) AS low,
    try_cast(close::VARCHAR AS DECIMAL(10,2)) AS close"""

ROUNDED_METRICS = """
    try_cast(daily_return::VARCHAR AS DECIMAL(10,4)) AS daily_return,
    try_cast(volatility::VARCHAR AS DECIMAL(10,4)) AS volatility,
    try_cast(cumulative_return::VARCHAR AS DECIMAL(10,4)) AS cumulative_return"""

_EXTENDED_STOCKS = f"""{BARS_WITH_METRICS}, {LISTINGS},
extended AS (
    SELECT id, ticker, name, sector FROM stocks
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM stocks) + row_number() OVER (ORDER BY ticker),
           ticker, company, sector
    FROM listings SEMI JOIN bars USING (ticker) ANTI JOIN stocks USING (ticker)
)"""

# Requires the preceding CTEs `measured` and `loaded` (the stocks to load).
_MERGED_PRICES = f"""
rounded AS (
    SELECT id AS stock_id, date, {ROUNDED_PRICES}, volume, {ROUNDED_METRICS}
    FROM measured JOIN loaded USING (ticker)
),
accepted AS (SELECT * FROM rounded WHERE open + high + low + close + volume IS NOT NULL),
prices AS (
    SELECT stock_id, date, open, high, low, close, volume FROM accepted
    UNION ALL
    SELECT stock_id, date, open, high, low, close, volume
    FROM daily_prices ANTI JOIN accepted USING (stock_id, date)
)"""

# Requires a preceding `incoming` CTE of rounded metrics.
_MERGED_METRICS = """
metrics AS (
    SELECT stock_id, date, daily_return, volatility, cumulative_return FROM incoming
    UNION ALL
    SELECT stock_id, date, daily_return, volatility, cumulative_return
    FROM performance_metrics ANTI JOIN incoming USING (stock_id, date)
)"""

_UPSERT = f"{BARS_WITH_METRICS}, loaded AS (FROM stocks), {_MERGED_PRICES}"

_LOAD = f"""{_EXTENDED_STOCKS},
loaded AS (FROM extended SEMI JOIN listings USING (ticker)), {_MERGED_PRICES},
incoming AS (FROM accepted), {_MERGED_METRICS}"""

STOCKS_INSERT_IF_ABSENT = f"WITH {_EXTENDED_STOCKS} SELECT * FROM extended"

DAILY_PRICES_UPSERT = f"WITH {_UPSERT} SELECT * FROM prices"

PERFORMANCE_METRICS_UPSERT = f"""
WITH {_UPSERT}, incoming AS (FROM rounded), {_MERGED_METRICS} SELECT * FROM metrics"""

INCREMENTAL_METRICS_REFRESH = f"""
WITH {_UPSERT},
history AS (
    SELECT stock_id, date,
           close::DOUBLE / nullif(lag(close::DOUBLE) OVER (PARTITION BY stock_id ORDER BY date), 0)
               - 1 AS daily_return
    FROM prices SEMI JOIN accepted USING (stock_id)
),
recomputed AS (
    SELECT *, stddev_samp(daily_return) OVER (PARTITION BY stock_id) AS volatility,
           CASE WHEN daily_return IS NOT NULL
                THEN sum(daily_return) OVER (PARTITION BY stock_id ORDER BY date)
           END AS cumulative_return
    FROM history
),
incoming AS (SELECT stock_id, date, {ROUNDED_METRICS} FROM recomputed), {_MERGED_METRICS}
SELECT * FROM metrics"""

PRICE_CHANGE_LOG = f"""
WITH {_UPSERT}
SELECT stock_id, date, if(o.close IS NULL, 'insert', 'update') AS action,
       o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM accepted n LEFT JOIN daily_prices o USING (stock_id, date)
WHERE (n.open, n.high, n.low, n.close, n.volume)
      IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.volume)"""

STAR_SCHEMA_LOAD = f"""
WITH {_LOAD}
SELECT stock_id, ticker, name, sector, date, open, high, low, close, volume,
       daily_return, volatility, cumulative_return
FROM prices JOIN metrics USING (stock_id, date) JOIN extended ON id = stock_id"""

_INVENTORY = """
SELECT '{phase}' AS phase, s.id AS stock_id, ticker,
       (SELECT count(*) FROM {prices} f WHERE f.stock_id = s.id) AS price_rows,
       (SELECT count(*) FROM {metrics} f WHERE f.stock_id = s.id) AS metric_rows,
       (SELECT max(date) FROM {prices} f WHERE f.stock_id = s.id) AS last_date,
       (SELECT sum(close) FROM {prices} f WHERE f.stock_id = s.id)::DECIMAL(20,2) AS close_sum
FROM {stocks} s"""

_AFTER_STOP = _INVENTORY.format(
    phase="after_stop",
    stocks="stocks",
    prices="daily_prices",
    metrics="performance_metrics",
)
_AFTER_RESTART = _INVENTORY.format(
    phase="after_restart", stocks="extended", prices="prices", metrics="metrics"
)

LOAD_RESTART_AFTER_STOP = f"WITH {_LOAD} {_AFTER_STOP} UNION ALL {_AFTER_RESTART}"

DATABASE_BATCH_LOAD = """
SELECT ticker, name, sector, date, close, volume, daily_return, cumulative_return
FROM daily_prices JOIN performance_metrics USING (stock_id, date) JOIN stocks s ON s.id = stock_id
"""

WAREHOUSE_INTEGRITY_AUDIT = """
SELECT 'orphan_price' AS rule, stock_id, date
FROM daily_prices WHERE stock_id NOT IN (SELECT id FROM stocks)
UNION SELECT 'orphan_metric', stock_id, date
FROM performance_metrics WHERE stock_id NOT IN (SELECT id FROM stocks)
UNION SELECT 'price_without_metric', stock_id, date
FROM daily_prices ANTI JOIN performance_metrics USING (stock_id, date)
UNION SELECT 'metric_without_price', stock_id, date
FROM performance_metrics ANTI JOIN daily_prices USING (stock_id, date)
UNION SELECT 'high_below_low', stock_id, date FROM daily_prices WHERE high < low
UNION SELECT 'price_not_positive', stock_id, date
FROM daily_prices WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION SELECT 'negative_volume', stock_id, date FROM daily_prices WHERE volume < 0
UNION SELECT 'stock_without_prices', id, NULL
FROM stocks WHERE id NOT IN (SELECT stock_id FROM daily_prices)
UNION SELECT 'ticker_length', id, NULL FROM stocks WHERE length(ticker) > 10"""

WAREHOUSE_KEY_AUDIT = """
WITH stored AS (
    SELECT 'stocks' AS table_name, ticker AS key, id IS NULL OR ticker IS NULL AS incomplete
    FROM stocks
    UNION ALL
    SELECT 'daily_prices', stock_id || ' ' || date AS key,
           key IS NULL OR open + high + low + close + volume IS NULL
    FROM daily_prices
    UNION ALL
    SELECT 'performance_metrics', stock_id || ' ' || date AS key, key IS NULL
    FROM performance_metrics
),
counts AS (
    SELECT table_name, count(incomplete) AS rows_checked,
           count(*) FILTER (incomplete) AS missing_value,
           count(key) - count(DISTINCT key) AS repeated_key
    FROM (VALUES ('stocks'), ('daily_prices'), ('performance_metrics')) names (table_name)
    LEFT JOIN stored USING (table_name) GROUP BY table_name
)
SELECT table_name, rule, violations, rows_checked
FROM counts UNPIVOT (violations FOR rule IN (missing_value, repeated_key))"""

STALE_METRICS_AUDIT = """
WITH closes AS (
    SELECT stock_id, date, close,
           nullif(lag(close) OVER (PARTITION BY stock_id ORDER BY date), 0)::DECIMAL(24,2)
               AS previous
    FROM daily_prices
)
SELECT stock_id, date, daily_return AS stored_return, close / previous - 1 AS expected_return
FROM closes JOIN performance_metrics USING (stock_id, date)
WHERE (previous IS NULL) <> (daily_return IS NULL)
   OR abs(close - previous - daily_return * previous) * 10000 > abs(previous)"""
