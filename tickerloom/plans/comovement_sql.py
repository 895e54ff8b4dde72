"""Expected results of the matrix and correlation queries, in brute-force DuckDB SQL for small inputs."""

from tickerloom.plans.inputs_sql import PANEL, SECTOR_DAILY_RETURNS

TICKER_RETURN_MATRIX = f"""
WITH {PANEL},
grid AS (
    SELECT date, unnest((SELECT list(DISTINCT ticker) FROM panel)) AS ticker
    FROM (SELECT DISTINCT date FROM panel)
)
SELECT date, list(daily_return::DOUBLE ORDER BY ticker) AS daily_returns
FROM grid LEFT JOIN panel USING (date, ticker) GROUP BY date"""

SECTOR_RETURN_MATRIX = f"""
WITH {SECTOR_DAILY_RETURNS},
grid AS (
    SELECT date, unnest((SELECT list(DISTINCT sector) FROM panel)) AS sector
    FROM (SELECT DISTINCT date FROM panel)
)
SELECT g.date, g.sector, coalesce(stock_count, 0) AS stock_count, avg_return
FROM grid g LEFT JOIN sector_days d ON d.date = g.date AND d.sector IS NOT DISTINCT FROM g.sector"""

# Requires a preceding `points` CTE with columns key, date and value.
_PAIRS = """
pairs AS (
    SELECT a.key AS a, b.key AS b, count(*) AS shared_dates,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM points a JOIN points b USING (date)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY a.key, b.key
),
matrix AS (
    SELECT a, b, coalesce(max(shared_dates), 0) AS shared_dates, max(correlation) AS correlation
    FROM (SELECT a, unnest((SELECT list(DISTINCT key) FROM points)) AS b
          FROM (SELECT DISTINCT key AS a FROM points)
          UNION ALL BY NAME FROM pairs)
    GROUP BY a, b
)"""

_TICKER_PAIRS = f"""{PANEL},
points AS (SELECT ticker AS key, date, daily_return::DOUBLE AS value FROM panel), {_PAIRS}"""

TICKER_CORRELATION_MATRIX = f"""
WITH {_TICKER_PAIRS}
SELECT a AS ticker_a, b AS ticker_b, shared_dates, correlation FROM matrix"""

SECTOR_CORRELATION_MATRIX = f"""
WITH {SECTOR_DAILY_RETURNS},
points AS (SELECT sector AS key, date, avg_return AS value FROM sector_days), {_PAIRS}
SELECT a AS sector_a, b AS sector_b, shared_dates, correlation FROM matrix"""

ROLLING_SECTOR_CORRELATION = f"""
WITH {SECTOR_DAILY_RETURNS}
SELECT ticker, p.date, avg_return AS sector_return,
       CASE WHEN count(daily_return) OVER recent = 30
             AND min(daily_return) OVER recent < max(daily_return) OVER recent
             AND min(avg_return) OVER recent < max(avg_return) OVER recent
            THEN corr(daily_return, avg_return) OVER recent END AS correlation
FROM panel p JOIN sector_days d ON d.date = p.date AND d.sector IS NOT DISTINCT FROM p.sector
WINDOW recent AS (PARTITION BY ticker ORDER BY p.date ROWS 29 PRECEDING)"""

TOP_CORRELATED_PEERS = f"""
WITH {_TICKER_PAIRS}
SELECT a AS ticker, row_number() OVER (PARTITION BY a ORDER BY correlation DESC, b)::INT AS rank,
       b AS peer, shared_dates, correlation
FROM pairs WHERE a <> b AND shared_dates >= 60 AND correlation IS NOT NULL
QUALIFY rank <= 5"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE {_TICKER_PAIRS},
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE shared_dates >= 60 AND correlation >= 0.8),
reach AS (
    SELECT DISTINCT ticker, ticker AS reached FROM panel
    UNION
    SELECT ticker, b FROM reach JOIN links ON a = reached
)
SELECT ticker, min(reached) AS cluster_ticker, count(*) AS cluster_size
FROM reach GROUP BY ticker"""
