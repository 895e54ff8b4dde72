"""Expected results of the dashboard queries with their default parameters, in DuckDB SQL."""

from tickerloom.plans.comovement_sql import (
    SECTOR_CORRELATION_MATRIX,
    TICKER_CORRELATION_MATRIX,
)
from tickerloom.plans.inputs_sql import MONTHLY, MOVERS, PANEL

_DATE_RANGE_FILTER = "date BETWEEN DATE '2023-01-02' AND DATE '2023-06-30'"

ANALYSIS_PANEL = f"""
WITH {PANEL}
SELECT ticker, name, sector, date, close::DOUBLE AS close, volume::DOUBLE AS volume,
       daily_return::DOUBLE AS daily_return, cumulative_return::DOUBLE AS cumulative_return
FROM panel"""

DATE_RANGE_PANEL = f"{ANALYSIS_PANEL} WHERE {_DATE_RANGE_FILTER}"

PANEL_PROFILE = f"""
WITH {PANEL}
SELECT coalesce(label, 'all') AS month, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, strftime(date, '%Y-%m') AS label FROM panel) GROUP BY ROLLUP (label)"""

MARKET_OVERVIEW = f"""
WITH {PANEL}
SELECT (SELECT avg(daily_return) FROM panel) AS avg_return,
       100 * count(*) FILTER (standing > 0) / nullif(count(*), 0) AS green_pct,
       100 * count(*) FILTER (standing <= 0) / nullif(count(*), 0) AS red_pct
FROM (SELECT arg_max(cumulative_return, date) AS standing FROM panel GROUP BY ticker)"""

MARKET_SENTIMENT = f"""
SELECT unnest(['Green Stocks', 'Red Stocks']) AS category,
       unnest([green_pct, red_pct]) AS percentage
FROM ({MARKET_OVERVIEW})"""

_BEST_AND_WORST = f"""
WITH {PANEL},
standings AS (
    SELECT ticker, arg_max(cumulative_return, date)::DOUBLE AS standing
    FROM panel WHERE {{dates}} GROUP BY ticker
)
SELECT side,
       row_number() OVER (PARTITION BY side
                          ORDER BY if(side = 'best', -standing, standing) NULLS LAST, ticker
                         )::INT AS rank,
       ticker, standing AS cumulative_return
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM standings)
QUALIFY rank <= 10"""

_ALL_TIME_RANKING = _BEST_AND_WORST.format(dates="true")

TOP_PERFORMERS = (
    f"SELECT * EXCLUDE (side) FROM ({_ALL_TIME_RANKING}) WHERE side = 'best'"
)

WORST_PERFORMERS = (
    f"SELECT * EXCLUDE (side) FROM ({_ALL_TIME_RANKING}) WHERE side = 'worst'"
)

PAST_YEAR_RANKING = _BEST_AND_WORST.format(
    dates="date >= (SELECT max(date) - 365 FROM panel)"
)

DATE_RANGE_RANKING = _BEST_AND_WORST.format(dates=_DATE_RANGE_FILTER)

AS_OF_RANKING = _BEST_AND_WORST.format(
    dates="date >= TIMESTAMP '2024-07-02 12:00:00' - INTERVAL 365 DAY"
)

TOP_VOLATILE_STOCKS = f"""
WITH {PANEL}
SELECT row_number() OVER (ORDER BY volatility DESC NULLS LAST, ticker)::INT AS rank, *
FROM (SELECT ticker, stddev_samp(daily_return) AS volatility FROM panel GROUP BY ticker)
QUALIFY rank <= 10"""

TOP_PERFORMER_HISTORY = f"""
SELECT rank, ticker, date, curves.cumulative_return
FROM ({ANALYSIS_PANEL}) curves JOIN ({TOP_PERFORMERS}) leaders USING (ticker)"""

SECTOR_PERFORMANCE = f"""
WITH {PANEL}
SELECT row_number() OVER (ORDER BY avg_return NULLS LAST, sector NULLS LAST)::INT AS rank, *
FROM (SELECT sector, avg(daily_return) AS avg_return FROM panel GROUP BY sector)"""

MONTHLY_RETURNS = f"WITH {MONTHLY} SELECT * FROM monthly"

MONTHLY_MOVERS = f"WITH {MONTHLY}, {MOVERS} SELECT * FROM movers"

MOVERS_FOR_MONTH = (
    f"SELECT * EXCLUDE (month) FROM ({MONTHLY_MOVERS}) WHERE month = '2023-06'"
)

SUMMARY_STATISTICS = f"""
WITH {PANEL}
SELECT ticker,
       round_even((sum(close) * 10000)::DOUBLE / count(*), 0) / 10000 AS avg_price,
       round_even((sum(daily_return) * 10000)::DOUBLE / count(daily_return), 0) / 10000
           AS avg_daily_return,
       round_even(stddev_samp(daily_return * 10000), 0) / 10000 AS volatility,
       arg_max(cumulative_return, date)::DOUBLE AS total_return,
       round_even((sum(volume) * 10000)::DOUBLE / count(*), 0) / 10000 AS avg_volume
FROM panel GROUP BY ticker"""

MARKET_REPORT = f"""
SELECT 'market_overview' AS section, NULL::VARCHAR AS label, NULL::VARCHAR AS detail,
       NULL::INT AS rank, avg_return AS value
FROM ({MARKET_OVERVIEW})
UNION ALL SELECT 'market_sentiment', category, NULL, NULL, percentage FROM ({MARKET_SENTIMENT})
UNION ALL SELECT 'past_year_ranking', ticker, side, rank, cumulative_return
FROM ({PAST_YEAR_RANKING})
UNION ALL SELECT 'top_volatile_stocks', ticker, NULL, rank, volatility FROM ({TOP_VOLATILE_STOCKS})
UNION ALL SELECT 'top_performer_history', ticker, date::VARCHAR, rank, cumulative_return
FROM ({TOP_PERFORMER_HISTORY})
UNION ALL SELECT 'sector_performance', sector, NULL, rank, avg_return FROM ({SECTOR_PERFORMANCE})
UNION ALL SELECT 'ticker_correlation_matrix', ticker_a, ticker_b, NULL, correlation
FROM ({TICKER_CORRELATION_MATRIX})
UNION ALL SELECT 'sector_correlation_matrix', sector_a, sector_b, NULL, correlation
FROM ({SECTOR_CORRELATION_MATRIX})
UNION ALL SELECT 'monthly_movers', ticker, month || ' ' || side, rank, monthly_return
FROM ({MONTHLY_MOVERS})
UNION ALL SELECT 'summary_statistics', ticker, statistic, NULL, value
FROM ({SUMMARY_STATISTICS}) UNPIVOT INCLUDE NULLS (
    value FOR statistic IN (avg_price, avg_daily_return, volatility, total_return, avg_volume))"""

DATABASE_REPORT = MARKET_REPORT

_HEADLINE_SECTIONS = "('market_overview', 'market_sentiment', 'past_year_ranking')"

DATE_RANGE_REPORT = f"""
SELECT * FROM ({MARKET_REPORT}) WHERE section IN {_HEADLINE_SECTIONS}
UNION ALL
SELECT * FROM (WITH daily_prices AS (FROM daily_prices WHERE {_DATE_RANGE_FILTER}) {MARKET_REPORT})
WHERE section NOT IN {_HEADLINE_SECTIONS}"""
