"""DuckDB SQL equivalents of the trend queries."""

from tickerloom.plans.inputs_sql import MONTHLY, MOVERS, PANEL, SERIES

PERIOD_BARS = f"""
WITH {SERIES},
memberships AS (
    SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain,
           unnest([strftime(date, '%Y-W%U'), strftime(date, '%Y-%m'),
                   year(date) || '-Q' || quarter(date), strftime(date, '%Y')]) AS period
    FROM series
)
SELECT ticker, grain, period, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM memberships GROUP BY ALL"""

CALENDAR_SEASONALITY = f"""
WITH {PANEL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, year(date), month(date) ORDER BY date) AS nth
    FROM panel
),
features AS (
    SELECT daily_return, unnest(['day_of_week', 'month', 'trading_day_of_month']) AS feature,
           unnest([isodow(date) - 1, month(date), nth])::INT AS feature_value
    FROM numbered WHERE daily_return IS NOT NULL
)
SELECT feature, feature_value, count(*) AS observations, avg(daily_return) AS avg_return,
       stddev_samp(daily_return) AS volatility,
       100 * count(*) FILTER (daily_return > 0) / count(*) AS up_pct
FROM features GROUP BY ALL"""

DAILY_MARKET_BREADTH = f"""
WITH {PANEL},
days AS (
    SELECT date, count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners
    FROM panel GROUP BY date
),
seen AS (
    SELECT days.*, ticker
    FROM days JOIN (SELECT ticker, min(date) AS since FROM panel GROUP BY ticker) ON since <= date
)
SELECT date, advancers, decliners, count(*) AS tickers_seen,
       100 * count(*) FILTER (cumulative_return > 0) / count(*) AS green_pct,
       100 * count(*) FILTER (cumulative_return <= 0) / count(*) AS red_pct
FROM seen ASOF LEFT JOIN (FROM panel WHERE cumulative_return IS NOT NULL) USING (ticker, date)
GROUP BY ALL"""

QUARTERLY_RANKINGS = f"""
WITH {PANEL},
quarters AS (
    SELECT year(date) || '-Q' || quarter(date) AS quarter, ticker,
           arg_max(cumulative_return, date)::DOUBLE AS standing,
           stddev_samp(daily_return) AS volatility
    FROM panel GROUP BY ALL
)
SELECT quarter, board,
       row_number() OVER (PARTITION BY quarter, board
                          ORDER BY if(board = 'worst', value, -value) NULLS LAST, ticker
                         )::INT AS rank,
       ticker, value
FROM (SELECT *, unnest(['best', 'worst', 'volatile']) AS board,
             unnest([standing, standing, volatility]) AS value FROM quarters)
QUALIFY rank <= 10"""

REBASED_PAST_YEAR_RETURNS = f"""
WITH {PANEL}
SELECT ticker, count(*) AS bars, sum(daily_return)::DOUBLE AS added_return,
       100 * (product(1 + daily_return / 100) - 1) AS compounded_return,
       row_number() OVER (ORDER BY sum(daily_return) DESC, ticker) AS rank
FROM panel WHERE daily_return IS NOT NULL AND date >= (SELECT max(date) - 365 FROM panel)
GROUP BY ticker"""

MOVER_PERSISTENCE = f"""
WITH {MONTHLY}, {MOVERS},
followed AS (
    SELECT *, strftime((month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS next FROM movers
),
market AS (SELECT month AS next, avg(monthly_return) AS mean FROM monthly GROUP BY month)
SELECT f.month, f.side, count(n.ticker)::INT AS still_traded, count(a.ticker)::INT AS repeats,
       avg(n.monthly_return) AS next_return, max(mean) AS market_next_return
FROM followed f JOIN market USING (next)
LEFT JOIN monthly n ON n.month = f.next AND n.ticker = f.ticker
LEFT JOIN movers a ON a.month = f.next AND a.ticker = f.ticker AND a.side = f.side
GROUP BY f.month, f.side"""

SECTOR_LEADERS = f"""
WITH {PANEL},
standings AS (
    SELECT sector, ticker, arg_max(cumulative_return, date)::DOUBLE AS standing
    FROM panel WHERE cumulative_return IS NOT NULL GROUP BY ALL
)
SELECT sector, row_number() OVER (PARTITION BY sector ORDER BY standing DESC, ticker)::INT AS rank,
       ticker, standing AS cumulative_return,
       standing - avg(standing) OVER (PARTITION BY sector) AS excess_return
FROM standings QUALIFY rank <= 3"""

SECTOR_ROTATION = f"""
WITH {PANEL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start ORDER BY avg_return DESC, sector NULLS LAST
                                )::INT AS rank
    FROM (SELECT date_trunc('month', date) AS start, sector, avg(daily_return) AS avg_return
          FROM panel WHERE daily_return IS NOT NULL GROUP BY ALL)
)
SELECT strftime(r.start, '%Y-%m') AS month, r.sector, r.avg_return, r.rank,
       earlier.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked earlier
ON earlier.start + INTERVAL 1 MONTH = r.start AND earlier.sector IS NOT DISTINCT FROM r.sector"""

SECTOR_PERIOD_ROLLUP = f"""
WITH {PANEL}
SELECT CASE grouping(sector, year, quarter)
            WHEN 0 THEN 'sector_quarter' WHEN 1 THEN 'sector_year' WHEN 3 THEN 'sector'
            WHEN 4 THEN 'market_quarter' WHEN 5 THEN 'market_year' ELSE 'market' END AS level,
       sector, year, quarter, count(DISTINCT ticker) AS stock_count, count(*) AS bars,
       avg(daily_return) AS avg_return, sum(close::DOUBLE * volume) AS traded_value
FROM (SELECT *, year(date)::INT AS year, quarter(date)::INT AS quarter FROM panel)
GROUP BY ROLLUP (sector), ROLLUP (year, quarter) HAVING count(*) > 0"""
