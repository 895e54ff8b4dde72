"""Expected results of the indicator and risk queries, in DuckDB SQL."""

from tickerloom.plans.inputs_sql import PANEL, SERIES

_INDICATORS = f"""{SERIES},
indicators AS (
    SELECT *, sum(close) OVER (by_date ROWS 19 PRECEDING) AS sum20,
           sum(close) OVER (by_date ROWS 49 PRECEDING) AS sum50,
           sum(greatest(close - previous, 0)) OVER (by_date ROWS 13 PRECEDING) AS gains,
           sum(greatest(previous - close, 0)) OVER (by_date ROWS 13 PRECEDING) AS losses,
           count(nullif(previous, 0)) OVER (by_date ROWS 29 PRECEDING) AS returns,
           stddev_samp(100 * (close / nullif(previous, 0) - 1)) OVER (by_date ROWS 29 PRECEDING)
               AS spread
    FROM series WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
)"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH {_INDICATORS}
SELECT ticker, date, if(above, 'up', 'down') AS direction, close,
       sum20 / 20 AS ma20, sum50 / 50 AS ma50
FROM (SELECT *, sum20 * 5 > sum50 * 2 AS above FROM indicators WHERE bar >= 50)
QUALIFY above <> lag(above) OVER (PARTITION BY ticker ORDER BY date)"""

INDICATOR_SCREENER = f"""
WITH {_INDICATORS}
SELECT ticker, sector, date, close,
       CASE WHEN bar >= 20 THEN sum20 / 20 END AS ma20,
       CASE WHEN bar >= 50 THEN sum50 / 50 END AS ma50,
       100 * gains / nullif(gains + losses, 0) AS rsi,
       CASE WHEN returns = 30 THEN spread END AS volatility_30
FROM indicators QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

RSI_EXTREME_EPISODES = f"""
WITH {_INDICATORS},
zones AS (
    SELECT *, CASE WHEN 3 * gains > 7 * losses THEN 'overbought'
                   WHEN 7 * gains < 3 * losses THEN 'oversold' END AS zone
    FROM indicators
),
runs AS (
    SELECT *, bar - row_number() OVER (PARTITION BY ticker, zone ORDER BY date) AS run
    FROM zones WHERE zone IS NOT NULL
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, zone, count(*)::INT AS bars,
       arg_min(close, date) AS start_close, arg_max(close, date) AS end_close
FROM runs GROUP BY ticker, zone, run"""

TRAILING_YEAR_RANGE = f"""
WITH {SERIES}
SELECT ticker, date, max(close) OVER span AS year_high, min(close) OVER span AS year_low,
       coalesce(close > max(close) OVER earlier, false) AS new_high,
       coalesce(close < min(close) OVER earlier, false) AS new_low
FROM series
WINDOW span AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 365 DAY PRECEDING),
       earlier AS (PARTITION BY ticker ORDER BY date
                   RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

SMOOTHED_INDICATORS = f"""
WITH RECURSIVE {SERIES},
steps AS (
    SELECT ticker, date, bar, close::DOUBLE AS ema20, close::DOUBLE AS ema50,
           0::DOUBLE AS gains, 0::DOUBLE AS losses
    FROM series WHERE bar = 1
    UNION ALL
    SELECT s.ticker, s.date, s.bar,
           ema20 + 2 / 21 * (close - ema20), ema50 + 2 / 51 * (close - ema50),
           (13 * gains + greatest(close - previous, 0)) / 14,
           (13 * losses + greatest(previous - close, 0)) / 14
    FROM steps JOIN series s ON s.ticker = steps.ticker AND s.bar = steps.bar + 1
)
SELECT ticker, date, ema20, ema50, 100 * gains / nullif(gains + losses, 0) AS smoothed_rsi
FROM steps"""

ROLLING_VOLATILITY = f"""
WITH {PANEL}
SELECT ticker, date,
       CASE WHEN count(daily_return) OVER recent = 30 THEN stddev_samp(daily_return) OVER recent END
           AS rolling_volatility
FROM panel WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)"""

RETURN_OUTLIERS = f"""
WITH {PANEL}
SELECT ticker, date, daily_return::DOUBLE AS daily_return,
       stddev_samp(daily_return) OVER earlier AS prior_volatility,
       daily_return / prior_volatility AS score
FROM panel
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(daily_return) OVER earlier = 30
    AND min(daily_return) OVER earlier < max(daily_return) OVER earlier
    AND abs(daily_return) > 3 * prior_volatility"""

MAX_DRAWDOWN = f"""
WITH {SERIES},
peaks AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM series WHERE close > 0
),
troughs AS (
    SELECT ticker, close, peak, CASE WHEN close < peak THEN date END AS trough_date FROM peaks
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY (close * 100) / (peak * 100), date) = 1
)
SELECT ticker, 100 * (1 - t.close / t.peak) AS drawdown_pct,
       min(p.date) FILTER (p.date < trough_date AND p.close = t.peak) AS peak_date, trough_date,
       min(p.date) FILTER (p.date > trough_date AND p.close >= t.peak) AS recovery_date
FROM troughs t JOIN peaks p USING (ticker) GROUP BY ticker, t.close, t.peak, trough_date"""

MARKET_BETA = f"""
WITH {PANEL},
fits AS (
    SELECT ticker, count(own) AS observations, min(own) < max(own) AS moves,
           min(market) FILTER (own IS NOT NULL) < max(market) FILTER (own IS NOT NULL) AS fitted,
           regr_intercept(own, market) AS alpha, regr_slope(own, market) AS beta,
           corr(own, market) ** 2 AS r_squared
    FROM (SELECT ticker, daily_return AS own, avg(daily_return) OVER (PARTITION BY date) AS market
          FROM panel)
    GROUP BY ticker
)
SELECT ticker, observations, CASE WHEN fitted THEN alpha END AS alpha,
       CASE WHEN fitted THEN beta END AS beta,
       CASE WHEN fitted AND moves THEN r_squared END AS r_squared
FROM fits"""
