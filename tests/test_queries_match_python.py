"""Compare queries with exact-arithmetic Python reference implementations on edge-case data."""

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, groupby, pairwise, product

import pytest

from tests.compare import assert_same_rows
from tests.plain_files import rounded
from tests.plain_market import (
    Market,
    covariance,
    finite,
    group_rows,
    listed_ticker,
    mean,
    add_months,
    month_of,
    pearson,
    non_null_values,
    quarter_of,
    rank_top_n,
    standing,
    stdev,
)
from tickerloom.plans.catalog import all_queries
from tickerloom.schemas import BAR_VALUE_COLUMNS, METRIC_COLUMNS, PRICE_COLUMNS

REFERENCE_QUERIES = {}
YEAR = dt.timedelta(365)
MOVER_SIDES = {"gainers": 1, "losers": -1}


def plain(rows_of_market):
    """Register a function as the reference implementation of the query with the same name."""
    REFERENCE_QUERIES[rows_of_market.__name__] = rows_of_market
    return rows_of_market


def expected_rows(name, market):
    rows = [
        tuple(float(v) if type(v) is Fraction else v for v in row)
        for row in REFERENCE_QUERIES[name](market)
    ]
    assert rows
    return rows


def group_by_ticker(rows):
    return group_rows(rows, lambda row: row.ticker).items()


def moving_average_close(rows, end, window_size):
    return (
        mean([row.close for row in rows[end - window_size : end]])
        if end >= window_size
        else None
    )


def rsi(rows, end):
    changes = [b.close - a.close for a, b in pairwise(rows[max(end - 15, 0) : end])]
    gains = sum(max(change, 0) for change in changes)
    total_abs_change = sum(map(abs, changes))
    return (
        100 * Fraction(gains) / Fraction(total_abs_change) if total_abs_change else None
    )


def close_return(before, after):
    return (
        Fraction(after.close) / Fraction(before.close) - 1
        if before and before.close
        else None
    )


def filter_past_year(market):
    cutoff = max(row.date for row in market.panel) - YEAR
    return [row for row in market.panel if row.date >= cutoff]


def sector_returns(market):
    sector_days = group_rows(market.panel, lambda row: row("sector", "date"))
    return {key: mean(non_null_values(rows)) for key, rows in sector_days.items()}


@plain
def period_bars(market):
    grains = {
        "year": lambda row: f"{row.date:%Y}",
        "quarter": quarter_of,
        "month": month_of,
        "week": lambda row: f"{row.date:%Y-W%U}",
    }
    for (ticker, series), grain in product(market.series.items(), grains):
        for period, rows in group_rows(series, grains[grain]).items():
            opens, highs, lows, closes, volumes = zip(
                *(row(*BAR_VALUE_COLUMNS) for row in rows)
            )
            bar = opens[0], max(highs), min(lows), closes[-1], sum(volumes)
            yield ticker, grain, period, *bar, len(rows)


@plain
def calendar_seasonality(market):
    ticker_months = group_rows(market.panel, lambda row: (row.ticker, month_of(row)))
    rows = [
        row.but(
            day_of_week=row.date.weekday(),
            month=row.date.month,
            trading_day_of_month=number,
        )
        for group in ticker_months.values()
        for number, row in enumerate(group, 1)
    ]
    for feature in ("day_of_week", "month", "trading_day_of_month"):
        for value in {row(feature) for row in rows}:
            if returns := non_null_values(row for row in rows if row(feature) == value):
                positive_pct = mean([100 * (ret > 0) for ret in returns])
                yield feature, *value, len(returns), mean(returns), stdev(
                    returns
                ), positive_pct


@plain
def daily_market_breadth(market):
    cum_returns = {}
    for date, rows in sorted(group_rows(market.panel, lambda row: row.date).items()):
        for row in rows:
            cum_returns[row.ticker] = (
                cum_returns.get(row.ticker) if row.standing is None else row.standing
            )
        positive_pct, non_positive_pct = (
            mean(
                [
                    100 * (value is not None and (value > 0) == is_positive)
                    for value in cum_returns.values()
                ]
            )
            for is_positive in (True, False)
        )
        returns = non_null_values(rows)
        yield date, sum(r > 0 for r in returns), sum(r < 0 for r in returns), len(
            cum_returns
        ), positive_pct, non_positive_pct


@plain
def quarterly_rankings(market):
    for quarter, rows in group_rows(market.panel, quarter_of).items():
        cum_returns = {
            ticker: standing(group) for ticker, group in group_by_ticker(rows)
        }
        volatilities = {
            ticker: stdev(non_null_values(group))
            for ticker, group in group_by_ticker(rows)
        }
        rankings = {
            "best": (cum_returns, 10),
            "worst": (cum_returns, 10, -1),
            "volatile": (volatilities, 10),
        }
        yield from (
            (quarter, name, *row)
            for name in rankings
            for row in rank_top_n(*rankings[name])
        )


@plain
def rebased_past_year_returns(market):
    returns = {
        ticker: non_null_values(rows)
        for ticker, rows in group_by_ticker(filter_past_year(market))
        if non_null_values(rows)
    }
    for rank, ticker, summed in rank_top_n(
        {ticker: sum(values) for ticker, values in returns.items()}
    ):
        compounded = 100 * (math.prod(1 + ret / 100 for ret in returns[ticker]) - 1)
        yield ticker, len(returns[ticker]), summed, compounded, rank


@plain
def mover_persistence(market):
    monthly_returns = {
        month: {
            ticker: sum(non_null_values(group))
            for ticker, group in group_by_ticker(rows)
        }
        for month, rows in group_rows(market.panel, month_of).items()
    }
    for month, (side, sign) in product(monthly_returns, MOVER_SIDES.items()):
        if next_returns := monthly_returns.get(add_months(month)):
            movers, next_movers = (
                {row[1] for row in rank_top_n(returns, 5, sign)}
                for returns in (monthly_returns[month], next_returns)
            )
            forward_returns = [
                next_returns[ticker] for ticker in movers & next_returns.keys()
            ]
            yield month, side, len(forward_returns), len(movers & next_movers), mean(
                forward_returns
            ), mean(next_returns.values())


@plain
def sector_leaders(market):
    valid_rows = [row for row in market.panel if row.standing is not None]
    for sector, rows in group_rows(valid_rows, lambda row: row.sector).items():
        cum_returns = {
            ticker: standing(group) for ticker, group in group_by_ticker(rows)
        }
        yield from (
            (sector, *row, row[2] - mean(cum_returns.values()))
            for row in rank_top_n(cum_returns, 3)
        )


@plain
def sector_rotation(market):
    ranks = {}
    valid_rows = [row for row in market.panel if row.move is not None]
    for month, rows in sorted(group_rows(valid_rows, month_of).items()):
        means = {
            key: mean(non_null_values(group))
            for key, group in group_rows(rows, lambda r: r.sector).items()
        }
        for rank, sector, value in rank_top_n(means):
            ranks[month, sector], prev_rank = rank, ranks.get(
                (add_months(month, -1), sector)
            )
            yield month, sector, value, rank, prev_rank and prev_rank - rank


@plain
def sector_period_rollup(market):
    entries = [
        ((scope + period, row.sector if scope == "sector" else None, *date_parts), row)
        for row, scope in product(market.panel, ("sector", "market"))
        for period, date_parts in {
            "": (None, None),
            "_year": (row.date.year, None),
            "_quarter": (row.date.year, int(quarter_of(row)[-1])),
        }.items()
    ]
    for key, group in group_rows(entries, lambda entry: entry[0]).items():
        rows = [row for _, row in group]
        traded_value = sum(Fraction(row.close) * row.volume for row in rows)
        yield *key, len(group_by_ticker(rows)), len(rows), mean(
            non_null_values(rows)
        ), traded_value


@plain
def moving_average_crossovers(market):
    for ticker, rows in market.series.items():
        for end in range(51, len(rows) + 1):
            prev_smas, smas = (
                [moving_average_close(rows, i, n) for n in (20, 50)]
                for i in (end - 1, end)
            )
            if (is_bullish := smas[0] > smas[1]) != (prev_smas[0] > prev_smas[1]):
                yield ticker, rows[end - 1].date, "up" if is_bullish else "down", rows[
                    end - 1
                ].close, *smas


@plain
def trend_portfolio_backtest(market):
    positions, totals = [], (0, 0)
    for series in market.series.values():
        rows, was_held = [row for row in series if row.close > 0], False
        for i in range(50, len(rows)):
            held = moving_average_close(rows, i, 20) > moving_average_close(rows, i, 50)
            return_pct = 100 * close_return(*rows[i - 1 : i + 1])
            positions.append(
                rows[i].but(move=return_pct, held=held, step=held - was_held)
            )
            was_held = held
    for date, rows in sorted(group_rows(positions, lambda row: row.date).items()):
        held = non_null_values(row for row in rows if row.held)
        position_changes = non_null_values(rows, "step")
        returns = mean(held or [0]), mean(non_null_values(rows))
        totals = [total + value for total, value in zip(totals, returns)]
        yield date, len(rows), len(held), position_changes.count(
            1
        ), position_changes.count(-1), *returns, *totals


@plain
def indicator_screener(market):
    for rows in market.series.values():
        returns = [
            100 * ret
            for pair in pairwise(rows[-31:])
            if (ret := close_return(*pair)) is not None
        ]
        averages = (
            moving_average_close(rows, len(rows), window_size)
            for window_size in (20, 50)
        )
        volatility = stdev(returns) if len(returns) == 30 else None
        latest = rows[-1]("ticker", "sector", "date", "close")
        yield *latest, *averages, rsi(rows, len(rows)), volatility


@plain
def rsi_extreme_episodes(market):
    def classify_rsi(value):
        if value is None or 30 <= value <= 70:
            return None
        return "overbought" if value > 70 else "oversold"

    for ticker, rows in market.series.items():
        classified = (
            row.but(zone=classify_rsi(rsi(rows, end)))
            for end, row in enumerate(rows, 1)
        )
        for zone, (*run,) in groupby(classified, lambda row: row.zone):
            if zone:
                yield ticker, run[0].date, run[-1].date, zone, len(run), run[
                    0
                ].close, run[-1].close


@plain
def trailing_year_range(market):
    for ticker, rows in market.series.items():
        for date, close in (row("date", "close") for row in rows):
            prior_closes = [
                row.close for row in rows if date - YEAR <= row.date < date
            ] or [close]
            high, low = max(prior_closes), min(prior_closes)
            yield ticker, date, max(high, close), min(
                low, close
            ), close > high, close < low


@plain
def smoothed_indicators(market):
    for ticker, rows in market.series.items():
        fast_ema = slow_ema = prev_close = float(rows[0].close)
        avg_gain = avg_loss = 0
        for date, close in ((row.date, float(row.close)) for row in rows):
            fast_ema = fast_ema + 2 / 21 * (close - fast_ema)
            slow_ema = slow_ema + 2 / 51 * (close - slow_ema)
            avg_gain = (13 * avg_gain + max(close - prev_close, 0)) / 14
            avg_loss = (13 * avg_loss + max(prev_close - close, 0)) / 14
            prev_close = close
            wilder_rsi = (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else None
            )
            yield ticker, date, fast_ema, slow_ema, wilder_rsi


@plain
def return_outliers(market):
    for ticker, rows in market.histories.items():
        for i, row in enumerate(rows[30:]):
            prior_returns = non_null_values(rows[i : i + 30])
            if (
                len(prior_returns) == 30
                and abs(row.move or 0) > 3 * stdev(prior_returns) > 0
            ):
                yield ticker, row.date, row.move, stdev(
                    prior_returns
                ), row.move / stdev(prior_returns)


@plain
def max_drawdown(market):
    for ticker, series in market.series.items():
        if rows := [row for row in series if row.close > 0]:
            peaks = accumulate(
                rows, lambda peak, row: row if row.close > peak.close else peak
            )
            peak, trough = min(zip(peaks, rows), key=lambda pair: close_return(*pair))
            recovery_dates = (
                row.date
                for row in rows
                if row.date > trough.date and row.close >= peak.close
            )
            dates = (peak.date, trough.date, next(recovery_dates, None))
            yield ticker, -100 * close_return(peak, trough), *(
                [None] * 3 if peak is trough else dates
            )


@plain
def market_beta(market):
    index_returns = {
        day: mean(non_null_values(rows))
        for day, rows in group_rows(market.panel, lambda r: r.date).items()
    }
    for ticker, rows in market.histories.items():
        returns = non_null_values(rows)
        benchmark = [index_returns[row.date] for row in rows if row.move is not None]
        if len(set(benchmark)) < 2:
            yield ticker, len(returns), None, None, None
        else:
            beta = covariance(returns, benchmark) / covariance(benchmark, benchmark)
            corr = pearson(returns, benchmark)
            yield ticker, len(returns), mean(returns) - beta * mean(
                benchmark
            ), beta, corr and corr**2


@plain
def past_year_ranking(market):
    cum_returns = {
        ticker: standing(rows)
        for ticker, rows in group_by_ticker(filter_past_year(market))
    }
    for side, sign in (("best", 1), ("worst", -1)):
        yield from ((side, *row) for row in rank_top_n(cum_returns, 10, sign))


@plain
def top_volatile_stocks(market):
    return rank_top_n(
        {
            ticker: stdev(non_null_values(rows))
            for ticker, rows in market.histories.items()
        },
        10,
    )


@plain
def top_performer_history(market):
    cum_returns = {ticker: standing(rows) for ticker, rows in market.histories.items()}
    for rank, ticker, _ in rank_top_n(cum_returns, 10):
        yield from (
            (rank, ticker, row.date, row.standing) for row in market.histories[ticker]
        )


@plain
def panel_profile(market):
    for month, rows in (
        group_rows(market.panel, month_of) | {"all": market.panel}
    ).items():
        dates = non_null_values(rows, "date")
        yield month, len(rows), len(group_by_ticker(rows)), min(dates), max(dates)


@plain
def sector_correlation_matrix(market):
    series = {row.sector: {} for row in market.panel}
    for (sector, date), value in sector_returns(market).items():
        series[sector] |= {} if value is None else {date: value}
    for a, b in product(series, repeat=2):
        dates = series[a].keys() & series[b].keys()
        yield a, b, len(dates), pearson(
            *([series[side][day] for day in dates] for side in (a, b))
        )


@plain
def rolling_sector_correlation(market):
    sector_means = sector_returns(market)
    for ticker, rows in market.histories.items():
        for end, row in enumerate(rows, 1):
            window = rows[max(end - 30, 0) : end]
            returns = non_null_values(window)
            benchmark = [sector_means[bar("sector", "date")] for bar in window]
            yield ticker, row.date, benchmark[-1], (
                pearson(returns, benchmark) if len(returns) == 30 else None
            )


@plain
def sector_enrichment(market):
    for bar in market.bars:
        if listing := market.listings.get(bar.ticker):
            yield bar.ticker, bar.date, listing.company, listing.sector, *bar(
                *BAR_VALUE_COLUMNS
            )


@plain
def unmatched_tickers(market):
    traded = dict(group_by_ticker(market.bars))
    listed = market.listings
    yield from (
        (ticker, "no_listing", len(traded[ticker]), None)
        for ticker in traded.keys() - listed
    )
    yield from (
        (ticker, "no_bars", 0, listed[ticker].listing_id)
        for ticker in listed.keys() - traded
    )


@plain
def trading_gap_report(market):
    sessions = {bar.date for bar in market.bars}
    for ticker, bars in group_by_ticker(market.bars):
        for prev_date, date in pairwise(non_null_values(bars, "date")):
            if missed_sessions := sum(prev_date < day < date for day in sessions):
                yield ticker, date, prev_date, (date - prev_date).days, missed_sessions


@plain
def ingest_preview(market):
    for position, bar in enumerate(market.bars[:10], 1):
        yield position, bar.ticker, bar.date, bar.close, *bar.metrics, len(market.bars)


@plain
def bar_revision_history(market):
    for key, rows in group_rows(
        market.records, lambda row: row("ticker", "date")
    ).items():
        as_of_records = (
            [row for row in rows if row.received_at <= time][-1].but(since=time)
            for time in sorted(set(non_null_values(rows, "received_at")))
        )
        revisions = [
            next(run)
            for _, run in groupby(as_of_records, lambda row: row(*BAR_VALUE_COLUMNS))
        ]
        for version, (row, next_row) in enumerate(pairwise([*revisions, None]), 1):
            valid_to = next_row and next_row.since
            yield *key, version, row.since, valid_to, *row("bar_id", *BAR_VALUE_COLUMNS)


@plain
def price_change_log(market):
    for key, values in market.storable(market.bars).items():
        if not (existing := market.prices.get(key)):
            yield *key, "insert", None, values[3], None, values[4]
        elif existing(*BAR_VALUE_COLUMNS) != values:
            yield *key, "update", existing.close, values[3], existing.volume, values[4]


def upsert_prices(market, rows):
    existing = {key: row(*BAR_VALUE_COLUMNS) for key, row in market.prices.items()}
    return [
        (*key, *values) for key, values in (existing | market.storable(rows)).items()
    ]


@plain
def daily_prices_upsert(market):
    return upsert_prices(market, market.bars)


@plain
def performance_metrics_upsert(market):
    table = {key: row(*METRIC_COLUMNS) for key, row in market.metrics.items()}
    for bar in market.bars:
        if bar.ticker in market.ids:
            table[market.ids[bar.ticker], bar.date] = [
                rounded(value, 4) for value in bar.metrics
            ]
    return [(*key, *values) for key, values in table.items()]


@plain
def load_constraint_audit(market):
    feed = market.price_bars
    listings = market.sector_listings
    prices = [list(map(finite, row(*PRICE_COLUMNS))) for row in feed]
    tickers = list(filter(None, map(listed_ticker, listings)))
    feed_violations = {
        "no_ticker": sum(not row.ticker for row in feed),
        "no_date": sum(row.bar_time is None for row in feed),
        "no_price": sum(None in ohlc for ohlc in prices),
        "no_volume": sum(row.volume is None for row in feed),
        "price_range": sum(
            any(abs(price or 0) >= 99999999.995 for price in ohlc) for ohlc in prices
        ),
        "ticker_length": sum(len(row.ticker or "") > 10 for row in feed),
        "repeated_key": len(market.records) - len(market.bars),
    }
    listing_violations = {
        "no_ticker": len(listings) - len(tickers),
        "repeated_key": len(tickers) - len(set(tickers)),
        "name_length": sum(len(row.company or "") > 100 for row in listings),
        "sector_length": sum(len(row.sector or "") > 50 for row in listings),
    }
    yield from (("price_bars", *rule, len(feed)) for rule in feed_violations.items())
    yield from (
        ("sector_listings", *rule, len(listings)) for rule in listing_violations.items()
    )


@plain
def warehouse_integrity_audit(market):
    ids = set(market.ids.values())
    prices = market.prices
    metrics = market.metrics
    violations = {
        "orphan_price": [key for key in prices if key[0] not in ids],
        "orphan_metric": [key for key in metrics if key[0] not in ids],
        "price_without_metric": prices.keys() - metrics,
        "metric_without_price": metrics.keys() - prices,
        "high_below_low": [key for key, row in prices.items() if row.high < row.low],
        "price_not_positive": [
            key for key, row in prices.items() if min(row(*PRICE_COLUMNS)) <= 0
        ],
        "negative_volume": [key for key, row in prices.items() if row.volume < 0],
        "stock_without_prices": [
            (stock_id, None) for stock_id in ids - {key[0] for key in prices}
        ],
        "ticker_length": [
            (stock_id, None)
            for ticker, stock_id in market.ids.items()
            if len(ticker) > 10
        ],
    }
    return [(rule, *key) for rule, keys in violations.items() for key in keys]


@plain
def stale_metrics_audit(market):
    for keys in group_rows(sorted(market.prices), lambda key: key[0]).values():
        for prev_key, key in pairwise([None, *keys]):
            if key in market.metrics:
                stored = market.metrics[key].daily_return
                expected = close_return(market.prices.get(prev_key), market.prices[key])
                if None in (stored, expected):
                    is_stale = stored is not expected
                else:
                    is_stale = abs(Fraction(stored) - expected) > Decimal("0.0001")
                if is_stale:
                    yield *key, stored, expected


@plain
def stream_prices_upsert(market):
    return upsert_prices(market, market.records)


@plain
def stream_latest_metrics(market):
    for ticker, bars in group_by_ticker(market.bars):
        returns = [bar.metrics[0] for bar in bars if bar.metrics[0] is not None]
        closes = {n: non_null_values(bars[-n:], "close") for n in (20, 50)}
        averages = (
            mean(window) if len(window) == n else None for n, window in closes.items()
        )
        total = sum(returns) if returns else None
        yield ticker, len(bars), bars[-1].date, bars[-1].close, total, stdev(
            returns
        ), *averages


@plain
def stream_monthly_movers(market):
    for month, bars in group_rows(market.bars, month_of).items():
        monthly_returns = {
            ticker: 100.0 * sum(bar.metrics[0] or 0 for bar in group)
            for ticker, group in group_by_ticker(bars)
        }
        for side, sign in MOVER_SIDES.items():
            yield from (
                (month, side, *row) for row in rank_top_n(monthly_returns, 5, sign)
            )


@plain
def stream_feed_monitor(market):
    for day, rows in group_rows(
        market.price_bars, lambda row: row.received_at.date()
    ).items():
        records = {row.bar_id: row for row in rows}.values()
        delays = [
            (day - row.bar_time.date()).days
            for row in records
            if row.ticker and row.bar_time
        ]
        invalid_count = len(records) - len(delays)
        late_count = sum(days > 0 for days in delays)
        yield day, len(rows), len(records), invalid_count, late_count, max(
            delays, default=None
        )


@plain
def stream_trading_spells(market):
    for ticker, bars in group_by_ticker(market.bars):
        session_windows = []
        for prev_date, date in pairwise([dt.date.min, *non_null_values(bars, "date")]):
            session_windows += [[]] if (date - prev_date).days > 7 else []
            session_windows[-1].append(date)
        yield from (
            (ticker, dates[0], dates[-1], len(dates)) for dates in session_windows
        )


@pytest.fixture(scope="module")
def market(odd_dir):
    return Market(odd_dir)


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_QUERIES if not name.startswith("stream_")]
)
def test_query_matches_python_reference(spark, odd_dir, market, name):
    assert_same_rows(all_queries()[name](spark, odd_dir), expected_rows(name, market))
