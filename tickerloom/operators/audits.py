"""Data quality checks that replace database constraints, for raw inputs and stored tables."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    least,
    length,
    lit,
    nullif,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from tickerloom.functions.dates import month_label
from tickerloom.functions.numbers import relative_change
from tickerloom.functions.rules import (
    any_of,
    has_key,
    has_ticker,
    has_missing_price,
    has_price_overflow,
)
from tickerloom.functions.text import ticker_of_symbol
from tickerloom.functions.windows import by_date
from tickerloom.operators.bars import get_dated_records
from tickerloom.operators.keyed import union_by_name
from tickerloom.schemas import (
    FACT_KEY,
    NAME_WIDTH,
    PRICE_COLUMNS,
    REQUIRED_COLUMNS,
    SECTOR_WIDTH,
    STAR_KEYS,
    TICKER_WIDTH,
)
from tickerloom.sources.tables import StarSchema


def count_feed_violations(feed: DataFrame) -> DataFrame:
    """Count the raw feed rows that violate each rule, including rules with no violations."""
    rules = {
        "no_ticker": ~has_ticker(),
        "no_date": isnull("bar_time"),
        "no_price": has_missing_price(),
        "no_volume": isnull("volume"),
        "price_range": has_price_overflow(),
        "ticker_length": length("ticker") > TICKER_WIDTH,
    }
    key = [col("ticker"), col("bar_time").cast("date")]
    return _count_violations("price_bars", feed, rules, key, has_key())


def count_listing_violations(listings: DataFrame) -> DataFrame:
    """Count the raw listing rows that violate each rule, including rules with no violations."""
    rules = {
        "no_ticker": ~has_ticker(),
        "name_length": length("company") > NAME_WIDTH,
        "sector_length": length("sector") > SECTOR_WIDTH,
    }
    with_ticker = listings.withColumn("ticker", ticker_of_symbol(col("symbol")))
    return _count_violations(
        "sector_listings", with_ticker, rules, [col("ticker")], has_ticker()
    )


def count_key_violations(star: StarSchema) -> DataFrame:
    """Count the rows in each stored table with a missing required value or a duplicate key."""
    counts = []
    for table_name, df in star._asdict().items():
        rules = {"missing_value": any_of(map(isnull, REQUIRED_COLUMNS[table_name]))}
        key = [col(column) for column in STAR_KEYS[table_name]]
        counts.append(
            _count_violations(table_name, df, rules, key, ~any_of(map(isnull, key)))
        )
    return union_by_name(*counts)


def find_integrity_violations(star: StarSchema) -> DataFrame:
    """Return one row per violated rule, stock and date, or no rows if the warehouse is valid."""
    value_rules = {
        "high_below_low": col("high") < col("low"),
        "price_not_positive": least(*PRICE_COLUMNS) <= 0,
        "negative_volume": col("volume") < 0,
    }
    prices = star.daily_prices.withColumns({"priced": lit(True), **value_rules})
    metrics = star.performance_metrics.select(*FACT_KEY, lit(True).alias("measured"))
    stocks = star.stocks.select(col("id").alias("stock_id"), "ticker")
    flags = [bool_or(flag).alias(flag) for flag in ("priced", "measured", *value_rules)]
    daily_flags = (
        union_by_name(prices, metrics)
        .groupBy(*FACT_KEY)
        .agg(*flags)
        .join(stocks, "stock_id", "left")
    )
    daily_rules = {
        "orphan_price": col("priced") & isnull("ticker"),
        "orphan_metric": col("measured") & isnull("ticker"),
        "price_without_metric": isnull("measured"),
        "metric_without_price": isnull("priced"),
        **{rule: col(rule) for rule in value_rules},
    }
    stock_rules = {
        "stock_without_prices": isnull("priced"),
        "ticker_length": length("ticker") > TICKER_WIDTH,
    }
    coverage = stocks.join(
        prices.select("stock_id", "priced").distinct(), "stock_id", "left"
    )
    return union_by_name(
        daily_flags.select(_explode_violated_rules(daily_rules), *FACT_KEY),
        coverage.select(_explode_violated_rules(stock_rules), "stock_id"),
    )


def find_stale_returns(
    star: StarSchema, tolerance: Decimal = Decimal("0.0001")
) -> DataFrame:
    """Find stored daily returns more than `tolerance` from those implied by the stored closes."""
    close = col("close")
    prev_close = col("previous")
    stored_return = col("daily_return")
    divisor = nullif(lag(close).over(by_date("stock_id")), lit(0))
    # Multiply both sides by the divisor to keep the comparison in exact decimal arithmetic.
    exceeds_tolerance = (
        F.abs(close - prev_close * (1 + stored_return)) > F.abs(prev_close) * tolerance
    )
    expected_return = relative_change(close.cast("double"), prev_close.cast("double"))
    return (
        star.daily_prices.select(*FACT_KEY, "close", divisor.alias("previous"))
        .join(star.performance_metrics.hint("merge"), list(FACT_KEY))
        .filter((prev_close.isNull() != stored_return.isNull()) | exceeds_tolerance)
        .select(
            *FACT_KEY,
            stored_return.alias("stored_return"),
            expected_return.alias("expected_return"),
        )
    )


def estimate_feed_coverage(feed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct tickers and daily bars per month and overall (month 'all').

    Theta sketches of 2 ** sketch_bits entries are exact up to that size and, at the default, have
    a standard error under 1 percent beyond it. Row order and duplicates do not affect them.
    """
    sketch_inputs = {"tickers": col("ticker"), "daily_bars": xxhash64("ticker", "date")}
    monthly_sketches = (
        get_dated_records(feed)
        .groupBy(trunc("date", "month").alias("start"))
        .agg(
            count("*").alias("rows"),
            *(
                theta_sketch_agg(expr, sketch_bits).alias(name)
                for name, expr in sketch_inputs.items()
            ),
        )
        .withColumn("month", explode(array(month_label(col("start")), lit("all"))))
    )
    total_placeholder = feed.sparkSession.sql("SELECT 'all' AS month")
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)
        for name in sketch_inputs
    ]
    row_count = zeroifnull(F.sum("rows")).alias("row_count")
    return (
        union_by_name(monthly_sketches, total_placeholder)
        .groupBy("month")
        .agg(row_count, *estimates)
    )


def _count_violations(
    table_name: str,
    df: DataFrame,
    rules: Mapping[str, Column],
    key: list[Column],
    has_valid_key: Column,
) -> DataFrame:
    """Count rule violations in one scan, plus 'repeated_key' among rows with a valid key."""
    per_key = df.groupBy(has_valid_key.alias("keyed"), *key).agg(
        count("*").alias("rows"),
        *(count_if(condition).alias(rule) for rule, condition in rules.items()),
    )
    counts = per_key.withColumn("repeated_key", when(col("keyed"), col("rows") - 1))
    rule_names = [*rules, "repeated_key"]
    return (
        counts.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("rows", *rule_names))
        )
        .unpivot("rows", rule_names, "rule", "violations")
        .select(
            lit(table_name).alias("table_name"),
            "rule",
            "violations",
            col("rows").alias("rows_checked"),
        )
    )


def _explode_violated_rules(rules: Mapping[str, Column]) -> Column:
    violated_rules = array(
        *(when(condition, rule) for rule, condition in rules.items())
    )
    return explode(array_compact(violated_rules)).alias("rule")
