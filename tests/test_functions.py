"""Test column expressions against Python's exact arithmetic and date handling."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.functions import col

from tests import plain_files
from tests.compare import assert_same_rows, collect_rows
from tickerloom.functions import aggregates, dates, numbers, text


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [result for (result,) in collect_rows(df.select(column_fn(col("value"))))]


def test_stored_values_round_shortest_repr_half_away_from_zero(spark):
    rng = random.Random(0)
    for to_stored, scale in ((numbers.stored_price, 2), (numbers.stored_metric, 4)):
        unscaled_values = [
            *range(2_000),
            *(rng.randrange(10 ** rng.randint(4, 10)) for _ in range(5_000)),
        ]
        ties = [
            float(f"{unscaled}5e-{scale + 1}")
            for unscaled in [*unscaled_values, 10**10 - 1]
        ]
        near_ties = [
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (0, math.inf)
        ]
        values = [
            sign * value
            for value in [*ties, *near_ties, 0.0, 1e-30, 1e300]
            for sign in (1, -1)
        ]
        values += [unscaled / 10**scale for unscaled in unscaled_values]
        assert evaluate(spark, to_stored, values) == [
            plain_files.rounded(v, scale) for v in values
        ]
        assert evaluate(spark, to_stored, [math.nan, -math.inf, None]) == [None] * 3


def test_numbers_parse_strictly(spark):
    rng = random.Random(0)
    values = [
        "".join(rng.choices("0019.e+- ", k=rng.randint(0, 6))) for _ in range(5_000)
    ]
    values += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        f"{2**63 - 1}.9",
        f"-{2**63}.9",
        None,
    ]
    values += [
        "9.007199254740993e15",
        "0." + "9" * 40,
        "0e999999999999",
        "1e-999999",
        "1e400",
    ]
    values += [
        "1,000",
        "1_000",
        "0x10",
        "1d",
        "1f",
        "NaN",
        "Infinity",
        ".inf",
        "1\n",
        "١٢",
        "1E+2",
    ]
    assert evaluate(spark, text.parse_number, values) == list(
        map(plain_files.number, values)
    )
    integers = evaluate(spark, text.parse_whole_number, values)
    assert integers == list(map(plain_files.whole_number, values))


def test_timestamps_parse_strictly(spark):
    days = [
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "2024-1-2",
        "0000-01-01",
        "1582-10-10",
    ]
    times = [
        "",
        " 00:00:00",
        "T23:59:59",
        " 24:00:00",
        " 10:60:00",
        " 23:59:60",
        " 10:00",
        "\n",
    ]
    values = [
        day + time for day in [*days, "2023-09-03"] for time in [*times, "T10:00:00Z"]
    ]
    assert evaluate(spark, text.parse_timestamp, values) == list(
        map(plain_files.timestamp, values)
    )


def test_ticker_is_the_second_field_of_the_symbol(spark):
    tickers = {"M&M: M&M": "M&M", "a: B :c": "B", ":\u00a0x y\u3000\n": "x y"}
    tickers |= {"a:\u200bZ": "\u200bZ"} | dict.fromkeys(["none", "a:", "a: \t:b", None])
    assert evaluate(spark, text.ticker_of_symbol, list(tickers)) == list(
        tickers.values()
    )


def test_calendar_labels_match_strftime(spark):
    days = [dt.date(1995, 1, 1) + dt.timedelta(n) for n in range(13_149)]
    weeks = [day.strftime("%Y-W%U") for day in days]
    assert evaluate(spark, dates.week_label, days) == weeks
    assert evaluate(spark, dates.month_label, days) == [
        day.strftime("%Y-%m") for day in days
    ]
    week_starts = dict(zip(reversed(weeks), reversed(days)))
    assert evaluate(spark, dates.week_start, days) == [
        week_starts[week] for week in weeks
    ]


def test_statistics_round_exact_values_half_to_even(spark):
    rng = random.Random(0)
    # A single nonzero value produces a rounding tie in the mean for a group of 8, and in the
    # standard deviation for a group of 64.
    groups = [
        [first] + [0] * (size - 1) for first in range(-41, 42, 2) for size in (8, 64)
    ]
    groups += [
        [rng.randint(-999, 999) for _ in range(rng.randint(2, 40))] for _ in range(100)
    ]
    groups += [[9_999_999_999] * 30, [9_999_999_999, -9_999_999_999, 1]]
    groups = [[Decimal(value).scaleb(-2) for value in group] for group in groups]
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    actual_df = (
        spark.createDataFrame(rows, "number INT, value DECIMAL(10,2)")
        .groupBy("number")
        .agg(aggregates.rounded_mean(col("value")), aggregates.rounded_stddev("value"))
    )
    expected = [
        (
            group_id,
            float(round(statistics.mean(group), 4)),
            float(round(statistics.stdev(group), 4)),
        )
        for group_id, group in enumerate(groups)
    ]
    assert_same_rows(actual_df, expected, tolerance=0)
