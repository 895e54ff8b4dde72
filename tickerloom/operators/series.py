"""Window function helpers for daily series with one row per ticker and date."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    nanvl,
    row_number,
    struct,
    when,
)

from tickerloom.functions.windows import by_date, rolling_window
from tickerloom.session import task_count


def by_series(frame: DataFrame, key: str = "ticker") -> DataFrame:
    """Repartition by `key` into a fixed number of partitions; Spark drops a redundant shuffle.

    Adaptive query execution sizes partitions by bytes, which leaves cores idle on narrow rows that
    are expensive to compute.
    """
    return frame.repartition(task_count(frame.sparkSession), key)


def over_full_window(aggregate: Column, window_size: int) -> Column:
    """Aggregate `null_to_nan` values over a rolling window; NULL unless all are present."""
    is_full = row_number().over(by_date()) >= window_size
    return when(is_full, nanvl(aggregate.over(rolling_window(window_size)), lit(None)))


def null_to_nan(value: Column) -> Column:
    """Replace NULL with NaN so that missing values propagate through aggregates."""
    return coalesce(value, lit(math.nan))


def with_moving_sums(
    frame: DataFrame, values: Mapping[str, Column], window_sizes: Sequence[int]
) -> DataFrame:
    """For each window size n, add a struct `last<n>` with each value's sum over the last n rows.

    A sum is NULL unless all n values are present. Spark recomputes a sliding window frame for every
    row, so the window here spans only a short stride, and lagged stride sums are added together. No
    running total is used, so an extreme value affects only the windows that contain it.
    """
    if min(window_sizes) < 1:
        raise ValueError(f"a window needs at least one bar, got {list(window_sizes)}")
    size_gcd = math.gcd(*window_sizes)
    max_size = max(window_sizes)
    divisors = (n for n in range(size_gcd, 0, -1) if size_gcd % n == 0)
    stride = min(divisors, key=lambda n: n + max_size // n)
    inputs = {f"_{name}": null_to_nan(value) for name, value in values.items()}
    sums = struct(
        *(F.sum(f"_{name}").over(rolling_window(stride)).alias(name) for name in values)
    )
    stride_columns = [f"_stride{index}" for index in range(max_size // stride)]
    lagged = {
        column: lag("_sums", index * stride).over(by_date())
        for index, column in enumerate(stride_columns)
    }

    def sum_strides(name: str, window_size: int) -> Column:
        partial_sums = (
            col(f"{column}.{name}")
            for column in stride_columns[: window_size // stride]
        )
        return nanvl(reduce(add, partial_sums), lit(None)).alias(name)

    return (
        by_series(frame)
        .withColumns(inputs)
        .withColumn("_sums", when(row_number().over(by_date()) >= stride, sums))
        .withColumns(lagged)
        .withColumns(
            {
                f"last{n}": struct(*(sum_strides(name, n) for name in values))
                for n in window_sizes
            }
        )
        .drop(*inputs, "_sums", *stride_columns)
    )
