"""Salted aggregations and joins for skewed keys.

Rows are salted with a hash of `salt_columns`, using as many salt values as shuffle partitions.
Results are joined back on key and salt, so the only step that partitions by key alone sees one row
per salt value. NULL is treated as a regular key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickerloom.session import task_count

Columns = Sequence[Column | str]
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_columns: Columns,
    aggregates: Mapping[str, AggregateSpec],
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row, and keep the groups that satisfy `having`.

    Each aggregate is a (function, argument) pair. The function must be able to merge its own
    partial results, as `sum`, `min` and `max` can.
    """
    df, salt = _add_salt(df, salt_columns)
    partial_totals = df.groupBy(key, salt).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    group_totals = partial_totals.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    group_totals = group_totals if having is None else group_totals.filter(having)
    return null_safe_join(df.drop(*aggregates), group_totals, [key, salt]).drop(salt)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is within the session's auto-broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= conf.autoBroadcastJoinThreshold()


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_columns: Columns,
    *,
    small: bool = False,
) -> DataFrame:
    """Left-join `df` to a lookup table of any size that has one row per key.

    Salting costs a second pass over `df` and a shuffle. Set `small` when the lookup table passes
    `is_broadcastable` to skip salting, since a broadcast join needs neither.
    """
    if small:
        return null_safe_join(df, lookup, [key], "left")
    df, salt = _add_salt(df, salt_columns)
    salted_lookup = null_safe_join(df.select(key, salt).distinct(), lookup, [key])
    return null_safe_join(df, salted_lookup, [key, salt], "left").drop(salt)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_aliases = {name: unique_column_name(left, f"right_{name}") for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _add_salt(df: DataFrame, salt_columns: Columns) -> tuple[DataFrame, str]:
    salt = unique_column_name(df, "lane")
    num_salts = task_count(df.sparkSession)
    return df.withColumn(salt, pmod(xxhash64(*salt_columns), lit(num_salts))), salt
