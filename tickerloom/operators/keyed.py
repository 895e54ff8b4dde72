"""Deduplicate, upsert and number rows by key without shuffling a large group to a single task."""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tickerloom.operators.skew import unique_column_name
from tickerloom.storage.scratch import checkpoint

# Repartitions rows by part of their key. It may add key columns derived from the others.
Partitioner = Callable[[DataFrame], DataFrame]


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the group limit before the shuffle, so even a heavily skewed key shuffles
    only one row per input partition.
    """
    rank_col = unique_column_name(df, "place")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Return all incoming rows, nulls included, plus stored rows with no matching incoming key.

    The output is sorted by key within partitions, so it can be written directly. Without a
    `partitioner`, rows are range-partitioned by key, which costs an extra scan of both inputs.
    """
    flag_col = unique_column_name(incoming, "is_new")
    combined = union_by_name(
        incoming.withColumn(flag_col, lit(True)),
        stored.withColumn(flag_col, lit(False)),
    )
    partitioned = (
        partitioner(combined) if partitioner else combined.repartitionByRange(*key)
    )
    should_keep = col(flag_col) == F.max(flag_col).over(Window.partitionBy(*key))
    return partitioned.withColumn(flag_col, should_keep).filter(flag_col).drop(flag_col)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based BIGINT row number following a total order.

    Rows are range-sorted and numbered within their partitions. Only each partition's first ID and
    row count are collected to the driver, to compute its global offset.
    """
    id_columns = {"_part": spark_partition_id(), "_slot": monotonically_increasing_id()}
    ordered = checkpoint(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        ordered.groupBy("_part").agg(F.min("_slot"), count("*")).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = col("_slot") + lit(offsets)[col("_part")]
    return ordered.select(*df.columns, row_number.alias(output_col))
