"""Read Parquet tables with their declared schemas."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.schemas import FACT_TABLES, STAR_TABLES, TABLE_SCHEMAS
from tickerloom.storage.publishing import Snapshot


class StarSchema(NamedTuple):
    """The stock dimension (one row per ticker) and two fact tables keyed by stock ID and date."""

    stocks: DataFrame
    daily_prices: DataFrame
    performance_metrics: DataFrame


def table_location(folder: str, name: str) -> str:
    """Return the path of an unversioned Parquet table in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an unversioned Parquet table from `folder`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_location(folder, name))


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the named table from Parquet files arriving under `input_dir`.

    Each micro-batch reads at most `files_per_batch` files, deferring the rest to later batches.
    """
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def read_star_snapshot(
    snapshot: Snapshot, start: dt.date | None = None, end: dt.date | None = None
) -> StarSchema:
    """Read the declared columns of the three warehouse tables from a published snapshot.

    Month partitions outside `start` to `end` are pruned before file listing. Rows are not filtered.
    """
    start_month, end_month = (
        day.isoformat()[:7] for day in (start or dt.date.min, end or dt.date.max)
    )

    def read_pruned(name: str) -> DataFrame:
        partitions = [
            p
            for p in snapshot.cells(name)
            if start_month <= (p.month or start_month) <= end_month
        ]
        return snapshot.read(name, partitions).select(
            StructType.fromDDL(TABLE_SCHEMAS[name]).names
        )

    return StarSchema(*map(read_pruned, STAR_TABLES))


def read_star(
    spark: SparkSession,
    folder: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> StarSchema:
    """Read the latest warehouse snapshot in `folder`, falling back to unversioned tables."""
    snapshot = Snapshot(spark, folder)
    if snapshot.version:
        return read_star_snapshot(snapshot, start, end)
    return StarSchema(*(read_table(spark, folder, name) for name in STAR_TABLES))


def read_star_with_row_ids(spark: SparkSession, folder: str) -> StarSchema:
    """Read like `read_star`, but keep the database-assigned `id` in unversioned fact tables."""
    if Snapshot(spark, folder).version:
        return read_star(spark, folder)
    facts = (
        spark.read.schema(f"id BIGINT, {TABLE_SCHEMAS[name]}").parquet(
            table_location(folder, name)
        )
        for name in FACT_TABLES
    )
    return StarSchema(read_table(spark, folder, "stocks"), *facts)
