"""Input readers and output location helpers for the built-in queries."""

import datetime as dt
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.load import attach_tables
from tickerloom.operators.panel import (
    filter_date_range,
    build_panel,
    build_price_series,
)
from tickerloom.sources.tables import StarSchema, read_star, read_table
from tickerloom.storage.database import Database, write_database
from tickerloom.storage.publishing import Snapshot
from tickerloom.storage.scratch import new_scratch_path


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed records."""
    return read_table(spark, data_dir, "price_bars")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, manually maintained list of companies and sectors."""
    return read_table(spark, data_dir, "sector_listings")


def read_panel(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Join the three warehouse tables over an inclusive date range; either bound is optional."""
    return filter_date_range(
        build_panel(read_star(spark, data_dir, start, end)), start, end
    )


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each ticker's price series from the warehouse."""
    return build_price_series(read_star(spark, data_dir))


def resolve_target(spark: SparkSession, target: str | None, purpose: str) -> str:
    """Return `target` if given, otherwise a new path in the shared scratch directory."""
    return target or new_scratch_path(spark, purpose)


def prepare_warehouse(spark: SparkSession, data_dir: str, target: str | None) -> str:
    """Return the warehouse path, initializing a new warehouse from the three tables in `data_dir`."""
    warehouse = resolve_target(spark, target, "warehouse")
    if not Snapshot(spark, warehouse).version:
        attach_tables(spark, data_dir, warehouse)
    return warehouse


def copy_to_embedded_database(star: StarSchema, label: str) -> Database:
    """Copy the tables to a process-local database, overwriting any with the same label."""
    database = Database.embedded(
        star.stocks.sparkSession, uuid5(NAMESPACE_URL, label).hex
    )
    write_database(star, database)
    return database
