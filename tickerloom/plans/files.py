"""Queries over the raw files archived in the `price_files` and `sector_files` tables.

For files in a directory tree, use `read_price_folder` or `read_sector_folder` with the same jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.exports import screen_price_files, write_reconciliation
from tickerloom.jobs.refresh import refresh, refresh_and_report
from tickerloom.operators.star import join_star_tables
from tickerloom.plans.inputs import read_feed, resolve_target
from tickerloom.sources.price_files import (
    get_all_records,
    decode_price_files,
    profile_keys,
    read_price_folder,
    small_batches,
)
from tickerloom.sources.sector_files import sector_records
from tickerloom.sources.tables import read_table, read_star_snapshot
from tickerloom.storage.scratch import materialize


def yaml_bar_scan(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> DataFrame:
    """Parse all records from the readable YAML price files into one typed table."""
    files = read_table(spark, data_dir, "price_files")
    with small_batches(spark):
        return materialize(get_all_records(decode_price_files(files, date_format)))


def yaml_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each key spelling in the price files to detect schema drift."""
    with small_batches(spark):
        return materialize(profile_keys(read_table(spark, data_dir, "price_files")))


def yaml_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish valid and rejected input separately; return rejected files and records with reasons."""
    files = read_table(spark, data_dir, "price_files")
    snapshot = screen_price_files(
        files, resolve_target(spark, target, "screened-files")
    )
    return snapshot.read("rejected_input").drop("message")


def sector_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records from the sector CSV files, extracting the ticker from each symbol."""
    return sector_records(read_table(spark, data_dir, "sector_files"))


def full_refresh_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild a warehouse and its exports from the raw files; return its three tables joined."""
    warehouse = resolve_target(spark, target, "warehouse")
    return join_star_tables(
        read_star_snapshot(refresh(*_read_raw_files(spark, data_dir), warehouse))
    )


def ingest_then_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild a warehouse, publish the market report from it, and return the report's summary."""
    root = resolve_target(spark, target, "end-to-end")
    report = refresh_and_report(
        *_read_raw_files(spark, data_dir), f"{root}/warehouse", f"{root}/report"
    )
    return report.read("summary_statistics")


def feed_file_reconciliation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    prices: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Reconcile the feed against a vendor's price files by ticker and date.

    The result shows whether each bar matches, differs or is missing from one source. Files are
    read from the `prices` directory tree if given, otherwise from the `vendor_files` table.
    """
    if prices:
        files = read_price_folder(spark, prices)
    else:
        files = read_table(spark, data_dir, "vendor_files")
    target = resolve_target(spark, target, "reconciliation")
    snapshot = write_reconciliation(
        read_feed(spark, data_dir), files, target, date_format
    )
    return snapshot.read("reconciliation")


def _read_raw_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_files"), read_table(
        spark, data_dir, "sector_files"
    )
