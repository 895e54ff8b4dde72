"""Full refresh job: rebuild the warehouse from raw YAML price files and CSV sector lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.exports import stage_calendar
from tickerloom.jobs.load import open_warehouse, stage_load
from tickerloom.jobs.report import write_report
from tickerloom.operators.bars import FILE_PRECEDENCE
from tickerloom.operators.listings import current_file_listings
from tickerloom.session import run_concurrently
from tickerloom.sources.price_files import (
    accepted_records,
    read_price_folder,
    get_rejects,
    spooled_records,
)
from tickerloom.sources.sector_files import read_sector_folder, sector_records
from tickerloom.sources.tables import read_star_snapshot
from tickerloom.storage.publishing import Snapshot


def refresh_from_folders(
    spark: SparkSession,
    price_folder: str,
    sector_folder: str,
    warehouse_path: str,
    date_format: str | None = None,
) -> Snapshot:
    """Run `refresh` on a directory tree of YAML files and a sector CSV file or folder."""
    price_files = read_price_folder(spark, price_folder)
    return refresh(
        price_files,
        read_sector_folder(spark, sector_folder),
        warehouse_path,
        date_format,
    )


def refresh(
    price_files: DataFrame,
    sector_files: DataFrame,
    warehouse_path: str,
    date_format: str | None = None,
) -> Snapshot:
    """Overwrite the entire warehouse in a single commit.

    Writes the three tables, four CSV exports (calendar, stocks, prices, metrics),
    `rejected_input` for invalid files and records, and `rejected_bars` for bars not loaded.
    """
    draft = open_warehouse(price_files.sparkSession, warehouse_path, emptied=True)
    listings = current_file_listings(sector_records(sector_files))
    with spooled_records(price_files, date_format) as decoded:
        records = accepted_records(decoded)
        run_concurrently(
            draft.spark,
            partial(stage_load, draft, records, listings, FILE_PRECEDENCE),
            partial(stage_calendar, draft, records),
            partial(draft.replace, "rejected_input", get_rejects(decoded)),
        )
    return draft.publish()


def refresh_and_report(
    price_files: DataFrame,
    sector_files: DataFrame,
    warehouse_path: str,
    report_path: str,
) -> Snapshot:
    """Refresh the warehouse, then report from its published tables. Returns the report."""
    return write_report(
        read_star_snapshot(refresh(price_files, sector_files, warehouse_path)),
        report_path,
    )
