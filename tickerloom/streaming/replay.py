"""Backfill a streaming job from an archived table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tickerloom.sources.tables import read_table, read_table_stream
from tickerloom.storage.filesystem import FileSystem
from tickerloom.storage.publishing import Snapshot
from tickerloom.streaming.runner import BatchHandler, start_stream

ARRIVAL_COLUMNS = {"price_bars": "received_at", "price_files": "modified_at"}
NUM_BATCHES = 3


def replay(
    spark: SparkSession, path: str, table: str, handler: BatchHandler, target: str
) -> Snapshot:
    """Replay a table as a stream in equal arrival-time intervals and return the final snapshot.

    The stream stops after each batch and resumes from its checkpoint for the next, as a scheduled
    job would. Batch folders are named by table and interval, and those already in the inbox are not
    rewritten, so an interrupted replay can be resumed by rerunning it on the same table.
    """
    fs = FileSystem(spark, target)
    inbox = f"{target}/_inbox"
    staging_dir = fs.application_folder(f"{target}/_staging")
    batches = _split_by_arrival_time(
        read_table(spark, path, table), ARRIVAL_COLUMNS[table], NUM_BATCHES
    )
    for index, batch_df in enumerate(batches):
        batch_path = f"{table}/span-{index}"
        if not fs.exists(f"{inbox}/{batch_path}"):
            batch_df.write.parquet(f"{staging_dir}/{batch_path}")
            fs.rename(f"{staging_dir}/{batch_path}", f"{inbox}/{batch_path}")
        start_stream(
            read_table_stream(spark, f"{inbox}/{table}", table), handler, target
        ).awaitTermination()
    return Snapshot(spark, target)


def _split_by_arrival_time(
    df: DataFrame, time_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split all rows into `num_batches` equal arrival-time intervals using pushdown filters."""
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    for index in range(1, num_batches if min_ts else 0):
        cutoff = lit(str(min_ts + (max_ts - min_ts) * index / num_batches)).cast(
            "timestamp_ntz"
        )
        yield df.filter((col(time_col) < cutoff) | isnull(time_col))
        df = df.filter(col(time_col) >= cutoff)
    yield df
