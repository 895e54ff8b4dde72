"""Order-insensitive comparison of results, with a small tolerance for doubles."""

import math
from collections.abc import Callable, Iterable
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import TABLE_SCHEMAS
from tickerloom.sources.tables import table_location
from tickerloom.storage.publishing import Partition, Snapshot


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_location(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written by its jobs."""

    def get_total_shuffle_bytes() -> int:
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run `action` and return the input row count of each executed stage."""
    context, tag = spark._jsc.sc(), uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = sorted({stage for job in jobs for stage in job.stageIds()})
    # Spark evicts skipped stages first once its stage retention limit is exceeded.
    retained_ids = (
        stage for stage in stage_ids if tracker.getStageInfo(stage).isDefined()
    )
    stages = map(context.statusStore().lastStageAttempt, retained_ids)
    return [stage.inputRecords() for stage in stages if stage.numCompleteTasks()]


def get_rewritten_partitions(
    before: Snapshot, after: Snapshot, table: str
) -> set[Partition]:
    """Return the partitions of a table whose directories differ between two snapshots."""
    return {
        partition
        for partition in after.cells(table)
        if set(after.folders(table, [partition]))
        != set(before.folders(table, [partition]))
    }


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows in any order, including duplicates."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> list:
    exact = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact + [(1, value) if isinstance(value, float) else (0,) for value in row]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        same_length = len(actual) == len(expected)
        return same_length and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
