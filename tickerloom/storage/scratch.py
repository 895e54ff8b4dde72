"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import is_local_mode
from tickerloom.storage.filesystem import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        temp_dir = f"file:{tempfile.gettempdir()}"
        checkpoint_dir = FileSystem(spark, temp_dir).application_folder(temp_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating lineage but keeping partitions and row order."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application ends.

    Unlike a checkpoint, the table is compressed, supports column pruning, and provides size
    statistics for join planning.
    """
    spark = frame.sparkSession
    base_dir = get_checkpoint_dir(spark)
    return _write_and_read_back(
        frame, FileSystem(spark, base_dir).application_folder(base_dir)
    )


@contextmanager
def spooled(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as Parquet for reuse across actions, deleting the files on exit."""
    spark = frame.sparkSession
    base_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, base_dir).temporary_folder(base_dir) as temp_dir:
        yield _write_and_read_back(frame, temp_dir)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(f"{path}/rows", compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{path}/rows")
