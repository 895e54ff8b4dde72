"""Parse YAML price files, each containing one daily ticker record or a list of them.

Functions take a DataFrame of files (`path`, `content`) from a directory, a stream or an archive
table. Python workers only extract strings from the YAML; casting and validation run in Spark.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_distinct, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.functions.rules import any_of
from tickerloom.functions.text import (
    parse_number,
    parse_text,
    parse_timestamp,
    parse_whole_number,
)
from tickerloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS
from tickerloom.session import task_count
from tickerloom.sources.folders import read_folder
from tickerloom.sources.yaml_text import RejectedFileError, read_records, split_file
from tickerloom.storage.scratch import spooled

SUFFIXES = (".yaml", ".yml")
RECORD_KEYS = ("ticker", "date", *BAR_VALUE_COLUMNS)
PIECE_BYTES = 128 * 1024

_ROWS_PER_BATCH = 10_000
_BYTES_PER_SLICE = 1 << 19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the YAML files in `folder`. Raises FileNotFoundError if it is missing."""
    return read_folder(spark, folder, *SUFFIXES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python workers to about `_BYTES_PER_SLICE` bytes.

    By default a batch holds up to 10,000 whole files, and a worker keeps several batches in memory.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, _BYTES_PER_SLICE)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


@contextmanager
def spooled_records(
    files: DataFrame, date_format: str | None = None
) -> Iterator[DataFrame]:
    """Materialize `decode_price_files` once within `small_batches` for reuse across actions."""
    with small_batches(files.sparkSession), spooled(
        decode_price_files(files, date_format)
    ) as df:
        yield df


def decode_price_files(
    files: DataFrame, date_format: str | None = None, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Return one typed row per record, plus one row at position 0 for each rejected file.

    `reason` and `message` describe why a row was rejected and are NULL for valid records. Keys are
    case-insensitive; duplicates use the last value and missing keys are NULL. Dates must be in ISO
    format or match `date_format`. Evaluate within `small_batches` to limit worker memory usage.
    """
    string_fields_ddl = ", ".join(f"{key} STRING" for key in RECORD_KEYS)
    raw_records = _flat_map(
        _split_and_repartition(files, piece_bytes),
        _parse_text_rows,
        f"path STRING, position INT, reason STRING, message STRING, {string_fields_ddl}",
    )
    typed_records = raw_records.withColumns(
        {
            "ticker": parse_text(col("ticker")),
            "bar_time": parse_timestamp(col("date"), date_format),
            **{column: parse_number(col(column)) for column in PRICE_COLUMNS},
            "volume": parse_whole_number(col("volume")),
        }
    )
    missing_ticker = col("ticker").isNull()
    invalid_date = col("bar_time").isNull()
    reason = when(missing_ticker, "no_ticker").when(invalid_date, "bad_date")
    message = when(missing_ticker, "the record has no ticker").when(
        invalid_date, concat_ws(": ", lit("the record has no readable date"), "date")
    )
    return typed_records.select(
        "path",
        "position",
        "ticker",
        "bar_time",
        *BAR_VALUE_COLUMNS,
        coalesce("reason", reason).alias("reason"),
        coalesce("message", message).alias("message"),
    )


def get_all_records(decoded: DataFrame) -> DataFrame:
    """Return all records from parseable files, including those missing a ticker or date."""
    return decoded.where(col("position") > 0).drop("reason", "message")


def accepted_records(decoded: DataFrame) -> DataFrame:
    """Return the records that have a ticker and a valid date."""
    return decoded.where(col("reason").isNull()).drop("reason", "message")


def get_rejects(decoded: DataFrame) -> DataFrame:
    """Return the rejected files and records, which the source must resend."""
    return decoded.dropna(subset="reason").select(
        "path", "position", "reason", "message"
    )


def profile_keys(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Return the record count, file count and first path for each case-sensitive key."""
    chunks = _split_and_repartition(files, piece_bytes)
    counts = _flat_map(
        chunks, _count_keys, "path STRING, key_name STRING, records BIGINT"
    )
    return counts.groupBy("key_name").agg(
        F.sum("records").alias("record_count"),
        count_distinct("path").alias("file_count"),
        F.min("path").alias("first_path"),
    )


def _split_and_repartition(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Split large files into chunks and distribute all chunks evenly across partitions.

    Decoding costs far more than the shuffle, and one large file would otherwise cause a straggler.
    """

    def split_into_chunks(path: str, content: bytes) -> list[tuple]:
        return [
            (path, offset, chunk) for offset, chunk in split_file(content, piece_bytes)
        ]

    is_yaml = any_of(map(col("path").endswith, SUFFIXES))
    yaml_files = files.where(is_yaml).select("path", col("content").cast("binary"))
    chunks = _flat_map(
        yaml_files, split_into_chunks, "path STRING, before INT, content BINARY"
    )
    return chunks.repartition(task_count(files.sparkSession), "path", "before")


def _parse_text_rows(path: str, before: int, content: bytes) -> list[tuple]:
    try:
        records = read_records(content)
    except RejectedFileError as error:
        return [(path, 0, *error.args, *[None] * len(RECORD_KEYS))]
    normalized_records = (
        {key.lower(): value for key, value in record} for record in records
    )
    return [
        (path, position, None, None, *map(record.get, RECORD_KEYS))
        for position, record in enumerate(normalized_records, before + 1)
    ]


def _count_keys(path: str, _before: int, content: bytes) -> list[tuple]:
    try:
        records = read_records(content)
    except RejectedFileError:
        return []
    counts = Counter(key for record in records for key in dict(record))
    return [(path, key, count) for key, count in counts.items()]


def _flat_map(
    df: DataFrame, map_fn: Callable[..., list[tuple]], schema: str
) -> DataFrame:
    """Apply `map_fn(*row)` to each row and flatten the results, using Arrow batches.

    Python workers are reused across tasks and retain their peak memory, so files are converted to
    Python objects one small slice at a time, and unused Arrow memory is released after each batch.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _in_slices(batch):
                columns = (column.to_pylist() for column in batch_slice.columns)
                rows = [
                    row for input_row in zip(*columns) for row in map_fn(*input_row)
                ]
                for start in range(0, len(rows), _ROWS_PER_BATCH):
                    yield to_record_batch(rows[start : start + _ROWS_PER_BATCH])
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


def _in_slices(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices, ending each once its content size reaches `_BYTES_PER_SLICE`."""
    start = slice_bytes = 0
    for end, file_bytes in enumerate(pc.binary_length(files["content"]).to_pylist(), 1):
        slice_bytes += file_bytes or 0
        if slice_bytes >= _BYTES_PER_SLICE or end == len(files):
            yield files[start:end]
            start, slice_bytes = end, 0
