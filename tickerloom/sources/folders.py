"""Read a directory tree as a DataFrame of files with relative `path` and binary `content`.

Spark's built-in file sources ignore names starting with `_` or `.`, skip empty files, and treat
colons and brackets as special characters. This module treats all names literally: tasks list and
read files through PyArrow file systems (local or mounted, HDFS, S3, GCS, Azure).
"""

import posixpath
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, endswith, exists, lit

from tickerloom.operators.keyed import union_by_name
from tickerloom.session import task_count
from tickerloom.storage.filesystem import FileSystem
from tickerloom.storage.scratch import checkpoint

_BYTES_PER_BATCH = 16 << 20
# Map Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

Batches = Iterable[pa.RecordBatch]


class Folder:
    """Reader for a directory tree or single file. Raises FileNotFoundError if it is missing."""

    def __init__(self, spark: SparkSession, location: str):
        filesystem = FileSystem(spark, location)
        if not filesystem.exists(location):
            raise FileNotFoundError(f"source folder {location} does not exist")
        self._spark = spark
        self._root = filesystem.qualified(location)
        self._only_file = None
        if not filesystem.is_folder(location):
            self._root, self._only_file = posixpath.split(self._root)

    def listing(self, *suffixes: str) -> DataFrame:
        """List the `path` of files matching any suffix, scanning each tree level in parallel."""
        entries = self._spark.range(0, 1, 1, 1).select(
            lit(self._only_file or "").alias("path"),
            lit(not self._only_file).alias("is_folder"),
        )
        levels = [entries]
        list_children = partial(_list_children, self._root)
        while not (folders := entries.filter("is_folder")).isEmpty():
            entries = checkpoint(
                self._dealt(folders).mapInArrow(list_children, entries.schema)
            )
            levels.append(entries)
        has_suffix = exists(
            lit(list(suffixes)), lambda suffix: endswith("path", suffix)
        )
        return (
            union_by_name(*levels).filter(has_suffix & ~col("is_folder")).select("path")
        )

    def read(self, paths: DataFrame) -> DataFrame:
        """Read the binary `content` of each file in `paths`."""
        read_contents = partial(_read_contents, self._root)
        return self._dealt(paths).mapInArrow(
            read_contents, "path STRING, content BINARY"
        )

    def _dealt(self, entries: DataFrame) -> DataFrame:
        return entries.select("path").repartition(task_count(self._spark), "path")


def read_folder(spark: SparkSession, location: str, *suffixes: str) -> DataFrame:
    """Recursively read all files whose names end with one of the suffixes."""
    folder = Folder(spark, location)
    return folder.read(folder.listing(*suffixes))


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _list_children(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(root)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            if entries := filesystem.get_file_info(
                fs.FileSelector(posixpath.join(base_path, folder))
            ):
                paths = [posixpath.join(folder, entry.base_name) for entry in entries]
                is_folder = [entry.type == fs.FileType.Directory for entry in entries]
                yield pa.record_batch({"path": paths, "is_folder": is_folder})


def _read_contents(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(root)
    rows, batch_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with filesystem.open_input_file(posixpath.join(base_path, path)) as file:
            rows.append({"path": path, "content": file.read()})
            batch_bytes += file.size()
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
