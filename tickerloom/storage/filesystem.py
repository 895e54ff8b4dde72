"""Lightweight metadata operations on any file system accessible to the Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system (local, HDFS or object store) for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path(location)).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at `location`."""
        return self._fs.exists(self._path(location))

    def is_folder(self, location: str) -> bool:
        """Return whether `location` is a directory. The path must exist."""
        return self._fs.getFileStatus(self._path(location)).isDirectory()

    def names_in(self, folder: str) -> list[str]:
        """List the names of the entries in a directory."""
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def greatest_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob, or None if none match."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(location))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, location: str, text: str, overwrite: bool = False) -> None:
        """Write a small UTF-8 file. Fails if the file exists, unless `overwrite` is set."""
        stream = self._fs.create(self._path(location), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. Raises FileExistsError if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Move the file `source` to `target`, overwriting any existing file."""
        if not self.exists(target):
            return self.rename(source, target)
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        return context.rename(self._path(source), self._path(target), options)

    def application_folder(self, parent: str) -> str:
        """Create a unique directory under `parent` that is deleted when the application exits."""
        folder = self._new_folder(parent)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a unique directory under `parent` and delete it when the context exits."""
        folder = self._new_folder(parent)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def _new_folder(self, parent: str) -> str:
        folder = f"{parent}/{uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        return folder
