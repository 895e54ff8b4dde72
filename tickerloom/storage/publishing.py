"""Publish multiple tables atomically.

Spark commits one write at a time, but a load changes several tables. Each write therefore goes to
a new folder, and a small JSON manifest, renamed into place last, lists the folders that make up
each table:

    <root>/_manifests/000000002.json
    <root>/stocks/<write id>/part-*.parquet
    <root>/daily_prices/<write id>/month_of=2024-01/bucket_of=3/part-*.parquet
    <root>/stocks.csv/part-00000.csv

Readers use the latest manifest, so they never see partial results, and a failed job can simply be
rerun. Table files are never modified or deleted. CSV exports serve consumers that do not read the
manifest, so they have fixed paths and are overwritten right after the commit. A root supports one
writer at a time; publishing a draft fails if another writer has committed since it was created.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, year, zeroifnull
from pyspark.sql.types import StructType

from tickerloom.functions.dates import month_label
from tickerloom.operators.keyed import upsert
from tickerloom.session import task_count
from tickerloom.storage.csv_exports import read_export, commit_export, stage_export
from tickerloom.storage.filesystem import FileSystem

MAX_APPENDS = 32
BUCKETS_SETTING = "spark.tickerloom.buckets"
# Buckets with more stocks than this are split into slices of about 100,000 daily rows per month.
SLICE_STOCKS = 5_000

# A layout lists a table's partition columns: the month of `date` and/or a hash bucket of
# `stock_id` (or of `ticker` if the table has no `stock_id`).
Layout = tuple[str, ...]
UNPARTITIONED: Layout = ()
BY_MONTH: Layout = ("month_of",)
BY_STOCK: Layout = ("bucket_of",)
BY_MONTH_AND_STOCK: Layout = BY_MONTH + BY_STOCK

_COMPACTED_PREFIX = "gathered-"
_TASK_COLUMN = "_task"


class PublishConflictError(RuntimeError):
    """Another job published to the same root after this one began."""


class Partition(NamedTuple):
    """A table partition. A field set to None matches all months or all buckets."""

    month: str | None = None
    bucket: int | None = None


class _TableEntry(NamedTuple):
    """A table's manifest entry. Each folder path encodes its partition values."""

    format: str
    schema: dict
    folders: list[str]


class Snapshot:
    """A view of the latest version under `root`. Later commits affect only its CSV exports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        latest = self._files.greatest_name(f"{self.root}/_manifests/*.json")
        self.version = int(latest.removesuffix(".json")) if latest else 0
        manifest = {"tables": {}, "batches": {}}
        if latest:
            manifest = json.loads(
                self._files.read_text(f"{self.root}/_manifests/{latest}")
            )
        self._tables = {
            name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
        }
        # The last committed micro-batch ID for each stream.
        self.batches: dict[str, int] = manifest["batches"]
        # The first commit fixes the bucket count for all tables under the root.
        self.buckets: int = manifest.get("buckets") or _get_default_bucket_count(spark)

    @property
    def tables(self) -> list[str]:
        """The names of all tables and exports."""
        return sorted(self._tables)

    def cells(self, table: str) -> set[Partition]:
        """Return the table's partitions."""
        return set(map(_parse_partition, self._entries(table, None)))

    def folders(
        self, table: str, cells: Collection[Partition] | None = None
    ) -> list[str]:
        """Return the table's folder paths, pruned to those overlapping the given partitions."""
        return self._locations(self._entries(table, cells))

    def read(self, table: str, cells: Collection[Partition] | None = None) -> DataFrame:
        """Read `folders(table, cells)` using the schema recorded in the manifest."""
        return self._load(table, self._entries(table, cells))

    def bucket_of(self, df: DataFrame) -> Column:
        """Return the hash bucket of each row's stock."""
        return pmod(_hash_stock_key(df), lit(self.buckets))

    def cells_in(self, df: DataFrame, layout: Layout) -> set[Partition]:
        """Collect the distinct table partitions in `df`, bounded by months times buckets."""
        exprs = self._levels(df, layout)
        columns = (
            exprs.get(name, lit(None)).alias(name) for name in BY_MONTH_AND_STOCK
        )
        return {Partition(*row) for row in df.select(*columns).distinct().collect()}

    def superseded(self) -> list[str]:
        """Return existing folders under the root that only earlier versions reference."""
        previous = set()
        for version in range(1, self.version):
            manifest = json.loads(
                self._files.read_text(self._manifest_location(version))
            )
            previous.update(
                *(entry["folders"] for entry in manifest["tables"].values())
            )
        unused = previous.difference(
            *(table.folders for table in self._tables.values())
        )
        paths = self._locations(
            sorted(folder for folder in unused if not _is_external(folder))
        )
        return list(filter(self._files.exists, paths))

    def _manifest_location(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:09d}.json"

    def _levels(self, df: DataFrame, layout: Layout) -> dict[str, Column]:
        exprs = dict(
            zip(BY_MONTH_AND_STOCK, (month_label(col("date")), self.bucket_of(df)))
        )
        return {name: exprs[name] for name in layout}

    def _entries(self, table: str, cells: Collection[Partition] | None) -> list[str]:
        if table not in self._tables:
            raise FileNotFoundError(
                f"no table {table!r} is published under {self.root}"
            )
        folders = list(self._tables[table].folders)
        if cells is None:
            return folders
        # A requested partition also matches coarser folders; "any" marks a wildcard in the request.
        patterns = {(None, None)}
        for partition in cells:
            patterns.update(
                product(*((None, "any" if val is None else val) for val in partition))
            )
        return [
            folder
            for folder in folders
            if not patterns.isdisjoint(
                product(*((val, "any") for val in _parse_partition(folder)))
            )
        ]

    def _locations(self, entries: list[str]) -> list[str]:
        return [
            folder if _is_external(folder) else f"{self.root}/{folder}"
            for folder in entries
        ]

    def _load(self, table: str, entries: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table].schema)
        paths = self._locations(entries)
        if self._tables[table].format == "csv":
            return read_export(self.spark, *paths, schema)
        if not paths:
            # limit(0) marks the table as empty, so the optimizer can eliminate joins and unions.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class Draft(Snapshot):
    """The uncommitted next version of `root`. Its writes are visible to others after `publish`.

    A draft reads its own writes. Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._staged_exports: dict[str, tuple[str, list[str]]] = {}

    def create_if_absent(self, table: str, schema: StructType | str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if table not in self._tables:
            self._register(table, schema, [])

    def attach(self, table: str, path: str, schema: StructType | str) -> None:
        """Register existing Parquet files as an external table without copying or changing them."""
        self._register(table, schema, [FileSystem(self.spark, path).qualified(path)])

    def leave_out(self, *tables: str) -> None:
        """Drop the given tables from this version if they exist."""
        for table in tables:
            self._tables.pop(table, None)

    def replace(
        self, table: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> None:
        """Overwrite the entire table with `df`."""
        self._register(
            table, df.schema, self._write(table, self._dealt(df, layout), layout)
        )

    def append(
        self, table: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them read back from storage.

        Once a partition has more than MAX_APPENDS appended folders, they are compacted into one,
        which is excluded from later compactions. No row is therefore written more than twice.
        """
        new_folders = self._exchange(table, [], self._dealt(df, layout), layout)
        uncompacted = [
            path
            for path in self._tables[table].folders
            if _COMPACTED_PREFIX not in path
        ]
        counts = Counter(map(_parse_partition, uncompacted))
        to_compact = [
            path for path in uncompacted if counts[_parse_partition(path)] > MAX_APPENDS
        ]
        if to_compact:
            compacted_df = self._dealt(self._load(table, to_compact), layout)
            self._exchange(table, to_compact, compacted_df, layout, _COMPACTED_PREFIX)
        return self._load(table, new_folders)

    def cells_to_merge(
        self,
        tables: Sequence[str],
        source_df: DataFrame,
        layout: Layout = BY_MONTH_AND_STOCK,
    ) -> set[Partition] | None:
        """Return the partitions to merge, or None without a scan if no table is partitioned."""
        any_partitioned = any(self.cells(table) - {Partition()} for table in tables)
        return self.cells_in(source_df, layout) if any_partitioned else None

    def merge(
        self,
        table: str,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        layout: Layout = BY_MONTH_AND_STOCK,
        cells: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the partitions affected by `source_df` with `merge_fn(existing_df, source_df)`.

        Once the first merge has partitioned the table, other partitions are neither read nor
        written. Pass `cells` if the affected partitions are already known.
        """
        self.create_if_absent(table, source_df.schema)
        affected_folders = self._touched(table, source_df, layout, cells)
        merged_df = merge_fn(self._load(table, affected_folders), source_df)
        self._exchange(table, affected_folders, self._dealt(merged_df, layout), layout)

    def upsert(
        self,
        table: str,
        source_df: DataFrame,
        key: Sequence[str],
        layout: Layout = BY_MONTH_AND_STOCK,
        cells: Collection[Partition] | None = None,
        stock_count: int | None = None,
    ) -> None:
        """Upsert `source_df`, which must have unique keys, replacing all rows with matching keys.

        A row's key determines its partition, so one shuffle both matches keys and clusters rows for
        writing. For facts keyed by stock and date, pass the warehouse's `stock_count`: it bounds
        the partition size, so the rows need not be sampled first.
        """
        self.create_if_absent(table, source_df.schema)
        if self.cells(table):
            affected_folders = self._touched(table, source_df, layout, cells)
            dfs = (self._load(table, affected_folders), source_df)
            if stock_count:
                shuffle = partial(
                    self._dealt_in_turn, layout=layout, stock_count=stock_count
                )
                merged_df = upsert(*dfs, [*layout, *key, _TASK_COLUMN], shuffle).drop(
                    _TASK_COLUMN
                )
            else:
                with_partition_cols = (
                    df.withColumns(self._levels(df, layout)) for df in dfs
                )
                merged_df = upsert(*with_partition_cols, [*layout, *key])
            self._exchange(table, affected_folders, merged_df, layout)
        else:
            self.replace(table, source_df, layout)

    def export(self, name: str, df: DataFrame) -> None:
        """Stage a CSV export with headers, which `publish` moves to `<root>/<name>`."""
        staged_path = stage_export(
            df, self._files.application_folder(f"{self.root}/_staging")
        )
        self._staged_exports[name] = staged_path, df.columns
        self._register(name, df.schema, [name], "csv")

    def publish(self) -> Snapshot:
        """Commit all tables atomically, then commit the exports, and return the new snapshot."""
        tables = {name: table._asdict() for name, table in self._tables.items()}
        manifest = {"tables": tables, "batches": self.batches, "buckets": self.buckets}
        pending_path = f"{self.root}/_manifests/{uuid4().hex}.pending"
        self._files.write_text(pending_path, json.dumps(manifest))
        try:
            self._files.rename(pending_path, self._manifest_location(self.version + 1))
        except FileExistsError as exc:
            raise PublishConflictError(
                f"{self.root} has moved past version {self.version}"
            ) from exc
        for name, (staged_path, columns) in self._staged_exports.items():
            commit_export(self._files, staged_path, f"{self.root}/{name}", columns)
        return Snapshot(self.spark, self.root)

    def _touched(
        self,
        table: str,
        source_df: DataFrame,
        layout: Layout,
        cells: Collection[Partition] | None,
    ) -> list[str]:
        if cells is None:
            cells = self.cells_to_merge([table], source_df, layout)
        return self._entries(table, cells)

    def _dealt(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add the layout's partition columns and rebalance on them for writing."""
        if not layout:
            return df
        # Rebalancing splits large partitions across tasks and coalesces small ones into few files.
        return df.withColumns(self._levels(df, layout)).hint("rebalance", *layout)

    def _dealt_in_turn(
        self, df: DataFrame, layout: Layout, stock_count: int
    ) -> DataFrame:
        """Repartition daily facts for writing, colocating rows with the same stock and date.

        Adds the partition columns and a task ID. Each month is split into equal slices of stocks,
        which are assigned to tasks round-robin. A slice belongs to one table partition, which keeps
        file counts low, and its size stays bounded as the number of stocks grows.
        """
        num_tasks = task_count(self.spark)
        num_slices = self.buckets * math.ceil(
            stock_count / (self.buckets * SLICE_STOCKS)
        )
        month_index = zeroifnull(year("date").cast("long") * 12 + F.month("date"))
        slice_id = month_index * num_slices + pmod(_hash_stock_key(df), lit(num_slices))
        task_df = df.withColumn(
            _TASK_COLUMN, pmod(slice_id, lit(num_tasks)).cast("int")
        )
        return task_df.repartitionById(num_tasks, _TASK_COLUMN).withColumns(
            self._levels(df, layout)
        )

    def _exchange(
        self,
        table: str,
        old_folders: list[str],
        df: DataFrame,
        layout: Layout,
        prefix: str = "",
    ) -> list[str]:
        """Replace `old_folders` with the already repartitioned `df` and return the new folders."""
        schema = df.drop(*layout).schema
        self.create_if_absent(table, schema)
        retained_folders = sorted(set(self._tables[table].folders) - set(old_folders))
        new_folders = self._write(table, df, layout, prefix)
        self._register(table, schema, retained_folders + new_folders)
        return new_folders

    def _write(
        self, table: str, df: DataFrame, layout: Layout, prefix: str = ""
    ) -> list[str]:
        folders = [f"{table}/{prefix}{uuid4().hex}"]
        path = f"{self.root}/{folders[0]}"
        df.write.parquet(path, partitionBy=list(layout), compression="zstd")
        for partition_col in layout:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in sorted(self._files.names_in(f"{self.root}/{folder}"))
                if name.startswith(partition_col)
            ]
        return folders

    def _register(
        self,
        table: str,
        schema: StructType | str,
        folders: list[str],
        file_format: str = "parquet",
    ) -> None:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._tables[table] = _TableEntry(file_format, struct_type.jsonValue(), folders)


def _get_default_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count, or one per 64 shuffle partitions clamped to [4, 256]."""
    return int(
        spark.conf.get(BUCKETS_SETTING, None)
        or min(max(task_count(spark) // 64, 4), 256)
    )


def _hash_stock_key(df: DataFrame) -> Column:
    return xxhash64(
        col("stock_id").cast("long") if "stock_id" in df.columns else "ticker"
    )


def _is_external(folder: str) -> bool:
    """Check for a URI scheme. Managed folders use relative paths so the root can be moved."""
    return ":" in folder


def _parse_partition(folder: str) -> Partition:
    values = {} if _is_external(folder) else dict(re.findall(r"/(\w+)=([^/]+)", folder))
    month, bucket = map(values.get, BY_MONTH_AND_STOCK)
    return Partition(month, bucket and int(bucket))
