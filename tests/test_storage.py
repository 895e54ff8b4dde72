"""Tests for publishing, scratch storage and distributed row numbering."""

import datetime as dt
import shutil
import time
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from tests.compare import assert_same_rows, measure_shuffle_bytes
from tickerloom.operators.keyed import with_row_number
from tickerloom.operators.skew import salted_left_join, with_group_totals
from tickerloom.schemas import FACT_KEY
from tickerloom.storage.publishing import (
    BY_MONTH,
    BY_MONTH_AND_STOCK,
    BY_STOCK,
    UNPARTITIONED,
    Partition,
    Draft,
    PublishConflictError,
    Snapshot,
)
from tickerloom.storage.scratch import (
    releasing_shuffles,
    get_checkpoint_dir,
    spooled,
    materialize,
)

JANUARY, FEBRUARY, MARCH = (dt.date(2024, month, 5) for month in (1, 2, 3))


def facts(spark, *rows):
    return spark.createDataFrame(rows, "stock_id BIGINT, date DATE, value INT")


def test_draft_is_not_visible_until_published(spark, target):
    draft = Draft(spark, target)
    draft.replace("facts", facts(spark, (1, JANUARY, 1)))
    assert draft.read("facts").count() == 1
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, target).read("facts")
    assert draft.publish().tables == ["facts"]


def test_upsert_rewrites_only_affected_partitions_and_preserves_old_snapshot(
    spark, target
):
    first = Draft(spark, target)
    initial_df = facts(spark, (1, JANUARY, 1), (1, FEBRUARY, 1), (2, FEBRUARY, 1))
    first.upsert("facts", initial_df, FACT_KEY)
    before = first.publish()
    second = Draft(spark, target)
    second.upsert("facts", facts(spark, (1, FEBRUARY, None), (1, MARCH, 2)), FACT_KEY)
    after = second.publish()
    january_folders = before.folders("facts", [Partition("2024-01")])
    assert (
        january_folders
        and after.folders("facts", [Partition("2024-01")]) == january_folders
    )
    assert after.superseded() == sorted(
        set(before.folders("facts")) - set(after.folders("facts"))
    )
    assert_same_rows(before.read("facts").select("value"), [(1,)] * 3)
    expected = [(1, JANUARY, 1), (1, FEBRUARY, None), (2, FEBRUARY, 1), (1, MARCH, 2)]
    assert_same_rows(after.read("facts"), expected)


def test_upsert_shuffles_rows_once(spark, target):
    df = spark.range(40_000).select(
        col("id").alias("stock_id"),
        lit(JANUARY).alias("date"),
        xxhash64("id").alias("value"),
    )
    draft = Draft(spark, target)
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: draft.replace("whole", df, BY_MONTH_AND_STOCK)
    )
    draft.upsert("facts", df.filter("stock_id < 20000"), FACT_KEY)
    incoming = df.filter("stock_id >= 20000")
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: draft.upsert("facts", incoming, FACT_KEY)
        )
        < 1.4 * baseline_bytes
    )
    assert draft.read("facts").distinct().count() == 40_000


def test_appends_are_compacted_without_losing_rows(spark, target, monkeypatch):
    monkeypatch.setattr("tickerloom.storage.publishing.MAX_APPENDS", 2)
    rows = [(0, FEBRUARY, 0), *((stock_id, JANUARY, 0) for stock_id in range(3))]
    draft = Draft(spark, target)
    for row in rows:
        assert_same_rows(draft.append("facts", facts(spark, row), BY_MONTH), [row])
    assert len(draft.folders("facts")) == 2
    assert_same_rows(draft.read("facts"), rows)
    compacted_folders = set(draft.folders("facts"))
    for row in rows[1:]:
        draft.append("facts", facts(spark, row), BY_MONTH)
    assert len(draft.folders("facts")) == 3 and compacted_folders < set(
        draft.folders("facts")
    )
    assert_same_rows(draft.read("facts"), rows + rows[1:])


def test_partition_pruning_selects_overlapping_folders(spark, target):
    draft = Draft(spark, target)
    df = facts(
        spark,
        *((stock_id, day, 0) for stock_id in range(40) for day in (JANUARY, MARCH)),
    )
    for name, layout in {
        "whole": UNPARTITIONED,
        "stocks": BY_STOCK,
        "both": BY_MONTH_AND_STOCK,
    }.items():
        draft.replace(name, df, layout)
    expected = {
        Partition(): [8, 4, 1],
        Partition("2024-01"): [4, 4, 1],
        Partition(bucket=0): [2, 1, 1],
        Partition("2024-01", 0): [1, 1, 1],
        Partition("2024-02", 0): [0, 1, 1],
    }
    for partition, counts in expected.items():
        assert [
            len(draft.folders(table, [partition])) for table in draft.tables
        ] == counts


def test_copied_root_reads_files_from_new_location(spark, target, tmp_path):
    draft = Draft(spark, target)
    draft.replace("facts", facts(spark, (1, JANUARY, 1)), BY_MONTH)
    draft.publish()
    backup_df = Snapshot(spark, str(shutil.copytree(target, tmp_path / "backup"))).read(
        "facts"
    )
    assert all("/backup/" in file for file in backup_df.inputFiles())
    assert_same_rows(backup_df, [(1, JANUARY, 1)])


def test_publishing_stale_draft_raises_conflict(spark, target):
    stale_draft = Draft(spark, target)
    concurrent_draft = Draft(spark, target)
    stale_draft.create_if_absent("slow", "id INT")
    concurrent_draft.create_if_absent("fast", "id INT")
    concurrent_draft.publish()
    with pytest.raises(PublishConflictError):
        stale_draft.publish()
    assert Snapshot(spark, target).tables == ["fast"]


def test_export_overwrites_previous_version_and_round_trips(spark, target):
    texts = [" a ", "a,b", '"', "a\r\nb", "\n", "#x", "\\", "商会", "null", None]
    rows = [(text, JANUARY, n / 7 if n else None) for n, text in enumerate(texts)]
    for exported in (rows[:2], rows):
        draft = Draft(spark, target)
        draft.export(
            "rows",
            spark.createDataFrame(exported, "text STRING, day DATE, ratio DOUBLE"),
        )
        assert_same_rows(draft.publish().read("rows"), exported, tolerance=0)


def test_csv_readers_see_latest_published_export_without_duplicates(spark, target):
    def read_export():
        return spark.read.csv(f"{target}/ids.csv", "id BIGINT", header=True)

    notes = Path(target, "ids.csv", "_notes.txt")
    notes.parent.mkdir(parents=True)
    notes.write_text("mine")
    for df in (spark.range(0, 50, 1, 5), spark.range(100, 110, 1, 2)):
        draft = Draft(spark, target)
        draft.export("ids.csv", df)
        draft.publish()
        assert_same_rows(read_export(), df)
    Draft(spark, target).export("ids.csv", spark.range(3))
    assert_same_rows(read_export(), spark.range(100, 110))
    assert spark.read.csv(target, header=True, recursiveFileLookup=True).count() == 10
    assert notes.read_text() == "mine"


def test_group_totals_and_salted_join_spread_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    skewed_df = spark.range(900).select(
        "id", when(col("id") < 2, col("id")).alias("lane")
    )
    lookup_df = spark.createDataFrame(
        [(None, 898), (0, 1), (1, 1), (5, 1)], "lane BIGINT, rows BIGINT"
    )
    totals = with_group_totals(skewed_df, "lane", ["id"], {"rows": (F.sum, lit(1))})
    for result in (totals, salted_left_join(skewed_df, lookup_df, "lane", ["id"])):
        assert_same_rows(
            result, [(0, 0, 1), (1, 1, 1), *((n, None, 898) for n in range(2, 900))]
        )
        assert (
            result.filter("lane IS NULL")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 3
        )


def test_spooled_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with spooled(spark.range(5)) as df:
        assert df.count() == 5
        files = [Path(unquote(urlparse(file).path)) for file in df.inputFiles()]
        assert all(
            file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_shuffle_files_are_released_after_materialization(spark):
    def list_shuffle_files():
        folders = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*")}

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 10
    with releasing_shuffles(spark):
        materialized_df = materialize(spark.range(100).repartition(4))
    while list_shuffle_files() - initial_files:
        assert time.monotonic() < deadline
    assert_same_rows(materialized_df, spark.range(100))


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = with_row_number(
        spark.range(10_000).repartition(5), [desc("id")], "number"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df, [(n, 10_000 - n) for n in range(10_000)])
