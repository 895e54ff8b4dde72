"""Pairwise comparison within hash buckets, with bounded task sizes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from tickerloom.session import task_count
from tickerloom.storage.scratch import materialize


def assign_tiles(
    members: DataFrame, bucket_col: str, member_col: str, block_size: int
) -> DataFrame:
    """Replace `bucket_col` with `tile`, so that any two members of a bucket share a bounded tile.

    Oversized buckets are hash-partitioned into blocks, and each pair of blocks forms a tile. `half`
    is -1 and 1 for the two blocks, or 0 for a block paired with itself. Only oversized buckets need
    their size joined in. It is replicated across at most `block_size` salt values (`lane`), so that
    no task joins a whole bucket.
    """
    num_salts = min(task_count(members.sparkSession), block_size)
    block_counts = members.groupBy(bucket_col).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    oversized_buckets = materialize(
        block_counts.filter(col("blocks") > 1).withColumn("lane", all_salts)
    )
    salted_members = members.withColumn(
        "lane", pmod(F.hash(member_col), lit(num_salts))
    )
    num_blocks = coalesce("blocks", lit(1))
    other_block = col("other_block")
    block = pmod(F.hash(member_col), num_blocks)
    return (
        salted_members.join(oversized_buckets, [bucket_col, "lane"], "left")
        .withColumn("other_block", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            xxhash64(
                bucket_col, least(block, other_block), greatest(block, other_block)
            ),
        )
        .withColumn("half", signum(block - other_block).cast("byte"))
        .drop(bucket_col, "lane", "blocks", "other_block")
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by `key` into tables, without splitting any group.

    Each table holds at most `target_rows` rows plus one group.
    """
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if buffered is None else pa.concat_tables([buffered, table])
        group_starts = np.flatnonzero(mark_run_starts(table[key].to_numpy()))
        boundaries = group_starts[
            mark_run_starts(group_starts // target_rows)
        ].tolist() or [0]
        yield from (table[start:end] for start, end in zip(boundaries, boundaries[1:]))
        buffered = table[boundaries[-1] :]
    if buffered is not None and len(buffered):
        yield buffered


def iter_index_pairs(end_indices: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all pairs (i, j) with i < j < end_indices[i], as one 2-row array per offset j - i."""
    left, offset = np.arange(len(end_indices)), 1
    while (left := left[left + offset < end_indices[left]]).size:
        yield np.array([left, left + offset])
        offset += 1


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
