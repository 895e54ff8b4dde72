"""Pack document chunks into training sequences with little padding.

Spark aggregates the chunks into a histogram of length buckets. Column generation (see
`cutting_stock`) determines how many times to use each packing pattern. Spark then ranks the chunks
by length and assigns each one to a sequence based on its rank.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tickerloom.llm.batches import lengths_to_offsets
from tickerloom.llm.cutting_stock import cutting_plan
from tickerloom.llm.tokens import ID_BYTES
from tickerloom.operators.keyed import with_row_number
from tickerloom.storage.scratch import spooled

LENGTH_CLASSES = 512

_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "first_sequence", "per_sequence")


def pack(
    chunks: DataFrame, capacity: int, length_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, both contiguous from 0.

    Chunks must have a `doc_id`, a `start` and a `length` from 1 to `capacity`. Other columns pass
    through, but existing `sequence_id` and `offset` columns are overwritten. For planning, lengths
    are rounded up into `length_classes` buckets, which costs half a bucket of padding per chunk.
    Every row is assigned exactly once, including duplicate rows and null ids, and the result is
    deterministic. Empty input returns an empty result.
    """
    num_buckets = min(length_classes, capacity)
    chunks = chunks.drop("sequence_id", "offset")
    size = ceil(col("length") * num_buckets / capacity).alias("size")
    with spooled(chunks.select(size, struct("*").alias("piece"))) as bucketed:
        histogram = bucketed.groupBy("size").count().limit(num_buckets + 1).collect()
        if not all(row.size and 1 <= row.size <= num_buckets for row in histogram):
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        sort_keys = [
            "size",
            "piece.length",
            "piece.doc_id",
            "piece.start",
            xxhash64("piece"),
        ]
        ranked = with_row_number(bucketed, sort_keys, "rank")
    sizes, demands = np.array(sorted(histogram), np.int64).reshape(-1, 2).T
    slots = chunks.sparkSession.createDataFrame(
        _plan_slots(sizes, demands, num_buckets)
    )
    rank_in_slot = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + floor(rank_in_slot / col("per_sequence"))
    assigned = (
        ranked.join(broadcast(slots), "size")
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select("piece", "rank", sequence_id.alias("sequence_id"))
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id` with `length`, `offsets` and `ids`.

    Token ids are padded to `capacity` unless the sequence length is already a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), chunks
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(capacity - col("length"))
    pad_hex = lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    padded = concat(ids, unhex(repeat(pad_hex, pad_length.cast("int"))))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "length", offsets, padded.alias("ids"))


def _plan_slots(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> pa.Table:
    """Return the rank range for each (pattern, size). The bucket count bounds the table size."""
    rows = []
    next_ranks = lengths_to_offsets(demands) + 1
    sequence_id = 0
    for pattern, num_sequences in cutting_plan(sizes, demands, capacity):
        for bucket in np.flatnonzero(pattern):
            first_rank = next_ranks[bucket]
            next_ranks[bucket] += num_sequences * pattern[bucket]
            rows.append(
                (
                    sizes[bucket],
                    first_rank,
                    next_ranks[bucket],
                    sequence_id,
                    pattern[bucket],
                )
            )
        sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
