"""Cluster near-duplicate documents by SimHash, using a grid range join on per-segment popcounts.

Each fingerprint is embedded as the number of set bits in each of its segments. The Manhattan
distance between two embeddings is a lower bound on the fingerprints' Hamming distance, so a range
join on it has no false negatives. Points within distance d differ in at most d coordinate groups,
so they share a cell in one of the grids that omit d groups. Within a cell, a sweep over the
coordinate sum finds candidate pairs, which are then verified against the exact fingerprints.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations, repeat
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickerloom.llm.batches import map_texts
from tickerloom.llm.corpus import document_key_columns, text_or_empty
from tickerloom.operators.buckets import (
    assign_tiles,
    iter_index_pairs,
    mark_run_starts,
    rebatch_by_group,
)
from tickerloom.operators.contraction import find_component_roots, map_to_roots
from tickerloom.operators.graph import spanning_forest_from_edges
from tickerloom.operators.keyed import first_per_key
from tickerloom.operators.skew import unique_column_name, with_group_totals
from tickerloom.session import task_count
from tickerloom.storage.scratch import materialize

FINGERPRINT_BITS = 64

_SHINGLES_PER_STEP = 1 << 16
_POINTS_PER_SWEEP = 1 << 12


@dataclass(frozen=True)
class Grids:
    """Grid layout for the range join. Affects performance only, not results.

    Narrower segments and more groups per grid give smaller cells. At distance 4 the defaults give
    35 grids of about 2**19 cells; a fourth group gives 70 grids of about 2**23. The operators add
    groups automatically when that reduces shuffle volume, starting at about 700 million documents.
    """

    segment_bits: int = 2
    groups_per_grid: int = 3
    points_per_block: int = 512

    def widened_for(self, num_points: int, max_distance: int) -> "Grids":
        """Return a copy with `groups_per_grid` raised as needed to minimise tiles per random point."""
        num_segments = FINGERPRINT_BITS // self.segment_bits
        collision_prob = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_tiles_per_point(num_groups: int) -> float:
            cell_size = num_points * collision_prob ** (
                num_segments * num_groups / (num_groups + max_distance)
            )
            return comb(num_groups + max_distance, num_groups) * max(
                1, cell_size / self.points_per_block
            )

        candidates = range(self.groups_per_grid, num_segments - max_distance + 1)
        best = min(
            candidates, key=estimate_tiles_per_point, default=self.groups_per_grid
        )
        return replace(self, groups_per_grid=best)

    def masks(self, max_distance: int) -> np.ndarray:
        """Return one bitmask per grid, selecting the embedding coordinates that the grid uses."""
        num_groups = max_distance + self.groups_per_grid
        group_masks = [
            sum(
                1 << bit
                for bit in range(FINGERPRINT_BITS)
                if bit // self.segment_bits % num_groups == group
            )
            for group in range(num_groups)
        ]
        masks = map(sum, combinations(group_masks, self.groups_per_grid))
        return np.fromiter(masks, np.uint64).view(np.int64)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    grids: Grids = Grids(),
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its cluster.

    Clusters are connected components of fingerprints within Hamming distance `max_distance`. Texts
    that are null or have no words get fingerprint zero and are clustered like any other. Each row
    is a separate document regardless of its id; a cluster whose ids are all null has a null
    `component_id`. Other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_clusters(docs, shingle_words, max_distance, grids)
    min_id_agg = {"component_id": (F.min, "doc_id")}
    clusters = with_group_totals(members, "root", ["row"], min_id_agg)
    return clusters.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    grids: Grids = Grids(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The row with the smallest id is kept, with null ids sorting last. Ties are broken by text hash.
    """
    key_columns = {
        unique_column_name(docs, name): column
        for name, column in document_key_columns().items()
    }
    members = _assign_clusters(docs, shingle_words, max_distance, grids)
    representatives = members.groupBy("root").agg(
        F.min(struct(*document_key_columns())).alias("keeper")
    )
    # Deduplicate rows before the shuffle so that exact duplicates do not create a hot join key.
    distinct_docs = first_per_key(
        docs.withColumns(key_columns), list(key_columns), list(key_columns)
    )
    deduplicated = distinct_docs.join(
        representatives.select("keeper.*").toDF(*key_columns), list(key_columns)
    )
    return deduplicated.drop(*key_columns)


def fingerprint(shingle_words: int = 4, seed: int = 42) -> Column:
    """Return the 64-bit SimHash of the text as a BIGINT.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Shingles are
    space-joined words, ASCII-lowercased, with duplicates counted. A text with fewer than
    `shingle_words` words forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words, seed)
            for text in texts.to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return map_texts(text_or_empty().cast("binary"), fingerprint_batch, "BIGINT")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4, grids: Grids = Grids()
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    Oversized cells are split into blocks, and each pair of blocks forms a separate tile. Each task
    emits a spanning forest of its verified pairs rather than every pair.
    """
    points = fingerprints.select("fingerprint").distinct()
    num_partitions = task_count(fingerprints.sparkSession)
    embedding = segment_popcounts(col("fingerprint"), grids.segment_bits).alias(
        "embedding"
    )
    cell = xxhash64("mask", col("embedding").bitwiseAND(col("mask"))).alias("cell")
    cell_assignments = (
        points.repartition(num_partitions, "fingerprint")
        .select("fingerprint", embedding)
        .withColumn("mask", explode(lit(grids.masks(max_distance))))
        .select("fingerprint", cell)
    )
    sorted_tiles = (
        assign_tiles(cell_assignments, "cell", "fingerprint", grids.points_per_block)
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", bit_count("fingerprint"))
        .select("tile", "half", "fingerprint", embedding)
    )
    return sorted_tiles.mapInArrow(
        partial(_join_tiles, max_distance), "a BIGINT, b BIGINT"
    )


def segment_popcounts(bits: Column, segment_bits: int) -> Column:
    """Return each segment's popcount, unary-encoded within that segment.

    With this encoding, the Manhattan distance between two embeddings equals their Hamming distance.
    """
    counts = []
    for shift in range(0, FINGERPRINT_BITS, segment_bits):
        count = bit_count(
            shiftrightunsigned(bits, shift).bitwiseAND(2**segment_bits - 1)
        )
        unary = call_function("shiftleft", lit(1).cast("long"), count) - 1
        counts.append(shiftleft(unary, shift))
    return reduce(add, counts)


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, grids: Grids
) -> DataFrame:
    """Return each row's id, document key and fingerprint, plus its cluster's `root` fingerprint."""
    fingerprints = materialize(
        docs.select(
            "doc_id",
            *(column.alias(name) for name, column in document_key_columns().items()),
            fingerprint(shingle_words).alias("fingerprint"),
        ).withColumn("row", monotonically_increasing_id())
    )
    edges = find_near_duplicate_edges(
        fingerprints,
        max_distance,
        grids.widened_for(fingerprints.count(), max_distance),
    )
    roots = find_component_roots(edges, ("a", "b"))
    return map_to_roots(
        fingerprints.withColumn("root", col("fingerprint")), "root", roots, ["row"]
    )


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        shifted_words = (
            words[offset : offset + _SHINGLES_PER_STEP]
            for offset in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _join_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, "tile", _POINTS_PER_SWEEP):
        signed_fingerprints = table["fingerprint"].to_numpy()
        fingerprints = signed_fingerprints.view(np.uint64)
        embeddings = table["embedding"].to_numpy().view(np.uint64)
        tile_ids = np.cumsum(mark_run_starts(table["tile"].to_numpy()))
        sweep_keys = tile_ids * (
            FINGERPRINT_BITS + max_distance + 1
        ) + np.bitwise_count(embeddings)
        range_ends = np.searchsorted(
            sweep_keys, sweep_keys + max_distance, side="right"
        )
        halves = table["half"].to_numpy()
        edges = [np.empty((2, 0), np.int32)]
        for pairs in iter_index_pairs(range_ends):
            pairs = pairs[:, halves[pairs].sum(axis=0) == 0]
            for bit_vectors in (embeddings, fingerprints):
                left, right = bit_vectors[pairs]
                pairs = pairs[:, np.bitwise_count(left ^ right) <= max_distance]
            edges.append(pairs.astype(np.int32))
        a, b = np.concatenate(edges, axis=1)
        roots, _ = spanning_forest_from_edges(
            a, b, np.zeros(len(a), np.int8), len(table)
        )
        is_non_root = roots != np.arange(len(table))
        yield pa.record_batch(
            {
                "a": signed_fingerprints[is_non_root],
                "b": signed_fingerprints[roots[is_non_root]],
            }
        )
