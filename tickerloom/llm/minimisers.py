"""Deduplicate sliding windows across a corpus without shuffling each window individually.

A window's minimiser is the smallest hash of its k-mers (k = `anchor`), so identical windows have
the same minimiser. Consecutive windows sharing one form a run (a super-k-mer). The steps are:

1. Count runs per minimiser. A run with a unique minimiser has no duplicates and is skipped.
2. Extract the other runs from their texts and shuffle each to its bucket as one packed string.
   Identical strings are deduplicated to the earliest, both before and after that shuffle.
3. Compare the windows in each bucket by content. A frequent minimiser is salted across buckets of
   bounded size, and their first occurrences are then compared across buckets by 128-bit digest.
4. Join the removal ranges to the texts, reusing the text shuffle from step 2.

A `WindowRule` defines the unit (such as a word or byte) and which windows are removed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.llm.batches import (
    Batches,
    slice_batches,
    expand_group_indices,
    lengths_to_offsets,
)
from tickerloom.llm.corpus import document_key_columns, text_or_empty
from tickerloom.operators.buckets import mark_run_starts, rebatch_by_group
from tickerloom.operators.skew import with_group_totals
from tickerloom.session import task_count
from tickerloom.storage.scratch import releasing_shuffles, spooled, materialize

RUNS_PER_BUCKET = 1024
DOCUMENT_KEY = ("rank", "text_hash")
POSITION_KEY = (*DOCUMENT_KEY, "start")

_WINDOWS_PER_RUN = 256
_WINDOWS_PER_BLOCK = 1 << 16
_RUNS_PER_SORT = 768
_HASH_BASE = 0x9E3779B97F4A7C15

_POSITION_SCHEMA = "rank BIGINT, text_hash BIGINT, start BIGINT"
_RUN_SCHEMA = f"{_POSITION_SCHEMA}, windows BIGINT, minimiser BIGINT, weight BIGINT"
_PACKED_RUN_SCHEMA = (
    f"{_POSITION_SCHEMA}, windows BIGINT, weight BIGINT, bucket BIGINT, is_split BOOLEAN, "
    "is_copied BOOLEAN, packed BINARY"
)
_MATCH_SCHEMA = f"{_POSITION_SCHEMA}, end BIGINT, digest BINARY"
_RESULT_SCHEMA = "doc_id BIGINT, n_units BIGINT, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>, kept BINARY"


@dataclass(frozen=True)
class WindowRule(ABC):
    """Strategy for splitting texts into units and choosing which duplicate windows to remove."""

    window: int
    anchor: int
    keep_first: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "the minimiser's length must lie between 1 and the window's"
            )

    @abstractmethod
    def units(self, text: bytes) -> Sequence:
        """Split a text or packed string into units."""

    @abstractmethod
    def hashes(self, units: Sequence) -> np.ndarray:
        """Return an unsigned 64-bit hash for each unit."""

    @abstractmethod
    def pack(self, *segments: Sequence) -> bytes:
        """Serialize the units of all segments into one byte string."""

    @abstractmethod
    def judge(
        self, packed: pa.Array, runs: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over a bucket's windows: those to remove, and first occurrences.

        Windows are given in corpus order, each with its run index, offset and document rank.
        """

    @abstractmethod
    def outranked(self, digest_window: WindowSpec) -> Column:
        """Return whether to remove a bucket's first occurrence, given matches in other buckets."""


def remove_duplicate_windows(
    docs: DataFrame, rule: WindowRule, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Return `doc_id`, `n_units`, `n_removed`, `removed` spans and `kept` units for each row."""
    texts = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
        *(column.alias(name) for name, column in document_key_columns().items()),
    )
    with releasing_shuffles(docs.sparkSession):
        routes = _assign_run_buckets(texts, rule, runs_per_bucket)
    packed = texts.join(routes, list(DOCUMENT_KEY)).mapInArrow(
        partial(_extract_runs, rule), _PACKED_RUN_SCHEMA
    )
    # Rows with the same ID and text emit identical runs, which must only be counted once.
    buckets = (
        packed.repartition(task_count(docs.sparkSession), "bucket")
        .groupBy("bucket", *POSITION_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in packed.drop("bucket", *POSITION_KEY).columns
            )
        )
        .sortWithinPartitions("bucket")
    )
    matches = buckets.mapInArrow(partial(_find_bucket_duplicates, rule), _MATCH_SCHEMA)
    joined = texts.join(
        _resolve_removal_ranges(matches, rule), list(DOCUMENT_KEY), "left"
    )
    deduped = joined.mapInArrow(partial(_remove_ranges, rule), _RESULT_SCHEMA)
    spans = zip_with(
        "starts", "ends", lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped.select(
        "doc_id",
        "n_units",
        n_removed.alias("n_removed"),
        spans.alias("removed"),
        "kept",
    )


def compute_minimiser_runs(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return one text's runs as rows of (start, window count, minimiser, weight).

    A run has weight 2 if its minimiser recurs, since only then can it contain duplicate windows.
    """
    span = window - anchor + 1
    anchors = _sliding_reduce(
        hashes, anchor, lambda a, b, step: a * pow(_HASH_BASE, step, 2**64) + b
    )
    minima = _sliding_reduce(anchors, span, lambda a, b, _step: np.minimum(a, b))
    is_start = mark_run_starts(minima)
    is_repeat = (anchors[span - 1 :] == minima) & ~is_start
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(minima))
    if (ends - starts).max() > _WINDOWS_PER_RUN:
        runs, chunk_indices = expand_group_indices(
            -((starts - ends) // _WINDOWS_PER_RUN)
        )
        starts = starts[runs] + chunk_indices * _WINDOWS_PER_RUN
        ends = np.append(starts[1:], len(minima))
    weights = 1 + np.logical_or.reduceat(is_repeat, starts)
    return np.array([starts, ends - starts, minima[starts].view(np.int64), weights]).T


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered += step
    return values


def _assign_run_buckets(
    texts: DataFrame, rule: WindowRule, runs_per_bucket: int
) -> DataFrame:
    """Return the candidate runs and their buckets for each document that may have duplicates."""
    with spooled(texts.mapInArrow(partial(_find_runs, rule), _RUN_SCHEMA)) as runs:
        aggs = {"load": (F.sum, "weight")}
        candidates = with_group_totals(
            runs, "minimiser", POSITION_KEY, aggs, having=col("load") > 1
        )
        n_buckets = ceil(col("load") / runs_per_bucket)
        bucket = xxhash64("minimiser", pmod(xxhash64(*POSITION_KEY), n_buckets)).alias(
            "bucket"
        )
        route = struct(
            "start", "windows", "weight", bucket, (n_buckets > 1).alias("is_split")
        )
        return materialize(
            candidates.groupBy(*DOCUMENT_KEY).agg(collect_set(route).alias("routes"))
        )


def _resolve_removal_ranges(matches: DataFrame, rule: WindowRule) -> DataFrame:
    """Collect each document's removal ranges from within-bucket and cross-bucket duplicates."""
    is_resolved = col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", when(is_resolved, xxhash64(*POSITION_KEY))
    )
    flagged = matches.withColumn("goes", is_resolved | rule.outranked(digest_window))
    removal_ranges = sort_array(collect_list(struct("start", "end"))).alias("cuts")
    return flagged.filter("goes").groupBy(*DOCUMENT_KEY).agg(removal_ranges)


def _find_runs(rule: WindowRule, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        blocks, text_indices = [], []
        for text_index, text in enumerate(batch["text"].to_pylist()):
            units = rule.units(text)
            for start in range(0, len(units) - rule.window + 1, _WINDOWS_PER_BLOCK):
                hashes = rule.hashes(
                    units[start : start + _WINDOWS_PER_BLOCK + rule.window - 1]
                )
                blocks.append(
                    compute_minimiser_runs(hashes, rule.window, rule.anchor)
                    + (start, 0, 0, 0)
                )
                text_indices.append(text_index)
        if blocks:
            doc_keys = batch.select(DOCUMENT_KEY).take(
                np.repeat(text_indices, list(map(len, blocks)))
            )
            yield pa.record_batch(
                [*doc_keys.columns, *np.concatenate(blocks).T],
                [*POSITION_KEY, "windows", "minimiser", "weight"],
            )


def _extract_runs(rule: WindowRule, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        routes = pa.RecordBatch.from_struct_array(batch["routes"].flatten())
        counts = pc.list_value_length(batch["routes"]).to_numpy()
        starts = routes["start"].to_numpy()
        ranges = np.column_stack(
            [starts, starts + routes["windows"].to_numpy() + rule.window - 1]
        )
        packed = []
        for text, doc_ranges in zip(
            batch["text"].to_pylist(), np.split(ranges, np.cumsum(counts))
        ):
            units = rule.units(text)
            packed += [
                rule.pack(units[start:end]) for start, end in doc_ranges.tolist()
            ]
        doc_keys = batch.select(DOCUMENT_KEY).take(expand_group_indices(counts)[0])
        extra_cols = [pa.repeat(False, len(packed)), pa.array(packed, pa.binary())]
        names = [*DOCUMENT_KEY, *routes.column_names, "is_copied", "packed"]
        runs = pa.table([*doc_keys.columns, *routes.columns, *extra_cols], names)
        yield from _resolve_duplicate_runs(runs).to_batches()


def _resolve_duplicate_runs(runs: pa.Table) -> pa.Table:
    """Sort runs in corpus order and mark those that duplicate a run in an earlier document.

    A duplicate run is removed entirely, so it needs neither its payload nor its original bucket.
    """
    runs = runs.sort_by([(name, "ascending") for name in POSITION_KEY])
    columns = {name: runs[name].combine_chunks() for name in runs.column_names}
    string_ids = (
        columns["packed"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    originals = np.unique(string_ids, return_index=True)[1][string_ids]
    ranks = runs["rank"].to_numpy()
    is_duplicate = ranks > ranks[originals]
    has_duplicate = np.bincount(originals[is_duplicate], minlength=len(runs)) > 0
    columns.update(
        bucket=runs["bucket"].to_numpy() ^ (ranks * is_duplicate),
        is_copied=runs["is_copied"].to_numpy() | has_duplicate,
        packed=pc.if_else(is_duplicate, None, columns["packed"]),
    )
    return pa.table(columns)


def _find_bucket_duplicates(rule: WindowRule, batches: Batches) -> Batches:
    for table in map(
        _resolve_duplicate_runs, rebatch_by_group(batches, "bucket", _RUNS_PER_SORT)
    ):
        is_duplicate = table["packed"].is_null().to_numpy()
        runs = np.flatnonzero(
            is_duplicate | (table["is_copied"].to_numpy() & (not rule.keep_first))
        )
        yield from _to_document_ranges(
            table, runs, 0, table["windows"].to_numpy()[runs] + rule.window - 1
        )
        if not len(table := _filter_candidate_runs(table.filter(~is_duplicate))):
            continue

        packed = table["packed"].combine_chunks()
        runs, offsets = expand_group_indices(table["windows"].to_numpy())
        removed, is_first_occurrence = rule.judge(
            packed, runs, offsets, table["rank"].to_numpy()[runs]
        )

        is_start = mark_run_starts(removed) | (offsets == 0)
        first = np.flatnonzero(removed & is_start)
        last = np.flatnonzero(removed & np.roll(is_start, -1))
        yield from _to_document_ranges(
            table, runs[first], offsets[first], offsets[last] + rule.window
        )

        is_unresolved = is_first_occurrence & table["is_split"].to_numpy()[runs]
        runs, offsets = runs[is_unresolved], offsets[is_unresolved]
        units = {
            run: rule.units(packed[run].as_py()) for run in np.unique(runs).tolist()
        }
        digests = [
            xxhash.xxh3_128_digest(rule.pack(units[run][offset : offset + rule.window]))
            for run, offset in zip(runs.tolist(), offsets.tolist())
        ]
        yield from _to_document_ranges(
            table, runs, offsets, offsets + rule.window, digests
        )


def _filter_candidate_runs(runs: pa.Table) -> pa.Table:
    """Keep runs whose windows may still have a duplicate in the same run or another one."""
    _, buckets, sizes = np.unique(
        runs["bucket"], return_inverse=True, return_counts=True
    )
    shares_minimiser = (sizes[buckets] > 1) | runs["is_split"].to_numpy()
    return runs.filter(shares_minimiser | (runs["weight"].to_numpy() > 1))


def _to_document_ranges(
    table: pa.Table,
    runs: np.ndarray,
    starts: np.ndarray | int,
    ends: np.ndarray,
    digests: Sequence[bytes] = (),
) -> Batches:
    """Convert run-relative ranges to document offsets. A null digest marks a confirmed removal."""
    run_starts = table["start"].to_numpy()[runs]
    columns = {name: table[name].take(runs) for name in DOCUMENT_KEY}
    columns.update(start=run_starts + starts, end=run_starts + ends)
    columns.update(digest=pa.array(digests or [None] * len(runs), pa.binary()))
    return pa.table(columns).to_batches()


def _remove_ranges(rule: WindowRule, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        cuts = batch["cuts"].flatten()
        ranges = np.column_stack(
            [cuts.field("start").to_numpy(), cuts.field("end").to_numpy()]
        )
        counts = pc.list_value_length(batch["cuts"]).fill_null(0).to_numpy()
        spans = [
            _merge_ranges(doc_ranges)
            for doc_ranges in np.split(ranges, np.cumsum(counts)[:-1])
        ]
        unit_counts, deduped = [], []
        for text, removed in zip(batch["text"].to_pylist(), spans):
            units = rule.units(text)
            bounds = [0, *removed.ravel().tolist(), len(units)]
            deduped.append(
                rule.pack(*(units[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            )
            unit_counts.append(len(units))
        offsets = lengths_to_offsets(list(map(len, spans)))
        starts, ends = (
            pa.ListArray.from_arrays(offsets, values)
            for values in np.concatenate(spans).T
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array(unit_counts),
                starts,
                ends,
                pa.array(deduped, pa.binary()),
            ],
            ["doc_id", "n_units", "starts", "ends", "kept"],
        )


def _merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    if len(ranges) < 2:
        return ranges
    max_ends = np.maximum.accumulate(ranges[:, 1])
    is_start = np.append(True, ranges[1:, 0] > max_ends[:-1])
    return np.column_stack([ranges[is_start, 0], max_ends[np.roll(is_start, -1)]])
