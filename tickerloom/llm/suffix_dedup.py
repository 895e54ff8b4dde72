"""Remove long repeated byte strings using suffix arrays and longest previous factor (LPF) arrays.

Suffixes with the same first `min_bytes` bytes share a minimiser, so each minimiser bucket (see
`minimisers`) sorts its own partition of the corpus suffix array. A suffix's longest earlier match
is at the nearest entry on either side of it, in suffix order, that starts earlier in the corpus
(Crochemore and Ilie, "Computing longest previous factor in linear time and applications", 2008).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import count, row_number

from tickerloom.llm.batches import lengths_to_offsets
from tickerloom.llm.minimisers import (
    POSITION_KEY,
    RUNS_PER_BUCKET,
    WindowRule,
    remove_duplicate_windows,
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    runs_per_bucket: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that also starts earlier in the corpus.

    The corpus is ordered by id and position, and matches never cross document boundaries. If
    `keep_first` is false, the earlier occurrence of each match is removed too, leaving no copy.
    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the `removed` spans (UTF-8
    offsets, end exclusive) and the `kept` bytes, which are binary because a removal may split a
    character. Other columns are ignored.

    A null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Null ids sort
    last. Different texts with the same id are ordered by hash. Rows with identical id and text are
    treated as one document, and each receives its result. Empty input gives an empty result.
    `runs_per_bucket` bounds per-task memory and does not affect results.
    """
    rule = _ByteWindowRule(
        min_bytes, anchor=max(1, min_bytes // 4), keep_first=keep_first
    )
    return remove_duplicate_windows(docs, rule, runs_per_bucket).withColumnRenamed(
        "n_units", "n_bytes"
    )


def build_suffix_array(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, breaking ties arbitrarily.

    Returns the indices into `starts` in suffix order, and the longest common prefix (LCP) length
    of each adjacent pair, capped at `depth`.
    """
    prefixes = sliding_window_view(text, depth)
    suffix_array = np.argsort(prefixes[starts].view(f"S{depth}").ravel())
    sorted_prefixes = prefixes[starts[suffix_array]]
    mismatches = np.ones((len(suffix_array) - 1, depth + 1), bool)
    np.not_equal(sorted_prefixes[:-1], sorted_prefixes[1:], out=mismatches[:, :depth])
    return suffix_array, mismatches.argmax(axis=1)


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of each suffix's longest earlier match.

    Matches shorter than `min_length` are skipped and reported as length 0 and position -1.
    """
    left_lcp, left_sources = _nearest_smaller(suffix_array, lcp, min_length)
    right_lcp, right_sources = map(
        np.flip, _nearest_smaller(suffix_array[::-1], lcp[::-1], min_length)
    )
    lengths = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(left_lcp, right_lcp)
    sources[suffix_array] = np.where(left_lcp >= right_lcp, left_sources, right_sources)
    return lengths, sources


def _nearest_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's LCP with the nearest smaller position to its left, and that position.

    Uses vectorised pointer jumping, tracking the minimum LCP along each path.
    """
    pointers = np.arange(-1, len(suffix_array) - 1)
    min_lcp = np.append(0, lcp)
    active = np.flatnonzero(min_lcp >= min_length)
    while (
        active := active[suffix_array[pointers[active]] > suffix_array[active]]
    ).size:
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[min_lcp[active] >= min_length]
    has_match = min_lcp >= min_length
    return np.where(has_match, min_lcp, 0), np.where(
        has_match, suffix_array[pointers], -1
    )


class _ByteWindowRule(WindowRule):
    def units(self, text: bytes) -> bytes:
        return text

    def hashes(self, units: bytes) -> np.ndarray:
        return np.frombuffer(units, np.uint8).astype(np.uint64)

    def pack(self, *segments: bytes) -> bytes:
        return b"".join(segments)

    def judge(
        self,
        packed: pa.Array,
        run_indices: np.ndarray,
        offsets: np.ndarray,
        ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
        starts = (
            lengths_to_offsets(pc.binary_length(packed).to_numpy())[run_indices]
            + offsets
        )
        suffix_array, lcp = build_suffix_array(text, starts, self.window)
        lengths, sources = longest_previous_factors(suffix_array, lcp, self.window)
        is_first = lengths < self.window
        is_removed = ~is_first
        if not self.keep_first:
            is_removed[sources[~is_first]] = True
        return is_removed, is_first

    def outranked(self, window_spec: WindowSpec) -> Column:
        if self.keep_first:
            return row_number().over(window_spec.orderBy(*POSITION_KEY)) > 1
        return count("*").over(window_spec) > 1
