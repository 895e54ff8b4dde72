"""Remove passages that already appear in an earlier document, using super-k-mer partitioning.

Consecutive word windows that share a minimiser are packed into one string and shuffled to that
minimiser's bucket (see `minimisers`). Each bucket then sorts its windows to find exact duplicates.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerloom.llm.minimisers import (
    RUNS_PER_BUCKET,
    WindowRule,
    remove_duplicate_windows,
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a single document are kept. Returns one row per input row:
    `doc_id`, `n_words`, `n_removed`, the `removed` spans (zero-based word offsets, end exclusive)
    and the remaining `text`, joined by single spaces. Other columns are ignored.

    A null text has no words, and nothing is removed from a text shorter than a window. Null ids
    sort last. Rows with the same id are not deduplicated against each other. Empty input gives an
    empty result. `runs_per_bucket` bounds per-task memory and does not affect results.
    """
    rule = _WordWindowRule(window_words, anchor=max(1, window_words // 4))
    return remove_duplicate_windows(docs, rule, runs_per_bucket).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "removed",
        col("kept").cast("string").alias("text"),
    )


class _WordWindowRule(WindowRule):
    def units(self, text: bytes) -> list[bytes]:
        return text.split()

    def hashes(self, units: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))

    def pack(self, *segments: Sequence[bytes]) -> bytes:
        return b" ".join(chain(*segments))

    def judge(
        self,
        packed: pa.Array,
        run_indices: np.ndarray,
        offsets: np.ndarray,
        ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(packed, b" ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        windows = sliding_window_view(word_ids, self.window)[
            words.offsets.to_numpy()[run_indices] + offsets
        ]
        keys = windows.view(f"S{windows.itemsize * self.window}").ravel()
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        is_removed = ranks > ranks[first_indices][group_ids]
        return is_removed, ~is_removed

    def outranked(self, window_spec: WindowSpec) -> Column:
        return col("rank") > F.min("rank").over(window_spec)
