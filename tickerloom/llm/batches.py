"""Executor-side helpers for processing Arrow data in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickerloom.operators.buckets import mark_run_starts

SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def slice_by_size(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each at most `slice_bytes` bytes plus one text."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(lengths)[:-1] // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices with about `slice_bytes` bytes of `text` each.

    Python workers are reused across tasks and Arrow's memory pool would retain its peak
    allocation, so unused memory is released after each slice.
    """
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], slice_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def group_by_language(
    batches: Batches,
) -> Iterator[tuple[pa.Scalar, Iterator[pa.Array]]]:
    """Yield `(lang, text slices)` for each distinct `lang` in each batch."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        for index, lang in enumerate(langs.dictionary):
            lang_batch = batch.filter(pc.equal(langs.indices, index))
            yield lang, (chunk["text"] for chunk in slice_batches([lang_batch]))


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized function to a non-null text column, one slice at a time."""

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})], slice_bytes)
        return pa.concat_arrays([kernel(chunk["text"]) for chunk in slices])

    return apply(text)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return all words in order with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    return words.filter(is_nonempty).dictionary_encode(), text_indices


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_table(codes: np.ndarray) -> np.ndarray:
    """Return all characters up to the largest code point in `codes`, for building lookup tables."""
    return np.arange(int(codes.max(initial=0)) + 1, dtype="<u4").view("<U1")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - lengths_to_offsets(counts)[groups]
