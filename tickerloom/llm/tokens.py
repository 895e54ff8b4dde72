"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
import struct
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tickerloom.llm.batches import (
    Batches,
    slice_by_size,
    slice_batches,
    expand_group_indices,
    lengths_to_offsets,
)
from tickerloom.llm.corpus import text_or_empty

ID_BYTES = 4

_SLICE_BYTES = 4 << 20
_ENCODE_BYTES = 64 << 10
_WORD_CACHE_SIZE = 1 << 20
_LATIN_LETTERS = "".join(
    char for char in map(chr, range(0x250)) if char.lower().isalpha()
)
_CHUNK_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into chunks of `max_length` plus any remainder.

    Returns one row per chunk: `doc_id`, its `start` token offset in the document, `length`,
    `doc_tokens` and the `ids` packed as little-endian uint32. A null or empty text yields only
    `end_id`. Each row is tokenized independently, regardless of its id. Other columns are ignored.

    The tokenizer file is read on the driver and broadcast. Set `by_word` for a tokenizer that is
    case-insensitive, drops whitespace and splits letters from punctuation: each distinct word is
    then encoded once, giving the same ids at a fraction of the cost.
    """
    tokenizer_config = {
        "definition": Path(tokenizer_path).read_text("utf-8"),
        "by_word": by_word,
    }
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_config)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_and_chunk, shared, end_id, max_length), _CHUNK_SCHEMA
    )


class _TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            texts[batch_slice].to_pylist()
            for batch_slice in slice_by_size(texts, _ENCODE_BYTES)
        )
        return _pack_ids(
            encoding.ids for batch in batches for encoding in encode(batch)
        )


class _WordEncoder(_TextEncoder):
    """Encodes texts word by word, using a bounded word cache with no eviction."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.string())
        self._ids = _pack_ids([])
        normalise = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalise(letter))[0][0]
            for letter in _LATIN_LETTERS
        }

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        ids_by_part = self._ids_of(parts.dictionary).take(parts.indices)
        ids_by_word = _split_at_offsets(
            ids_by_part, _get_byte_offsets(ids_by_part)[::2]
        ).take(words.indices)
        return _split_at_offsets(
            ids_by_word, _get_byte_offsets(ids_by_word)[word_lists.offsets.to_numpy()]
        )

    def _ids_of(self, words: pa.Array) -> pa.BinaryArray:
        cache_hits = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[cache_hits[cache_hits >= 0]] = np.flatnonzero(cache_hits >= 0)
        is_alpha = np.asarray(pc.equal(pc.utf8_ltrim(words, _LATIN_LETTERS), ""))
        alpha_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        new_ids = self._encode_letters(words.take(alpha_misses)), super().encode(
            words.take(other_misses)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        cache_misses = np.concatenate([alpha_misses, other_misses])
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        if len(self._words) < _WORD_CACHE_SIZE and ids.nbytes < 64 * _WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_letters(self, words: pa.Array) -> pa.BinaryArray:
        """Normalise letter-only words per character and encode them without pre-tokenization."""
        normalised = (word.translate(self._spelling) for word in words.to_pylist())
        tokenized = map(self._tokenizer.model.tokenize, normalised)
        return _pack_ids([token.id for token in tokens] for tokens in tokenized)


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.BinaryArray:
    return pa.array(
        [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists], pa.binary()
    )


def _get_byte_offsets(values: pa.BinaryArray) -> np.ndarray:
    """Return each value's start offset, then the final end offset. The array must be unsliced."""
    return np.frombuffer(values.buffers()[1], np.int32, len(values) + 1)


def _split_at_offsets(values: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an array over the same data buffer, split into values at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), values.buffers()[2]]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two entries: its lowercased letters and its trailing punctuation.

    A word that does not fit this pattern is returned unchanged, followed by an empty string.
    """
    stems = pc.ascii_lower(pc.ascii_rtrim(words, string.punctuation))
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_splittable = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
    parts = [
        pc.if_else(is_splittable, stems, words),
        pc.if_else(is_splittable, suffixes, ""),
    ]
    return pa.concat_arrays(parts).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


def _get_worker_encoder(shared: Broadcast) -> _TextEncoder:
    """Return the encoder, cached in the worker's copy of the broadcast for reuse across tasks."""
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = (_WordEncoder if state["by_word"] else _TextEncoder)(
            state["definition"]
        )
    return state["encoder"]


def _tokenize_and_chunk(
    shared: Broadcast, end_id: int, max_length: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, _SLICE_BYTES):
        encoded = _get_worker_encoder(shared).encode(batch["text"])
        ids = pc.binary_join_element_wise(
            encoded, end_id.to_bytes(ID_BYTES, "little"), b""
        )
        token_counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
        doc_indices, chunk_indices = expand_group_indices(
            -(-token_counts // max_length)
        )
        starts = chunk_indices * max_length
        lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": _split_at_offsets(ids, ID_BYTES * lengths_to_offsets(lengths)),
            }
        )
