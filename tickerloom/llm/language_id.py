"""Span-level language identification using script filtering and Viterbi decoding.

A word is a run of letters in one script. Its candidates are the languages that use that script,
each scored by the likelihood of the word's hashed character n-grams. The highest-scoring path,
with a penalty for each language switch, segments the text into spans.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, make_valid_utf8

from tickerloom.llm.batches import (
    Batches,
    group_by_language,
    build_character_table,
    to_code_points,
    map_texts,
    expand_group_indices,
    lengths_to_offsets,
)
from tickerloom.llm.corpus import text_or_empty
from tickerloom.operators.buckets import mark_run_starts
from tickerloom.operators.skew import unique_column_name
from tickerloom.storage.scratch import spooled

UNDETERMINED = "und"

# Unicode ranges per script. Letters outside these ranges share one fallback script.
SCRIPTS = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x2FA1F)),
}

# The model is broadcast to every executor, so cap it at this many languages by 2**16 features.
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_SCRIPT_CODES = len(SCRIPTS) + 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_UNSEEN_SHARE = 0.01
_EXCLUDED_SCORE = -1e9
_SCORES_PER_STEP = 1 << 20
_SCORES_PER_SLICE = 1 << 24
_SPAN_TYPE = "STRUCT<lang: STRING, start: BIGINT, end: BIGINT>"
_PREDICTION_SCHEMA = f"lang_pred STRING, score DOUBLE, spans ARRAY<{_SPAN_TYPE}>"


class LanguageModel(NamedTuple):
    """Per-language feature log-likelihoods and a mask of candidate languages for each script."""

    languages: list[str]
    likelihoods: np.ndarray
    candidates: np.ndarray


def train_language_model(
    docs: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Train a model from the n-gram and script counts of documents with a non-null `lang`.

    A language is a candidate for each script that makes up at least `min_script_share` of its
    letters. A script with no candidates falls back to all languages. Duplicate rows are counted
    each time, and rows without letters are ignored.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_features, "lang STRING, feature BIGINT, count BIGINT"
    )
    with spooled(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    ) as totals:
        lang_rows = totals.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        table = totals.toArrow()
    languages = sorted(name for name, in lang_rows)
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((_FEATURES + _SCRIPT_CODES, len(languages)))
    counts[table["feature"].to_numpy(), lang_indices] = table["count"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(counts, [_FEATURES])
    )
    candidates = script_freqs >= min_script_share
    candidates[~candidates.any(axis=1)] = True
    log_likelihoods = np.log(
        (1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / _FEATURES
    )
    return LanguageModel(languages, log_likelihoods.astype(np.float32), candidates)


def with_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 60
) -> DataFrame:
    """Add monolingual `spans`, the language with the most letters (`lang_pred`) and its `score`.

    Span offsets are in code points, end exclusive. The score is the predicted language's share of
    the letters, weighted by its probability in each span. Only `text` is read. Null text or text
    without letters is labelled `und` with score 0 and no spans, as is every text if the model has
    no languages. Ties are broken by language name. Existing columns with the output names are
    overwritten. Empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    slice_bytes = _SCORES_PER_SLICE // max(len(model.languages), 4)
    kernel = partial(_predict_languages, broadcast_model, switch_penalty)
    prediction = map_texts(
        make_valid_utf8(text_or_empty()), kernel, _PREDICTION_SCHEMA, slice_bytes
    )
    temp_col = unique_column_name(docs, "labels")
    output_cols = {
        column: col(temp_col)[column] for column in ("lang_pred", "score", "spans")
    }
    return docs.withColumn(temp_col, prediction).withColumns(output_cols).drop(temp_col)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label per row of `scores`, for concatenated sequences of given lengths.

    All sequences are decoded as one batch. Rows are reordered time-major, longest sequence first,
    so that each time step operates on one contiguous block.
    """
    seq_indices, steps = expand_group_indices(lengths)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = np.bincount(steps)
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = step_offsets[steps] + length_ranks[seq_indices]
    blocks = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist())
    )

    # Score of the best path ending in each label, relative to the best path at that step.
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores - scores.max(axis=1, keepdims=True)
    for prev_start, start, size in blocks:
        block = path_scores[start : start + size]
        block += np.maximum(path_scores[prev_start : prev_start + size], -penalty)
        block -= block.max(axis=1, keepdims=True)

    labels = path_scores.argmax(axis=1)
    no_switch = path_scores >= -penalty
    rows = np.arange(len(scores))
    for prev_start, start, size in reversed(blocks):
        prev_block = slice(prev_start, prev_start + size)
        next_labels = labels[start : start + size]
        np.copyto(
            labels[prev_block],
            next_labels,
            where=no_switch[rows[prev_block], next_labels],
        )
    return labels[packed_indices]


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and script IDs, with a separator around each text.

    Non-letters get code 0 and script 0.
    """
    codes = to_code_points(" ".join(["", *pc.utf8_lower(texts).to_pylist(), ""]))
    alphabet = build_character_table(codes)
    script_lookup = np.full(len(alphabet), _SCRIPT_CODES - 1, np.uint8)
    for script, blocks in enumerate(SCRIPTS.values(), start=1):
        for first, last in blocks:
            script_lookup[first : last + 1] = script
    scripts = (script_lookup * np.strings.isalpha(alphabet)).take(codes)
    return codes * (scripts > 0), scripts


def _hash_ngrams(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield unigram, bigram and trigram hashes for all positions except the first and last."""
    hashes = np.uint32(0)
    for shifted_codes in (codes[1:-1], codes[:-2], codes[2:]):
        hashes = ((hashes ^ (hashes >> 15)) + shifted_codes + 1) * _HASH_MULTIPLIER
        yield hashes >> (32 - _FEATURE_BITS)


def _count_features(batches: Batches) -> Batches:
    for lang, slices in group_by_language(batches):
        counts = np.zeros(_FEATURES + _SCRIPT_CODES, np.int64)
        for codes, scripts in map(_encode_letters, slices):
            is_letter = scripts > 0
            counts[_FEATURES:] += np.bincount(
                scripts[is_letter], minlength=_SCRIPT_CODES
            )
            for ngrams in _hash_ngrams(codes):
                counts[:_FEATURES] += np.bincount(
                    ngrams[is_letter[1:-1]], minlength=_FEATURES
                )
        seen = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(lang, len(seen)),
            "feature": seen,
            "count": counts[seen],
        }
        yield pa.record_batch(columns)


def _score_words(
    model: LanguageModel, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each word's log-likelihood per language, one block of characters at a time."""
    scores = np.zeros((len(starts), len(model.languages)), np.float32)
    step = _SCORES_PER_STEP // len(model.languages)
    for offset in range(1, len(codes) - 1, step):
        block = codes[offset - 1 : offset + step + 1]
        char_scores = sum(
            model.likelihoods.take(ngrams, axis=0) for ngrams in _hash_ngrams(block)
        )
        char_scores[block[1:-1] == 0] = 0
        words = slice(
            np.searchsorted(ends, offset, "right"),
            np.searchsorted(starts, offset + step),
        )
        scores[words] += np.add.reduceat(
            char_scores, np.maximum(starts[words] - offset, 0)
        )
    return scores


def _predict_languages(
    shared: Broadcast, penalty: float, texts: pa.Array
) -> pa.StructArray:
    model = LanguageModel(*shared.value)
    langs = pa.array([*model.languages, UNDETERMINED])
    codes, scripts = _encode_letters(texts)
    boundaries = np.flatnonzero(mark_run_starts(scripts))
    is_word = (scripts[boundaries[:-1]] > 0) & bool(model.languages)
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1

    letter_counts, weighted_counts = np.zeros((2, len(texts), len(langs)))
    first_words = labels = np.empty(0, np.int64)
    if len(starts):
        word_scores = _score_words(model, codes, starts, ends)
        word_scores[~model.candidates[scripts[starts]]] = _EXCLUDED_SCORE
        path = viterbi_decode(
            word_scores, np.bincount(text_indices, minlength=len(texts)), penalty
        )
        first_words = np.flatnonzero(
            mark_run_starts(path) | mark_run_starts(text_indices)
        )
        labels = path[first_words]
        span_scores = np.add.reduceat(word_scores, first_words, dtype=np.float64)
        label_scores = span_scores[np.arange(len(first_words)), labels]
        posteriors = np.exp(label_scores - np.logaddexp.reduce(span_scores, axis=1))
        span_sizes = np.add.reduceat(ends - starts, first_words)
        np.add.at(letter_counts, (text_indices[first_words], labels), span_sizes)
        np.add.at(
            weighted_counts,
            (text_indices[first_words], labels),
            span_sizes * posteriors,
        )

    total_letters = letter_counts.sum(axis=1)
    predicted = np.where(
        total_letters > 0, letter_counts.argmax(axis=1), len(model.languages)
    )
    score = weighted_counts[np.arange(len(texts)), predicted] / np.maximum(
        total_letters, 1
    )
    last_words = np.append(first_words, len(starts))[1:] - 1
    text_starts = text_offsets[text_indices[first_words]]
    fields = [
        langs.take(labels),
        starts[first_words] - text_starts,
        ends[last_words] - text_starts,
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    offsets = lengths_to_offsets(
        np.bincount(text_indices[first_words], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [
            langs.take(predicted),
            pa.array(score.clip(0, 1)),
            pa.ListArray.from_arrays(offsets, spans),
        ],
        ["lang_pred", "score", "spans"],
    )
