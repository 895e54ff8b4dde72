"""Filter documents by word count, repetition and divergence from reference language profiles.

A profile holds the relative frequencies of a language's character classes and most common words. A
document is rejected if its histograms are too far, in Jensen-Shannon distance, from every profile.
Fitting the profiles shuffles only counts, and scoring documents requires no shuffle.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    percentile,
    row_number,
    shiftright,
    sort_array,
    struct,
    try_divide,
)

from tickerloom.llm.batches import (
    Batches,
    group_by_language,
    build_character_table,
    to_code_points,
    map_texts,
    split_words,
)
from tickerloom.llm.corpus import text_or_empty
from tickerloom.operators.skew import null_safe_join, unique_column_name
from tickerloom.storage.scratch import spooled

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”„–—…、。，"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "punctuation",
    "digit",
    "upper",
    "letter",
    "other",
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DISTANCE_COLUMNS = ("char_distance", "word_distance")

# Profiles are sent to every task, so their number is checked against this limit.
MAX_LANGUAGES = 2_000

_REPEAT_WINDOW = 3
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{n} BIGINT" for n in COUNT_COLUMNS),
        *(f"{n} DOUBLE" for n in DISTANCE_COLUMNS),
    ]
)
_FOLD_COLUMNS = tuple(f"fold{i}" for i in range(5))
_FOLD_COUNTS_SCHEMA = ", ".join(f"{fold} BIGINT" for fold in _FOLD_COLUMNS)
_FEATURE_COUNTS_SCHEMA = f"lang STRING, word STRING, char_class BIGINT, permille BIGINT, {_FOLD_COUNTS_SCHEMA}"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated trigrams. The character and word distance checks apply only to texts that reach
    `guard_chars` and `guard_words` respectively, and their thresholds are widened by the sampling
    noise expected for a text of that length. A language gets a profile only if at least
    `reference_documents` of its documents reach `min_words`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.26
    guard_chars: int = 100
    guard_words: int = 50
    common_words: int = 24
    reference_documents: int = 5


class LanguageProfile(NamedTuple):
    """Relative frequencies of a language's character classes and common words.

    The last entry of `word_shares` covers all other words.
    """

    classes: np.ndarray
    words: list[str]
    word_shares: np.ndarray


LanguageProfiles = dict[str | None, LanguageProfile]


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> LanguageProfiles:
    """Fit a profile for each `lang` value, including null, from all documents with enough words.

    Documents are hashed by content into five folds, and each frequency is the median across the
    non-empty folds. Duplicates fall in the same fold, so even a large duplicate group cannot
    dominate the median. Within a fold, class frequencies are medians across documents and only
    alphabetic words can count as common, so profiles are also robust to a minority of junk.
    """
    texts = docs.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_features, rules.min_words), _FEATURE_COUNTS_SCHEMA
    )
    grouped = partial_counts.groupBy("lang", "word", "char_class", "permille")
    with spooled(
        grouped.agg(*(F.sum(fold).alias(fold) for fold in _FOLD_COLUMNS))
    ) as totals:
        class_freqs = _compute_class_frequencies(
            totals.dropna(subset="char_class"), rules.reference_documents
        )
        common_words = _find_common_words(
            totals.dropna(subset="word"), rules.common_words
        )
    references = {}
    for lang, freqs in class_freqs.items():
        word_freqs = common_words[lang]
        other_freq = max(1 - sum(word_freqs.values()), 0)
        references[lang] = LanguageProfile(
            freqs,
            [*word_freqs],
            _normalise_counts(np.array([*word_freqs.values(), other_freq])),
        )
    return references


def with_quality_metrics(
    docs: DataFrame, references: LanguageProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `DISTANCE_COLUMNS` and the `base_failed` and `kept` flags.

    Null and empty texts have zero counts and null distances, and fail the base rules. Distances are
    measured to the nearest profile, so an incorrect or null `lang` is tolerated. Documents in a
    language with no profile are checked against the base rules only. Each row is evaluated
    independently, regardless of its id. Existing columns with the same names are overwritten. Empty
    input returns an empty result.
    """
    temp_column = unique_column_name(docs, "measures")
    metrics = col(temp_column)
    new_columns = {
        column: metrics[column] for column in (*COUNT_COLUMNS, *DISTANCE_COLUMNS)
    }
    new_columns.update(
        base_failed=_fails_base_rules(metrics, rules),
        kept=_passes_quality_rules(metrics, references, rules),
    )
    return (
        docs.withColumn(temp_column, _quality_metrics(references))
        .withColumns(new_columns)
        .drop(temp_column)
    )


def drop_low_quality(
    docs: DataFrame, references: LanguageProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `with_quality_metrics` flags as `kept`, with their columns unchanged."""
    return docs.where(
        _passes_quality_rules(_quality_metrics(references), references, rules)
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) between each row's histogram and the reference distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = _normalise_counts(counts)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _compute_class_frequencies(
    totals: DataFrame, min_documents: int
) -> dict[str | None, np.ndarray]:
    """Return the character class frequencies of each language with at least `min_documents`."""
    medians = totals.groupBy("lang", "char_class").agg(
        array_compact(
            array(*(percentile("permille", 0.5, col(fold)) for fold in _FOLD_COLUMNS))
        ),
        sum(map(F.sum, _FOLD_COLUMNS)),
    )
    max_rows = MAX_LANGUAGES * len(CHARACTER_CLASSES)
    if len(rows := medians.limit(max_rows + 1).collect()) > max_rows:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    permilles = defaultdict(partial(np.zeros, len(CHARACTER_CLASSES)))
    for lang, class_index, fold_medians, num_documents in rows:
        if num_documents >= min_documents:
            permilles[lang][class_index] = np.median(fold_medians)
    return {lang: _normalise_counts(values) for lang, values in permilles.items()}


def _find_common_words(
    totals: DataFrame, top_n: int
) -> dict[str | None, dict[str, float]]:
    """Return each language's top words with their relative frequencies.

    Expects at most `MAX_LANGUAGES` languages.
    """
    fold_sizes = totals.groupBy("lang").agg(
        struct(*(F.sum(fold).alias(fold) for fold in _FOLD_COLUMNS)).alias("sizes"),
        sum((F.sum(fold) > 0).cast("int") for fold in _FOLD_COLUMNS).alias("folds"),
    )
    fold_freqs = array(*(try_divide(fold, f"sizes.{fold}") for fold in _FOLD_COLUMNS))
    median = sort_array(fold_freqs, asc=False)[shiftright("folds", 1)]
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("share"), "word"))
    ranked = (
        null_safe_join(totals, broadcast(fold_sizes), ["lang"])
        .withColumn("share", median)
        .where((col("word") != "") & (col("share") > 0))
        .select(rank.alias("place"), "lang", "word", "share")
        .where(col("place") <= top_n)
    )
    common_words = defaultdict(dict)
    for row in sorted(ranked.collect(), key=lambda row: row.place):
        common_words[row.lang][row.word] = row.share
    return common_words


def _quality_metrics(references: LanguageProfiles) -> Column:
    kernel = partial(_compute_metrics, list(references.values()))
    return map_texts(make_valid_utf8(text_or_empty()), kernel, _METRICS_SCHEMA)


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return (metrics.n_words < rules.min_words) | is_repetitive


def _passes_quality_rules(
    metrics: Column, references: LanguageProfiles, rules: QualityRules
) -> Column:
    def exceeds_threshold(distance: Column, threshold: float, num_bins: int) -> Column:
        sampling_noise = try_divide(
            lit((num_bins - 1) / (8 * math.log(2))), metrics.n_words
        )
        return coalesce(distance**2 > threshold**2 + sampling_noise, lit(False))

    is_char_outlier = exceeds_threshold(
        metrics.char_distance, rules.max_char_distance, len(CHARACTER_CLASSES)
    )
    is_word_outlier = exceeds_threshold(
        metrics.word_distance, rules.max_word_distance, rules.common_words + 1
    )
    is_outlier = (is_char_outlier & (metrics.word_chars >= rules.guard_chars)) | (
        is_word_outlier & (metrics.n_words >= rules.guard_words)
    )
    lang = col("lang").cast("string")
    is_comparable = lang.isNull() | lang.isin(
        [name for name in references if name is not None]
    )
    return ~_fails_base_rules(metrics, rules) & ~(is_comparable & is_outlier)


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _build_histograms(
    row_indices: np.ndarray, bins: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        row_indices * num_bins + bins, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points = to_code_points("".join(texts.to_pylist()))
    char_table = build_character_table(code_points)
    masks = [
        np.isin(char_table, list(chars))
        for chars in (WHITE_SPACE, SYMBOLS, PUNCTUATION)
    ]
    predicates = (np.strings.isdigit, np.strings.isupper, np.strings.isalpha)
    masks += [predicate(char_table) for predicate in predicates]
    class_lookup = np.select(masks, range(len(masks)), len(masks)).astype(np.uint8)
    row_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return _build_histograms(
        row_indices, class_lookup.take(code_points), len(texts), len(CHARACTER_CLASSES)
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and trim their punctuation. Non-alphabetic words become empty strings."""
    normalised = pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))
    return pc.if_else(pc.utf8_is_alpha(normalised), normalised, "")


def _assign_folds(
    words: pa.DictionaryArray, row_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Assign each text a fold by its word trigram MinHash, which near-duplicates usually share."""
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices
    ]
    trigram_hashes = hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:]
    within_text = row_indices[:-2] == row_indices[2:]
    min_hashes = np.full(num_rows, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, row_indices[2:][within_text], trigram_hashes[within_text])
    return (min_hashes % len(_FOLD_COLUMNS)).astype(np.int64)


def _count_features(min_words: int, batches: Batches) -> Batches:
    """Yield word counts and document counts by character class frequency, per language and fold."""
    num_classes = len(CHARACTER_CLASSES)
    for lang, slices in group_by_language(batches):
        for texts in slices:
            words, row_indices = split_words(texts)
            folds = _assign_folds(words, row_indices, len(texts))
            has_min_words = np.bincount(row_indices, minlength=len(texts)) >= max(
                min_words, 1
            )
            normalised = _normalise_words(words.dictionary).dictionary_encode()
            word_mask = has_min_words[row_indices]
            codes = normalised.indices.to_numpy()[words.indices.to_numpy()[word_mask]]
            unique_codes, counts = _count_by_fold(codes, folds[row_indices[word_mask]])
            yield _build_counts_batch(
                lang, counts, word=normalised.dictionary.take(unique_codes)
            )

            permilles = np.rint(
                1000 * _normalise_counts(_count_character_classes(texts)[has_min_words])
            ).astype(int)
            codes = permilles * num_classes + np.arange(num_classes)
            unique_codes, counts = _count_by_fold(
                codes.ravel(), np.repeat(folds[has_min_words], num_classes)
            )
            yield _build_counts_batch(
                lang,
                counts,
                char_class=unique_codes % num_classes,
                permille=unique_codes // num_classes,
            )


def _count_by_fold(
    codes: np.ndarray, folds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes and their counts per fold."""
    totals = np.bincount(codes)
    unique_codes = np.flatnonzero(totals)
    return (
        unique_codes,
        _build_histograms(codes, folds, len(totals), len(_FOLD_COLUMNS))[unique_codes],
    )


def _build_counts_batch(
    lang: pa.Scalar, counts: np.ndarray, **key: np.ndarray | pa.Array
) -> pa.RecordBatch:
    null_strings, null_ints = (
        pa.nulls(len(counts), dtype) for dtype in (pa.string(), pa.int64())
    )
    defaults = {"word": null_strings, "char_class": null_ints, "permille": null_ints}
    fold_counts = dict(zip(_FOLD_COLUMNS, counts.T))
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(counts)), **(defaults | key), **fold_counts}
    )


def _compute_metrics(
    references: list[LanguageProfile], texts: pa.Array
) -> pa.StructArray:
    num_rows = len(texts)
    words, row_indices = split_words(texts)
    codes = words.indices.to_numpy()
    class_counts = _count_character_classes(texts)
    n_words = np.bincount(row_indices, minlength=num_rows)
    counts = [
        n_words,
        class_counts.sum(axis=1) - class_counts[:, CHARACTER_CLASSES.index("space")],
        class_counts[:, CHARACTER_CLASSES.index("symbol")],
        _count_duplicate_lines(texts),
        np.bincount(
            row_indices[_repeated_window_mask(codes, row_indices)], minlength=num_rows
        ),
    ]
    normalised = _normalise_words(words.dictionary)
    min_distances = np.full((len(DISTANCE_COLUMNS), num_rows), np.inf)
    for reference in references:
        other_bin = len(reference.words)
        bins = (
            pc.index_in(normalised, pa.array(reference.words, normalised.type))
            .fill_null(other_bin)
            .to_numpy()
        )
        word_counts = _build_histograms(
            row_indices, bins[codes], num_rows, other_bin + 1
        )
        distances = (
            jensen_shannon_distance(class_counts, reference.classes),
            jensen_shannon_distance(word_counts, reference.word_shares),
        )
        min_distances = np.minimum(min_distances, distances)
    distance_arrays = [
        pa.array(values, mask=np.isinf(values) | (n_words == 0))
        for values in min_distances
    ]
    return pa.StructArray.from_arrays(
        [*map(pa.array, counts), *distance_arrays], [*COUNT_COLUMNS, *DISTANCE_COLUMNS]
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    row_indices = pc.list_parent_indices(lines_per_text).filter(non_blank).to_numpy()
    codes = lines.filter(non_blank).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(row_indices * len(codes) + codes).duplicated()
    return np.bincount(row_indices[is_duplicate], minlength=len(texts))


def _repeated_window_mask(codes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text."""
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(row_indices[:-last_offset] == row_indices[last_offset:])
    group_ids = row_indices[starts]
    for offset in range(_REPEAT_WINDOW):
        group_ids, _ = pd.factorize(group_ids * len(codes) + codes[starts + offset])
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
