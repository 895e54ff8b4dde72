"""Tests for language spans on synthetic languages, and for Viterbi against exhaustive search."""

from itertools import product

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickerloom.llm.language_id import (
    SCRIPTS,
    viterbi_decode,
    train_language_model,
    with_languages,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_text(n, 200, lang), lang)
        for n in range(4)
        for lang in SYLLABLES
    ]
    rows += [(1, generate_text(0, 50), None), (2, None, "aa"), (3, "12 + 3", "digits")]
    return train_language_model(with_conflicting_columns(documents(spark, rows)))


def test_candidate_languages_are_restricted_by_script(model):
    candidates = dict(zip(SCRIPTS, model.candidates[1:].tolist()))
    assert model.languages == ["aa", "bb", "cc"]
    assert candidates["Latin"] == [True, True, False]
    assert candidates["Cyrillic"] == [False, False, True]
    assert candidates["Han"] == [True, True, True]


def test_segments_mixed_text_but_ignores_isolated_foreign_word(spark, model):
    parts = [
        ("aa", generate_text(7, 12)),
        ("bb", generate_text(7, 40, "bb").upper()),
        ("cc", "да"),
    ]
    mixed_text = "😀 " + " ".join(text for _, text in parts)
    foreign_word_text = f"{generate_text(8, 20)} zug {generate_text(9, 20)}"
    labelled_df = with_languages(
        documents(spark, [(0, mixed_text), (1, foreign_word_text)]), model
    )
    first, second = sorted(
        collect_rows(labelled_df.select("doc_id", "lang_pred", "score", "spans"))
    )
    spans = [
        (span["lang"], mixed_text[span["start"] : span["end"]]) for span in first[3]
    ]
    assert spans == [(lang, text.rstrip(".")) for lang, text in parts]
    letter_counts = [sum(map(str.isalpha, text)) for _, text in parts]
    assert first[1:3] == ("bb", pytest.approx(letter_counts[1] / sum(letter_counts)))
    assert second[1:3] == ("aa", pytest.approx(1)) and len(second[3]) == 1


def test_labels_edge_case_rows(spark, model):
    long_text = generate_text(5, 60_000, "bb")
    rows = [
        (1, None),
        (1, ""),
        (None, "12 + 3 ²"),
        (2, long_text, "aa"),
        (2, long_text),
        (3, "ka" * 300_000),
    ]
    labelled_df = with_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    expected = [("und", 0.0)] * 3 + [("bb", 1.0), ("bb", 1.0), ("aa", 1.0)]
    assert_same_rows(labelled_df.select("lang_pred", "score"), expected, tolerance=1e-6)
    assert "labels" in labelled_df.columns


def test_language_is_undetermined_without_training_data(spark):
    docs = documents(spark, [(1, "some words")])
    labelled_df = with_languages(docs, train_language_model(docs))
    assert collect_rows(labelled_df.select("lang_pred", "score", "spans")) == [
        ("und", 0, [])
    ]


@pytest.mark.parametrize("penalty", [0, 1.5, 100])
def test_viterbi_finds_optimal_path(penalty):
    def score_path(scores, path):
        return scores[range(len(path)), path].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )

    lengths = np.array([3, 0, 6, 1, 6, 5, 2])
    scores = np.random.default_rng(0).normal(0, 2, (lengths.sum(), 3))
    boundaries = np.cumsum(lengths[lengths > 0])[:-1]
    for doc_scores, path in zip(
        np.split(scores, boundaries),
        np.split(viterbi_decode(scores, lengths, penalty), boundaries),
    ):
        best_score = max(
            score_path(doc_scores, candidate)
            for candidate in product(range(3), repeat=len(doc_scores))
        )
        assert score_path(doc_scores, path) == pytest.approx(best_score)
