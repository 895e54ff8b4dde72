"""Tests for substring and suffix-array dedup against brute force on repetitive synthetic texts."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickerloom.llm.corpus import read_documents
from tickerloom.llm.minimisers import compute_minimiser_runs
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    build_suffix_array,
)


def make_repetitive_rows():
    """Build rows with small-alphabet and periodic texts, and a passage shared by a third of them."""
    rng = random.Random(1)
    passage = generate_text("shared", 20)
    texts = [
        "".join(rng.choices(["a ", "b ", "é\n"], k=rng.randrange(150)))
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 9)}" for n in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "q " * 900,
        "u v w " * 300,
        f"{generate_text('twice', 15)} " * 2,
        passage,
    ]
    rng.shuffle(texts)
    return list(zip([None, *rng.sample(range(-99, 999), len(texts) - 1)], texts))


def collect_dedup_results(result):
    rows = collect_rows(result)
    spans = [[(span["start"], span["end"]) for span in row[3]] for row in rows]
    assert [row[2] for row in rows] == [
        sum(end - start for start, end in doc_spans) for doc_spans in spans
    ]
    return [(row[0], row[1], row[4], doc_spans) for row, doc_spans in zip(rows, spans)]


@pytest.mark.parametrize("runs_per_bucket", [1_024, 3])
def test_removes_passages_found_in_document_with_smaller_id(spark, runs_per_bucket):
    rows = make_repetitive_rows()
    rows += [*rows[:9], (rows[3][0], rows[4][1]), (None, rows[5][1])]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (doc_id, num_words, " ".join(remaining), spans)
        for doc_id, num_words, remaining, spans in plain.reference_substring_dedup(
            rows, 8
        )
    ]
    assert_same_rows(
        collect_dedup_results(remove_repeated_passages(docs, 8, runs_per_bucket)),
        expected,
    )


@pytest.mark.parametrize("runs_per_bucket", [1_024, 3])
@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_repeated_bytes_and_counts_duplicate_rows_once(
    spark, keep_first, runs_per_bucket
):
    rows = make_repetitive_rows()
    docs = with_conflicting_columns(documents(spark, rows * 2))
    result = remove_repeated_bytes(docs, 21, keep_first, runs_per_bucket)
    assert_same_rows(
        collect_dedup_results(result),
        list(plain.reference_suffix_dedup(rows, 21, keep_first)) * 2,
    )


def test_keeps_first_occurrence_and_matches_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, "..abc"), (2, "def,,"), (3, "abcdef-abcdef"), (4, "+abcdef")]
    )
    deduped_df = remove_repeated_bytes(docs, 6).select("doc_id", "kept")
    assert_same_rows(
        deduped_df, [(1, b"..abc"), (2, b"def,,"), (3, b"abcdef-"), (4, b"+")]
    )


def test_texts_are_shuffled_once(spark, odd_corpus_dir, request):
    request.getfixturevalue("settings")({"spark.sql.autoBroadcastJoinThreshold": -1})
    result = remove_repeated_passages(read_documents(spark, odd_corpus_dir))
    result.collect()
    assert "ReusedExchange [doc_id" in get_physical_plan(result)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("ab", min_size=6, max_size=60), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, min_length):
    starts = np.arange(len(text) - 5)
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text.encode(), np.uint8), starts, 6
    )
    lengths, sources = longest_previous_factors(suffix_array, lcp, min_length)
    for pos in starts:
        match_lengths = [
            len(os.path.commonprefix([text[pos : pos + 6], text[prev:]]))
            for prev in range(pos)
        ]
        longest = max(match_lengths, default=0)
        assert lengths[pos] == (longest if longest >= min_length else 0)
        assert (
            match_lengths[sources[pos]] == longest
            if lengths[pos]
            else sources[pos] == -1
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2), min_size=8, max_size=80))
def test_minimiser_runs_cover_each_window_once_and_detect_all_repeats(units):
    runs = compute_minimiser_runs(np.array(units, np.uint64), window=8, anchor=3)
    starts, counts, minimisers, weights = runs.T
    assert (
        starts.tolist() == [0, *np.cumsum(counts)[:-1]]
        and counts.sum() == len(units) - 7
    )
    seen = {}
    for pos, minimiser in enumerate(np.repeat(minimisers, counts)):
        window = tuple(units[pos : pos + 8])
        if window in seen:
            assert (
                seen[window] == minimiser and weights[minimisers == minimiser].sum() > 1
            )
        seen[window] = minimiser
