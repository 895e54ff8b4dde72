"""Tests for quality rules on labelled documents and synthetic low-quality text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickerloom.llm import quality, queries
from tickerloom.sources.tables import table_location


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang)
        for n in range(8)
        for lang in ("aa", "bb")
    ]
    rows += [
        (None, generate_text(0, 300).upper(), "aa"),
        (1, generate_text(0, 300, "cc"), "cc"),
        (2, None, None),
    ]
    return quality.fit_language_profiles(
        with_conflicting_columns(documents(spark, rows))
    )


def test_language_profiles_require_enough_documents_and_ignore_outliers(references):
    assert set(references) == {"aa", "bb"}
    assert references["aa"].classes[quality.CHARACTER_CLASSES.index("upper")] == 0
    assert sorted(references["aa"].words[:8]) == sorted(
        "ka lo mi ra tu ne so pa".split()
    )


def test_low_quality_exact_and_near_duplicates_do_not_dominate_profiles(spark):
    clean = [(n, generate_text(n, 200), "aa") for n in range(40)]
    rare_words = " ".join(
        word for word in generate_text("rare", 900).split() if len(word) > 7
    )
    duplicates = [(100, rare_words, "aa")] * 80
    near_duplicates = [
        (200 + n, f"{n} {generate_text('loud', 300).upper()} {n}", "aa")
        for n in range(150)
    ]
    docs = documents(spark, clean + duplicates + near_duplicates)
    filtered_df = quality.drop_low_quality(docs, quality.fit_language_profiles(docs))
    assert_same_rows(filtered_df, documents(spark, clean))


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    counts = np.array([[2, 2, 0], [0, 0, 5], [7, 0, 0]])
    distances = quality.jensen_shannon_distance(counts, np.array([0.5, 0.5, 0]))
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_counts_match_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    parts = ["a", "b", "#", "é<", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(300)),
    ]
    metrics_df = quality.with_quality_metrics(documents(spark, enumerate(texts)), {})
    expected = [
        (n, *plain.compute_quality_counts(text)) for n, text in enumerate(texts)
    ]
    assert_same_rows(
        metrics_df.select("doc_id", *quality.COUNT_COLUMNS, "base_failed"), expected
    )


def test_drops_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    clean = generate_text("new", 200)
    foreign = generate_text("new", 200, "cc")
    rare_words = " ".join(
        word for word in generate_text("new", 400).split() if len(word) > 7
    )
    valid_rows = [
        (1, clean, "aa"),
        (1, clean, "aa"),
        (None, clean, "bb"),
        (2, clean),
        (3, foreign, "cc"),
    ]
    low_quality = [
        clean.upper(),
        clean.replace(" ", "### "),
        rare_words,
        foreign,
        "a b c " * 50,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, valid_rows + [(9, text, "aa") for text in low_quality])
    )
    expected_df = with_conflicting_columns(documents(spark, valid_rows))
    assert_same_rows(quality.drop_low_quality(docs, references), expected_df)
    filtered_df = quality.with_quality_metrics(docs, references).filter("kept")
    assert_same_rows(
        filtered_df.select("doc_id", "measures"),
        expected_df.select("doc_id", "measures"),
    )


def test_distance_checks_skip_texts_below_length_threshold(spark, references):
    docs = documents(spark, [(1, " ".join(map(str, range(30))), "aa")])
    for threshold, expected_count in ((100, 1), (10, 0)):
        rules = quality.QualityRules(min_words=5, guard_chars=threshold)
        assert (
            quality.drop_low_quality(docs, references, rules).count() == expected_count
        )


def test_quality_filter_agrees_with_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(table_location(sample_dir, "labels"))
    metrics_df = queries.quality_rules(spark, sample_dir).join(labels, "doc_id")
    metrics_df = metrics_df.filter("NOT base_failed")
    pass_rates = dict(
        collect_rows(metrics_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2
