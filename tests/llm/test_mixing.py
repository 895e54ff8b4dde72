"""Tests for source mixing: target sizes, sampling rates and resampled output."""

from collections import Counter

import pytest

from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import plain
from tests.llm.corpora import documents, with_conflicting_columns
from tickerloom.llm import mixing


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "Ｚ", "𝔸", None]
    rows = [
        (None, text, None, source)
        for source in sources
        for text in ("two\twords", "", None)
    ]
    weighted_df = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(documents(spark, rows)), (3, 1, 2)
    )
    assert_same_rows(weighted_df, zip(sources, [2] * 6, [3.0, 1.0, 2.0] * 2))


@pytest.mark.parametrize("volume", [0.1, 1.5, 1.95, 3.0])
def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark, volume):
    sizes = {"a": 10, "b": 1_000, "c": 300, "d": 0, None: 520}
    weights = dict(zip(sizes, [3, 1, 2, 3, 1]))
    rows = [(source, size, weights[source]) for source, size in sizes.items()]
    sources = spark.createDataFrame(
        rows, "source STRING, source_size BIGINT, weight INT"
    )
    targets = plain.compute_mix_targets(sizes, weights, volume, 2)
    expected = [(source, float(target)) for source, target in targets.items()]
    assert_same_rows(
        mixing.plan_mix(sources, volume).select("source", "target"), expected
    )


def test_resampling_matches_rates_regardless_of_join_strategy(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rates = {"hot": 1.25, None: 0.5, "whole": 2.0}
    rows = [
        (n, "text", None, source)
        for n in range(2_000)
        for source in [*rates, "unplanned"]
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + [(None, None, None, "whole")] * 2)
    )
    plan = spark.createDataFrame(rates.items(), "source STRING, rate DOUBLE")
    mixed_df = mixing.resample_documents(docs, plan)
    shuffled_df = mixing.resample_documents(
        docs.repartition(5), plan, broadcast_bytes=0
    )
    assert mixed_df.columns == docs.columns and "Broadcast" not in get_physical_plan(
        shuffled_df
    )
    assert_same_rows(shuffled_df, mixed_df)

    repeat_counts = Counter(collect_rows(mixed_df.select("source", "doc_id")))
    for source, rate in rates.items():
        source_counts = [repeat_counts[source, n] for n in range(2_000)]
        assert set(source_counts) <= {int(rate), int(rate) + (rate % 1 > 0)}
        assert sum(source_counts) == pytest.approx(2_000 * rate, abs=80)
    assert repeat_counts["whole", None] == 4 and repeat_counts["unplanned", 0] == 0
    counts_df = mixing.with_repeat_counts(docs, plan).dropna(subset="doc_id")
    assert all(
        repeat_counts[row[:2]] == row[2]
        for row in collect_rows(counts_df["source", "doc_id", "copies"])
    )
    assert (
        Counter(
            collect_rows(
                mixing.resample_documents(docs, plan, seed=1).select("source", "doc_id")
            )
        )
        != repeat_counts
    )
