"""Tests for exact and near-duplicate removal: grouping, row retention and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickerloom.llm import exact_dedup, simhash

# Texts share lengths and prefixes to exercise each step of candidate refinement.
SHARED_PREFIX_ROWS = [
    (1, "same head, tail A"),
    (2, "same head, tail B"),
    (3, "same head, tail A"),
    (3, "same head, tail A"),
    (None, "same head, tail A"),
    (4, "else head, tail A"),
    (5, "a length of its own"),
    (6, None),
    (7, ""),
    (None, "no id"),
    (None, "no id"),
]


def test_candidate_groups_require_matching_length_and_prefix(spark):
    candidates = exact_dedup.find_candidate_groups(
        documents(spark, SHARED_PREFIX_ROWS), prefix_chars=4
    )
    assert_same_rows(candidates.select("length", "rows"), [(17, 5), (0, 2), (5, 2)])


@pytest.mark.parametrize("bits", [exact_dedup.BITMAP_BITS, 1])
def test_exact_dedup_keeps_one_row_per_text_even_with_saturated_bitmap(spark, bits):
    docs = with_conflicting_columns(documents(spark, SHARED_PREFIX_ROWS))
    retained = [(2, 2, 1), (3, 3, 4), (4, 4, 1), (5, 5, 1), (7, 7, 2), (None, None, 2)]
    dropped = [(1, 3, 4), (3, 3, 4), (None, 3, 4), (6, 7, 2), (None, None, 2)]
    assert_same_rows(
        exact_dedup.find_duplicate_groups(docs, prefix_chars=4, bits=bits),
        [(*row, True) for row in retained] + [(*row, False) for row in dropped],
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs, 4, bits)
    assert deduped_df.columns == docs.columns
    extras = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        deduped_df.select("doc_id", *CONFLICTING_COLUMN_NAMES),
        [(n, *extras) for n, *_ in retained],
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "A  B", "a b c d", "a b c d e", "Ä ä"]
    fingerprints = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint()
    )
    unsigned = [(doc_id, value % 2**64) for doc_id, value in collect_rows(fingerprints)]
    assert_same_rows(unsigned, enumerate(map(plain.simhash, texts)))


def make_fingerprint_df(spark, values):
    signed = np.array(values, np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"fingerprint": signed}))


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("segment_bits", [2, 8])
def test_embedding_encodes_popcount_of_each_segment(spark, segment_bits):
    rng = random.Random(0)
    fingerprints = make_fingerprint_df(
        spark, [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))]
    )
    embedding = simhash.segment_popcounts(col("fingerprint"), segment_bits)
    for value, embedded in collect_rows(
        fingerprints.withColumn("embedding", embedding)
    ):
        for shift in range(0, 64, segment_bits):
            popcount = ((value >> shift) % 2**segment_bits).bit_count()
            assert (embedded >> shift) % 2**segment_bits == 2**popcount - 1


def test_grid_resolution_increases_with_corpus_size():
    layouts = [
        simhash.Grids().widened_for(num_points, 4)
        for num_points in (0, 10**8, 10**9, 10**11)
    ]
    assert [layout.groups_per_grid for layout in layouts] == [3, 3, 4, 6]


@pytest.mark.parametrize(
    "grids",
    [
        simhash.Grids(),
        simhash.Grids(groups_per_grid=6),
        simhash.Grids(8, 1, points_per_block=16),
    ],
)
def test_near_duplicate_edges_form_expected_connected_components(spark, grids):
    rng = random.Random(2)
    values = [
        0,
        2**64 - 1,
        *(flip_random_bits(rng, 2**63, rng.randrange(6)) for _ in range(150)),
    ]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for num_bits in (4, 5, 4, 1, 0):
            values.append(flip_random_bits(rng, values[-1], num_bits))
    edges = collect_rows(
        simhash.find_near_duplicate_edges(
            make_fingerprint_df(spark, values), grids=grids
        )
    )
    components = {value: frozenset([value]) for value in values}
    for a, b in {(a % 2**64, b % 2**64) for a, b in edges}:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    assert set(components.values()) == plain.find_connected_components(values, 4)


def test_near_dedup_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 2_000)
    other_text = generate_text(2, 80)
    null_id_text = generate_text(3, 80)
    rows = [
        (5, long_text),
        (4, f"{long_text} more"),
        (4, f"{long_text} more"),
        (None, long_text.upper()),
        (4, other_text),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (9, None), (8, " ")]
    docs = with_conflicting_columns(documents(spark, rows))
    clusters = simhash.cluster_near_duplicates(docs).drop("fingerprint")
    assert_same_rows(
        clusters, zip([row[0] for row in rows], [4] * 5 + [None, None, 8, 8])
    )
    expected_df = with_conflicting_columns(
        documents(spark, [rows[n] for n in (1, 4, 5, 8)])
    )
    assert_same_rows(simhash.drop_near_duplicates(docs), expected_df)


def test_duplicate_rows_are_pruned_before_text_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [(None, "again")] * 50 + [(1, generate_text(1, 30))])
    )
    plan = get_physical_plan(deduped_df)
    join_pos = plan.index("SortMergeJoin")
    shuffle_pos = plan.index("Exchange hashpartitioning(rank")
    assert join_pos < shuffle_pos < plan.index("row_number(), 1, Partial")
    assert_same_rows(deduped_df.select("doc_id"), [(None,), (1,)])
