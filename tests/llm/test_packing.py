"""Tests that chunking and sequence packing preserve all tokens and add little padding."""

import random
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickerloom.llm.cutting_stock import cutting_plan, solve_lp_relaxation
from tickerloom.llm.packing import assemble_sequences, pack
from tickerloom.llm.queries import TOKENIZER
from tickerloom.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path


def build_expected_chunks(rows, capacity, tokenizer=TOKENIZER):
    """Yield (document ID, start, length, document token count, token ID bytes) for each chunk."""
    encoder = Tokenizer.from_file(resolve_tokenizer_path(tokenizer))
    for doc_id, text in rows:
        token_ids = np.array(
            [*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def assert_valid_layout(layout, rows, capacity=4_096):
    """Assert that the layout places every token in exactly one chunk.

    Sequences must have no gaps and fit within `capacity`, and their count must be near-optimal.
    """
    layout, seq_lengths = collect_rows(layout), defaultdict(int)
    expected = [
        (*metadata, zlib.crc32(ids), total)
        for *metadata, total, ids in build_expected_chunks(rows, capacity)
    ]
    assert_same_rows([chunk[:5] for chunk in layout], expected)
    for _, _, length, _, _, sequence_id, offset in sorted(
        layout, key=lambda chunk: chunk[5:]
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    assert len(seq_lengths) <= 1.01 * sum(seq_lengths.values()) / capacity + 2


@pytest.mark.parametrize(
    ("tokenizer", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, tokenizer, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  ΟΔΟΣ e \u0301e\u0301 <|endoftext|>x 'll\n12,5",
        generate_text(0, 200),
    ]
    rng = random.Random(0)
    parts = [*"AbsÉİßǅ.,'!<|1 \u0301", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(3_000)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(tokenizer), 2, 16, by_word)
    assert_same_rows(chunks, build_expected_chunks(rows, 16, tokenizer))


def test_sequences_contain_chunks_and_are_padded_unless_length_is_power_of_two(spark):
    rows = [(n % 7 or None, generate_text(n % 9, n % 9 * 3)) for n in range(80)]
    chunks = tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 2, 48, by_word=True
    )
    extra_columns = dict.fromkeys(["rank", "size", "piece", "offset"], lit("extra"))
    packed_df = pack(chunks.withColumns(extra_columns), 48, length_classes=3)
    sequences = {
        row[0]: row[1:]
        for row in collect_rows(assemble_sequences(packed_df, 48, pad_id=7))
    }
    chunks = collect_rows(packed_df.select("ids", "sequence_id", "offset", "rank"))
    assert sorted(row[0] for row in chunks) == sorted(
        row[-1] for row in build_expected_chunks(rows, 48)
    )
    for ids, sequence_id, offset, extra in chunks:
        _, offsets, seq_bytes = sequences[sequence_id]
        assert (
            seq_bytes[4 * offset :].startswith(ids)
            and offset in offsets
            and extra == "extra"
        )
    for length, _, seq_bytes in sequences.values():
        padding = 0 if length.bit_count() == 1 else 48 - length
        assert np.frombuffer(seq_bytes, "<u4")[length:].tolist() == [7] * padding


@pytest.mark.parametrize("length", [0, 9, None])
def test_pack_rejects_invalid_chunk_length(spark, length):
    chunks = spark.createDataFrame(
        [(1, 0, length)], "doc_id BIGINT, start BIGINT, length BIGINT"
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(chunks, 8)


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing packs 4+4 and 3+3+3 and needs 7,000 bins; 4+3+3 wastes nothing.
    ((pattern, count),) = cutting_plan(np.array([3, 4]), np.array([12_000, 6_000]), 10)
    assert (pattern.tolist(), count) == ([2, 1], 6_000)


def test_lp_relaxation_reaches_known_optimum_on_textbook_instance():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    assert solve_lp_relaxation(sizes, demands, 100, gap=0)[1].sum() == pytest.approx(
        452.25, abs=0.02
    )


def test_cutting_plan_handles_full_histogram_after_fork(pytestconfig):
    program = """
import os, numpy as np
from tickerloom.llm.cutting_stock import cutting_plan
os.fork() or os._exit(0)
assert cutting_plan(np.arange(1, 513), np.full(512, 20), 512)
"""
    command = [sys.executable, "-c", program]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=60)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plans_meet_every_demand_exactly(histogram):
    sizes, demands = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = cutting_plan(sizes, demands, 40)
    assert all(0 < pattern @ sizes <= 40 for pattern, _ in plan)
    assert (sum(pattern * count for pattern, count in plan) == demands).all()
