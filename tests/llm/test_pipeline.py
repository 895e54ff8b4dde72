"""Stage-by-stage tests of the corpus pipeline on synthetic documents with injected defects."""

from collections import Counter

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.llm.test_packing import assert_valid_layout
from tickerloom.llm.corpus import DOCUMENT_COLUMNS
from tickerloom.session import RECOMMENDED_SETTINGS
from tickerloom.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path, settings):
    clean = [
        (n, generate_text(n, 150), "aa", ["a", "b", "b", None][n % 4], None)
        for n in range(10, 50)
    ]
    clean += [
        (None, generate_text("no id", 150), None, "a", 5),
        (60, generate_text("long", 9_000), "aa", "c", 5),
    ]
    near_duplicates = [(61, f"{clean[-1][1]} more", "aa", "c", 5)]
    duplicates = [(1, *clean[0][1:]), clean[1]]
    low_quality = [
        (70, text, "aa", "a", 0)
        for text in [*EDGE_CASE_TEXTS, generate_text(0, 150).upper(), "ka " * 99]
    ]
    rows = clean + near_duplicates + duplicates + low_quality

    docs, outputs = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, with_conflicting_columns(docs), str(tmp_path)))
        outputs.append(collect_rows(docs))
    filtered, exact_deduped, near_deduped, mixed, layout = outputs
    assert_same_rows(filtered, clean + near_duplicates + duplicates)
    assert_same_rows(exact_deduped, clean + near_duplicates)
    assert_same_rows(near_deduped, clean)
    assert set(mixed) <= set(clean) and set(Counter(mixed).values()) == {1, 2}
    assert_valid_layout(layout, [row[:2] for row in mixed])

    # The CLI reconfigures the shared session; register its settings so the fixture restores them.
    settings(RECOMMENDED_SETTINGS)
    output_dir = str(tmp_path / "sequences")
    lengths = Counter()
    corpus_pipeline.main(
        ["--tables", write_documents(tmp_path, rows), "--output", output_dir]
    )
    for _, _, length, _, _, sequence_id, _ in layout:
        lengths[sequence_id] += length
    assert_same_rows(
        spark.read.parquet(output_dir).select("sequence_id", "length"), lengths.items()
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert collect_rows(corpus_pipeline.run(spark, empty_corpus_dir)) == []
