"""Build training sequences from raw documents: filter, deduplicate (exact and near), mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return only the columns of `documents`. Null, empty and duplicate values are handled
as documented by each operator, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm import exact_dedup, mixing, quality, queries, simhash
from tickerloom.llm.corpus import DOCUMENT_COLUMNS, read_documents
from tickerloom.session import build_session
from tickerloom.storage.scratch import releasing_shuffles, spooled, materialize

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or match none of the corpus's language profiles."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return quality.drop_low_quality(docs, quality.fit_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash cluster."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. Upsampled rows keep their original ID."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.resample_documents(
        docs, queries.build_mix_plan(mixing.compute_source_sizes(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequence packing layout for the tokens of all rows, including duplicates."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = tuple(STAGES)
) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each result to shared storage.

    Intermediate results are cleaned up before returning.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = stages
    with releasing_shuffles(spark), ExitStack() as stack:
        for _, stage in intermediate_stages:
            docs = stack.enter_context(spooled(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded training sequences instead of the packing layout."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    args = parser.parse_args(argv)
    stages = [
        *STAGES[:-1],
        ("sequences", lambda _, docs, __: queries.build_training_sequences(docs)),
    ]
    run(build_session("corpus pipeline"), args.tables, stages).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
