"""Queries that run each corpus operator on the full `documents` table with production settings.

The results are audit tables, with counts and digests in place of the text the operators return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2, size

from tickerloom.llm import mixing, pii, quality, spans
from tickerloom.llm.corpus import read_documents, text_or_empty, word_count
from tickerloom.llm.exact_dedup import find_duplicate_groups
from tickerloom.llm.language_id import train_language_model, with_languages
from tickerloom.llm.packing import assemble_sequences, pack
from tickerloom.llm.secret_scan import STRONG_KINDS, find_secrets
from tickerloom.llm.simhash import cluster_near_duplicates
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.llm.suffix_dedup import remove_repeated_bytes
from tickerloom.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tickerloom.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_REPEATS = 2
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages found in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), window_words=50
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of duplicated 200-byte substrings."""
    deduplicated = remove_repeated_bytes(
        read_documents(spark, data_dir), 200, keep_first=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts per strong kind, and all spans."""
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)), STRONG_KINDS
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts per format, and all spans."""
    return _build_span_report(
        pii.find_pii(read_documents(spark, data_dir)), pii.FORMAT_KINDS
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 4,096-token training sequences."""
    return build_packing_layout(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    scored = quality.with_quality_metrics(docs, quality.fit_language_profiles(docs))
    return scored.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        *quality.DISTANCE_COLUMNS,
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source size, source target and contribution to the mix, in words."""
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mixing.with_repeat_counts(
        doc_sizes, build_mix_plan(mixing.compute_source_sizes(doc_sizes, col("size")))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text hash and the maximum id and size of its duplicate group."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return find_duplicate_groups(read_documents(spark, data_dir), digest)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = with_languages(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def build_mix_plan(sources: DataFrame) -> DataFrame:
    """Plan the production mix: 150% of the corpus size, with source weights cycling 3, 1, 2."""
    weighted = mixing.with_cyclic_weights(sources, SOURCE_WEIGHTS)
    return mixing.plan_mix(weighted, MIX_VOLUME, MAX_REPEATS)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents with production settings, replacing each chunk's token ids with a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    chunks = _tokenize_documents(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens"
    )
    return pack(chunks, SEQUENCE_TOKENS)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into padded token id sequences with production settings."""
    return assemble_sequences(
        pack(_tokenize_documents(docs), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(TOKENIZER),
        EOS_TOKEN_ID,
        SEQUENCE_TOKENS,
        by_word=True,
    )


def _build_span_report(detections: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    counts = (
        size(spans.filter_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(spans.listed(spans.filter_by_kind("spans", *base_kinds)), 256).alias(
        "base_sha256"
    )
    return detections.select(
        "doc_id", *counts, digest, spans.listed("spans").alias("spans")
    )
