"""Schema and reader for the documents table, plus column expressions shared by corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, xxhash64

from tickerloom.sources.tables import table_location

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_RANK = 2**63 - 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table from a folder of Parquet tables."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(
        table_location(folder, "documents")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def document_key_columns() -> dict[str, Column]:
    """Return the non-null columns of the composite key that identifies and orders documents.

    `rank` is the document ID, with null IDs sorted last. `text_hash` distinguishes different
    texts that share an ID.
    """
    return {
        "rank": coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK)),
        "text_hash": xxhash64(text_or_empty()),
    }
