"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are grouped by length, the groups with company by a hash of their first characters, and only
the groups that still have company by the SHA-256 of the whole text. The first two steps shuffle
a few numbers per row. Their survivors reach the scan as a bitmap of a fixed size, so no text is
shuffled to be hashed; a text that hits a survivor's bit by chance costs one hash and changes no
result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tickerloom.llm.corpus import text_or_empty
from tickerloom.operators.keyed import first_per_key
from tickerloom.operators.skew import unique_column_name, with_group_totals
from tickerloom.storage.scratch import materialize

PREFIX_CHARS = 64
# The broadcast bitmap has at most one row per 64 of its bits.
BITMAP_BITS = 1 << 28


def find_duplicate_groups(
    docs: DataFrame,
    *carried: Column,
    prefix_chars: int = PREFIX_CHARS,
    bits: int = BITMAP_BITS
) -> DataFrame:
    """Per row: `doc_id`, the `keep_id` of its text, `group_size`, `kept` and the `carried` values.

    Of identical texts the largest id stays. A null text equals the empty one. Exactly one row of
    each group is kept, even where ids are repeated or null; a null id stays only for want of
    another. Other columns are ignored, and an empty table gives an empty result.
    """
    marked, survives = _with_candidate_flag(docs, prefix_chars, bits)
    rows = materialize(
        marked.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            when(col(survives), _full_hash()).alias("digest"),
            struct("doc_id", *carried).alias("values"),
        )
    )
    claim = struct("doc_id", "row")
    totals = {"keeper": (F.max, claim), "group_size": (F.sum, lit(1))}
    grouped = with_group_totals(
        rows.filter(isnotnull("digest")), "digest", ["row"], totals
    )
    alone = rows.filter(isnull("digest")).withColumns(
        {"keeper": claim, "group_size": lit(1)}
    )
    carried_names = rows.schema["values"].dataType.names[1:]
    return grouped.unionByName(alone).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        *(col("values")[name].alias(name) for name in carried_names),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, bits: int = BITMAP_BITS
) -> DataFrame:
    """The rows that `copy_groups` keeps, with all their columns.

    Only the rows of surviving groups are shuffled, and of those one per text and input partition.
    """
    marked, survives = _with_candidate_flag(docs, prefix_chars, bits)
    digest = unique_column_name(marked, "digest")
    hashed = marked.filter(col(survives)).withColumn(digest, _full_hash())
    winners = first_per_key(hashed, [digest], [desc_nulls_last("doc_id")]).drop(digest)
    return marked.filter(~col(survives)).union(winners).drop(survives)


def find_candidate_groups(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """The pairs of `length` and `prefix` hash that two or more rows share, with those `rows`."""
    signatures = docs.select(*_signature(prefix_chars), monotonically_increasing_id())
    rows = materialize(signatures.toDF("length", "prefix", "row"))
    size = {"rows": (F.sum, lit(1))}
    has_company = col("rows") > 1
    same_length = with_group_totals(rows, "length", ["row"], size, has_company)
    same_prefix = same_length.groupBy("length", "prefix").agg(count("*").alias("rows"))
    return same_prefix.filter(has_company)


def _signature(prefix_chars: int) -> tuple[Column, Column]:
    text = text_or_empty()
    return octet_length(text), xxhash64(substring(text, 1, prefix_chars))


def _full_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _with_candidate_flag(
    docs: DataFrame, prefix_chars: int, bits: int
) -> tuple[DataFrame, str]:
    """The documents with a column that is true for all rows of surviving groups, and its name."""
    word, flags, survives = (
        unique_column_name(docs, name) for name in ("word", "flags", "survives")
    )
    index, flag = _bitmap_position(col("length"), col("prefix"), bits)
    survivors = find_candidate_groups(docs, prefix_chars)
    bitmap = materialize(
        survivors.groupBy(index.alias(word)).agg(bit_or(flag).alias(flags))
    )
    index, flag = _bitmap_position(*_signature(prefix_chars), bits)
    probed = docs.join(broadcast(bitmap), index == col(word), "left")
    is_set = coalesce(col(flags), lit(0)).bitwiseAND(flag) != 0
    return probed.withColumn(survives, is_set).drop(word, flags), survives


def _bitmap_position(
    length: Column, prefix: Column, bits: int
) -> tuple[Column, Column]:
    bit = pmod(xxhash64(length, prefix), lit(bits))
    flag = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
    return shiftright(bit, 6), flag
