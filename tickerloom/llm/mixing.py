"""Mix sources to target weights by repeating documents, in built-in functions only.

`source_sizes` counts each source's tokens, the caller adds a `weight`, `plan_mix` turns weights
into targets and repetition rates, and `mix` emits the documents. No text is shuffled unless the
sources are too many to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.llm.corpus import word_count
from tickerloom.operators.keyed import with_row_number
from tickerloom.operators.skew import (
    null_safe_join,
    salted_left_join,
    unique_column_name,
)
from tickerloom.storage.scratch import materialize

BROADCAST_BYTES = 16 << 20

_PLAN_ROW_BYTES = 64


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Each `source` with its `source_size`: the sum of `size`, by default the words of the text.

    The null source is a source of its own, and a null text or size counts as 0.
    """
    total = coalesce(F.sum(word_count() if size is None else size), lit(0))
    return materialize(docs.groupBy("source").agg(total.alias("source_size")))


def with_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Add a `weight`: the values of `cycle` in turn, over sources by code point with null last."""
    numbered = with_row_number(sources, [asc_nulls_last("source")], "place")
    weight = lit([float(value) for value in cycle])[(col("place") - 1) % len(cycle)]
    return numbered.withColumn("weight", weight).drop("place")


def plan_mix(
    sources: DataFrame, volume: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Per source: `source_size`, its `target` and the repetition `rate` that reaches the target.

    The sources share `volume` times their total size by `weight`. A target stops at `max_repeats`
    times its source's size, and the excess is shared again until no target is above. A source
    without size or positive weight gets nothing.
    """
    ceiling = col("source_size") * float(max_repeats)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    level, stopped = 0.0, -1
    while True:
        is_stopped = ceiling < weight * level
        totals = sources.agg(
            count_if(is_stopped).alias("stopped"),
            (
                F.sum("source_size") * volume
                - F.sum(when(is_stopped, ceiling).otherwise(0))
            ),
            F.sum(when(~is_stopped, weight)),
        ).first()
        now_stopped, open_volume, open_weight = totals
        if now_stopped <= stopped or not open_weight:
            break
        level = open_volume / open_weight
        stopped = now_stopped
    target = least(ceiling, weight * level)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_repeat_counts(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 42,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the plan's columns and `copies`, the number of times that the mix takes the row.

    That is the whole part of the rate, plus one with the probability of its fraction. The coin is
    a hash of seed, source and id, so reruns agree, and rows that share source and id (null or not)
    fare alike. A source that the plan lacks gets no copies. Input columns with the names of the
    added ones are replaced.
    """
    added = [name for name in plan.columns if name != "source"]
    rated = _join_plan(docs.drop(*added), plan, broadcast_bytes)
    return rated.withColumn("copies", _sample_repeat_count("rate", seed))


def resample_documents(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 42,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Each row, unchanged, as many times as `with_copies` says. No rows give no rows."""
    rate = unique_column_name(docs, "rate")
    copy = unique_column_name(docs, "copy")
    rated = _join_plan(
        docs, plan.select("source", col("rate").alias(rate)), broadcast_bytes
    )
    repeats = explode(
        array_repeat(lit(0), _sample_repeat_count(rate, seed).cast("int"))
    )
    return rated.withColumn(copy, repeats).drop(rate, copy)


def _join_plan(docs: DataFrame, plan: DataFrame, broadcast_bytes: int) -> DataFrame:
    row_bytes = coalesce(octet_length("source"), lit(0)) + _PLAN_ROW_BYTES
    if (plan.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return null_safe_join(docs, broadcast(plan), ["source"], "left")
    return salted_left_join(docs, plan, "source", ["doc_id"])


def _sample_repeat_count(rate_column: str, seed: int) -> Column:
    rate = coalesce(col(rate_column), lit(0.0))
    coin = shiftrightunsigned(xxhash64(lit(seed), "source", "doc_id"), 11) / float(
        2**53
    )
    return floor(rate) + (coin < rate - floor(rate)).cast("long")
