"""Top-N ticker rankings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
)


def build_leaderboards(
    df: DataFrame,
    scores: Mapping[str, Column],
    n: int,
    partition_by: Sequence[str] = (),
    label_column: str = "side",
) -> DataFrame:
    """Return the top `n` rows for each named score in each `partition_by` group.

    Adds the score's name as `label_column` and a 1-based `rank`. Null scores sort last and ties are
    broken by ascending ticker. All rankings are computed in one pass, and each task keeps only its
    local top `n` per ranking before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`).
    """
    score_structs = [
        struct(lit(name).alias(label_column), score.alias("_score"))
        for name, score in scores.items()
    ]
    window = Window.partitionBy(*partition_by, label_column).orderBy(
        desc_nulls_last("_score"), "ticker"
    )
    other_columns = [column for column in df.columns if column not in partition_by]
    return (
        df.select("*", inline(array(*score_structs)))
        .select(
            *partition_by,
            label_column,
            row_number().over(window).alias("rank"),
            *other_columns
        )
        .filter(col("rank") <= n)
    )


def highest(
    df: DataFrame, score: Column, n: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows by a single `score` in each `partition_by` group."""
    return build_leaderboards(df, {"highest": score}, n, partition_by, "_board").drop(
        "_board"
    )


def rank_top_and_bottom(
    df: DataFrame,
    column: str,
    n: int,
    labels: tuple[str, str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rank the top and bottom `n` rows by `column`, tagged with `labels`; a row can be in both."""
    top, bottom = labels
    return build_leaderboards(
        df, {top: col(column), bottom: -col(column)}, n, partition_by
    )
