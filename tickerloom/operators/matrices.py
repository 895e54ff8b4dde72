"""Dense date-by-ticker and date-by-sector matrices of returns."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tickerloom.operators.keyed import with_row_number, union_by_name

SEGMENT_WIDTH = 4_096
NO_SECTOR = "(no sector)"
EMPTY_SECTOR = "(empty)"


def ticker_labels(returns: DataFrame) -> DataFrame:
    """Assign each ticker its 1-based column `position` in the matrix."""
    return with_row_number(returns.select("ticker").distinct(), ["ticker"], "position")


def build_ticker_segments(
    returns: DataFrame, labels: DataFrame, width: int = SEGMENT_WIDTH
) -> DataFrame:
    """Build the ticker matrix with each date's row split into segments of at most `width` returns.

    Use this format for storage: array and group sizes stay bounded as the ticker count grows.
    """
    ticker_positions = labels.select(
        "ticker",
        floor((col("position") - 1) / width).alias("segment"),
        ((col("position") - 1) % width).cast("int").alias("offset"),
    )
    cells = returns.join(ticker_positions, "ticker").select(
        "date", "segment", "offset", col("daily_return").cast("double").alias("value")
    )
    # A NULL sentinel just past each segment's end ensures it exists at full width on every date.
    sentinels = ticker_positions.groupBy("segment").agg(
        (F.max("offset") + 1).alias("offset")
    )
    return (
        union_by_name(cells, _replicate_per_date(sentinels, returns))
        .groupBy("date", "segment")
        .agg(
            sort_array(collect_list(struct("offset", "value"))).alias("cells"),
            F.max("offset").alias("width"),
        )
        .select(
            "date",
            "segment",
            F.slice(_to_dense_array(col("cells")), 1, "width").alias("returns"),
        )
    )


def concat_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each date's segments into a single array with one 8-byte element per ticker."""
    sorted_segments = sort_array(collect_list(struct("segment", "returns")))
    return segments.groupBy("date").agg(
        flatten(sorted_segments["returns"]).alias("daily_returns")
    )


def sector_cells(sector_returns: DataFrame) -> DataFrame:
    """Densify daily sector returns to every date and sector; added rows have `stock_count` 0."""
    grid = _replicate_per_date(
        sector_returns.select("sector").distinct(), sector_returns
    )
    return (
        union_by_name(sector_returns, grid)
        .groupBy("date", "sector")
        .agg(
            zeroifnull(F.max("stock_count")).alias("stock_count"),
            F.max("avg_return").alias("avg_return"),
        )
    )


def pivot_sectors(sector_returns: DataFrame) -> DataFrame:
    """Pivot returns to one row per date and one column per sector, with the null sector last."""
    distinct_sectors = (
        sector_returns.select("sector").distinct().orderBy(asc_nulls_last("sector"))
    )
    sectors = [sector for (sector,) in distinct_sectors.collect()]
    pivoted = (
        sector_returns.groupBy("date").pivot("sector", sectors).agg(F.max("avg_return"))
    )
    labels = (
        NO_SECTOR if sector is None else sector or EMPTY_SECTOR for sector in sectors
    )
    return pivoted.toDF(*_deduplicate_column_names(["date", *labels]))


def _replicate_per_date(df: DataFrame, date_source: DataFrame) -> DataFrame:
    """Replicate each row for every distinct date in `date_source`.

    The dates are collected into one array, whose size is bounded by the number of calendar days.
    """
    dates = date_source.agg(collect_set("date")).scalar()
    return df.withColumn("date", dates).withColumn("date", explode("date"))


def _to_dense_array(cells: Column) -> Column:
    """Convert sorted (offset, value) cells to a dense array with NULL at missing offsets."""

    def pad_cell(cell: Column, index: Column) -> Column:
        gap_size = (
            cell["offset"] - coalesce(get(cells, index - 1)["offset"], lit(-1)) - 1
        )
        padding = array_repeat(lit(None).cast("double"), gap_size)
        return when(gap_size >= 0, array_append(padding, cell["value"])).otherwise(
            padding
        )

    return flatten(transform(cells, pad_cell))


def _deduplicate_column_names(names: Iterable[str]) -> Iterator[str]:
    """Add a numeric suffix to duplicate column names, ignoring case as Spark does."""
    seen = set()
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen.add(candidate.casefold())
        yield candidate
