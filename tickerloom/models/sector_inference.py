"""Infer each stock's sector from its returns, to impute missing sectors and flag suspect labels.

Uses a nearest-centroid classifier, so cost scales with tickers times sectors, not ticker pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc_nulls_last,
    posexplode,
    rint,
    transform,
)

from tickerloom.functions.numbers import clip_or_zero
from tickerloom.operators.correlation import LEAST_SHARED_DATES
from tickerloom.operators.keyed import first_per_key, union_by_name
from tickerloom.operators.packing import packed, varying_series
from tickerloom.operators.tiles import BLOCK_SIZE, Block, map_grid
from tickerloom.storage.scratch import checkpoint

# Returns are quantised to integers so that subtracting a stock from its sector's sum is exact.
_QUANTISATION_SCALE = 100
_MAX_QUANTISED_VALUE = 300


def infer_sectors(
    panel: DataFrame,
    min_returns: int = LEAST_SHARED_DATES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's stored sector and the sector with the most similar centroid.

    Each ticker is left out of its own sector's centroid to prevent label leakage.
    """
    mean_abs_return = avg(F.abs("daily_return")).cast("double").alias("usual_move")
    stocks = varying_series(
        panel, min_returns, F.max("sector").alias("sector"), mean_abs_return
    )
    quantised = col("points").withField("values", transform("points.values", _quantise))
    stocks = stocks.select("key", "sector", quantised.alias("points"))
    matches = map_grid(
        stocks,
        checkpoint(_compute_centroids(stocks)),
        _find_nearest_sector,
        "ticker STRING, sector STRING, predicted_sector STRING, similarity DOUBLE",
        block_size,
    )
    fallback_rows = stocks.select(col("key").alias("ticker"), "sector")
    similarity_order = [desc_nulls_last("similarity"), "predicted_sector"]
    best_matches = first_per_key(
        union_by_name(matches, fallback_rows), ["ticker"], similarity_order
    )
    return best_matches.drop("similarity")


def _quantise(move: Column) -> Column:
    quantised = rint(move / col("usual_move") * _QUANTISATION_SCALE)
    return clip_or_zero(quantised, _MAX_QUANTISED_VALUE)


def _compute_centroids(stocks: DataFrame) -> DataFrame:
    """Return the packed sum of each sector's stock series, with a flag for single-stock sectors."""
    value = col("points.values")[col("index")]
    is_first = col("index") == 0
    return (
        stocks.dropna(subset="sector")
        .select("sector", "points", posexplode("points.days").alias("index", "day"))
        .groupBy("sector", "day")
        .agg(F.sum(value).alias("total"), count_if(is_first).alias("stocks"))
        .groupBy(col("sector").alias("key"))
        .agg(packed(col("day"), col("total")), (F.sum("stocks") == 1).alias("single"))
    )


def _find_nearest_sector(stocks: Block, sectors: Block) -> pa.Table:
    """Find each stock's nearest centroid in the tile, by cosine similarity over the stock's dates."""
    stock_returns = np.nan_to_num(stocks.values)
    sector_sums = np.nan_to_num(sectors.values)
    is_member = (
        stocks.rows["sector"].to_numpy()[:, None] == sectors.rows["key"].to_numpy()
    )
    stock_sq_norms = (stock_returns * stock_returns).sum(axis=1, keepdims=True)
    dots = stock_returns @ sector_sums.T - is_member * stock_sq_norms
    sector_sq_norms = ~np.isnan(stocks.values) @ (
        sector_sums * sector_sums
    ).T - is_member * (2 * dots + stock_sq_norms)
    similarity = dots / np.sqrt(np.maximum(sector_sq_norms * stock_sq_norms, 1.0))
    similarity[is_member & sectors.rows["single"].to_numpy()] = -np.inf
    max_similarity = similarity.max(axis=1)
    columns = {
        "ticker": stocks.rows["key"],
        "sector": stocks.rows["sector"],
        "predicted_sector": sectors.rows["key"].take(similarity.argmax(axis=1)),
        "similarity": max_similarity,
    }
    return pa.table(columns).filter(np.isfinite(max_similarity))
