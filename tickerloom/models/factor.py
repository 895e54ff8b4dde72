"""Compute the first principal component of returns: the return matrix's leading singular vector.

The matrix has one column per ticker but only one row per date, so the decomposition runs along the
date dimension. Each task multiplies its tickers by a narrow block of basis vectors, Spark sums the
partial products, and only that bounded-size sum is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from tickerloom.operators.correlation import LEAST_SHARED_DATES
from tickerloom.operators.packing import calendar_of, sliced, unpack, varying_series

BLOCK_WIDTH = 32

_SCHEMA = "ticker STRING, loading DOUBLE, explained_share DOUBLE"
_TOLERANCE = 1e-10


def compute_principal_factor(
    panel: DataFrame, min_returns: int = LEAST_SHARED_DATES
) -> DataFrame:
    """Return each ticker's loading on the first factor of standardised returns, filling gaps with 0.

    Loadings have unit norm and a positive sum. `explained_share` is the explained variance ratio.
    """
    series = varying_series(panel, min_returns)
    calendar = calendar_of(series)
    if not calendar.size:
        return panel.sparkSession.createDataFrame([], _SCHEMA)
    weights, explained_share = _solve_leading_factor(series, calendar)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            loadings = _standardise_returns(batch, calendar) @ weights
            columns = [batch["key"], loadings, np.full(len(batch), explained_share)]
            yield pa.record_batch(
                columns, names=["ticker", "loading", "explained_share"]
            )

    return series.mapInArrow(compute_loadings, _SCHEMA)


def _solve_leading_factor(
    series: DataFrame, calendar: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return per-date weights that project a series to its loading, and the explained variance ratio.

    Uses block Lanczos, adding one narrow block to the basis per iteration. It typically converges
    in a few iterations, and the result is exact once the basis spans all dates.
    """
    basis = gram_basis = np.empty((calendar.size, 0))
    next_block = np.random.default_rng(0).standard_normal((calendar.size, BLOCK_WIDTH))
    while True:
        block = np.linalg.qr(np.hstack([basis, next_block])).Q[:, basis.shape[1] :]
        sums = _compute_date_sums(series, calendar, block)
        next_block = sums[:, :-2]
        date_totals = sums[:, -2]
        sum_squares = sums[:, -1]
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, next_block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_basis)
        eigenvalue = eigenvalues[-1]
        factor = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            gram_basis @ eigenvectors[:, -1] - eigenvalue * factor
        )
        if residual <= _TOLERANCE * eigenvalue or basis.shape[1] == calendar.size:
            signed_singular_value = np.copysign(
                np.sqrt(eigenvalue), date_totals @ factor
            )
            return factor / signed_singular_value, eigenvalue / sum_squares.sum()


def _compute_date_sums(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix times `basis`, plus columns for each date's sum and sum of squares."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((calendar.size, basis.shape[1] + 2))
        for batch in sliced(batches):
            z_scores = _standardise_returns(batch, calendar)
            sums += np.column_stack(
                [z_scores.T @ (z_scores @ basis), z_scores.sum(0), (z_scores**2).sum(0)]
            )
        yield pa.record_batch({"row": np.arange(calendar.size), "sums": list(sums)})

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    partials = series.mapInArrow(compute_partial_sums, "row BIGINT, sums ARRAY<DOUBLE>")
    return np.stack(
        partials.groupBy("row")
        .agg(vector_sum)
        .toArrow()
        .sort_by("row")["sums"]
        .to_numpy()
    )


def _standardise_returns(batch: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    values = unpack(batch["points"], calendar)
    values -= np.nanmean(values, axis=1, keepdims=True)
    return np.nan_to_num(values / np.nanstd(values, axis=1, ddof=1, keepdims=True))
