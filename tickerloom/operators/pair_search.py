"""Find strongly correlated pairs with locality-sensitive hashing (LSH), avoiding a cross join.

A random hyperplane separates two series with a probability proportional to the angle between them
(Charikar, 2002), and the cosine of that angle is their correlation. Each series is reduced to a
sketch that holds, for every short calendar window, a 64-bit signature (one sign bit per
hyperplane), the L2 norm and a bitmask of traded sessions. Series that match on a band of signature
bits share a bucket, where their correlation is estimated from the sketches. Only the resulting
candidate pairs are joined back to their series to compute the exact correlation.

Windows are hashed independently, so stocks whose histories barely overlap can still share a bucket.
Angle estimates are unreliable for sparse series, so those are compared with all others exactly.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, xxhash64

from tickerloom.operators.buckets import (
    assign_tiles,
    iter_index_pairs,
    rebatch_by_group,
)
from tickerloom.operators.correlation import (
    LEAST_SHARED_DATES,
    STRONG_CORRELATION,
    in_ticker_order,
    pair_schema,
)
from tickerloom.operators.keyed import union_by_name
from tickerloom.operators.packing import calendar_of, sliced, unpack, varying_series
from tickerloom.operators.pearson import correlate, correlate_rows
from tickerloom.operators.tiles import BLOCK_SIZE, Block, map_grid, map_pairs
from tickerloom.session import task_count
from tickerloom.storage.scratch import materialize

# False negative rate for a pair that is right at the threshold and shares only two full windows.
MISS_RATE = 0.01
HASH_BITS = 10
# A series is sparse (`is_thin`) below this fraction of the sessions in its non-empty windows.
MIN_DENSITY = 0.6

_NUM_HYPERPLANES = 64
_WINDOW_SKETCH = np.dtype([("sides", "<u8"), ("sessions", "<u4"), ("length", "<f4")])
_ESTIMATE_MARGIN = 0.25
_ROWS_PER_SWEEP = 1 << 13
# Above this many members, prefiltering a whole tile is cheaper than estimating all its pairs.
_SMALL_TILE_SIZE = 24
# The maximum of cos(angle) - (1 - 2 * angle / pi) for angles in [0, pi].
_COSINE_BOUND_OFFSET = 0.2106
_ROUNDING_TOLERANCE = 1e-3
_SEED = 20_240_101

Batches = Iterable[pa.RecordBatch]


class _SearchConfig(NamedTuple):
    """Search parameters; `bands` holds one signature bitmask per LSH band."""

    threshold: float
    least_shared: int
    calendar: np.ndarray
    bands: np.ndarray

    @property
    def window(self) -> int:
        return min(max(self.least_shared // 2, 2), 32)


def find_correlated_pairs(
    panel: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_shared_dates: int = LEAST_SHARED_DATES,
    block_size: int = BLOCK_SIZE,
    bits_per_band: int = HASH_BITS,
) -> DataFrame:
    """Return nearly all pairs correlated at or above `threshold`, with their exact correlations.

    Increasing `bits_per_band` by one halves the bucket size and requires about 25% more bands for
    the same recall. Cost is lowest at about log2(tickers / 256) bits.
    """
    series = varying_series(panel, min_shared_dates)
    search = _SearchConfig(
        threshold,
        min_shared_dates,
        calendar_of(series),
        _build_band_masks(bits_per_band, threshold),
    )
    sketch_schema = "key STRING, is_thin BOOLEAN, sketch BINARY, buckets ARRAY<BIGINT>"
    sketches = materialize(
        series.mapInArrow(partial(_compute_sketches, search), sketch_schema)
    )

    members = sketches.filter(~col("is_thin")).select(
        "key", "sketch", posexplode("buckets").alias("band", "sides")
    )
    members = members.dropna(subset="sides").withColumn(
        "bucket", xxhash64("band", "sides")
    )
    tiles = assign_tiles(members.drop("sides"), "bucket", "key", block_size)
    sorted_tiles = tiles.repartition(
        task_count(panel.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    candidates = sorted_tiles.mapInArrow(
        partial(_find_candidate_pairs, search), "a STRING, b STRING"
    )
    for side in ("a", "b"):
        candidates = candidates.join(
            series.toDF(side, f"points_{side}").hint("merge"), side
        )
    lsh_pairs = candidates.mapInArrow(
        partial(_compute_exact_correlations, search), pair_schema()
    )

    def find_block_pairs(left: Block, right: Block) -> pa.Table:
        tile = correlate(left, right, min_shared_dates)
        return tile.table(*tile.pairs_at_least(threshold))

    sparse, dense = (
        series.join(sketches.filter("is_thin"), "key", how) for how in ("semi", "anti")
    )
    sparse_pairs = map_pairs(sparse, find_block_pairs, pair_schema(), block_size)
    sparse_dense_pairs = map_grid(
        sparse, dense, find_block_pairs, pair_schema(), block_size
    )
    return in_ticker_order(union_by_name(lsh_pairs, sparse_pairs, sparse_dense_pairs))


def _build_band_masks(bits_per_band: int, threshold: float) -> np.ndarray:
    """Build enough random band masks to keep the false negative rate within MISS_RATE."""
    collision_probability = (1 - math.acos(threshold) / math.pi) ** bits_per_band
    num_bands = math.ceil(-math.log(MISS_RATE) / (2 * collision_probability))
    permutations = (
        np.random.default_rng(_SEED)
        .random((num_bands, _NUM_HYPERPLANES))
        .argsort(axis=1)
    )
    return _pack_bits(permutations < bits_per_band)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return flags @ (1 << np.arange(flags.shape[1], dtype=np.uint64))


def _generate_hyperplanes(window_index: int, num_sessions: int) -> np.ndarray:
    """Generate a window's normal vectors in orthogonal groups to reduce angle estimation error."""
    shape = (math.ceil(_NUM_HYPERPLANES / num_sessions), num_sessions, num_sessions)
    rotations = np.linalg.qr(
        np.random.default_rng([_SEED, window_index]).standard_normal(shape)
    ).Q
    return np.hstack(rotations)[:, :_NUM_HYPERPLANES]


def _compute_sketches(
    search: _SearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each series' sketch and its hash per window and band (NULL for constant windows)."""
    boundaries = range(search.window, len(search.calendar), search.window)
    for batch in sliced(batches):
        windows = np.split(unpack(batch["points"], search.calendar), boundaries, axis=1)
        sketch = np.zeros((len(batch), len(windows)), _WINDOW_SKETCH)
        for window_index, values in enumerate(windows):
            present = ~np.isnan(values)
            means = np.nansum(values, axis=1) / np.maximum(present.sum(axis=1), 1)
            has_variance = np.fmin.reduce(values, axis=1) < np.fmax.reduce(
                values, axis=1
            )
            centred = np.nan_to_num(values - means[:, None]) * has_variance[:, None]
            normals = _generate_hyperplanes(window_index, values.shape[1])
            sketch["sides"][:, window_index] = _pack_bits(centred @ normals > 0)
            sketch["sessions"][:, window_index] = _pack_bits(present)
            sketch["length"][:, window_index] = np.linalg.norm(centred, axis=1)
        traded_sessions = np.bitwise_count(sketch["sessions"])
        possible_sessions = (traded_sessions > 0) @ np.array(
            [values.shape[1] for values in windows]
        )
        band_hashes = (sketch["sides"][..., None] & search.bands).view(np.int64).ravel()
        is_constant = np.repeat(sketch["length"] == 0, len(search.bands))
        offsets = np.arange(len(batch) + 1) * len(windows) * len(search.bands)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "is_thin": traded_sessions.sum(axis=1)
                < MIN_DENSITY * possible_sessions,
                "sketch": [row.tobytes() for row in sketch],
                "buckets": pa.ListArray.from_arrays(
                    offsets, pa.array(band_hashes, mask=is_constant)
                ),
            }
        )


def _find_candidate_pairs(
    search: _SearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield pairs that may reach the threshold, deduplicated by keeping the first shared band."""
    for table in rebatch_by_group(batches, "tile", _ROWS_PER_SWEEP):
        tiles, halves, bands = (
            table[name].to_numpy() for name in ("tile", "half", "band")
        )
        packed = b"".join(table["sketch"].to_pylist())
        sketches = np.frombuffer(packed, _WINDOW_SKETCH).reshape(len(table), -1)
        keys = table["key"].combine_chunks()
        for pairs in _iter_pairs_to_estimate(search, tiles, halves, sketches):
            pairs = pairs[:, _may_reach_threshold(search, *sketches[pairs])]
            a, b = pairs[
                :, _find_first_shared_band(search, *sketches[pairs]) == bands[pairs[0]]
            ]
            if len(a):
                yield pa.record_batch({"a": keys.take(a), "b": keys.take(b)})


def _iter_pairs_to_estimate(
    search: _SearchConfig, tiles: np.ndarray, halves: np.ndarray, sketches: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield (2, n) index arrays: all pairs for small tiles, prefiltered pairs for large ones."""
    starts, ends = (
        np.searchsorted(tiles, tiles, side=side) for side in ("left", "right")
    )
    is_small = ends - starts <= _SMALL_TILE_SIZE
    for pairs in iter_index_pairs(ends * is_small):
        yield pairs[:, halves[pairs].sum(axis=0) == 0]
    for start in np.unique(starts[~is_small]):
        members = np.arange(start, ends[start])
        if halves[start]:
            a, b = (members[halves[members] == half] for half in (-1, 1))
            candidate_mask = _prefilter_pairs(search, sketches[a], sketches[b])
        else:
            a = members
            b = members
            tile_sketches = sketches[members]
            candidate_mask = np.triu(
                _prefilter_pairs(search, tile_sketches, tile_sketches), 1
            )
        rows, columns = np.nonzero(candidate_mask)
        pairs = np.array([a[rows], b[columns]])
        for offset in range(0, len(rows), _ROWS_PER_SWEEP):
            yield pairs[:, offset : offset + _ROWS_PER_SWEEP]


def _prefilter_pairs(search: _SearchConfig, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask over `a` x `b` that includes every pair `_may_reach_threshold` would accept.

    Cosines are upper-bounded by a linear function of the matching signature bits, and shared
    sessions are lower-bounded using the traded session counts. Every sum over windows then becomes
    a matrix product.
    """
    norms_a, signs_a = _normalise_sketches(a)
    norms_b, signs_b = (norms_a, signs_a) if a is b else _normalise_sketches(b)
    sessions = np.bitwise_count(
        np.bitwise_or.reduce(np.vstack([a["sessions"], b["sessions"]]))
    )
    sum_squares, overlaps = [], []
    for side, norms in ((a, norms_a), (b, norms_b)):
        traded = np.bitwise_count(side["sessions"]).astype(np.float32)
        sum_squares.append(np.hstack([norms**2, -(norms**2) / traded.clip(1)]))
        overlaps.append(np.hstack([traded > 0, (traded > 0) * (sessions - traded)]))
    min_denominator_sq = (sum_squares[0] @ overlaps[1].T).clip(0) * (
        overlaps[0] @ sum_squares[1].T
    ).clip(0)
    upper_bound = signs_a @ signs_b.T
    upper_bound += _COSINE_BOUND_OFFSET * norms_a @ norms_b.T
    upper_bound += np.sqrt((_ESTIMATE_MARGIN * norms_a) ** 2 @ (norms_b**2).T)
    return upper_bound + _ROUNDING_TOLERANCE >= (
        search.threshold * np.sqrt(min_denominator_sq)
        if search.threshold > 0
        else search.threshold
    )


def _normalise_sketches(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale series to unit norm; return each window's norm and its sign vector scaled to match."""
    norms = sketches["length"].astype(float)
    norms = (norms / np.linalg.norm(norms, axis=1, keepdims=True)).astype(np.float32)
    sign_bits = np.unpackbits(sketches["sides"].ravel().copy().view(np.uint8)).reshape(
        -1, _NUM_HYPERPLANES
    )
    signs = np.subtract(sign_bits, 0.5, dtype=np.float32)
    signs *= norms.reshape(-1, 1) * (2 / math.sqrt(_NUM_HYPERPLANES))
    return norms, signs.reshape(len(sketches), sketches.shape[1] * _NUM_HYPERPLANES)


def _may_reach_threshold(
    search: _SearchConfig, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Flag pairs with enough shared sessions whose correlation may reach the threshold.

    Correlation is estimated over the shared sessions, with a margin for each window's error.
    """
    shared = np.bitwise_count(a["sessions"] & b["sessions"])
    weights = a["length"].astype(float) * b["length"]
    cosines = np.cos(np.arange(_NUM_HYPERPLANES + 1) * np.pi / _NUM_HYPERPLANES)
    dot_product = (weights * cosines[np.bitwise_count(a["sides"] ^ b["sides"])]).sum(
        axis=1
    )
    sum_squares = [
        (
            side["length"].astype(float) ** 2
            * shared
            / np.bitwise_count(side["sessions"]).clip(1)
        )
        for side in (a, b)
    ]
    cutoff = search.threshold * np.sqrt(
        sum_squares[0].sum(axis=1) * sum_squares[1].sum(axis=1)
    )
    within_margin = (
        dot_product + _ESTIMATE_MARGIN * np.linalg.norm(weights, axis=1) >= cutoff
    )
    return within_margin & (shared.sum(axis=1) >= search.least_shared)


def _find_first_shared_band(
    search: _SearchConfig, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    matches = (a["sides"] ^ b["sides"])[..., None] & search.bands == 0
    matches &= ((a["length"] > 0) & (b["length"] > 0))[..., None]
    return matches.reshape(len(a), a.shape[1] * len(search.bands)).argmax(axis=1)


def _compute_exact_correlations(
    search: _SearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        a, b = (unpack(batch[f"points_{side}"], search.calendar) for side in ("a", "b"))
        shared = (~np.isnan(a + b)).sum(axis=1)
        correlation = correlate_rows(a, b).clip(-1, 1)
        names = ["ticker_a", "ticker_b", "shared_dates", "correlation"]
        pairs = pa.record_batch([batch["a"], batch["b"], shared, correlation], names)
        yield pairs.filter(correlation >= search.threshold)
