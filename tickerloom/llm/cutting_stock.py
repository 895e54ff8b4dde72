"""Cutting stock solver for a length histogram, using column generation (Gilmore and Gomory, 1961).

Runtime depends on the number of distinct lengths, not on the number of items.
"""

import numpy as np

_TOLERANCE = 1e-7
_MAX_PRICINGS = 400
_PIVOTS_PER_PRICING = 48


def cutting_plan(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, gap: float = 1e-3
) -> list[tuple[np.ndarray, int]]:
    """Return patterns (item counts per size) and repeat counts that meet all demands exactly.

    `sizes` must be sorted ascending. Pattern counts from the LP relaxation are rounded down, and
    the few remaining items are packed greedily, largest first.
    """
    remaining, plan = demands.astype(np.int64), []

    def apply_pattern(pattern: np.ndarray, max_repeats: float) -> None:
        used = pattern > 0
        repeats = int(min(max_repeats, (remaining[used] // pattern[used]).min()))
        if repeats > 0:
            remaining[used] -= repeats * pattern[used]
            plan.append((pattern, repeats))

    if len(sizes):
        for pattern, count in zip(*solve_lp_relaxation(sizes, demands, capacity, gap)):
            apply_pattern(pattern, np.floor(count + 1e-3))
    while remaining.any():
        apply_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional counts that minimize bins, within the optimality `gap`.

    Uses the revised simplex method. Every intermediate basis is feasible, so reaching the pricing
    iteration limit can add padding but never drops an item.
    """
    # Perturb the demands to prevent cycling on degenerate pivots.
    perturbed_demands = demands + 1e-4 * np.random.default_rng(0).random(len(sizes))
    basis, counts = _build_initial_basis(sizes, perturbed_demands, capacity)
    inverse = _invert_matrix(basis.T)
    lower_bound = sizes @ demands / capacity
    for _ in range(_MAX_PRICINGS):
        duals = inverse.sum(axis=0)
        columns = solve_pricing_problem(sizes, duals, capacity)
        coeffs = columns.astype(float)
        lower_bound = max(
            lower_bound, duals @ demands / (coeffs * duals).sum(axis=1).max()
        )
        if counts.sum() <= lower_bound * (1 + gap) + 0.01:
            break
        for _ in range(_PIVOTS_PER_PRICING):
            pattern_values = np.einsum("ps,s->p", coeffs, duals)
            entering = pattern_values.argmax()
            if pattern_values[entering] <= 1 + _TOLERANCE:
                break
            used = np.flatnonzero(columns[entering])
            direction = inverse[:, used] @ coeffs[entering, used]
            candidates = np.flatnonzero(direction > _TOLERANCE)
            leaving = candidates[(counts[candidates] / direction[candidates]).argmin()]
            row = inverse[leaving] / direction[leaving]
            step = counts[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], row)
            counts = np.maximum(counts - step * direction, 0)
            duals = duals - (pattern_values[entering] - 1) * row
            basis[leaving], inverse[leaving], counts[leaving] = (
                columns[entering],
                row,
                step,
            )
    return basis, counts


def solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    best = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for limit in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, limit, side="right")
        values = best[limit - sizes[:n_feasible]] + duals[:n_feasible]
        item = values.argmax()
        if values[item] > best[limit - 1]:
            best[limit], patterns[limit] = values[item], patterns[limit - sizes[item]]
            patterns[limit, item] += 1
        else:
            best[limit], patterns[limit] = best[limit - 1], patterns[limit - 1]
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a sparse basis matrix by Gauss-Jordan elimination, skipping zero entries.

    NumPy's built-in inverse is multithreaded and can deadlock in a process that has forked, such
    as one that launched Spark.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for column in range(len(augmented)):
        pivot = column + np.abs(augmented[column:, column]).argmax()
        augmented[[column, pivot]] = augmented[[pivot, column]]
        pivot_row = augmented[column] / augmented[column, column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, column], pivot_row)
        augmented[column] = pivot_row
    return augmented[:, len(augmented) :].copy()


def _build_initial_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build greedy patterns and counts. Each exhausts one size, ensuring linear independence."""
    remaining = demands.copy()
    patterns = []
    counts = []
    for _ in sizes:
        pattern = _build_greedy_pattern(sizes, np.ceil(remaining), capacity)
        used = np.flatnonzero(pattern)
        limiting_item = used[(remaining[used] / pattern[used]).argmin()]
        count = remaining[limiting_item] / pattern[limiting_item]
        remaining[used] = np.maximum(
            remaining[used] - count * pattern[used], _TOLERANCE
        )
        remaining[limiting_item] = 0
        patterns.append(pattern)
        counts.append(count)
    return np.array(patterns), np.array(counts)


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while (
        feasible := np.flatnonzero((sizes <= capacity) & (pattern < available))
    ).size:
        item = feasible[-1]
        pattern[item] = min(available[item], capacity // sizes[item])
        capacity -= pattern[item] * sizes[item]
    return pattern
