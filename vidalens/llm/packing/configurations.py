"""LP relaxation of bin packing: minimize the sequences needed for given counts of a few sizes.

This is the linear programme of Gilmore and Gomory (Operations Research, 1961). It has one variable
per configuration, a multiset of sizes that fits in a sequence. Column generation avoids enumerating
them: a knapsack over the current dual prices finds the configurations that improve the solution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Break ties in favour of full sequences and large gaps, since small pieces can fill those gaps.
GAP_REWARD = 0.1

# Column generation iteration limit. Every basis is feasible, so stopping early only costs density.
MAX_KNAPSACKS = 200

_MIN_GAIN = 1e-5
_EPSILON = 1e-9


def _configuration_cost(load: np.ndarray | int, capacity: int) -> np.ndarray:
    return 1 - GAP_REWARD * (1 - load / capacity) ** 2


def _iter_improving_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield the best configuration containing each size, if its reduced cost is negative."""
    value = np.full(capacity + 1, -np.inf)
    last_item = np.zeros(capacity + 1, np.int64)
    value[0] = 0
    value_by_size = np.full((capacity + 1, len(sizes)), -np.inf)
    for first_load in range(sizes.min(), capacity + 1, sizes.min()):
        loads = np.arange(first_load, min(first_load + sizes.min(), capacity + 1))
        remaining = loads[:, None] - sizes
        value_by_size[loads] = np.where(
            remaining >= 0, value[np.maximum(remaining, 0)] + dual_prices, -np.inf
        )
        value[loads], last_item[loads] = value_by_size[loads].max(1), value_by_size[
            loads
        ].argmax(1)

    gains = (
        value_by_size - _configuration_cost(np.arange(capacity + 1), capacity)[:, None]
    )
    best_gain = gains.max(0)
    best_load = gains.argmax(0)
    for size_index in np.argsort(-best_gain, kind="stable")[
        : np.sum(best_gain > _MIN_GAIN)
    ]:
        selected = [size_index]
        load = best_load[size_index] - sizes[size_index]
        while load:
            selected.append(last_item[load])
            load -= sizes[last_item[load]]
        yield np.bincount(selected, minlength=len(sizes))


def optimize_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve by simplex, returning configurations (rows of counts per size) and usage counts."""
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    costs = _configuration_cost(basis @ sizes, capacity)
    for _ in range(MAX_KNAPSACKS):
        candidates = list(
            _iter_improving_configurations(sizes, costs @ inverse, capacity)
        )
        if not candidates:
            break
        for candidate in candidates:
            direction = inverse @ candidate
            cost = _configuration_cost(candidate @ sizes, capacity)
            if costs @ direction - cost <= _EPSILON:
                continue
            decreasing = np.flatnonzero(direction > 1e-6)
            usage_counts = np.maximum(inverse[decreasing] @ demands, _EPSILON)
            leaving = decreasing[np.argmin(usage_counts / direction[decreasing])]
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            inverse[leaving], basis[leaving], costs[leaving] = (
                pivot_row,
                candidate,
                cost,
            )
        # A Newton step corrects rounding errors from pivoting. Do not recompute the inverse:
        # numpy's threaded factorisation can hang after a fork, and starting Spark forks.
        inverse += inverse @ (np.eye(len(sizes)) - basis.T @ inverse)
    return basis, np.maximum(inverse @ demands, 0)
