"""Spill trees that are fitted on a sample, then route each vector to its leaves independently."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from vidalens.llm.arrays import splitmix64

# Nodes share a pool of projection directions, so one matrix multiplication covers all nodes.
DIRECTION_POOL_SIZE = 512

# Minimum samples needed to fit a split. With fewer, the whole subtree splits at their centroid.
MIN_NODE_SAMPLES = 32

# A node stays a leaf if its best split would spill more than this fraction of the smaller side:
# its vectors are then so close that they need to be compared anyway.
MAX_SPILL_FRACTION = 0.4

_SPLIT_QUANTILES = np.linspace(0.1, 0.9, 17)


@dataclass
class SpillForest:
    """Spill trees where node ``n`` has children ``2n`` and ``2n + 1``; roots start at ``n_trees``."""

    n_trees: int
    depth: int
    margin: float
    directions: np.ndarray
    cuts: dict[int, float] = field(default_factory=dict)
    centres: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_trees: int, depth: int, margin: float, seed: int
    ) -> SpillForest:
        """Fit on sampled unit vectors. Vectors within ``margin`` of a split go to both children."""
        directions = np.random.default_rng(seed).normal(
            size=(sample.shape[1], DIRECTION_POOL_SIZE)
        )
        forest = cls(
            n_trees, depth, margin, directions / np.linalg.norm(directions, axis=0)
        )
        projected = sample @ forest.directions
        stack = [(root, depth, np.arange(len(sample))) for root in forest._roots]
        while stack:
            node, levels_left, rows = stack.pop()
            if levels_left and len(rows) < MIN_NODE_SAMPLES:
                forest.centres[node] = projected[rows].mean(0, np.float32)
            elif levels_left:
                values = projected[rows, _get_direction_indices(np.array([node]))]
                if (split := forest._sparsest_cut(np.sort(values))) is not None:
                    forest.cuts[node] = split
                    for child, mask in enumerate(
                        forest._sides(values - split), 2 * node
                    ):
                        stack.append((child, levels_left - 1, rows[mask]))
        return forest

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, leaf) assignments of the unit ``vectors``, sorted by row and leaf."""
        projected = vectors @ self.directions
        stack = [(root, self.depth, np.arange(len(vectors))) for root in self._roots]
        assignments = []
        while stack:
            node, levels_left, rows = stack.pop()
            if node in self.cuts:
                offsets = (
                    projected[rows, _get_direction_indices(np.array([node]))]
                    - self.cuts[node]
                )
                child_masks = enumerate(self._sides(offsets), 2 * node)
                stack += [
                    (child, levels_left - 1, rows[mask])
                    for child, mask in child_masks
                    if mask.any()
                ]
                continue
            nodes = np.full(len(rows), node)
            for _ in range(levels_left if node in self.centres else 0):
                direction_idx = _get_direction_indices(nodes)
                left, right = self._sides(
                    projected[rows, direction_idx] - self.centres[node][direction_idx]
                )
                rows = np.r_[rows[left], rows[right]]
                nodes = np.r_[2 * nodes[left], 2 * nodes[right] + 1]
            assignments.append((rows, nodes))
        rows, nodes = map(np.concatenate, zip(*assignments))
        order = np.lexsort((nodes, rows))
        return rows[order], nodes[order]

    @property
    def _roots(self) -> range:
        return range(self.n_trees, 2 * self.n_trees)

    def _sides(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return offsets <= self.margin, offsets >= -self.margin

    def _sparsest_cut(self, values: np.ndarray) -> float | None:
        """Return the split of sorted ``values`` with the lowest spill ratio, or None if too high."""
        splits = np.quantile(values, _SPLIT_QUANTILES)
        low, high = np.searchsorted(
            values, [splits - self.margin, splits + self.margin], "right"
        )
        smaller_side = len(values) * np.minimum(_SPLIT_QUANTILES, 1 - _SPLIT_QUANTILES)
        # The square root penalty keeps sampling noise from favouring an unbalanced split.
        best = np.argmin((high - low + np.sqrt(len(values))) / smaller_side)
        return (
            splits[best]
            if high[best] - low[best] <= MAX_SPILL_FRACTION * smaller_side[best]
            else None
        )


def _get_direction_indices(nodes: np.ndarray) -> np.ndarray:
    return (splitmix64(nodes) % np.uint64(DIRECTION_POOL_SIZE)).astype(np.int64)
