"""Quantized vector sketches that prune most non-matching pairs.

A sketch stores a unit vector's coordinates along the principal axes of a sample, one byte each.
Projection and clipping never increase the distance between two vectors, and rounding adds at most
one quantization step per axis. Matching vectors therefore have close sketches for any sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

import numpy as np

# Vector dimensions per sketch axis, which makes a sketch 1/16 the size of a float32 vector.
COMPONENTS_PER_AXIS = 4
MIN_AXES = 16

# Maximum RMS difference per axis between matching vectors, in quantization steps before rounding.
LINK_DISTANCE_STEPS = 8


@dataclass(frozen=True)
class Sketcher:
    """Projects vectors onto orthogonal ``axes``, scaled so that one unit is a quantization step."""

    axes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> Sketcher:
        """Fit PCA axes on sampled unit vectors, scaled for the cosine similarity ``threshold``."""
        centred = sample - sample.sum(0) / max(len(sample), 1)
        n_axes = max(sample.shape[1] // COMPONENTS_PER_AXIS, MIN_AXES)
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -n_axes:]
        return cls(
            axes * LINK_DISTANCE_STEPS * sqrt(axes.shape[1] / (2 * (1 - threshold)))
        )

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Project and quantize each of the unit ``vectors`` to a row of int8 values."""
        return np.rint(vectors @ self.axes).clip(-128, 127).astype(np.int8)


def candidate_pair_mask(sketches: np.ndarray) -> np.ndarray:
    """Return a pairwise mask of the sketches that are close enough for their vectors to match."""
    coords = sketches.astype(np.float64)
    max_sq_distance = (LINK_DISTANCE_STEPS + 1) ** 2 * coords.shape[1]
    half_sq_norms = np.einsum("ij,ij->i", coords, coords) / 2
    products = coords @ coords.T
    products -= half_sq_norms
    return products >= half_sq_norms[:, None] - max_sq_distance / 2
