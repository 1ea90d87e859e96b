"""Partition shingle sets into segments according to their size band."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil

import numpy as np

from vidalens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    splitmix64,
)
from vidalens.llm.jaccard.shingles import ShingleSets

# Minimum ratio between the upper bounds of consecutive size bands.
BAND_GROWTH = Fraction(5, 4)

# Each band has more segments than its largest sets need, so every set can skip some common subsets.
SLACK_FRACTION = Fraction(1, 8)
SLACK_SEGMENTS = 2


@dataclass(frozen=True)
class SegmentedSets:
    """Shingle sets partitioned into segments. An entry is one set in one size band.

    ``rows``, ``bands``, ``needed`` and ``n_segments`` are indexed by entry. ``subsets`` and ``fill``
    hold each segment's subset hash and shingle count, in entry order. ``shingles`` and ``homes``
    hold every entry's shingles and their segment indices.
    """

    rows: np.ndarray
    bands: np.ndarray
    needed: np.ndarray
    n_segments: np.ndarray
    subsets: np.ndarray
    fill: np.ndarray
    shingles: np.ndarray
    homes: np.ndarray

    @property
    def entries(self) -> np.ndarray:
        """The entry index of each segment."""
        return lengths_to_row_indices(self.n_segments)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct subset's hash before and after every single-shingle deletion."""
        is_first = np.zeros(len(self.subsets), bool)
        is_first[np.unique(self.subsets, return_index=True)[1]] = True
        shingle_mask = is_first[self.homes]
        subset_hashes = self.subsets[self.homes[shingle_mask]]
        return subset_hashes, subset_hashes - self.shingles[shingle_mask]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches sets of ``width``-word shingles whose Jaccard similarity is at least ``threshold``."""

    width: int
    threshold: Fraction

    def links(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and overlap meet the threshold."""
        numer, denom = self.threshold.as_integer_ratio()
        return (denom + numer) * overlap >= numer * size_a + numer * size_b

    def _most_differences(self, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        numer, denom = self.threshold.as_integer_ratio()
        return (size_a + size_b) * (denom - numer) // (denom + numer)

    @cached_property
    def _band_ends(self) -> np.ndarray:
        """The maximum set size of each band. Matching sets are in the same or adjacent bands."""
        band_ends = [1]
        while band_ends[-1] < 1 << 31:
            band_ends.append(ceil(band_ends[-1] * max(BAND_GROWTH, 1 / self.threshold)))
        return np.array(band_ends)

    def segment(self, sets: ShingleSets) -> SegmentedSets:
        """Segment each non-empty set in its own band, and in the next if it could match there.

        A pair is compared in the band of its larger set. ``needed`` is one more than the maximum
        symmetric difference between the entry and a match in that band. A subset's hash is the sum
        of its shingle hashes and its segment's hash, with the band parity in the lowest bit.
        """
        band_ends, (numer, denom) = self._band_ends, self.threshold.as_integer_ratio()
        max_match_size = sets.sizes * denom // numer
        own_band = np.searchsorted(band_ends, sets.sizes)
        n_entries = (sets.sizes > 0) * (1 + (max_match_size > band_ends[own_band]))
        rows = lengths_to_row_indices(n_entries)
        bands = concat_ranges(own_band, n_entries)
        sizes = sets.sizes[rows]
        max_size = band_ends[bands]
        required_probes = (
            self._most_differences(sizes, np.minimum(max_match_size[rows], max_size))
            + 1
        )
        n_segments = self._most_differences(max_size, max_size) + 1
        n_segments += (
            n_segments * SLACK_FRACTION.numerator // SLACK_FRACTION.denominator
            + SLACK_SEGMENTS
        )

        hashes = sets.shingles[concat_ranges(sets.bounds[rows], sizes)]
        segment_indices = (hashes >> np.uint64(32)).view(np.int64) * np.repeat(
            n_segments, sizes
        ) >> 32
        segment_indices += np.repeat(lengths_to_offsets(n_segments)[:-1], sizes)
        shingles = hashes.view(np.int64) & ~1
        segment_bands = np.repeat(bands, n_segments)
        subsets = splitmix64(segment_bands << 32 | concat_ranges(0, n_segments)).view(
            np.int64
        )
        subsets = subsets & ~1 | segment_bands & 1
        np.add.at(subsets, segment_indices, shingles)
        segment_sizes = np.bincount(segment_indices, minlength=len(subsets))
        return SegmentedSets(
            rows,
            bands,
            required_probes,
            n_segments,
            subsets,
            segment_sizes,
            shingles,
            segment_indices,
        )
