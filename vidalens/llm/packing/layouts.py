"""Build a packing plan from a histogram of piece lengths.

Sequences with the same piece lengths are represented as one layout with a count. A layout is split
only when a length is exhausted, so there are never more than a few layouts per distinct length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

from vidalens.llm.packing.configurations import optimize_configurations


@dataclass(frozen=True)
class Layout:
    """``count`` sequences with the same ``runs`` of (length, repeats) and ``free`` capacity."""

    count: int
    free: int
    runs: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, repeats: int = 1) -> Layout:
        """Return a layout of ``count`` sequences, each with ``repeats`` more pieces of ``length``."""
        return Layout(
            count, self.free - length * repeats, (*self.runs, (length, repeats))
        )


def linear_groups(histogram: Mapping[int, int], n_groups: int) -> dict[int, Counter]:
    """Split the pieces, longest first, into groups of equal count, keyed by maximum length.

    Groups with the same maximum length round up to the same size, so they are merged.
    """
    group_size = -(-sum(histogram.values()) // n_groups)
    groups, free_slots = {}, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_slots:
                group = groups.setdefault(length, Counter())
                free_slots = group_size
            n_assigned = min(remaining, free_slots)
            group[length] += n_assigned
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _fill_from_group(layout: Layout, group: Counter) -> Iterator[Layout]:
    """Move one piece from ``group`` into each sequence of ``layout`` until the group is empty."""
    remaining = layout.count
    for length in +group:
        if n_assigned := min(remaining, group[length]):
            yield layout.extended(n_assigned, length)
            group[length] -= n_assigned
            remaining -= n_assigned
    if remaining:
        yield replace(layout, count=remaining)


def _pack_large(groups: Mapping[int, Counter], capacity: int) -> list[Layout]:
    """Build layouts from the rounded-down LP solution, removing their pieces from ``groups``."""
    sizes = np.array(list(groups))
    demands = np.array([group.total() for group in groups.values()], float)
    layouts = []
    for configuration, usage_count in zip(
        *optimize_configurations(sizes, demands, capacity)
    ):
        filled = [Layout(int(usage_count + 1e-6), capacity)]
        for size in np.repeat(sizes, configuration):
            filled = [
                part
                for layout in filled
                for part in _fill_from_group(layout, groups[size])
            ]
        layouts += [layout for layout in filled if layout.runs]
    return layouts


def best_fit(
    layouts: Sequence[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one."""
    by_free = attrgetter("free")
    layouts = sorted(layouts, key=by_free)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=by_free)
            layout = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(remaining, capacity)
            )
            repeats = min(layout.free // length, remaining)
            n_sequences = min(layout.count, remaining // repeats)
            insort(layouts, layout.extended(n_sequences, length, repeats), key=by_free)
            if n_sequences < layout.count and layout.runs:
                insort(
                    layouts,
                    replace(layout, count=layout.count - n_sequences),
                    key=by_free,
                )
            remaining -= n_sequences * repeats
    return layouts


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, small_share: float, n_groups: int
) -> list[Layout]:
    """Return layouts with exactly one slot for every piece in the histogram.

    Large pieces left over after rounding down the LP solution are packed with the small ones.
    """
    max_small_length = small_share * capacity
    large = Counter(
        {length: n for length, n in histogram.items() if length > max_small_length}
    )
    groups = linear_groups(large, n_groups)
    layouts = _pack_large(groups, capacity) if groups else []
    return best_fit(layouts, sum(groups.values(), Counter(histogram) - large), capacity)
