"""Exchange clustering: reassign each unit to the class that maximizes corpus likelihood.

With ``f(n) = n log n``, the log-likelihood is, up to a constant, the sum of ``f`` over the class
bigram counts minus twice the sum of ``f`` over the class counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from vidalens.llm.class_lm.counts import END_UNIT

# Class reserved for the end-of-text token.
END_CLASS = 0

# Tasks do not see each other's updates, so only 1 / ROUNDS_PER_SWEEP of units may move per round.
ROUNDS_PER_SWEEP = 2


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _xlogx(bigrams).sum() - 2 * _xlogx(bigrams.sum(1)).sum()


class UnitContextCounts:
    """Counts of each class ``after`` and ``before`` a unit, and its self-bigrams (``itself``)."""

    def __init__(
        self,
        unit: int,
        contexts: bytes,
        counts: bytes,
        classes: np.ndarray,
        n_classes: int,
    ) -> None:
        is_before, context_units = np.divmod(
            np.frombuffer(contexts, np.int32), len(classes)
        )
        frequencies = np.frombuffer(counts, np.int64)
        is_self = context_units == unit
        bins = is_before * n_classes + classes[context_units]
        self.unit = unit
        self.itself = frequencies[is_self].sum() / 2
        self.after, self.before = np.bincount(
            bins, frequencies * ~is_self, 2 * n_classes
        ).reshape(2, -1)

    def enter(self, bigrams: np.ndarray, class_id: int, sign: int = 1) -> None:
        """Add the unit's bigram counts to ``class_id`` in place; a ``sign`` of -1 removes them."""
        bigrams[class_id] += sign * self.after
        bigrams[:, class_id] += sign * self.before
        bigrams[class_id, class_id] += sign * self.itself

    def gains(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gain of adding the currently unassigned unit to each class."""
        after = self.after
        before = self.before
        diagonal = np.diag(bigrams)
        rows = bigrams[:, after > 0]
        columns = bigrams.T[:, before > 0]
        gains = (_xlogx(rows + after[after > 0]) - _xlogx(rows)).sum(1)
        gains += (_xlogx(columns + before[before > 0]) - _xlogx(columns)).sum(1)
        gains += _xlogx(diagonal + after + before + self.itself) + _xlogx(diagonal)
        gains -= _xlogx(diagonal + after) + _xlogx(diagonal + before)
        class_counts = bigrams.sum(1) + before
        return gains - 2 * (
            _xlogx(class_counts + after.sum() + self.itself) - _xlogx(class_counts)
        )


def _iter_context_counts(
    batches: Iterable[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[UnitContextCounts]:
    for batch in batches:
        for row in zip(*batch.to_pydict().values()):
            yield UnitContextCounts(*row, classes, n_classes)


def _count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the class bigram count matrix, indexed by (class, next class)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros((n_classes, n_classes))
        for unit_counts in _iter_context_counts(batches, classes, n_classes):
            class_id = classes[unit_counts.unit]
            bigrams[class_id] += unit_counts.after
            bigrams[class_id, class_id] += unit_counts.itself
        yield pa.record_batch({"bigrams": [bigrams.ravel()]})

    partial_counts = contexts.mapInArrow(
        count_partition, "bigrams array<double>"
    ).toArrow()["bigrams"]
    return np.reshape(partial_counts.to_pylist(), (-1, n_classes, n_classes)).sum(0)


def _run_exchange_round(
    contexts: DataFrame, classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Return the class assignments after each task greedily reassigns its units one at a time."""

    def reassign_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_classes = classes.copy()
        local_bigrams = bigrams.copy()
        for unit_counts in _iter_context_counts(
            batches, local_classes, len(local_bigrams)
        ):
            unit_counts.enter(local_bigrams, local_classes[unit_counts.unit], sign=-1)
            gains = unit_counts.gains(local_bigrams)
            gains[END_CLASS] = -np.inf
            local_classes[unit_counts.unit] = gains.argmax()
            unit_counts.enter(local_bigrams, local_classes[unit_counts.unit])
        changed_units = np.flatnonzero(local_classes != classes)
        yield pa.record_batch(
            {"unit": changed_units, "home": local_classes[changed_units]}
        )

    updates = contexts.mapInArrow(reassign_units, "unit bigint, home bigint").toArrow()
    new_classes = classes.copy()
    new_classes[updates["unit"].to_numpy()] = updates["home"].to_numpy()
    return new_classes


def cluster_units(
    contexts: DataFrame, n_units: int, n_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units in the materialized ``contexts``; return classes and class bigram counts.

    A round is discarded if its combined updates do not improve the corpus likelihood.
    """
    classes = 1 + np.arange(n_units) % (n_classes - 1)
    classes[END_UNIT] = END_CLASS
    bigrams = _count_class_bigrams(contexts, classes, n_classes)
    candidates_df = contexts.filter(col("unit") != END_UNIT)
    for sweep, round_index in np.ndindex(sweeps, ROUNDS_PER_SWEEP):
        in_round = (
            pmod(xxhash64("unit", lit(sweep)), lit(ROUNDS_PER_SWEEP)) == round_index
        )
        proposed_classes = _run_exchange_round(
            candidates_df.filter(in_round), classes, bigrams
        )
        if (proposed_classes != classes).any():
            proposed_bigrams = _count_class_bigrams(
                contexts, proposed_classes, n_classes
            )
            if log_likelihood(proposed_bigrams) > log_likelihood(bigrams):
                classes = proposed_classes
                bigrams = proposed_bigrams
    return classes, bigrams
