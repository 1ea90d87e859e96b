"""Bounds implied by a minimum Jaccard similarity, computed in exact integer arithmetic."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity (``share``) of hospital sets required to link two networks."""

    share: Fraction

    def largest_partner(self, size: Column) -> Column:
        """Return the maximum size of a network that can be linked to one of the given size."""
        return call_function(
            "div", size * self.share.denominator, lit(self.share.numerator)
        )

    def most_differences(self, size: Column) -> Column:
        """Return the maximum symmetric difference between a network and any linked network."""
        return self.largest_partner(size) - size

    def allows(self, n_differences: Column) -> Column:
        """Check whether two networks differing in ``n_differences`` hospitals meet the threshold.

        The network sizes are read from the ``size_a`` and ``size_b`` columns.
        """
        num = self.share.numerator
        denom = self.share.denominator
        return n_differences * (denom + num) <= (col("size_a") + col("size_b")) * (
            denom - num
        )
