"""Group plans with near-duplicate hospital networks into families.

Two plans share an edge if the Jaccard similarity of their networks meets a threshold, and a family
is a connected component. The result is exact and avoids an all-pairs comparison:

1. Deduplicate identical networks by a 128-bit fingerprint.
2. Assign networks to small buckets (blocking) so that every matching pair shares at least one.
3. In large buckets, first compare networks with a few pivots, and skip pairs that are then already
   connected. A family only needs a spanning tree, not every edge.
4. Re-bucket the remaining large groups of similar but non-matching networks by their rare
   hospitals, so that only a few representatives need to be compared.
5. Verify the remaining candidate pairs against their hospitals and compute connected components.
"""

from vidalens.operators.families.search import network_families

__all__ = ["network_families"]
