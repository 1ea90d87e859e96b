"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Based on Dasgupta and Freund (STOC 2008) and Liu, Moore, Gray and Yang (NIPS 2004). Each tree
recursively splits the vectors along random directions, assigning those near a split to both
children. Near duplicates are then very likely to share a leaf in at least one tree. Within each
leaf, compact sketches prefilter the candidates. Only the remaining vectors are fetched and verified
in double precision, and the resulting edges are merged into connected components.
"""

from vidalens.llm.embedding_dedup.links import near_duplicate_vectors

__all__ = ["near_duplicate_vectors"]
