"""Pack documents into fixed-length training sequences without splitting those that fit.

Planning uses the linear grouping scheme of Fernandez de la Vega and Lueker (Combinatorica, 1981):

1. Round up the large lengths within groups of equal piece count, leaving few distinct sizes.
2. Solve a linear programme for how often to use each configuration of those sizes.
3. Replace the rounded sizes with actual pieces, which frees some capacity.
4. Place the small pieces using best-fit decreasing.

All four steps need only a histogram of piece lengths, so the plan is as small for a trillion
pieces as for a million. Each piece's position is derived from its rank among pieces of its length.
"""

from vidalens.llm.packing.pieces import cut_pieces
from vidalens.llm.packing.placement import assemble_sequences, pack_pieces

__all__ = ["assemble_sequences", "cut_pieces", "pack_pieces"]
