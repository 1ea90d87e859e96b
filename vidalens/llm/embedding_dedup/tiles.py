"""Per-tile operations: filter candidates by sketch, then verify them on the full vectors.

Two vectors may share a leaf in every tree. Each pair is handled only in its lowest shared leaf, in
the tile for its two blocks, so each row carries its ``earlier`` leaves and its ``block``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vidalens.llm.embedding_dedup.sketches import candidate_pair_mask
from vidalens.llm.linking import TILE
from vidalens.llm.vectors import as_matrix, normalize_rows
from vidalens.operators.components import local_component_labels

VERIFIED_SCHEMA = "number bigint, original bigint, root bigint, n_others bigint"

_LEAVES_PER_MATMUL = 1024


def _shared_leaf_mask(leaves: pa.ListArray) -> np.ndarray:
    """Return a pairwise mask of the lists that share at least one leaf."""
    rows = pc.list_parent_indices(leaves).to_numpy()
    columns = np.unique(leaves.flatten().to_numpy(), return_inverse=True)[1]
    shares_leaf = np.zeros((len(leaves), len(leaves)), bool)
    chunk_ids, columns = np.divmod(columns, _LEAVES_PER_MATMUL)
    for in_chunk in (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids)):
        incidence = np.zeros((len(leaves), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        shares_leaf |= incidence @ incidence.T > 0
    return shares_leaf


def _select_tile_pairs(
    tile: pa.Table, pair_mask: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the rows paired in ``pair_mask`` and a mask of their pairs assigned to this tile."""
    np.fill_diagonal(pair_mask, False)
    if tile[TILE[0]][0] != tile[TILE[1]][0]:
        pair_mask &= np.not_equal.outer(*[tile["block"].to_numpy()] * 2)
    paired_rows = np.flatnonzero(pair_mask.any(1))
    tile = tile.take(paired_rows)
    return tile, pair_mask[np.ix_(paired_rows, paired_rows)] & ~_shared_leaf_mask(
        tile["earlier"].combine_chunks()
    )


def screen(tile: pa.Table) -> pa.Table:
    """Return the rows whose ``sketch`` indicates a possible match in this tile."""
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    tile, pair_mask = _select_tile_pairs(
        tile.drop_columns("sketch"), candidate_pair_mask(sketches)
    )
    return tile.filter(pair_mask.any(1))


def verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the match count and local component ``root`` of each vector matched in this tile."""
    unit_vectors = normalize_rows(as_matrix(tile["embedding"]))
    tile, adjacency = _select_tile_pairs(
        tile.drop_columns("embedding"), unit_vectors @ unit_vectors.T >= threshold
    )
    roots = local_component_labels(len(tile), *np.nonzero(np.triu(adjacency)))
    columns = {
        "number": tile["number"],
        "original": tile["original"],
        "root": tile["original"].take(roots),
        "n_others": adjacency @ tile["copies"].to_numpy(),
    }
    return pa.table(columns).filter(adjacency.any(1))
