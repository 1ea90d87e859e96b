"""Exact verification of candidate groups, producing spanning edges instead of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vidalens.llm.arrays import lengths_to_row_indices, run_offsets
from vidalens.llm.jaccard.segments import JaccardSimilarity
from vidalens.llm.jaccard.shingles import ShingleSets
from vidalens.llm.linking import TILE, explode_to_tiles
from vidalens.operators.components import local_component_labels
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# Target bytes of text per block. Each text counts as at least LEAST_TEXT_BYTES.
BLOCK_BYTES = 2 << 20
LEAST_TEXT_BYTES = 2 << 10

# A group's anchors are replicated to all of its blocks and take up about this fraction of a block.
ANCHOR_SHARE = 1 / 8

# Shingles in more than this fraction of a tile's texts are counted by matrix multiplication.
_DENSE_SHARE = 1 / 32
_DENSE_COLUMNS = 2048


def pairwise_intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return a matrix with the intersection size of sets ``i`` and ``j > i`` at ``[i, j]``."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.shingles, kind="stable")
    shingles = sets.shingles[order]
    set_ids = lengths_to_row_indices(sets.sizes)[order]
    doc_freqs = np.diff(run_offsets(shingles))
    is_common = doc_freqs > max(1, _DENSE_SHARE * n_sets)
    is_dense = np.repeat(is_common, doc_freqs)
    intersections = np.zeros((n_sets, n_sets), np.int64)

    has_next = np.r_[shingles[1:] == shingles[:-1], False]
    left = right = np.flatnonzero(~is_dense)
    while (active := has_next[right]).any():
        left, right = left[active], right[active] + 1
        np.add.at(intersections.ravel(), set_ids[left] * n_sets + set_ids[right], 1)

    rows = set_ids[is_dense]
    columns = lengths_to_row_indices(doc_freqs[is_common])
    for start in range(0, is_common.sum(), _DENSE_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _DENSE_COLUMNS]))
        incidence = np.zeros((n_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _find_tile_components(tiled: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Label each text with the ``root`` of its connected component within each tile.

    The root is the anchor with the most edges to other anchors, so it is the same in every tile.
    """

    def label_components(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.exact(tile["text"].combine_chunks(), similarity.width)
        adjacency = np.triu(
            similarity.links(
                pairwise_intersection_sizes(sets), sets.sizes[:, None], sets.sizes
            ),
            1,
        )
        doc_ids = tile["doc_id"].to_numpy()
        is_anchor = tile["is_anchor"].to_numpy()
        root_priority = is_anchor * (
            1 + adjacency[is_anchor].sum(0) + adjacency[:, is_anchor].sum(1)
        )
        order = np.lexsort((doc_ids, -root_priority))
        roots = local_component_labels(
            len(order), *np.argsort(order)[np.argwhere(adjacency).T]
        )
        doc_ids = doc_ids[order]
        return pa.table(
            {"group": tile["group"], "doc_id": doc_ids, "root": doc_ids[roots]}
        )

    projected = tiled.select("group", *TILE, "doc_id", "text", "is_anchor")
    return projected.groupBy("group", *TILE).applyInArrow(
        label_components, "group bigint, doc_id bigint, root bigint"
    )


def _n_blocks(weight: Column) -> Column:
    return ceil(F.sum(weight) / BLOCK_BYTES)


def _block_id(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of each group, replicating the group's anchors to every tile."""
    sample_bucket = pmod(
        xxhash64("doc_id", "group"), ceil(col("n_blocks") / ANCHOR_SHARE)
    )
    is_anchor = (sample_bucket == 0) | (col("doc_id") == col("group"))
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    blocks = when(is_anchor, all_blocks).otherwise(array(_block_id("n_blocks")))
    assigned = members.select(
        "*", is_anchor.alias("is_anchor"), explode(blocks).alias("block")
    )
    return assigned.withColumns(dict.fromkeys(TILE, col("block")))


def _build_unmatched_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles pairing texts outside a group's largest component with all texts in the group."""
    component_sizes = roots.groupBy("group", "root").count()
    most_common_root = max_by("root", struct("count", "root"))
    largest = component_sizes.groupBy("group").agg(most_common_root.alias("root"))
    core = materialize_as_parquet(
        lookup_join(
            roots, materialize_as_parquet(largest), ["group", "root"]
        ).distinct()
    )
    labelled = lookup_join(members, core, ["group", "doc_id"], "left")
    is_unmatched = col("root").isNull()
    weight = col("weight")
    block_counts = labelled.groupBy("group").agg(
        _n_blocks(when(is_unmatched, weight).otherwise(0)).alias("n_stray"),
        _n_blocks(when(is_unmatched, 0).otherwise(weight)).alias("n_core"),
    )
    core_block = col("n_stray") + _block_id("n_core")
    block = when(is_unmatched, _block_id("n_stray")).otherwise(core_block)
    assigned = lookup_join(
        labelled,
        materialize_as_parquet(block_counts.filter(col("n_stray") > 0)),
        ["group"],
    )
    assigned = assigned.withColumns({"block": block, "is_anchor": lit(False)})
    return explode_to_tiles(
        assigned, col("n_stray") + when(is_unmatched, col("n_core")).otherwise(0)
    )


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Assign each pivot and its candidates to the ``group`` of that pivot's own smallest pivot.

    This merges the many pivots among near-duplicates, so each text is shuffled about once.
    """
    min_pivots = candidates.groupBy("doc_id").agg(F.min("pivot")).toDF("pivot", "home")
    members = explode(array("pivot", "doc_id")).alias("doc_id")
    joined = lookup_join(
        candidates, materialize_as_parquet(min_pivots), ["pivot"], "left"
    )
    return joined.select(least("pivot", "home").alias("group"), members).distinct()


def verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges ``a``-``b`` spanning the verified matches among each pivot and its candidates.

    ``texts`` must be materialized and have no duplicate rows.

    Each block of a group is first compared with itself and with the anchors. This resolves
    single-block groups, and near-duplicate clusters of any size in linear time. Only the texts
    left outside the largest component are then compared with the other blocks.
    """
    groups = materialize_as_parquet(
        _group_candidates(
            materialize_as_parquet(candidates.filter("pivot != doc_id").distinct())
        )
    )
    weight = greatest(octet_length("text"), lit(LEAST_TEXT_BYTES))
    members = lookup_join(texts, groups, ["doc_id"]).withColumn("weight", weight)
    size_aggs = _n_blocks(col("weight")).alias("n_blocks"), count("*").alias("n_texts")
    group_sizes = materialize_as_parquet(
        members.groupBy("group").agg(*size_aggs).filter(col("n_texts") > 1)
    )
    roots = materialize_as_parquet(
        _find_tile_components(
            _build_anchor_tiles(lookup_join(members, group_sizes, ["group"])),
            similarity,
        )
    )

    large_groups = group_sizes.filter(col("n_blocks") > 1).select("group")
    if not large_groups.isEmpty():
        unmatched_tiles = _build_unmatched_tiles(
            *(lookup_join(df, large_groups, ["group"]) for df in (members, roots))
        )
        roots = roots.unionByName(
            materialize_as_parquet(_find_tile_components(unmatched_tiles, similarity))
        )
    return roots.filter("doc_id != root").select("doc_id", "root").toDF("a", "b")
