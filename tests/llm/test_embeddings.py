"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

from math import inf, nan
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import (
    VECTORS_SCHEMA,
    reference_components,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from vidalens.llm import neighbours
from vidalens.llm.embedding_dedup import links, near_duplicate_vectors
from vidalens.llm.embedding_dedup.forest import SpillForest
from vidalens.llm.embedding_dedup.sketches import Sketcher, candidate_pair_mask
from vidalens.llm.neighbours import PrefixForest, nearest_neighbours
from vidalens.llm.vectors import normalize_rows

INVALID_VECTORS = [None, [], [0, 0], [1, None], [1, nan], [1, inf]]


def embeddings(spark, records):
    return with_conflicting_columns(table(spark, VECTORS_SCHEMA, records))


def test_links_are_counted_once_across_trees_spills_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1000, 32))
    cluster = base_vectors[0] + rng.normal(scale=0.11, size=(500, 32))
    perturbed = 7 * base_vectors[:300] + rng.normal(scale=1.3, size=(300, 32))
    vectors = np.vstack(
        [base_vectors, cluster, perturbed, cluster[:40], cluster[:40]]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    records = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result_df = near_duplicate_vectors(
        embeddings(spark, records), leaf_size=64, sample_size=400
    )
    assert rows(result_df) == [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in components.items()
    ]


def test_deep_trees_colocate_pairs_at_similarity_threshold():
    rng = np.random.default_rng(1)
    left, orthogonal = (normalize_rows(rng.normal(size=(2000, 64))) for _ in range(2))
    orthogonal = normalize_rows(
        orthogonal - left * (left * orthogonal).sum(1, keepdims=True)
    )
    right = 0.98 * left + np.sqrt(1 - 0.98**2) * orthogonal
    forest = SpillForest.fit(
        orthogonal, n_trees=8, depth=20, margin=links.SPILL * 0.2 / 8, seed=0
    )
    left_leaves, right_leaves = (
        set(zip(*forest.leaves(side))) for side in (left, right)
    )
    assert len({row for row, _ in left_leaves & right_leaves}) >= 0.995 * 2000
    assert len(left_leaves) < 2000 * 8 * 3


@pytest.mark.parametrize("threshold", [0.5, 0.98, 0.9999])
@pytest.mark.parametrize("dimension", [2, 16, 200])
@pytest.mark.parametrize("n_sampled", [0, 3, 500])
def test_sketch_filter_has_no_false_negatives_at_threshold(
    threshold, dimension, n_sampled
):
    rng = np.random.default_rng(2)
    left, orthogonal = (
        normalize_rows(rng.normal(size=(500, dimension))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - left * (left * orthogonal).sum(1, keepdims=True)
    )
    right = threshold * left + np.sqrt(1 - threshold**2) * orthogonal
    sketches = Sketcher.fit(left[:n_sampled], threshold).sketch(
        np.vstack([left, right])
    )
    assert candidate_pair_mask(sketches).diagonal(500).all()


def test_verifies_only_near_duplicates_each_in_a_single_leaf(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors[:50] + rng.normal(scale=0.05, size=(50, 64))]
    )
    monkeypatch.setattr(links, "_verified", verify_spy := Mock(wraps=links._verified))
    records = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    result_df = near_duplicate_vectors(embeddings(spark, records), leaf_size=64)
    assert (
        result_df.filter("n_links = 1").count()
        == verify_spy.call_args.args[0].count()
        == 100
    )


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match(spark):
    records = [(i, vector, 1) for i, vector in enumerate(INVALID_VECTORS * 2)]
    records += [(20, [1, 2], None), (21, [1, 2], None), (None, [1, 2], 1)]
    records += [
        (31, [1, 2], 1),
        (31, [1, 2], 1),
        (30, [1e-30, 2e-30], 1),
        (32, [1, 2], 2),
    ]
    assert rows(near_duplicate_vectors(embeddings(spark, records))) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in (*range(12), 20, 21)),
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
        (32, 0, 32, True),
    ]


def test_empty_input_returns_no_rows_and_dimension_mismatch_raises(spark):
    empty_df = embeddings(spark, [])
    mismatched_df = embeddings(spark, [(1, [1], 1), (2, [1, 1], 1)])
    assert near_duplicate_vectors(empty_df).isEmpty()
    assert nearest_neighbours(empty_df, mismatched_df.limit(1)).isEmpty()
    with pytest.raises(ValueError, match="cannot be compared"):
        nearest_neighbours(mismatched_df, empty_df)
    with pytest.raises(ValueError, match="cannot be compared"):
        near_duplicate_vectors(mismatched_df, within=None)


@pytest.mark.parametrize("shape", ["sphere", "clusters of unequal lengths"])
def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 400)
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.normal(size=(1500, 48)))
    if shape != "sphere":
        centroids = rng.normal(3, 1, (20, 48)) * rng.uniform(0.1, 3, (20, 1))
        vectors = vectors * rng.uniform(0.5, 4, (1500, 1)) + rng.choice(centroids, 1500)
    vectors = vectors.astype(np.float32).astype(float)
    index_df = embeddings(spark, enumerate(vectors.tolist()))
    results = np.array(
        rows(nearest_neighbours(index_df, index_df.filter("vec_id % 3 = 0")))
    )
    hits = 0
    for top_k, query_id in zip(results.reshape(500, 10, 4), range(0, 1500, 3)):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        ids = top_k[:, 2].astype(int)
        assert top_k[:, :2].tolist() == [[query_id, rank] for rank in range(1, 11)]
        assert top_k[:, 3] == pytest.approx(np.sort(distances[ids]), rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits >= 0.95 * 5000


def make_instrumented_forest(vectors):
    """Return a forest and a list that records the candidate rows visited by its queries."""
    forest = PrefixForest(vectors, n_trees=64, seed=0)
    visited = []
    original_ascend = forest.ascend

    def recording_ascend(keys):
        for prefix_length, candidates in original_ascend(keys):
            visited.extend(candidates)
            yield prefix_length, candidates

    forest.ascend = recording_ascend
    return forest, visited


def test_query_on_clustered_data_scans_few_candidates():
    rng = np.random.default_rng(3)
    vectors = rng.choice(rng.normal(size=(100, 32)), 4000) + rng.normal(
        0, 0.2, (4000, 32)
    )
    forest, visited = make_instrumented_forest(vectors)
    forest.nearest(vectors[0], forest.keys(vectors[:1])[0], 10, 0.95, barred=range(1))
    assert 10 < len(visited) == len(set(visited)) < 200


def test_distance_bound_terminates_shard_search_early():
    query, *shard_vectors = np.random.default_rng(4).normal(size=(4001, 32))
    forest, visited = make_instrumented_forest(np.array(shard_vectors))
    search_args = query, forest.keys(query[None])[0], 10, 0.95, range(0)
    assert len(forest.nearest(*search_args, reach=1.5)[0]) == 0 and len(visited) < 40
    assert len(forest.nearest(*search_args)[0]) == 10 and len(visited) > 400


def test_breaks_ties_by_lowest_id_across_rounds(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 20)
    duplicates_df = embeddings(spark, [(i, [1, 2]) for i in range(120)])
    result_df = nearest_neighbours(
        duplicates_df, duplicates_df.filter("vec_id = 1"), k=3
    )
    assert rows(result_df) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    records = [(i, vector) for i, vector in enumerate(INVALID_VECTORS, start=50)] + [
        (None, [1, 1])
    ]
    records += [(4, [1, 1]), (3, [1, 1]), (3, [1, 1]), (2, [4, 5]), (1, [-2, -3])]
    index_df = embeddings(spark, records)
    result_df = nearest_neighbours(index_df, index_df.filter("vec_id >= 4"))
    assert rows(result_df) == [(4, 1, 3, 0.0), (4, 2, 1, 5.0), (4, 3, 2, 5.0)]
