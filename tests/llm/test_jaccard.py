"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_components,
    words,
)
from tests.support import sort_rows, rows
from vidalens.llm.jaccard import drop_near_duplicates, similarity_classes, verification
from vidalens.llm.jaccard.allocation import search_cheapest_probes
from vidalens.llm.jaccard.segments import JaccardSimilarity
from vidalens.llm.jaccard.shingles import ShingleSets


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_similar_pairs(records, width, threshold):
    shingle_sets = [
        (doc_id, shingles(text, width))
        for doc_id, text in records
        if doc_id is not None
    ]
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left
        and 100 * len(left & right) >= round(100 * threshold) * len(left | right)
    ]


def assert_matches_brute_force(spark, records, width, threshold):
    components = reference_components(
        dict(records), brute_force_similar_pairs(records, width, threshold)
    )
    actual = rows(
        similarity_classes(make_documents_df(spark, records), width, threshold)
    )
    assert actual == sort_rows(
        (doc_id, len(shingles(text, width)), components[doc_id])
        for doc_id, text in records
    )
    return actual


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


def make_near_duplicate_corpus(seed):
    """Generate chains of successive edits, a dense cluster, and texts with shared boilerplate."""
    rng, texts = Random(seed), []
    for size in [*range(1, 40, 2), 60, 100, 150, 400]:
        tokens = words(rng, size)
        for _ in range(5):
            texts.append(
                tokens := apply_random_edits(
                    rng, tokens, rng.randint(0, 1 + size // 40)
                )
            )
    original = words(rng, 90)
    boilerplate = words(rng, 60)
    texts += [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(200)]
    texts += [boilerplate + words(rng, rng.randint(1, 30)) for _ in range(100)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts), start=-5))


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.7)])
def test_clusters_match_brute_force_with_small_blocks(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(verification, "BLOCK_BYTES", 30 * verification.LEAST_TEXT_BYTES)
    actual = assert_matches_brute_force(
        spark, make_near_duplicate_corpus(width), width, threshold
    )
    assert 20 < len({component for *_, component in actual}) < 350


def test_handles_edge_cases_duplicates_long_texts_and_threshold_boundary(spark):
    long_tokens = words(Random(0), 150_000)
    boundary_tokens = [f"w{i}" for i in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "école",
        "École",
        long_tokens,
        long_tokens[9:],
    ]
    texts += [boundary_tokens, boundary_tokens[:11], boundary_tokens[2:]]
    records = [
        (i, " ".join(t) if isinstance(t, list) else t) for i, t in enumerate(texts)
    ]
    records += [(None, "One"), *[(70, "same row")] * 40, (71, "same row"), (71, "one")]
    components = {
        doc_id: component
        for doc_id, _, component in assert_matches_brute_force(spark, records, 3, 0.9)
    }
    assert [components[doc_id] for doc_id in (8, 21, 22, 23, 70, None)] == [
        8,
        21,
        21,
        23,
        3,
        None,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(Random(0), 80))
    records = [(3, text), *[(2, f"{text} more")] * 2, (4, ""), (5, None), (None, text)]
    docs = make_documents_df(spark, records)
    assert rows(drop_near_duplicates(docs)) == rows(
        docs.filter("not doc_id <=> 3").distinct()
    )


def test_probes_find_all_similar_pairs_and_avoid_shared_boilerplate(spark):
    rng = Random(7)
    records = make_near_duplicate_corpus(7)
    boilerplate = words(rng, 120)
    boilerplate_records = [
        (i, " ".join(boilerplate + words(rng, 30))) for i in range(1000, 1200)
    ]
    docs = make_documents_df(spark, records + boilerplate_records).select(
        "doc_id", "text"
    )
    pivots = {doc_id: {doc_id} for doc_id, _ in records + boilerplate_records}
    for pivot, doc_id in search_cheapest_probes(
        docs, JaccardSimilarity(3, Fraction(9, 10))
    ).collect():
        pivots[doc_id].add(pivot)
    assert all(
        pivots[a] & pivots[b] for a, b in brute_force_similar_pairs(records, 3, 0.9)
    )
    assert sum(len(pivots[doc_id]) > 1 for doc_id, _ in boilerplate_records) < 20


@pytest.mark.parametrize("width", [1, 3, 9])
def test_intersection_sizes_are_exact(width):
    texts = [text for _, text in make_near_duplicate_corpus(1)[:150]]
    shingle_sets = [shingles(text, width) for text in texts]
    actual = verification.pairwise_intersection_sizes(
        ShingleSets.exact(pa.array(texts), width)
    )
    expected = [[len(a & b) for b in shingle_sets] for a in shingle_sets]
    assert np.array_equal(np.triu(actual, 1), np.triu(expected, 1))
