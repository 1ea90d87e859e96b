"""Tests for network families and connected components against brute-force references."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import inf
from random import Random
from unittest.mock import Mock

import pytest

from tests.support import make_df, rows
from vidalens.operators import components
from vidalens.operators.families import buckets, network_families, pairs, search
from vidalens.operators.families.threshold import JaccardThreshold

LINKS_SCHEMA = {"id_plano": "bigint", "id_estabelecimento": "bigint"}


def reference_components(vertices, edges):
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in vertices}


def brute_force_families(networks, min_jaccard):
    edges = [
        (a, b)
        for a, b in combinations(networks, 2)
        if len(networks[a] & networks[b])
        >= min_jaccard * len(networks[a] | networks[b])
    ]
    roots = reference_components(networks, edges)
    sizes = Counter(roots.values())
    return sorted(
        (plan, len(networks[plan]), root, sizes[root]) for plan, root in roots.items()
    )


def assert_matches_brute_force(spark, hospital_sets, min_jaccard=Fraction(4, 5)):
    networks = {
        plan: set(hospitals) for plan, hospitals in enumerate(hospital_sets, start=-3)
    }
    links = [
        (plan, hospital)
        for plan, hospitals in networks.items()
        for hospital in hospitals
    ]
    links += [*links[::5], (None, 1), (0, None), (10**9, None)]
    df = make_df(spark, LINKS_SCHEMA, [dict(zip(LINKS_SCHEMA, link)) for link in links])
    actual = rows(network_families(df, min_jaccard))
    assert actual == brute_force_families(networks, min_jaccard)
    return actual


def make_mutated_networks(seed):
    rng, networks = Random(seed), []
    for _ in range(60):
        network = set(
            rng.sample(range(90), rng.choice([1, 3, 4, 5, 7, 8, 14, 16, 30, 33]))
        )
        for _ in range(5):
            networks.append(network)
            changes = set(rng.sample(range(90), rng.randint(0, 1 + len(network) // 4)))
            network = (network ^ changes) or network
    return networks


@pytest.mark.parametrize("share", [Fraction(3, 4), Fraction(4, 5), Fraction(1)])
def test_networks_near_threshold_match_brute_force(spark, share):
    assert_matches_brute_force(
        spark, make_mutated_networks(seed=share.numerator), share
    )


def test_threshold_is_inclusive_and_families_are_transitive(spark):
    chain = [
        range(start, start + 9) for start in Random(0).sample(range(1000, 1150), 150)
    ]
    actual = assert_matches_brute_force(
        spark, [range(4), range(5), range(20, 23), range(20, 24), *chain]
    )
    assert [size for *_, size in actual[:5]] == [2, 2, 1, 1, 150]


def test_networks_match_when_all_hospitals_hash_to_one_part(spark):
    same_part = spark.range(500).filter(f"pmod(xxhash64(id), {buckets.MIN_PARTS}) = 0")
    hospitals = [hospital for (hospital,) in same_part.take(5)]
    assert assert_matches_brute_force(spark, [hospitals[:4], hospitals])[0][-1] == 2


def test_sharding_and_tiling_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(buckets, "PARTS_PER_SHARD", 4)
    monkeypatch.setattr(pairs, "TILE", 3)
    assert_matches_brute_force(spark, make_mutated_networks(seed=9))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs verified in each pass."""
    counts, original_verify = [], pairs.verified_edges

    def count_and_verify(candidates, *args):
        counts.append(candidates.select("network_a", "network_b").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(pairs, "verified_edges", count_and_verify)
    return counts


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, compared):
    near_duplicates = [{*range(20), 1000 + n} for n in range(700)]
    partial_overlaps = [{*range(14), *range(50, 56), 2000 + n} for n in range(300)]
    assert_matches_brute_force(
        spark, [*near_duplicates, *partial_overlaps, range(10, 30)]
    )
    assert sum(compared) < 30 * 1000


def test_large_group_just_below_threshold_avoids_all_pairs_comparison(spark, compared):
    near_misses = [{*range(10), 1000 + n, 2000 + n // 2} for n in range(600)]
    less_similar = [{*range(10), 3000 + n, 4000 + n} - {n % 20} for n in range(900)]
    matching = [{*range(10), 5000 + n} for n in range(100)]
    assert_matches_brute_force(
        spark, [*near_misses, *less_similar, *matching, {*range(10), 3015}]
    )
    assert sum(compared) < 50 * 1600


@pytest.mark.parametrize("seed", [1, 2])
def test_search_via_representatives_matches_brute_force(spark, monkeypatch, seed):
    original_crowd_pairs = search._crowd_pairs
    monkeypatch.setattr(search, "PAIRS_PER_ENTRY", 0)
    monkeypatch.setattr(search, "CROWDED_PAIRS_PER_ENTRY", 0)
    monkeypatch.setattr(search, "PIVOT_YIELD", 1e-9)
    monkeypatch.setattr(pairs, "PIVOTS", 1)
    monkeypatch.setattr(pairs, "TILE", 7)
    monkeypatch.setattr(
        search,
        "_crowd_pairs",
        lambda entries, _, *args: original_crowd_pairs(entries, inf, *args),
    )
    rng = Random(seed)
    shared_core_networks = [
        {*rng.sample(range(100, 112), rng.randint(9, 12))}
        | {*rng.sample(range(200, 400), rng.choice([1, 2, 2, 2, 3, 3]))}
        for _ in range(300)
    ]
    assert_matches_brute_force(
        spark, [*make_mutated_networks(seed), *shared_core_networks]
    )


def test_chunked_sort_of_large_network_yields_same_bucket_entries(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    links = spark.range(6000).selectExpr(
        "id % 3 network", "pmod(hash(id), 3000) + 0L hospital"
    )
    links = links.distinct()
    networks = buckets.fingerprint_networks(links).selectExpr(
        "network", "network family", "size", "sketch"
    )
    threshold = JaccardThreshold(Fraction(4, 5))
    expected = rows(buckets.bucket_by_rare_hospital(links, networks, threshold))

    monkeypatch.setattr(buckets, "SORTED_AT_ONCE", 100)
    assert rows(buckets.bucket_by_rare_hospital(links, networks, threshold)) == expected
    chunks = buckets._with_suffix_hashes(links.join(networks, "network")).groupBy(
        "network", "size", "stretch"
    )
    assert chunks.count().filter("count > size / 3").isEmpty()


def test_rejects_threshold_below_minimum(spark):
    with pytest.raises(ValueError, match="min_shared"):
        network_families(make_df(spark, LINKS_SCHEMA, []), Fraction(1, 2))


def make_random_graph_with_self_loop():
    rng = Random(4)
    return [(rng.randrange(900), rng.randrange(900)) for _ in range(450)] + [
        (5000, 5000)
    ]


GRAPHS = {
    "random": make_random_graph_with_self_loop(),
    "chain": [(vertex, vertex + 1) for vertex in range(3000)],
    "hub": [(1500, leaf) for leaf in range(3000)],
    "empty": [],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_across_partitions(spark, configure, monkeypatch, edges):
    configure("spark.sql.adaptive.enabled", "false")
    contract_spy = Mock(wraps=components._contract)
    monkeypatch.setattr(components, "_contract", contract_spy)
    df = make_df(
        spark, {"a": "bigint", "b": "bigint"}, [{"a": a, "b": b} for a, b in edges]
    )
    labels = dict(rows(components.connected_components(df.repartition(8))))
    expected = reference_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert {vertex: expected[label] for vertex, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))
    assert contract_spy.call_count <= 12
