"""Iterative clustering of networks into families, choosing each pass by its comparison count."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from vidalens.operators.components import connected_components, relabel
from vidalens.operators.families import buckets, pairs
from vidalens.operators.families.buckets import ENTRY, FINGERPRINT
from vidalens.operators.families.threshold import JaccardThreshold
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# Up to this many pairs per entry, comparing them directly is cheaper than another pruning pass.
PAIRS_PER_ENTRY = 16

# Run another pivot pass only if the last one left at most this fraction of the unresolved pairs.
PIVOT_YIELD = 0.9

# A bucket is oversized if it has more than this many unresolved pairs per entry.
CROWDED_PAIRS_PER_ENTRY = 64


def _is_oversized_bucket() -> Column:
    return col("open_pairs") > CROWDED_PAIRS_PER_ENTRY * col("entries")


def _crowd_pairs(
    placed: DataFrame, n_pairs: float, links: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Generate pairs for oversized buckets with the same connectivity as ``open_pairs``.

    Rebucket by rare hospital and use representatives if that takes fewer comparisons than the
    ``n_pairs`` unresolved pairs. Otherwise fall back to ``open_pairs``.
    """
    networks = materialize_as_parquet(placed.select(*ENTRY).distinct())
    entries = materialize_as_parquet(
        buckets.bucket_by_rare_hospital(links, networks, threshold)
    )
    rebucketed = pairs.join_bucket_stats(
        entries, materialize_as_parquet(pairs.find_unresolved_buckets(entries))
    )
    representatives = materialize_as_parquet(pairs.select_representatives(rebucketed))
    (n_representative_pairs,) = representatives.agg(F.sum("outsiders")).first()
    if (n_representative_pairs or 0) < n_pairs:
        return pairs.generate_representative_pairs(rebucketed, representatives)
    return pairs.open_pairs(placed)


def _iter_relabellings(
    links: DataFrame, networks: DataFrame, threshold: JaccardThreshold
) -> Iterator[DataFrame]:
    """Yield label mappings that, applied in order, map every network to its family."""
    shards = materialize_as_parquet(buckets.shard_networks(links, networks, threshold))
    entries = materialize_as_parquet(buckets.bucket_by_signature(shards, threshold))
    prev_n_pairs = inf

    def merge_families(candidates: DataFrame) -> DataFrame:
        return connected_components(pairs.verified_edges(candidates, shards, threshold))

    for seed in count():
        unresolved_buckets = materialize_as_parquet(
            pairs.find_unresolved_buckets(entries)
        )
        n_entries, n_pairs, n_oversized_pairs = unresolved_buckets.agg(
            F.sum("entries"),
            F.sum("open_pairs"),
            F.sum(when(_is_oversized_bucket(), col("open_pairs")).otherwise(0)),
        ).first()
        if not n_entries:
            return
        pair_budget = PAIRS_PER_ENTRY * n_entries
        if n_pairs <= pair_budget or n_pairs > PIVOT_YIELD * prev_n_pairs:
            break
        labels = merge_families(pairs.generate_pivot_pairs(entries, seed))
        yield labels
        entries = materialize_as_parquet(relabel(entries, "family", labels))
        prev_n_pairs = n_pairs

    bucket_entries = pairs.join_bucket_stats(entries, unresolved_buckets)
    if n_oversized_pairs <= pair_budget:
        yield merge_families(pairs.open_pairs(bucket_entries))
    else:
        oversized_pairs = _crowd_pairs(
            bucket_entries.filter(_is_oversized_bucket()),
            n_oversized_pairs,
            links,
            threshold,
        )
        yield merge_families(
            pairs.open_pairs(
                bucket_entries.filter(~_is_oversized_bucket())
            ).unionByName(oversized_pairs)
        )


def network_families(
    plans: DataFrame, min_similarity: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return ``n_hospitals``, ``family_id`` and ``family_size`` for each plan that has hospitals.

    Plans are linked if the Jaccard similarity of their hospital sets is at least
    ``min_similarity``. Each family is identified by its lowest plan ID.
    """
    if not Fraction(3, 4) <= min_similarity <= 1:
        raise ValueError(
            "min_shared must be from 3/4 to 1; below, signatures stop being selective"
        )
    raw_links = plans.select("id_plano", "id_estabelecimento").toDF(
        "network", "hospital"
    )
    links = materialize_as_parquet(raw_links.dropna().distinct())
    fingerprints = materialize_as_parquet(buckets.fingerprint_networks(links))
    networks = materialize_as_parquet(
        fingerprints.groupBy(*FINGERPRINT, "sketch").agg(
            F.min("network").alias("network"), F.count("*").alias("copies")
        )
    )
    labelled = networks.withColumn("family", col("network"))
    for labels in _iter_relabellings(links, networks, JaccardThreshold(min_similarity)):
        labelled = materialize_as_parquet(relabel(labelled, "family", labels))
    families = labelled.groupBy("family").agg(
        F.min("network").alias("family_id"), F.sum("copies").alias("family_size")
    )
    members = lookup_join(
        fingerprints, labelled.select(*FINGERPRINT, "family"), FINGERPRINT
    )
    return lookup_join(members, materialize_as_parquet(families), ["family"]).select(
        col("network").alias("id_plano"),
        col("size").alias("n_hospitals"),
        "family_id",
        "family_size",
    )
