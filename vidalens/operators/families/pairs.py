"""Candidate pair generation within buckets and exact Jaccard verification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from vidalens.operators.components import vertex_priority
from vidalens.operators.families.buckets import ENTRY, part_count
from vidalens.operators.families.threshold import JaccardThreshold
from vidalens.operators.lookups import lookup_join, wide_lookup_join
from vidalens.scratch import materialize_as_parquet

PIVOTS = 4

# Side length of the tiles used to distribute a bucket's pairwise comparisons across tasks.
TILE = 2048

_PAIR = [f"{name}_{side}" for side in "ab" for name in ENTRY]


def find_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return multi-family buckets with their size, largest family and cross-family pair count."""
    n = col("n")
    return (
        entries.groupBy("bucket", "family")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.sum(n).alias("entries"),
            max_by("family", struct(n, "family")).alias("largest"),
            (F.sum(n) - F.max(n)).alias("outsiders"),
            ((F.sum(n) ** 2 - F.sum(n**2)) / 2).alias("open_pairs"),
        )
        .filter(col("outsiders") > 0)
    )


def join_bucket_stats(entries: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    """Join entries to the materialized output of ``find_unresolved_buckets``.

    The ``inside`` column flags entries that belong to their bucket's largest family.
    """
    in_largest_family = col("family") == col("largest")
    return lookup_join(entries, bucket_stats, ["bucket"]).withColumn(
        "inside", in_largest_family
    )


def _select_join_side(entries: DataFrame, side: str, *keys: str) -> DataFrame:
    return entries.select(*keys, *(col(name).alias(f"{name}_{side}") for name in ENTRY))


def generate_pivot_pairs(entries: DataFrame, seed: int) -> DataFrame:
    """Pair each entry with up to ``PIVOTS`` pivots drawn from its bucket's smallest families."""
    priority = vertex_priority("family", seed)
    pivots = (
        entries.groupBy("bucket", "family")
        .agg(count("*").alias("n"), F.min(struct(*ENTRY)).alias("pivot"))
        .groupBy("bucket", pmod(priority, lit(PIVOTS)))
        .agg(min_by("pivot", struct("n", priority)).alias("pivot"))
        .select("bucket", "pivot.*")
    )
    return lookup_join(
        _select_join_side(entries, "a", "bucket"),
        materialize_as_parquet(_select_join_side(pivots, "b", "bucket")),
        ["bucket"],
    )


def _pair_minority_entries(
    bucket_entries: DataFrame, partners: DataFrame, partner_count_col: str
) -> DataFrame:
    """Pair each entry outside its bucket's largest family with every partner in that bucket."""

    def assign_tile(count_col: str) -> Column:
        return pmod(xxhash64("network"), ceil(col(count_col) / TILE))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("bigint"), ceil(col(count_col) / TILE) - 1))

    tile_keys = ["bucket", "row", "column"]
    left = (
        bucket_entries.filter(~col("inside"))
        .withColumn("row", assign_tile("outsiders"))
        .withColumn("column", explode_tiles(partner_count_col))
    )
    right = partners.withColumn("column", assign_tile(partner_count_col)).withColumn(
        "row", explode_tiles("outsiders")
    )
    return _select_join_side(left, "a", *tile_keys).join(
        _select_join_side(right, "b", *tile_keys, "inside").hint("merge"), tile_keys
    )


def open_pairs(bucket_entries: DataFrame) -> DataFrame:
    """Return all pairs in each bucket that have at least one entry outside its largest family."""
    is_canonical_pair = col("inside") | (col("network_a") < col("network_b"))
    return (
        _pair_minority_entries(bucket_entries, bucket_entries, "entries")
        .filter(is_canonical_pair)
        .select(*_PAIR)
    )


def select_representatives(bucket_entries: DataFrame) -> DataFrame:
    """Select one entry per bucket and ``kind``, preferring one from the largest family."""
    return (
        bucket_entries.groupBy("bucket", "outsiders", "kind")
        .agg(F.max(struct("inside", *ENTRY)).alias("chosen"))
        .select("bucket", "outsiders", "chosen.*")
    )


def generate_representative_pairs(
    bucket_entries: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Pair each entry outside its bucket's largest family with that bucket's representatives.

    ``representatives`` is the materialized output of ``select_representatives``. If two entries
    are linked, each is also linked to the other's representative, and the representatives to each
    other. These pairs therefore connect everything that ``open_pairs`` would.
    """
    kind_counts = materialize_as_parquet(
        representatives.groupBy("bucket").agg(count("*").alias("kinds"))
    )
    bucket_entries, representatives = (
        lookup_join(df, kind_counts, ["bucket"])
        for df in (bucket_entries, representatives)
    )
    return _pair_minority_entries(bucket_entries, representatives, "kinds").select(
        *_PAIR
    )


def with_hospitals(candidates: DataFrame, shards: DataFrame) -> DataFrame:
    """Join materialized candidate pairs to both networks' hospitals, one row per shard.

    A pivot is paired with its whole bucket, so networks that appear in many pairs are salted.
    """
    hospital_shards = shards.select("n_parts", "shard", "network", "hospitals")
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = candidates.repartition(n_partitions, "network_a", "network_b")
    for side, keys in (("a", ["n_parts"]), ("b", ["n_parts", "shard"])):
        network_col = f"network_{side}"
        lookup = hospital_shards.toDF(
            "n_parts", "shard", network_col, f"hospitals_{side}"
        )
        joined = wide_lookup_join(
            joined, lookup, [network_col, *keys], candidates.select(network_col)
        )
    return joined


def verified_edges(
    pairs: DataFrame, shards: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return edges between families ``a`` and ``b`` for pairs that meet the Jaccard threshold.

    Size and sketch filters prune most pairs before the join to their hospitals.
    """
    size_a, size_b = col("size_a"), col("size_b")
    hamming_distance = bit_count(col("sketch_a").bitwiseXOR(col("sketch_b")))
    pair_columns = (
        "network_a",
        "network_b",
        "family_a",
        "family_b",
        "size_a",
        "size_b",
    )
    candidates = (
        pairs.filter(col("family_a") != col("family_b"))
        .filter(threshold.allows(greatest(hamming_distance, F.abs(size_a - size_b))))
        .select(*pair_columns)
        .distinct()
        .withColumn("n_parts", part_count(greatest(size_a, size_b)))
    )
    return (
        with_hospitals(materialize_as_parquet(candidates), shards)
        .groupBy(*pair_columns)
        .agg(F.sum(size(array_intersect("hospitals_a", "hospitals_b"))).alias("shared"))
        .filter(threshold.allows(size_a + size_b - 2 * col("shared")))
        .select(col("family_a").alias("a"), col("family_b").alias("b"))
    )
