"""Blocking for the similarity join: every pair of matching networks shares at least one bucket.

A ``network`` is identified by the id of a plan that uses it. An entry assigns it to a ``bucket``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from vidalens.functions.bitmaps import bitmap_bit_mask
from vidalens.operators.families.threshold import JaccardThreshold
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

MIN_PARTS = 8

# Networks are only collected into arrays in shards of this many parts (about 2,000 hospitals).
PARTS_PER_SHARD = 1024

# Networks with more hospitals than this are range-partitioned and sorted across multiple tasks.
SORTED_AT_ONCE = 2048

FINGERPRINT = ("size", "hash_1", "hash_2")
ENTRY = ("network", "family", "size", "sketch")


def _hospital_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "hospital")


def part_count(size: Column) -> Column:
    """Return the power of two that gives one or two hospitals per part, at least ``MIN_PARTS``."""
    return greatest(F.pow(2.0, floor(log2(size))), lit(MIN_PARTS)).cast("bigint")


def fingerprint_networks(links: DataFrame) -> DataFrame:
    """Compute each network's ``FINGERPRINT`` and bitmap sketch (each hospital flips one bit)."""
    return links.groupBy("network").agg(
        count("*").alias("size"),
        bit_xor(_hospital_hash(1)).alias("hash_1"),
        bit_xor(_hospital_hash(2)).alias("hash_2"),
        bit_xor(bitmap_bit_mask(_hospital_hash(3))).alias("sketch"),
    )


def shard_networks(
    links: DataFrame, networks: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Collect ``hospitals`` into shards for networks large enough to have a non-identical match.

    A pair is compared using the part count of its larger network, so a network whose size is just
    below a power of two is also emitted with the next part count.
    """
    size = col("size")
    part_counts = array(part_count(size), part_count(threshold.largest_partner(size)))
    eligible_networks = networks.filter(threshold.most_differences(size) > 0).select(
        "network", "size", "sketch", array_distinct(part_counts).alias("counts")
    )
    return (
        lookup_join(links, eligible_networks, ["network"])
        .withColumn("n_parts", explode("counts"))
        .withColumn(
            "shard", floor(pmod(xxhash64("hospital"), "n_parts") / PARTS_PER_SHARD)
        )
        .groupBy("network", "size", "sketch", "n_parts", "shard")
        .agg(collect_list("hospital").alias("hospitals"))
    )


def _compute_signatures(shards: DataFrame) -> DataFrame:
    """Compute a hash signature for each non-empty part, plus one empty-set signature per shard.

    The empty-set signature is the most frequent, so it is only selected when a network has too few
    non-empty parts to guarantee sharing another signature with its matches.
    """
    keys = ("network", "size", "sketch", "n_parts", "shard")
    token = when(col("hospital").isNotNull(), xxhash64("hospital"))
    return (
        shards.select(
            *keys, explode(array_append("hospitals", lit(None))).alias("hospital")
        )
        .groupBy(*keys, pmod(token, "n_parts").alias("part"))
        .agg(bit_xor(token).alias("content"))
        .select(*keys, xxhash64("n_parts", "content").alias("bucket"))
    )


def bucket_by_signature(shards: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Bucket each network by its k + 1 rarest signatures, where k differences are allowed.

    Hospitals are hashed into parts, and each part's content is a signature. Matching networks
    differ in few hospitals and hence in few parts (Arasu, Ganti and Kaushik, VLDB 2006; Deng et
    al., VLDB 2015). Buckets stay small even when every hospital belongs to many networks.
    """
    signatures = materialize_as_parquet(_compute_signatures(shards))
    shared_buckets = (
        signatures.groupBy("bucket")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("network", "n_parts", "shard").orderBy(
        asc_nulls_first("holders"), "bucket"
    )
    return (
        lookup_join(
            signatures, materialize_as_parquet(shared_buckets), ["bucket"], "left"
        )
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("holders").isNotNull())
        .filter(col("rank") <= threshold.most_differences(col("size")) + 1)
        .withColumn("family", col("network"))
        .select("bucket", *ENTRY)
    )


def _with_suffix_hashes(links: DataFrame) -> DataFrame:
    """Add the suffix ``length`` and two suffix hashes to each materialized network-hospital link.

    Hospitals are range-partitioned by descending frequency. Each suffix combines a running
    aggregate within its last range with the totals of the network's preceding ranges.
    """
    order = (desc("holders"), "hospital")
    keys = ("network", "stretch")
    frequencies = links.groupBy("hospital").agg(count("*").alias("holders"))
    frequencies = frequencies.repartitionByRange(*order).withColumn(
        "stretch", spark_partition_id()
    )
    is_large = col("size") > SORTED_AT_ONCE
    partitioned = lookup_join(links, materialize_as_parquet(frequencies), ["hospital"])
    partitioned = partitioned.withColumn(
        "stretch", when(is_large, col("stretch")).otherwise(0)
    )

    aggs = {
        "length": count("*"),
        **{f"hash_{n}": bit_xor(_hospital_hash(n)) for n in (1, 2)},
    }
    range_groups = partitioned.filter(is_large).groupBy(*keys)
    totals = range_groups.agg(*(expr.alias(name) for name, expr in aggs.items()))
    preceding_window = Window.partitionBy("network").orderBy("stretch")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {
        "earlier_length": F.sum("length").over(preceding_window),
        **{f"earlier_{n}": bit_xor(f"hash_{n}").over(preceding_window) for n in (1, 2)},
    }
    running_window = Window.partitionBy(*keys).orderBy(*order)
    return (
        lookup_join(
            partitioned,
            materialize_as_parquet(totals.withColumns(offsets).drop(*aggs)),
            keys,
            "left",
        )
        .fillna(0, list(offsets))
        .withColumns({name: expr.over(running_window) for name, expr in aggs.items()})
        .withColumn("length", col("length") + col("earlier_length"))
        .withColumns({f"hash_{n}": F.expr(f"hash_{n} ^ earlier_{n}") for n in (1, 2)})
    )


def bucket_by_rare_hospital(
    links: DataFrame, networks: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Bucket networks by each hospital that could be the rarest one shared with a match.

    This is prefix filtering: the pair's intersection lies in the suffix made up of that hospital
    and the more frequent ones. Networks with the same size and suffix form an equivalence class
    (``kind``). Any number of networks made of a common core plus hospitals unique to each network
    reduces to only a few classes.
    """
    return (
        _with_suffix_hashes(
            materialize_as_parquet(lookup_join(links, networks, ["network"]))
        )
        .filter(threshold.largest_partner(col("length")) >= col("size"))
        .select(
            col("hospital").alias("bucket"), struct(*FINGERPRINT).alias("kind"), *ENTRY
        )
    )
