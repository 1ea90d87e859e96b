"""Skew-tolerant joins to narrow lookup tables of any size that have few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from vidalens.functions.bitmaps import bitmap_bit_mask
from vidalens.scratch import materialize_as_parquet

# A million narrow rows (a few numbers or a file name) fit comfortably in executor memory.
BROADCAST_ROWS = 1_000_000

# Maximum Bloom filter size in 64-bit words, and the key count above which it prunes few rows.
FILTER_WORDS = 4_000_000
FILTER_KEYS = 16 * FILTER_WORDS

# ``split_by_bloom_filter`` sizes its filter for at most this many keys (a million words).
# Additional keys are still inserted, at the cost of a higher false positive rate.
SIFT_KEYS = 4_000_000

# A key with at least this fraction of the rows is hot, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001


def _is_hot(rows: DataFrame, key_hash: Column) -> Column:
    """Return a predicate matching all hot keys, detected in one scan of the key columns."""
    frequent_keys = rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE)
    return key_hash.isin(frequent_keys.first()[0])


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], hot: Column, how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for every salt."""
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt with the partition ID so that the salt is deterministic across task retries.
    salted = rows.withColumn(
        "_salt", when(hot, spark_partition_id() % n_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(hot, n_salts - 1).otherwise(0))
    replicated = table.withColumn("_salt", explode(salt_values))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _split_by_key_hash(
    rows: DataFrame,
    table: DataFrame,
    key_hash: Column,
    n_keys: int,
    materialize_filter: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``table``.

    Uses a broadcast Bloom filter in which each key sets four bits of one word. Set
    ``materialize_filter`` to reuse the filter when the two results feed separate queries.
    """
    word_index = pmod(shiftright(key_hash, 24), lit(min(n_keys // 4 + 1, FILTER_WORDS)))
    bit_mask = reduce(
        Column.bitwiseOR,
        (bitmap_bit_mask(shiftright(key_hash, shift)) for shift in (0, 6, 12, 18)),
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    if materialize_filter:
        bloom_filter = materialize_as_parquet(bloom_filter)
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def _key_hash(table: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).cast(table.schema[key].dataType) for key in keys))


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against a materialized table.

    Rows with the same key end up in the same result, and null is treated as a regular key. The
    rows are not shuffled; only a Bloom filter of bounded size is broadcast.
    """
    return _split_by_key_hash(
        rows, table, _key_hash(table, keys), min(table.count(), SIFT_KEYS)
    )


def wide_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], key_sample: DataFrame
) -> DataFrame:
    """Inner join to a lookup table that is too wide to broadcast based on row count alone.

    Hot keys are salted. They are detected in ``key_sample``, a materialized DataFrame with a subset
    of the join key columns.
    """
    hot = _is_hot(key_sample, _key_hash(table, key_sample.columns))
    return _salted_join(rows, table, keys, hot, "inner")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    n_keys: int | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Compute ``rows.join(table, keys, how)`` for an inner, left, semi or anti join.

    The table is counted and broadcast if it is small. Otherwise both sides are shuffled, with hot
    keys salted; a semi or anti join shuffles only the rows that pass a Bloom filter. Either side
    may be read more than once, so pass materialized data rather than an expensive query.

    Two options each save a pass without affecting the result. ``n_keys`` is the table's row count,
    if known. ``few_match`` materializes the rows that pass the Bloom filter and detects hot keys
    among those rows only, which is worthwhile when most rows have no match.
    """
    if n_keys is None:
        n_keys = table.count()
    if n_keys <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    key_hash = _key_hash(table, keys)
    if how not in ("left_semi", "left_anti") or n_keys > FILTER_KEYS:
        return _salted_join(rows, table, keys, _is_hot(rows, key_hash), how)
    candidates, unmatched = _split_by_key_hash(
        rows, table, key_hash, n_keys, few_match and how == "left_anti"
    )
    if few_match:
        candidates = materialize_as_parquet(candidates)
    hot = _is_hot(candidates if few_match else rows, key_hash)
    joined = _salted_join(candidates, table, keys, hot, how)
    return joined if how == "left_semi" else joined.unionByName(unmatched)
