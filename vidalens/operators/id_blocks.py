"""Cluster enrolments by ID block so that a batch of movements can skip unaffected data.

Consecutive IDs form a block. Tables are sorted by block and written in small row groups, so Parquet
dictionary filtering skips every row group that contains none of a batch's blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, when

BLOCK_BITS = 10

# Block numbers wrap around, which bounds the size of a batch's IN list.
N_BLOCKS = 1 << 16

# Parquet writer options for tables laid out by ``cluster_by_id_block``.
SMALL_ROW_GROUPS = {"parquet.block.size": str(256 << 10)}


def with_id_block(df: DataFrame) -> DataFrame:
    """Add ``id_block`` if missing. An existing column is kept to preserve predicate pushdown."""
    if "id_block" in df.columns:
        return df
    block = pmod(shiftright("id_beneficiario", BLOCK_BITS), lit(N_BLOCKS))
    return df.withColumn("id_block", block.cast("int"))


def cluster_by_id_block(df: DataFrame, last: Column | None = None) -> DataFrame:
    """Rebalance and sort rows by ``id_block`` for writing. Skewed blocks are split across tasks.

    Rows matching ``last`` are sorted to the end of each file so that scans can skip them.
    """
    sort_key = col("id_block")
    if last is not None:
        # Keep a single sort key so that Spark can still use radix sort.
        sort_key += when(last, N_BLOCKS).otherwise(0)
    return (
        with_id_block(df).hint("rebalance", "id_block").sortWithinPartitions(sort_key)
    )


def build_block_filter(batch: DataFrame) -> tuple[Column, int]:
    """Return a predicate on the batch's ID blocks and the batch's row count, computed in one pass.

    The predicate matches all rows of the batch's enrolments, and few others if the batch is small.
    """
    block_counts = with_id_block(batch).groupBy("id_block").count().toArrow()
    blocks = block_counts["id_block"].drop_null().to_pylist()
    n_rows = sum(block_counts["count"].to_pylist())
    return expr(f"id_block IN ({', '.join(map(str, blocks)) or 'NULL'})"), n_rows
