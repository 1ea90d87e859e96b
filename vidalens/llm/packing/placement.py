"""Assign each piece a sequence and offset according to the packing plan."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from vidalens.llm.arrays import lengths_to_offsets
from vidalens.llm.packing.layouts import Layout, plan_layouts
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# Pieces of each length are ranked in shards of about this size, to avoid skew on common lengths.
SHARD_PIECES = 256

_SHARD = ("length", "crowd", "shard")


def _compute_placement(
    layouts: Sequence[Layout], length: Column, rank: Column
) -> Column:
    """Compute a piece's ``sequence_id`` and ``offset`` from its rank among pieces of its length."""
    runs, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for run_length, repeats in layout.runs:
            runs.append(
                (run_length, first_sequence, offset, repeats, layout.count * repeats)
            )
            offset += run_length * repeats
        first_sequence += layout.count
    lengths, sequences, offsets, repeats, slot_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_slots = lengths_to_offsets(slot_counts)

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_placement(length: pa.Array, rank: pa.Array) -> pa.Array:
        slot = first_slots[np.searchsorted(lengths, length)] + rank.to_numpy()
        run = np.searchsorted(first_slots, slot, "right") - 1
        sequence, position = np.divmod(slot - first_slots[run], repeats[run])
        fields = [sequences[run] + sequence, offsets[run] + position * lengths[run]]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return lookup_placement(length, rank)


def _assign_shards(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign each materialized piece to a ``_SHARD`` by its row hash (``ticket``).

    A row with more duplicates than a shard holds is a hot key (``crowd``) and is salted across
    dedicated shards. These sort contiguously, so the duplicates get the same set of ranks however
    they are distributed.
    """
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    shard_sizes = np.maximum(SHARD_PIECES, np.sqrt(counts))
    n_shards = np.ceil(counts / shard_sizes).astype(np.int64)
    shards = pa.table(
        {"length": lengths, "shard_size": shard_sizes, "n_shards": n_shards}
    )
    with_sizes = pieces.join(
        broadcast(pieces.sparkSession.createDataFrame(shards)), "length"
    )
    shards_per_key = ceil(count("*") / F.max("shard_size")).alias("n_filled")
    hot_keys = (
        with_sizes.groupBy("length", "ticket")
        .agg(shards_per_key)
        .filter("n_filled > 1")
    )
    hot_key = when(col("n_filled").isNotNull(), col("ticket")).otherwise(0)
    shard = coalesce(pmod(xxhash64("number"), "n_filled"), pmod("ticket", "n_shards"))
    joined = lookup_join(
        with_sizes, materialize_as_parquet(hot_keys), ["length", "ticket"], "left"
    )
    return joined.select(
        "row", "length", "ticket", hot_key.alias("crowd"), shard.alias("shard")
    )


def _ranked(sharded: DataFrame) -> DataFrame:
    """Add each piece's 0-based ``rank`` among pieces of the same ``length``."""
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(*_SHARD)
    ) - col("count")
    shard_offsets = (
        sharded.groupBy(*_SHARD)
        .count()
        .select(*_SHARD, rank_offset.alias("first_rank"))
    )
    rank_in_shard = row_number().over(Window.partitionBy(*_SHARD).orderBy("ticket"))
    joined = lookup_join(sharded, materialize_as_parquet(shard_offsets), _SHARD)
    return joined.withColumn("rank", col("first_rank") + rank_in_shard - 1)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    small_share: float = 1 / 3,
    n_groups: int = 256,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Pieces longer than ``small_share`` of the capacity are rounded to ``n_groups`` sizes. Every row
    is placed, including duplicates, and empty input gives empty output. A ``length`` that is null
    or not between 1 and ``capacity`` raises ``ValueError``. All other columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. The result is independent of
    row order and partitioning.
    """
    materialized = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("bigint"),
            xxhash64(to_json(struct("*"))).alias("ticket"),
            monotonically_increasing_id().alias("number"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    layouts = plan_layouts(histogram, capacity, small_share, n_groups)
    placement = _compute_placement(layouts, col("length"), col("rank"))
    ranked = _ranked(_assign_shards(materialized, histogram))
    return ranked.withColumn("place", placement).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )
