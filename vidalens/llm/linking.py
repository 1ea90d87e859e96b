"""Shared helpers for the near-duplicate operators: tiling large groups and labelling components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, greatest, least, lit, sequence

from vidalens.operators.components import connected_components
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

TILE = ("first_block", "second_block")


def explode_to_tiles(df: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each row to every ``TILE`` pairing its ``block`` with a block below ``n_blocks``.

    A group too large for one task is split into blocks, and a task holds only one tile (a pair
    of blocks) at a time.
    """
    other_block = explode(sequence(lit(0), n_blocks - 1))
    block_pair = least("block", "partner"), greatest("block", "partner")
    return (
        df.withColumn("partner", other_block)
        .withColumns(dict(zip(TILE, block_pair)))
        .drop("partner")
    )


def with_component_id(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's connected component.

    ``df`` must be materialized. ``edges`` has the columns ``a`` and ``b``.
    """
    labels = connected_components(edges)
    min_ids = materialize_as_parquet(
        labels.groupBy("label").agg(F.min("vertex").alias("component_id"))
    )
    component_ids = lookup_join(labels, min_ids, ["label"]).select(
        "vertex", "component_id"
    )
    joined = lookup_join(
        df, component_ids.toDF(id_column, "component_id"), [id_column], "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", id_column))
