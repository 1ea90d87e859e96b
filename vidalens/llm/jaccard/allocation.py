"""Cost-based probing with one-deletion neighbourhoods, for sets with many common subsets.

A set has up to two probe steps per segment: the first looks up its exact subset, and the second
looks up subsets that differ by one shingle. Each step that misses a matching set implies one more
differing shingle, so any ``needed`` steps find all matches. A step's cost is the number of
candidate sets it returns, and each set skips its most expensive steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
)

from vidalens.llm.arrays import lengths_to_offsets
from vidalens.llm.jaccard.segments import SegmentedSets, JaccardSimilarity
from vidalens.llm.jaccard.shingles import ShingleSets
from vidalens.llm.words import rebatch_by_bytes
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet


def _segment_batches(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[tuple[pa.RecordBatch, SegmentedSets]]:
    for batch in rebatch_by_bytes(batches):
        yield batch, similarity.segment(
            ShingleSets.hashed(batch["text"], similarity.width)
        )


def _build_postings(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return a row per ``entry`` and ``subset``; ``spare`` counts the steps the entry can skip."""

    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, segmented in _segment_batches(batches, similarity):
            offsets = lengths_to_offsets(segmented.n_segments).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(segmented.rows),
                    "spare": 2 * segmented.n_segments - segmented.needed,
                    "subsets": pa.ListArray.from_arrays(offsets, segmented.subsets),
                }
            )

    entries = texts.mapInArrow(
        build_entries, "doc_id bigint, spare bigint, subsets array<bigint>"
    )
    materialized = materialize_as_parquet(
        entries.withColumn("entry", monotonically_increasing_id())
    )
    return materialized.withColumn("subset", explode("subsets")).drop("subsets")


def _find_neighbour_lists(
    texts: DataFrame, posting_lists: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair posting lists (``own``, ``other``) whose subsets differ by a deletion, in both orders."""

    def generate_deletions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, segmented in _segment_batches(batches, similarity):
            yield pa.record_batch(list(segmented.deletions()), ["whole", "reduced"])

    def build_lookup(join_key: str, struct_col: str) -> DataFrame:
        return posting_lists.select(
            col("subset").alias(join_key), struct("*").alias(struct_col)
        )

    deletions = texts.mapInArrow(generate_deletions, "whole bigint, reduced bigint")
    matched_deletions = materialize_as_parquet(
        lookup_join(deletions, build_lookup("reduced", "own"), ["reduced"]).distinct()
    )
    pairs = materialize_as_parquet(
        lookup_join(
            matched_deletions, build_lookup("whole", "other"), ["whole"]
        ).select("own", "other")
    )
    return pairs.union(pairs.select("other", "own"))


def _compute_step_costs(posting_lists: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the ``first`` and ``second`` step costs per subset, unless both are zero."""
    exact_costs = posting_lists.filter(col("holders") > 1).withColumn(
        "first", col("holders") - 1
    )
    neighbour_costs = neighbours.select("own.*", col("other.holders").alias("second"))
    return (
        exact_costs.unionByName(neighbour_costs, allowMissingColumns=True)
        .groupBy("subset", "pivot")
        .agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    )


def _select_probes(postings: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the subsets that some entry must probe, flagging those that need the second step."""
    # The second step is only valid after the first, so it must never rank as cheaper.
    steps = posexplode(array("first", greatest("first", "second"))).alias(
        "step", "cost"
    )
    cost_desc_window = Window.partitionBy("entry").orderBy(
        desc("cost"), desc("step"), "subset"
    )
    return (
        lookup_join(postings, costs, ["subset"])
        .select("entry", "spare", "subset", "pivot", steps)
        .filter(col("cost") > 0)
        .withColumn("rank", row_number().over(cost_desc_window))
        .filter(col("rank") > col("spare"))
        .groupBy("subset", "pivot")
        .agg((F.max("step") == 1).alias("with_neighbours"))
    )


def search_cheapest_probes(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the candidates among the materialized ``texts`` as (pivot, doc_id).

    Documents with a probed subset are grouped under their smallest id, the pivot. For neighbouring
    posting lists, the shorter is assigned to the pivot of the longer, so a long list is never
    replicated for short ones.
    """
    postings = _build_postings(texts, similarity)
    agg_exprs = count("*").alias("holders"), F.min("doc_id").alias("pivot")
    posting_lists = postings.groupBy("subset").agg(*agg_exprs)
    posting_lists = materialize_as_parquet(
        posting_lists.select("holders", "pivot", "subset")
    )
    neighbours = _find_neighbour_lists(texts, posting_lists, similarity)
    probes = materialize_as_parquet(
        _select_probes(
            postings,
            materialize_as_parquet(_compute_step_costs(posting_lists, neighbours)),
        )
    )

    neighbour_probes = probes.filter("with_neighbours").select("subset")
    neighbour_pivots = lookup_join(
        neighbours.select("*", "own.subset"), neighbour_probes, ["subset"]
    ).select(
        explode(array("own.subset", "other.subset")), greatest("own", "other")["pivot"]
    )
    subset_pivots = materialize_as_parquet(
        probes.select("subset", "pivot").union(neighbour_pivots).distinct()
    )
    return lookup_join(postings, subset_pivots, ["subset"]).select("pivot", "doc_id")
