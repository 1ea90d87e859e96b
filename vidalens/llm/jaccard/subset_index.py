"""Inverted subset index that prunes unmatchable sets and flags those with too few rare subsets.

Nearly every subset occurs in only one set. Postings therefore go through the join's single large
shuffle as packed arrays, grouped by hash shard, and only shared subsets are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from vidalens.llm.arrays import to_binary_array, concat_ranges, run_offsets, splitmix64
from vidalens.llm.jaccard.segments import JaccardSimilarity
from vidalens.llm.jaccard.shingles import ShingleSets
from vidalens.llm.words import rebatch_by_bytes
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# A subset is rare if it is non-empty and occurs in at most this many sets; otherwise it is common.
MAX_RARE_DOC_FREQUENCY = 16

# Target number of postings sorted per task, and bytes of text per batch of packed postings.
POSTINGS_PER_SHARD = 1_000_000
POSTING_BATCH_TEXT_BYTES = 8 << 20

# Sentinel that replaces the hash of a subset already known to be common.
_COMMON_MARKER = 0

_MATCHES_SCHEMA = (
    "doc_id bigint, pivot bigint, parity bigint, n_shared bigint, n_common bigint"
)


def _build_postings(
    batch: pa.RecordBatch, similarity: JaccardSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document id of each non-empty subset."""
    subsets, doc_ids = [], []
    for chunk in rebatch_by_bytes([batch]):
        segmented = similarity.segment(
            ShingleSets.hashed(chunk["text"], similarity.width)
        )
        subsets.append(segmented.subsets[segmented.fill > 0])
        doc_ids.append(
            chunk["doc_id"].to_numpy()[segmented.rows][
                segmented.entries[segmented.fill > 0]
            ]
        )
    return np.concatenate(subsets), np.concatenate(doc_ids)


def _shard_postings(
    subsets: np.ndarray, doc_ids: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack postings by shard. A common subset's shard gets only enough to identify it as common."""
    order = np.argsort(subsets)
    overflow = order[
        concat_ranges(0, np.diff(run_offsets(subsets[order]))) > MAX_RARE_DOC_FREQUENCY
    ]
    shard_keys = subsets.copy()
    shard_keys[overflow], subsets[overflow] = (
        doc_ids[overflow],
        _COMMON_MARKER | subsets[overflow] & 1,
    )
    shards = (splitmix64(shard_keys) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    return pa.record_batch(
        {
            "shard": shards[order[offsets[:-1]]].astype(np.int64),
            "subsets": to_binary_array(subsets[order], offsets),
            "doc_ids": to_binary_array(doc_ids[order], offsets),
        }
    )


def _find_subset_matches(parcels: pa.Table) -> pa.Table:
    """Pair documents sharing a rare subset with their min id; count shared subsets per document."""
    subsets, doc_ids = (
        np.frombuffer(b"".join(parcels[name].to_pylist()), np.int64)
        for name in ("subsets", "doc_ids")
    )
    order = np.argsort(subsets)
    subsets, doc_ids = subsets[order], doc_ids[order]
    offsets = run_offsets(subsets)
    doc_frequency = np.repeat(np.diff(offsets), np.diff(offsets))
    pivots = np.repeat(np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets))
    is_common = (doc_frequency > MAX_RARE_DOC_FREQUENCY) | (
        subsets & ~1 == _COMMON_MARKER
    )
    is_shared = is_common | (doc_frequency > 1)
    is_candidate = ~is_common & (doc_ids != pivots)

    candidates = pa.table(
        {"doc_id": doc_ids[is_candidate], "pivot": pivots[is_candidate]}
    )
    candidates = candidates.group_by(
        candidates.column_names, use_threads=False
    ).aggregate([])
    shared_counts = (
        pa.table(
            {"doc_id": doc_ids, "parity": subsets & 1, "n": is_common.view(np.int8)}
        )
        .filter(is_shared)
        .group_by(["doc_id", "parity"], use_threads=False)
        .aggregate([("n", "count"), ("n", "sum")])
        .rename_columns({"n_count": "n_shared", "n_sum": "n_common"})
    )
    return pa.concat_tables([candidates, shared_counts], promote_options="default")


def search_rare_subsets(
    texts: DataFrame, profiles: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return (pivot, doc_id) candidates from rare subsets, and the documents that may have a match.

    A text can only have a match if its shared subset count in a band exceeds its profile's
    ``spare``. It is flagged ``is_crowded`` if its common subsets alone exceed that limit. Two
    matching texts share a rare subset unless both are flagged.
    """
    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    estimated_postings = (
        3 * (1 - similarity.threshold) * n_shingles + 4 * profiles.count()
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(estimated_postings / POSTINGS_PER_SHARD), 4 * parallelism)

    def pack_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, POSTING_BATCH_TEXT_BYTES):
            yield _shard_postings(*_build_postings(batch, similarity), n_shards)

    packed_postings = texts.mapInArrow(
        pack_postings, "shard bigint, subsets binary, doc_ids binary"
    )
    matches = materialize_as_parquet(
        packed_postings.groupBy("shard").applyInArrow(
            _find_subset_matches, _MATCHES_SCHEMA
        )
    )
    shared_counts = (
        matches.filter(col("pivot").isNull())
        .groupBy("doc_id", "parity")
        .agg(F.sum("n_shared").alias("n_shared"), F.sum("n_common").alias("n_common"))
    )
    slack = (
        profiles.select("doc_id", posexplode("spare").alias("parity", "spare"))
        .groupBy("doc_id", col("parity").cast("bigint").alias("parity"))
        .agg(F.min("spare").alias("spare"))
    )
    candidate_docs = materialize_as_parquet(
        slack.join(shared_counts, ["doc_id", "parity"], "left")
        .fillna(0, ["n_shared", "n_common"])
        .filter(col("n_shared") > col("spare"))
        .select("doc_id", (col("n_common") > col("spare")).alias("is_crowded"))
    )
    candidates = matches.select("pivot", "doc_id").dropna()
    return (
        lookup_join(candidates, candidate_docs, ["doc_id"], "left_semi"),
        candidate_docs,
    )
