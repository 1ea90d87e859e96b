"""Cluster and deduplicate documents by Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from vidalens.llm.arrays import lengths_to_offsets, row_sums
from vidalens.llm.jaccard.allocation import search_cheapest_probes
from vidalens.llm.jaccard.segments import JaccardSimilarity
from vidalens.llm.jaccard.shingles import ShingleSets
from vidalens.llm.jaccard.subset_index import search_rare_subsets
from vidalens.llm.jaccard.verification import verify_candidates
from vidalens.llm.linking import with_component_id
from vidalens.llm.words import rebatch_by_bytes, sanitize_text
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

_PROFILE_SCHEMA = "doc_id bigint, digest binary, n_shingles bigint, spare array<bigint>"


def _compute_profiles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Count each text's distinct shingles and its skippable non-empty segments per band parity."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = ShingleSets.hashed(batch["text"], similarity.width)
            segmented = similarity.segment(sets)
            n_nonempty = row_sums(
                segmented.fill > 0, lengths_to_offsets(segmented.n_segments)
            )
            slack = np.zeros((batch.num_rows, 2), np.int64)
            slack[segmented.rows, segmented.bands % 2] = n_nonempty - segmented.needed
            with_sizes = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sets.sizes)
            )
            yield with_sizes.append_column("spare", pa.array(slack.tolist()))

    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return the ids and digests of texts that duplicate an ``original`` with a smaller id."""
    nonempty_docs = profiles.filter(col("n_shingles") > 0).select("doc_id", "digest")
    originals = (
        nonempty_docs.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )
    return (
        lookup_join(nonempty_docs, materialize_as_parquet(originals), ["digest"])
        .filter("doc_id > original")
        .distinct()
    )


def similarity_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Each document is represented by the distinct ``width``-word shingles of its ASCII-lowercased
    full text; a shorter text forms one shingle. Documents are linked if their Jaccard similarity
    is at least ``threshold``, compared using integer arithmetic. ``component_id`` is the smallest
    id in the connected component. Links are verified on the actual words; set sizes and candidate
    generation assume that 64-bit shingle hashes do not collide within a document.

    A text that is null or has no words has no links. Rows with the same id count as one document,
    with the links of all its texts. Rows with a null id are excluded from matching and get a null
    component. Empty input returns no rows, and other columns are ignored.
    """
    if width < 1 or not 0.5 <= threshold <= 1:
        raise ValueError("width must be positive and threshold from 0.5 to 1")
    similarity = JaccardSimilarity(
        width, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    profiles = materialize_as_parquet(_compute_profiles(texts, similarity))
    exact_duplicates = materialize_as_parquet(_find_exact_duplicates(profiles))
    originals = lookup_join(
        texts.dropna(subset="doc_id"),
        exact_duplicates,
        ["doc_id", "digest"],
        "left_anti",
    )
    originals = originals.drop("digest")
    rare_candidates, candidate_docs = search_rare_subsets(
        originals, profiles, similarity
    )
    candidate_docs = materialize_as_parquet(
        lookup_join(originals, candidate_docs, ["doc_id"])
        .groupBy("doc_id", "text")
        .agg(bool_or("is_crowded").alias("is_crowded"))
    )
    probe_candidates = search_cheapest_probes(
        candidate_docs.filter("is_crowded"), similarity
    )
    edges = verify_candidates(
        rare_candidates.unionByName(probe_candidates), candidate_docs, similarity
    )
    edges = edges.union(exact_duplicates.select("doc_id", "original"))
    return with_component_id(profiles.select("doc_id", "n_shingles"), "doc_id", edges)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` cluster, with all columns.

    Ties are broken by the lowest row hash. Rows with a null id are always kept.
    """
    clusters = similarity_classes(docs, width, threshold).dropna(subset="doc_id")
    is_representative = bool_and(col("doc_id") == col("component_id"))
    doc_status = clusters.groupBy("doc_id").agg(
        is_representative.alias("stays"), count("*").alias("n_rows")
    )
    affected_docs = materialize_as_parquet(doc_status.filter("not stays or n_rows > 1"))

    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, affected_docs.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = affected_docs.filter("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        rows_by_id = lookup_join(rows, repeated_ids, ["doc_id"], "left_semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.union(
            rows_by_id.agg(min_by("row", xxhash64(to_json("row"))))
        )
    return deduplicated.select("row.*")
