"""Find similar vectors within each spill tree leaf and group them into connected components."""

from __future__ import annotations

from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from vidalens.llm.arrays import to_binary_array, lengths_to_offsets
from vidalens.llm.embedding_dedup.forest import SpillForest
from vidalens.llm.embedding_dedup.sketches import Sketcher
from vidalens.llm.embedding_dedup.tiles import VERIFIED_SCHEMA, screen, verify_tile
from vidalens.llm.linking import TILE, explode_to_tiles, with_component_id
from vidalens.llm.vectors import (
    as_matrix,
    common_dimension,
    is_valid_vector,
    normalize_rows,
)
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# Target number of vectors per leaf block. A two-block tile needs a matrix of about 32 MB.
BLOCK_VECTORS = 1024

# Spill margin, as a fraction of the projected distance between two vectors at the threshold.
SPILL = 0.3

_LEAF = ("label", "leaf")


def _with_digests(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add a unique row ``number`` and a ``digest`` of label and vector (null for invalid rows)."""
    label = col(within) if within else lit(0)
    rows = embeddings.select(
        col("vec_id").cast("bigint"), label.alias("label"), "embedding"
    )
    is_valid = (
        is_valid_vector("embedding")
        & col("label").isNotNull()
        & col("vec_id").isNotNull()
    )
    digest = when(is_valid, unhex(sha2(to_json(struct("label", "embedding")), 256)))
    return rows.withColumns({"digest": digest, "number": monotonically_increasing_id()})


def _select_representatives(vectors: DataFrame) -> DataFrame:
    """Return one ``number`` per digest, with the row count (``copies``) and min id (``original``)."""
    return vectors.groupBy("digest").agg(
        F.min("number").alias("number"),
        F.min("vec_id").alias("original"),
        count("*").alias("copies"),
    )


def _sample_unit_vectors(
    vectors: DataFrame, representatives: DataFrame, size: int
) -> np.ndarray:
    """Sample up to ``size`` distinct vectors in digest order and normalize them to unit length."""
    dimension = common_dimension(vectors)
    sample_keys = broadcast(
        representatives.orderBy("digest").select("number").limit(size)
    )
    sampled = (
        vectors.join(sample_keys, "number").select("digest", "embedding").toArrow()
    )
    if not sampled:
        return np.zeros((0, dimension))
    return normalize_rows(as_matrix(sampled.sort_by("digest")["embedding"]))


def _compute_sketches(
    vectors: DataFrame, forest: SpillForest, sketcher: Sketcher
) -> DataFrame:
    """Return each vector's row number and label, with its ``leaves`` and ``sketch``."""
    broadcast_models = vectors.sparkSession.sparkContext.broadcast((forest, sketcher))

    @arrow_udf("leaves array<bigint>, sketch binary")
    def encode_vectors(embeddings: pa.Array) -> pa.Array:
        forest, sketcher = broadcast_models.value
        unit_vectors = normalize_rows(as_matrix(embeddings))
        (rows, leaves), sketches = forest.leaves(unit_vectors), sketcher.sketch(
            unit_vectors
        )
        columns = [
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows)).astype(np.int32), leaves
            ),
            to_binary_array(
                sketches, np.arange(len(unit_vectors) + 1) * sketches.shape[1]
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["leaves", "sketch"])

    encoded = vectors.withColumn("described", encode_vectors("embedding"))
    return encoded.select("number", "label", "described.*")


def _generate_candidates(sketched: DataFrame) -> DataFrame:
    """Emit each row once per leaf tile where it may have a match. Expects materialized input."""
    leaf_rows = sketched.withColumn("leaf", explode("leaves"))
    leaf_sizes = leaf_rows.groupBy(*_LEAF).count().filter(col("count") > 1)
    block_counts = leaf_sizes.select(
        *_LEAF, F.ceil(col("count") / BLOCK_VECTORS).alias("n_blocks")
    )
    blocked = lookup_join(leaf_rows, materialize_as_parquet(block_counts), _LEAF)
    blocked = blocked.withColumn("block", pmod(xxhash64("number"), "n_blocks"))
    earlier_leaves = F.filter("leaves", lambda leaf: leaf < col("leaf")).alias(
        "earlier"
    )
    tiles = explode_to_tiles(blocked, col("n_blocks"))
    tiles = tiles.select(*_LEAF, *TILE, "block", "number", "sketch", earlier_leaves)
    output_schema = tiles.drop("sketch").schema.toNullable()
    return tiles.groupBy(*_LEAF, *TILE).applyInArrow(screen, output_schema)


def _verified(
    candidates: DataFrame,
    vectors: DataFrame,
    representatives: DataFrame,
    threshold: float,
) -> DataFrame:
    """Verify the materialized candidates per tile, shuffling only the candidates' vectors."""
    candidate_vectors = lookup_join(
        vectors, candidates.select("number"), ["number"], "left_semi"
    )
    return (
        candidate_vectors.select("number", "embedding")
        .join(representatives.drop("digest"), "number")
        .join(candidates, "number")
        .groupBy(*_LEAF, *TILE)
        .applyInArrow(lambda tile: verify_tile(tile, threshold), VERIFIED_SCHEMA)
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    n_trees: int = 8,
    leaf_size: int = 1024,
    sample_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept per row of ``embeddings`` (vec_id, embedding).

    Rows are linked if they have the same ``within`` value and a cosine similarity of at least
    ``threshold``. ``n_links`` counts a row's direct neighbours, ``component_id`` is the smallest id
    in its connected component, and ``kept`` marks rows with that id. There are no false positives.
    The false negative rate at the threshold is about one in a million for 50,000 vectors and one
    in a thousand for a billion; each additional tree more than halves it. The splits are fitted on
    ``sample_size`` vectors.

    A row with a null id or label, or whose vector is null, zero or has null or non-finite
    components, has no links and is kept. Repeated rows count as ordinary exact duplicates, and
    rows with the same id share a component. Vectors with mismatched dimensions are rejected. Empty
    input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    rows = materialize_as_parquet(_with_digests(embeddings, within))
    vectors = rows.dropna(subset="digest")
    representatives = materialize_as_parquet(_select_representatives(vectors))

    sample = _sample_unit_vectors(vectors, representatives, sample_size)
    depth = ceil(log2(max(representatives.count() / leaf_size, 1)))
    margin = SPILL * sqrt(2 * (1 - threshold) / sample.shape[1])
    forest = SpillForest.fit(sample, n_trees if depth else 1, depth, margin, seed)
    sketched = _compute_sketches(vectors, forest, Sketcher.fit(sample, threshold))
    candidates = materialize_as_parquet(
        _generate_candidates(
            materialize_as_parquet(
                sketched.join(representatives.select("number"), "number")
            )
        )
    )
    matches = materialize_as_parquet(
        _verified(candidates, vectors, representatives, threshold)
    )

    match_counts = matches.groupBy("number").agg(F.sum("n_others").alias("n_others"))
    n_links = (coalesce("n_others", lit(0)) + col("copies") - 1).alias("n_links")
    link_counts = representatives.join(match_counts, "number", "left").select(
        "digest", "original", n_links
    )
    link_counts = materialize_as_parquet(link_counts.filter(col("n_links") > 0))
    rows_with_counts = materialize_as_parquet(
        lookup_join(rows.select("vec_id", "digest"), link_counts, ["digest"], "left")
    )
    duplicate_edges = rows_with_counts.select("vec_id", "original").filter(
        "vec_id != original"
    )
    edges = matches.select("original", "root").union(duplicate_edges).toDF("a", "b")
    return with_component_id(rows_with_counts, "vec_id", edges).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )
