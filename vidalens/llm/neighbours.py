"""Approximate nearest neighbour search using an LSH forest.

Based on Bawa, Condie and Ganesan, "LSH forest" (WWW 2005). Each tree hashes a vector to a long
string of random-hyperplane bits and stores the hashes in a sorted array, so vectors that share a
prefix are contiguous. A query starts at its longest matching prefix and shortens it in all trees at
once, one bit at a time, computing exact distances to the new candidates. It stops once a vector as
close as its current k-th neighbour would have been found with the target probability (Aumüller,
Christiani, Pagh and Vesterli, ESA 2019). The data therefore affects the cost but not the recall.

Vectors are hash-partitioned into shards, each with its own forest, and queries are sent to every
shard in blocks. A vector is shuffled once per query block, not once per tree. Shards are searched
in rounds of increasing size, and each query carries its k-th neighbour distance into the next
round. In the many shards with no nearby vectors, the search stops early and returns nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, inf, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vidalens.llm.arrays import concat_ranges
from vidalens.llm.vectors import as_matrix, common_dimension, is_valid_vector
from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# A key is the tree index followed by this many hash bits.
HASH_BITS = 48

# Approximate limits on the number of vectors and vector components per shard or query block.
SHARD_VECTORS = 16_384
SHARD_COMPONENTS = 4_000_000

# Each round multiplies the total number of shards searched by this factor.
ROUND_GROWTH = 4

_ROWS_PER_PRODUCT = 512
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class PrefixForest:
    """LSH forest over one shard's vectors, stored as the concatenated sorted keys of each tree."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int) -> None:
        self._vectors = vectors
        self._n_trees = n_trees
        self._centre = vectors.mean(0)
        shape = vectors.shape[1], n_trees * HASH_BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._least_radius = radii.min()
        self._most_radius = radii.max()
        keys = self.keys(vectors).T.copy()
        self._rows = np.argsort(keys).astype(np.int32).ravel()
        keys.sort()
        self._keys = keys.ravel()

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash key in each tree."""
        keys = np.zeros((len(vectors), self._n_trees, 8), np.uint8)
        for start in range(0, len(vectors), _ROWS_PER_PRODUCT):
            batch = slice(start, start + _ROWS_PER_PRODUCT)
            centred = vectors[batch] - self._centre
            centred /= np.maximum(
                np.abs(centred).max(1, keepdims=True), np.finfo(float).tiny
            )
            bits = np.packbits(centred.astype(np.float32) @ self._planes > 0)
            keys[batch, :, : HASH_BITS // 8] = bits.reshape(
                -1, self._n_trees, HASH_BITS // 8
            )
        return keys.view("<i8")[..., 0] | np.arange(self._n_trees) << HASH_BITS

    def ascend(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length from the longest match to 0, with its newly matched rows."""
        low = high = np.searchsorted(self._keys, keys)
        adjacent_keys = self._keys.take([low - 1, low], mode="clip")
        longest_match = HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length()
        visited = np.zeros(len(self._vectors), bool)
        for length in range(longest_match, -1, -1):
            width = 1 << HASH_BITS - length
            start, end = np.searchsorted(
                self._keys, [keys & -width, (keys & -width) + width]
            )
            rows = self._rows[
                concat_ranges(np.r_[start, high], np.r_[low - start, end - high])
            ]
            prev_visited = visited.copy()
            visited[rows], low, high = True, start, end
            yield length, np.flatnonzero(visited != prev_visited)

    def _chance_to_meet(
        self, query_radius: float, distance: float, length: int
    ) -> float:
        """Return a lower bound on the collision probability for a vector within ``distance``.

        A collision means sharing a ``length``-bit prefix with the query in at least one tree.
        """
        tangent = sqrt(max(query_radius**2 - distance**2, 0))
        radius = min(max(tangent, self._least_radius), self._most_radius)
        if not radius * query_radius:
            return 0
        cosine = (query_radius**2 + radius**2 - distance**2) / (
            2 * query_radius * radius
        )
        bit_collision_prob = 1 - acos(min(max(cosine, -1), 1)) / pi
        return 1 - (1 - bit_collision_prob**length) ** self._n_trees

    def _distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact distances in batches small enough to fit in the CPU cache."""
        squared_distances = np.empty(len(rows))
        for start in range(0, len(rows), _ROWS_PER_PRODUCT):
            batch = slice(start, start + _ROWS_PER_PRODUCT)
            differences = self._vectors.take(rows[batch], 0)
            differences -= query
            squared_distances[batch] = np.einsum("ij,ij->i", differences, differences)
        return np.sqrt(squared_distances)

    def nearest(
        self,
        query: np.ndarray,
        keys: np.ndarray,
        k: int,
        recall: float,
        barred: range,
        reach: float = inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest rows found and their distances, breaking ties by row index.

        Rows in the ``barred`` range or at a distance greater than ``reach`` are excluded.
        """
        top_k = np.zeros(0, np.int64)
        distances = np.zeros(0)
        query_radius = np.linalg.norm(query - self._centre)
        for length, rows in self.ascend(keys):
            rows = rows[(rows < barred.start) | (rows >= barred.stop)]
            new_distances = self._distances(query, rows)
            in_range = new_distances <= reach
            top_k = np.r_[top_k, rows[in_range]]
            distances = np.r_[distances, new_distances[in_range]]
            order = np.lexsort((top_k, distances))[:k]
            top_k, distances = top_k[order], distances[order]
            if len(top_k) == k:
                reach = distances[-1]
            if (
                reach < inf
                and self._chance_to_meet(query_radius, reach, length) >= recall
            ):
                break
        return top_k, distances


def _materialize_vectors(df: DataFrame) -> DataFrame:
    valid = df.select(col("vec_id").cast("bigint"), "embedding").where(
        is_valid_vector("embedding")
    )
    return materialize_as_parquet(valid.dropna(subset="vec_id").distinct())


def _partition_id(n_partitions: int) -> Column:
    """Return the shard or block that a vector hashes to."""
    return pmod(xxhash64("vec_id", "embedding"), lit(n_partitions))


def _explode_partition_ids(partition_ids: range) -> Column:
    return explode(
        sequence(lit(partition_ids[0]).cast("bigint"), lit(partition_ids[-1]))
    )


def _iter_shard_rounds(n_shards: int) -> Iterator[range]:
    """Yield the range of shard ids to search in each round."""
    start, end = 0, 1
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * ROUND_GROWTH


def _search_shards(
    shards: DataFrame, blocks: DataFrame, k: int, recall: float, n_trees: int, seed: int
) -> DataFrame:
    """Search each ``shard`` with each query ``block``, up to each query's ``reach`` distance."""

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard and block):
            return _FOUND.empty_table()
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        forest = PrefixForest(as_matrix(shard["embedding"]), n_trees, seed)
        vectors = as_matrix(block["embedding"])
        max_distances = block["reach"].fill_null(inf).to_numpy()
        self_matches = map(
            range,
            *(np.searchsorted(ids, query_ids, side) for side in ("left", "right")),
        )
        results = [
            forest.nearest(query, keys, k, recall, excluded, max_distance)
            for query, keys, excluded, max_distance in zip(
                vectors, forest.keys(vectors), self_matches, max_distances
            )
        ]
        result_query_ids = np.repeat(query_ids, [len(rows) for rows, _ in results])
        rows, distances = map(np.concatenate, zip(*results))
        return pa.table([result_query_ids, ids[rows], distances], _FOUND)

    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search, from_arrow_schema(_FOUND))


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    n_trees: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Find the ``k`` nearest ``embeddings`` for each of ``queries``; both are (vec_id, embedding).

    The output columns are query_id, rank (1-based, ties broken by smaller id), vec_id and score,
    the exact Euclidean distance. Each true neighbour is found with probability at least
    ``recall``. A query never matches its own id, and matches all rows if there are at most ``k``.

    Rows with a null id, and vectors that are null, zero or have null or non-finite components, are
    dropped. Rows are deduplicated, and query vectors with the same id share one result list.
    Vectors of different dimensions are rejected. The result is empty if either input is empty,
    and other columns are ignored.
    """
    if k < 1 or not 0 < n_trees < 1 << 63 - HASH_BITS:
        raise ValueError(f"k must be positive and n_trees below {1 << 63 - HASH_BITS}")
    index_df = _materialize_vectors(embeddings)
    query_df = _materialize_vectors(queries)
    partition_size = min(
        SHARD_VECTORS,
        ceil(SHARD_COMPONENTS / common_dimension(index_df.union(query_df))),
    )
    n_shards, n_blocks = (
        max(ceil(df.count() / partition_size), 1) for df in (index_df, query_df)
    )
    top_k = _ranked(embeddings.sparkSession.createDataFrame(_FOUND.empty_table()), k)
    for shard_ids in _iter_shard_rounds(n_shards):
        max_distances = (
            top_k.where(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "reach")
        )
        blocks = (
            lookup_join(query_df, max_distances, ["vec_id"], "left")
            .withColumn("block", _partition_id(n_blocks))
            .withColumn("shard", _explode_partition_ids(shard_ids))
        )
        shards = (
            index_df.withColumn("shard", _partition_id(n_shards))
            .where(col("shard").between(shard_ids[0], shard_ids[-1]))
            .withColumn("block", _explode_partition_ids(range(n_blocks)))
        )
        candidates = _search_shards(shards, blocks, k, recall, n_trees, seed)
        top_k = materialize_as_parquet(
            _ranked(candidates.unionByName(top_k.drop("rank")), k)
        )
    return top_k
