"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, tasks find the local components of their edges and label each with its lowest-hash
vertex. Local components that share a vertex form the next iteration's edges, until none remain.
The graph shrinks by a constant factor each time, so a path graph takes O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    explode,
    lit,
    xxhash64,
)

from vidalens.operators.lookups import lookup_join
from vidalens.scratch import materialize_as_parquet

# Approximate number of edges a task processes per chunk (32 MB including their hashes).
CHUNK_EDGES = 1_000_000


def vertex_priority(vertex: Column | str, seed: int) -> Column:
    """Return a vertex's seeded hash; the lowest-hash vertex becomes its local component's root."""
    return xxhash64(lit(seed), vertex)


def local_component_labels(n_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label vertices 0, 1, ... with the lowest vertex reachable over the edges ``a``-``b``."""
    parent = np.arange(n_vertices)
    while (roots_differ := parent[a] != parent[b]).any():
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_chunk_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` in each chunk of edges to the ``root`` of its chunk-local component."""

    def label_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, CHUNK_EDGES):
            a, b, hash_a, hash_b = (column.to_numpy() for column in chunk.columns)
            vertices, first_idx, endpoints = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.r_[hash_a, hash_b][first_idx], kind="stable")
            vertices = vertices[hash_order]
            endpoints = np.argsort(hash_order)[endpoints]
            roots = local_component_labels(len(vertices), *np.split(endpoints, 2))
            yield pa.record_batch({"vertex": vertices, "root": vertices[roots]})

    hashed_edges = edges.select(
        "*", *(vertex_priority(column, seed) for column in edges.columns)
    )
    return hashed_edges.mapInArrow(label_chunks, "vertex bigint, root bigint")


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once, returning vertex labels and the edges between different labels.

    Merging before the shuffle limits skew: a vertex keeps one edge per chunk regardless of degree.
    """
    components = _find_chunk_components(
        _find_chunk_components(edges, seed).repartition("vertex"), seed
    )
    roots = materialize_as_parquet(
        components.groupBy("vertex").agg(collect_set("root").alias("roots"))
    )
    label = array_min("roots")
    remaining_edges = roots.select(
        label.alias("a"), explode("roots").alias("b")
    ).filter("a != b")
    return roots.select("vertex", label.alias("label")), remaining_edges


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the vertices in ``column`` with their labels, leaving unlabelled ones unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``vertex`` of the edges ``a``-``b`` with its component's ``label``.

    The label is one of the component's vertices. The edges are read once.
    """
    labels, edges = _contract(edges.select("a", "b"), seed=0)
    label_stack = []
    while not edges.isEmpty():
        label_stack.append(labels)
        labels, edges = _contract(edges, seed=len(label_stack))
    while label_stack:
        labels = materialize_as_parquet(relabel(label_stack.pop(), "label", labels))
    return labels
