"""Cluster operators into peer groups with similar age distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, hypot, lit, struct

from vidalens.functions.measures import has_operator, percent
from vidalens.operators.demographics import aggregate_ages
from vidalens.rules import Rules
from vidalens.scratch import checkpointed

MAX_INIT_ATTEMPTS = 20


def _fit_kmeans(features: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    for attempt in range(MAX_INIT_ATTEMPTS):
        model = KMeans(k=k, seed=seed + attempt, tol=1e-9, maxIter=500).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"k-means left a segment empty in {MAX_INIT_ATTEMPTS} starts")


def segment_operators(
    beneficiaries: DataFrame,
    rules: Rules,
    segments: int = 4,
    min_ages: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster operators by their percentages of young and elderly members.

    Operators with fewer than ``min_ages`` known ages are excluded because their percentages are
    too noisy. Segments are numbered by ascending elderly share and include their centroid.
    """
    features = checkpointed(
        aggregate_ages(beneficiaries.filter(has_operator()), rules)
        .filter(col("known_ages") >= max(min_ages, 1))
        .select(
            "cd_operadora",
            percent("p15", "known_ages").alias("pct_young"),
            percent("p60", "known_ages").alias("pct_old"),
        )
        .sortWithinPartitions("cd_operadora")
    )
    point = array("pct_young", "pct_old")
    distinct_points = [
        tuple(row[0]) for row in features.select(point).distinct().take(segments + 1)
    ]
    if len(distinct_points) <= segments:
        centroids = distinct_points or [(0.0, 0.0)]
    else:
        model = _fit_kmeans(
            features.select(array_to_vector(point).alias("features")), segments, seed
        )
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]

    candidates = [
        struct(
            hypot(col("pct_young") - young, col("pct_old") - old).alias("distance"),
            lit(segment).alias("segment"),
            lit(young).alias("centre_young"),
            lit(old).alias("centre_old"),
        )
        for segment, (young, old) in enumerate(sorted(centroids, key=lambda c: c[::-1]))
    ]
    assignments = features.withColumn("nearest", array_min(array(*candidates)))
    return assignments.select(*features.columns, "nearest.*").drop("distance")
