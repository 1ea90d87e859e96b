"""Shared classifier utilities: bounded sampling, an optimiser, and batch inference on Spark."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from vidalens.llm.words import iter_text_slices, sanitize_text

_PREDICTION_CHUNK_BYTES = 256 << 10


class TextModel(Protocol):
    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, scoring it without truncation."""


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def predict_in_chunks(model: TextModel, texts: pa.Array) -> np.ndarray:
    """Run the model on one chunk of texts at a time to limit memory usage."""
    predictions = [
        model.predict(texts[chunk])
        for chunk in iter_text_slices(texts, _PREDICTION_CHUNK_BYTES)
    ]
    return np.concatenate([np.zeros(0), *predictions])


def score_column(spark: SparkSession, model: TextModel) -> Column:
    """Score the ``text`` column with a broadcast model, whose size is bounded by its settings."""
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(predict_in_chunks(broadcast_model.value, texts))

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in every pushed-down filter.
    return score.asNondeterministic()(sanitize_text())


def sampling_hash() -> Column:
    """Hash ``text`` for bottom-k sampling, so that each distinct text is sampled at most once."""
    return xxhash64(sanitize_text()).alias("ticket")


def sample_texts(
    docs: DataFrame, strata: Sequence[DataFrame], max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample full texts and their ``target``, up to ``max_rows`` and ``max_bytes`` per stratum.

    Each stratum holds its documents' ``ticket`` (sampling hash), ``n_bytes`` and ``target``. Only
    the sampled texts are collected from ``docs``.
    """
    stratum_samples = []
    for stratum in strata:
        grouped = stratum.filter(col("n_bytes") <= max_bytes).groupBy(
            "ticket", "n_bytes"
        )
        bottom_k = (
            grouped.agg(avg("target").alias("target")).orderBy("ticket").limit(max_rows)
        )
        sampled_keys = bottom_k.toArrow()
        stratum_samples.append(
            sampled_keys.filter(
                np.cumsum(sampled_keys["n_bytes"].to_numpy()) <= max_bytes
            )
        )
    sampled_keys = docs.sparkSession.createDataFrame(
        pa.concat_tables(stratum_samples).drop_columns("n_bytes")
    )
    sample = (
        docs.select(sampling_hash(), sanitize_text())
        .join(broadcast(sampled_keys), "ticket")
        .distinct()
    )
    return sample.orderBy("ticket", "target").toArrow()


def iter_minibatches(
    n_rows: int, batch_size: int, epochs: int, min_steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield shuffled batches of row indices, adding epochs if needed to reach ``min_steps``."""
    rng = np.random.default_rng(seed)
    steps_per_epoch = ceil(n_rows / batch_size)
    for _ in range(max(epochs, ceil(min_steps / steps_per_epoch)) if n_rows else 0):
        yield from np.array_split(rng.permutation(n_rows), steps_per_epoch)


class Adagrad:
    """In-place Adagrad optimiser for one array. ``caution`` is the initial accumulator value."""

    def __init__(self, parameters: np.ndarray, rate: float, caution: float) -> None:
        self._parameters, self._rate = parameters, rate
        self._squares = np.full_like(parameters, caution)

    def step(
        self, gradient: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient update to the rows at ``indices``, which must be unique."""
        self._squares[indices] += gradient**2
        self._parameters[indices] -= (
            self._rate * gradient / np.sqrt(self._squares[indices])
        )
