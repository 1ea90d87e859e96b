"""Logistic regression on hashed words and word shapes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from vidalens.llm.arrays import lengths_to_offsets, row_sums, splitmix64
from vidalens.llm.quality.labellers import TextFeatures
from vidalens.llm.training import Adagrad, iter_minibatches, sigmoid
from vidalens.llm.words import iter_text_slices

HASH_BITS = 18
EPOCHS, LEAST_STEPS, BATCH_TEXTS = 4, 300, 64


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of feature hash buckets and the offsets of each text within it.

    Each word contributes two features: the word itself, and its shape combined with the previous
    word's shape and repetition flags. Each text also has one log-scale length feature, which has
    a noticeable effect only in short texts.
    """
    features = TextFeatures(texts)
    shapes = features.shapes.astype(np.int64)
    offsets = features.words.bounds
    contexts = (
        shapes << 10
        | features.earlier(shapes) << 2
        | features.echoes(1) << 1
        | features.is_new
    )
    word_hashes = np.column_stack([features.hashes, splitmix64(contexts)]).ravel()
    length_hashes = splitmix64(-1 - np.frexp(features.words.counts)[1].astype(np.int64))
    hashes = np.insert(word_hashes, 2 * offsets[:-1], length_hashes)
    buckets = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    return buckets, 2 * offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class LinearScorer:
    """Models the log odds that a text is good as ``bias`` plus the mean of its feature weights."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, targets: np.ndarray, seed: int = 0) -> LinearScorer:
        """Fit by minimising cross-entropy against ``targets``, which are soft labels in [0, 1]."""
        scorer, examples = cls(np.zeros(1 << HASH_BITS), np.zeros(1)), []
        for rows in iter_text_slices(texts):
            buckets, offsets = _hash_features(texts[rows])
            examples += [buckets[start:end] for start, end in pairwise(offsets)]
        weight_optimizer = Adagrad(scorer.weights, rate=3, caution=0.01)
        bias_optimizer = Adagrad(scorer.bias, rate=0.1, caution=1)
        for batch in iter_minibatches(
            len(examples), BATCH_TEXTS, EPOCHS, LEAST_STEPS, seed
        ):
            buckets = np.concatenate([examples[i] for i in batch])
            counts = np.array([len(examples[i]) for i in batch])
            error = (
                scorer._probabilities(buckets, lengths_to_offsets(counts))
                - targets[batch]
            )
            gradient = np.bincount(buckets, np.repeat(error / counts, counts))
            active_buckets = np.flatnonzero(gradient)
            weight_optimizer.step(gradient[active_buckets], active_buckets)
            bias_optimizer.step(error.sum(keepdims=True))
        return scorer

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is good, or 0 if it has no words."""
        buckets, offsets = _hash_features(texts)
        return self._probabilities(buckets, offsets) * (np.diff(offsets) > 1)

    def _probabilities(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(
            row_sums(self.weights[buckets], offsets) / np.diff(offsets) + self.bias
        )
