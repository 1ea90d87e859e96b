"""A convolutional text classifier and its training loop, implemented in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vidalens.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from vidalens.llm.training import Adagrad, iter_minibatches, sigmoid
from vidalens.llm.words import ALPHANUMERIC, TokenizedTexts, iter_text_slices

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8

# A word's embedding is the sum of the embeddings of its full hash and its prefix hashes. The
# prefixes let the model generalise to other forms of the same word.
STEM_BYTES = (4, 6)

# Only the most informative hashes get an embedding. All others map to zero, so the long tail of
# rare words neither collides with toxic terms nor causes overfitting.
MAX_EMBEDDINGS = np.iinfo(np.uint16).max
MIN_DOCUMENT_FREQUENCY = 0.01

EPOCHS, LEAST_STEPS, BATCH_TEXTS = 3, 300, 32

_HASHES_PER_WORD = 1 + len(STEM_BYTES)
_NUM_MINHASHES = 4
_PADDING = max(KERNEL_WIDTHS) - 1
_WINDOW_BATCH_SIZE = 1 << 14


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hashes, ignoring case and punctuation, and the word count per text."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC)
    return (
        np.stack([words.hashes(), *map(words.hash_of_start, STEM_BYTES)]),
        words.counts,
    )


def _deduplication_mask(texts: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Return a mask of texts sharing no trigram MinHash with an earlier text of the same label.

    Without deduplication, every rare word in a heavily duplicated toxic text would look toxic.
    """
    signatures = np.zeros((_NUM_MINHASHES, len(texts)), np.uint64)
    for chunk in iter_text_slices(texts):
        (word_hashes, *_), counts = _hash_words(texts[chunk])
        trigrams = splitmix64(
            splitmix64(word_hashes) + np.roll(word_hashes, 1)
        ) + np.roll(word_hashes, 2)
        for minhashes in signatures[:, chunk]:
            trigrams = splitmix64(trigrams)
            minhashes[counts > 0] = np.minimum.reduceat(
                trigrams, lengths_to_offsets(counts)[:-1][counts > 0]
            )
    return ~np.any(
        [
            pd.Index(minhashes + (targets >= 0.5)).duplicated()
            for minhashes in signatures
        ],
        axis=0,
    )


def _log_odds(n_toxic: float, n_clean: float) -> float:
    return np.log((n_toxic + 0.01) / (n_clean + 1))


def _iter_selected_texts(texts: pa.Array, mask: np.ndarray) -> Iterator[pa.Array]:
    """Yield the texts selected by ``mask`` in chunks, to avoid copying them all at once."""
    return (texts[chunk].filter(mask[chunk]) for chunk in iter_text_slices(texts))


def _document_frequencies(chunks: Iterable[pa.Array]) -> pd.Series:
    """Count the texts that contain each hash."""
    vocabulary = np.zeros(0, np.uint64)
    totals = np.zeros(0, np.int32)
    for hashes, n_words in map(_hash_words, filter(len, chunks)):
        hashes_per_text = [
            pd.unique(hashes[:, a:b].ravel())
            for a, b in pairwise(lengths_to_offsets(n_words))
        ]
        unique_hashes, counts = np.unique(
            np.concatenate(hashes_per_text), return_counts=True
        )
        positions = np.searchsorted(vocabulary, unique_hashes)
        is_new = positions == np.searchsorted(vocabulary, unique_hashes, "right")
        totals[positions[~is_new]] += counts[~is_new]
        vocabulary = np.insert(vocabulary, positions[is_new], unique_hashes[is_new])
        totals = np.insert(totals, positions[is_new], counts[is_new])
    return pd.Series(totals, vocabulary)


def _select_toxic_features(
    texts: pa.Array, targets: np.ndarray, mask: np.ndarray
) -> pd.Series:
    """Select the hashes to embed and return a toxicity score from 0 to 1 for each.

    The score measures how far the toxic rate of texts containing the hash exceeds the base rate,
    discounted for multiple comparisons across hashes with the same document frequency.
    """
    n_texts = _document_frequencies(_iter_selected_texts(texts, mask))
    n_texts = n_texts[n_texts > 1]
    n_toxic = _document_frequencies(
        _iter_selected_texts(texts, mask & (targets >= 0.5))
    )
    n_toxic = n_toxic.reindex(n_texts.index, fill_value=0)
    targets = targets[mask]
    base_rate = (np.sum(targets >= 0.5) + 0.5) / (len(targets) + 1)
    toxic_rate = n_toxic / n_texts
    log_likelihood_ratio = n_toxic * np.log(np.maximum(toxic_rate, 1e-9) / base_rate)
    log_likelihood_ratio += (n_texts - n_toxic) * np.log(
        np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate)
    )
    n_comparisons = n_texts.map(n_texts.value_counts())
    confidence = 1 - np.exp(np.minimum(np.log(n_comparisons) - log_likelihood_ratio, 0))
    scores = confidence * np.maximum(toxic_rate - base_rate, 0) / (1 - base_rate)
    candidates = scores[
        (scores > 0) | (n_texts >= max(5, MIN_DOCUMENT_FREQUENCY * len(targets)))
    ]
    return candidates[
        (candidates + n_texts[candidates.index] / len(targets))
        .nlargest(MAX_EMBEDDINGS)
        .index
    ]


@dataclass
class ConvolutionalNetwork:
    """A text CNN. Row ``i + 1`` of ``embeddings`` embeds ``hashes[i]``; row 0 is zero padding."""

    hashes: pd.Index
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        targets: np.ndarray,
        n_toxic: int,
        n_clean: int,
        seed: int = 0,
    ) -> ConvolutionalNetwork:
        """Train by backpropagation on a sample drawn from ``n_toxic`` and ``n_clean`` texts.

        The first embedding dimension is initialised with the feature toxicity scores. The minority
        class may be oversampled, so the bias is corrected to the original class prior.
        """
        dedup_mask = _deduplication_mask(texts, targets)
        feature_scores = _select_toxic_features(texts, targets, dedup_mask)
        targets = targets[dedup_mask]
        network = cls._initial(feature_scores, targets, np.random.default_rng(seed))
        examples = []
        for token_ids, offsets in map(
            network.embedding_rows, _iter_selected_texts(texts, dedup_mask)
        ):
            examples += [
                token_ids[:, start:end].copy() for start, end in pairwise(offsets)
            ]
        network._train(examples, targets.astype(np.float32), seed)
        network.bias += _log_odds(n_toxic, n_clean) - _log_odds(
            targets.sum(), np.sum(1 - targets)
        )
        return network

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, scoring it without truncation."""
        token_ids, offsets = self.embedding_rows(texts)
        pooled = np.zeros((len(self.weights), len(texts)))
        for start in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
            responses = self._responses(
                token_ids[:, start : start + _WINDOW_BATCH_SIZE + _PADDING]
            )
            first_text = np.searchsorted(offsets, start, "right") - 1
            text_slice = slice(
                first_text, np.searchsorted(offsets, start + responses.shape[1])
            )
            maxima = np.maximum.reduceat(
                responses, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(
                pooled[:, text_slice], maxima + self.filter_biases[:, None]
            )
        return sigmoid(self.weights @ pooled + self.bias)

    @classmethod
    def _initial(
        cls, feature_scores: pd.Series, targets: np.ndarray, rng: np.random.Generator
    ) -> ConvolutionalNetwork:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        embeddings = sample_normal(0.03, len(feature_scores) + 1, EMBEDDING_DIM)
        embeddings[0], embeddings[1:, 0] = 0, feature_scores
        filters = [
            sample_normal(0.3, width, FILTERS_PER_WIDTH, EMBEDDING_DIM)
            for width in KERNEL_WIDTHS
        ]
        for kernel in filters:
            kernel[..., 0] = np.abs(kernel[..., 0])
        n_filters = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
        bias = np.float32([_log_odds(targets.sum(), np.sum(1 - targets))])
        weights = np.abs(sample_normal(0.5, n_filters))
        return cls(
            feature_scores.index,
            embeddings,
            filters,
            sample_normal(0, n_filters),
            weights,
            bias,
        )

    def embedding_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all words' embedding indices, padded around each text, and the text offsets."""
        hashes, counts = _hash_words(texts)
        offsets = lengths_to_offsets(counts + _PADDING)
        token_ids = np.zeros((_HASHES_PER_WORD, offsets[-1] + _PADDING), np.uint16)
        unpadded_ids = self.hashes.get_indexer(hashes.ravel()).reshape(hashes.shape) + 1
        token_ids[:, concat_ranges(offsets[:-1] + _PADDING, counts)] = unpadded_ids
        return token_ids, offsets

    def _embedded(self, token_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(token_ids, 0).sum(0)

    def _responses(self, token_ids: np.ndarray) -> np.ndarray:
        """Apply every filter, without its bias, at each position before the trailing padding."""
        embedded = self._embedded(token_ids)
        n_windows = token_ids.shape[1] - _PADDING
        return np.vstack(
            [
                sum(
                    tap @ embedded[shift:][:n_windows].T
                    for shift, tap in enumerate(kernel)
                )
                for kernel in self.filters
            ]
        )

    def _train(
        self, examples: Sequence[np.ndarray], targets: np.ndarray, seed: int
    ) -> None:
        dense_params = [*self.filters, self.filter_biases, self.weights, self.bias]
        optimisers = [Adagrad(params, rate=0.1, caution=1) for params in dense_params]
        sparse_optimiser = Adagrad(self.embeddings, rate=0.05, caution=10)
        padding = np.zeros((_HASHES_PER_WORD, _PADDING), np.uint16)
        for batch in iter_minibatches(
            len(examples), BATCH_TEXTS, EPOCHS, LEAST_STEPS, seed
        ):
            token_ids = np.hstack([*(examples[i] for i in batch), padding])
            offsets = lengths_to_offsets(
                np.array([examples[i].shape[1] for i in batch])
            )
            dense_grads, sparse_grad = self.gradients(
                token_ids, offsets, targets[batch]
            )
            for optimiser, grad in zip(optimisers, dense_grads):
                optimiser.step(grad)
            sparse_optimiser.step(*sparse_grad)

    def gradients(
        self, token_ids: np.ndarray, offsets: np.ndarray, targets: np.ndarray
    ) -> tuple[list[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return the dense parameter and sparse embedding gradients of the summed log loss.

        With max pooling, gradients flow only through each filter's argmax window in each text.
        """
        responses = self._responses(token_ids)
        max_positions = np.stack(
            [a + responses[:, a:b].argmax(1) for a, b in pairwise(offsets)], axis=1
        )
        pooled = np.maximum(
            np.take_along_axis(responses, max_positions, 1)
            + self.filter_biases[:, None],
            0,
        )
        error = sigmoid(self.weights @ pooled + self.bias) - targets
        response_grads = np.outer(self.weights, error) * (pooled > 0)

        filter_grads, row_ids, row_grads = [], [], []
        for i, kernel in enumerate(self.filters):
            channels = slice(i * FILTERS_PER_WIDTH, (i + 1) * FILTERS_PER_WIDTH)
            windows = token_ids[
                :, max_positions[channels] + np.arange(len(kernel))[:, None, None]
            ]
            filter_grads.append(
                np.einsum(
                    "ft,wftd->wfd", response_grads[channels], self._embedded(windows)
                )
            )
            row_ids.append(windows.ravel())
            word_grads = np.einsum("ft,wfd->wftd", response_grads[channels], kernel)
            row_grads += [word_grads.reshape(-1, EMBEDDING_DIM)] * _HASHES_PER_WORD
        unique_ids, inverse = np.unique(np.concatenate(row_ids), return_inverse=True)
        embedding_grads = np.zeros(
            (len(unique_ids), EMBEDDING_DIM), self.embeddings.dtype
        )
        np.add.at(embedding_grads, inverse, np.concatenate(row_grads))
        dense_grads = [
            *filter_grads,
            response_grads.sum(1),
            pooled @ error,
            error.sum(keepdims=True),
        ]
        return dense_grads, (
            embedding_grads[unique_ids > 0],
            unique_ids[unique_ids > 0],
        )
