"""Train the language model and estimate its smoothed probabilities."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from vidalens.llm.class_lm.counts import (
    END,
    END_UNIT,
    UnitVocabulary,
    count_unit_contexts,
    count_words,
)
from vidalens.llm.class_lm.exchange import END_CLASS, cluster_units
from vidalens.llm.words import sanitize_text
from vidalens.scratch import materialize_as_parquet, checkpointed

# Absolute discount subtracted from each seen word's count, reserved for unseen words in its class.
DISCOUNT = 0.75

# Target number of units per clustering task.
UNITS_PER_TASK = 768


@dataclass(frozen=True)
class ClassTables:
    """Model tables broadcast to every task. Their size is bounded by the hyperparameters alone.

    ``transitions`` holds log10 P(class | previous class). Within a class, a word seen ``n`` times
    has log10 probability ``log10(n - DISCOUNT) + scale``, and ``unseen`` is the log10 probability
    mass of all unseen words. ``head`` holds the counts of the most frequent tokens.
    """

    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    scale: np.ndarray
    unseen: np.ndarray
    head: pd.Series


@dataclass(frozen=True)
class LanguageModel:
    """Class tables and stored ``counts`` of all ``n_types`` tokens, which sum to ``n_tokens``."""

    tables: ClassTables
    counts: DataFrame
    n_tokens: int
    n_types: int


def _estimate_transitions(bigrams: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Estimate log10 transition probabilities with Witten-Bell smoothing towards class unigrams."""
    frequencies = bigrams.sum(0) + np.isin(np.arange(len(bigrams)), classes)
    n_successors = np.maximum(np.count_nonzero(bigrams, axis=1), 1)[:, None]
    smoothed = bigrams + n_successors * frequencies / frequencies.sum()
    with np.errstate(divide="ignore"):
        return np.log10(smoothed / smoothed.sum(1, keepdims=True))


def _estimate_emissions(
    n_tokens: np.ndarray, n_types: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate ``scale`` and ``unseen`` from the token and type counts of each class.

    Each class gets one pseudocount for unseen words. ``END_CLASS`` emits only ``END``.
    """
    scale = -np.log10(n_tokens + 1)
    unseen = np.log10(DISCOUNT * n_types + 1) + scale
    if n_tokens[END_CLASS]:
        scale[END_CLASS] = -np.log10(n_tokens[END_CLASS] - DISCOUNT)
    return scale, unseen


def train_language_model(
    docs: DataFrame,
    n_classes: int = 64,
    n_clustered: int = 8192,
    sweeps: int = 4,
    n_broadcast: int = 1 << 18,
) -> LanguageModel:
    """Train a class-based bigram model on every word in the ``text`` column of ``docs``.

    The ``n_clustered`` most frequent words each get their own unit. Counts of the ``n_broadcast``
    most frequent words are broadcast so that those tokens skip the join during scoring; this does
    not affect results. Words are identified by 64-bit hashes, which also break frequency ties.

    Null texts are treated as empty, and texts are not deduplicated. Training on no documents gives
    a uniform distribution over classes.
    """
    if n_classes < 2:
        raise ValueError("n_classes must be at least 2, as the end of a text takes one")
    texts = docs.select(sanitize_text())
    counts_df = materialize_as_parquet(count_words(texts))
    bucket_counts_df = counts_df.groupBy("pool").agg(count("*"), F.sum("count"))
    buckets, n_types, n_tokens = (
        column.to_numpy() for column in bucket_counts_df.toArrow().columns
    )
    top_tokens_df = counts_df.orderBy(desc("count"), "token").limit(
        max(n_broadcast, n_clustered + 1)
    )
    tokens, token_buckets, token_counts = (
        column.to_numpy() for column in top_tokens_df.toArrow().columns
    )

    frequent_indices = np.flatnonzero(tokens != END)[:n_clustered]
    vocab = UnitVocabulary(pd.Index(tokens[frequent_indices]))
    contexts = materialize_as_parquet(count_unit_contexts(texts, vocab))
    contexts = checkpointed(
        contexts.repartition(ceil(len(vocab) / UNITS_PER_TASK)).sortWithinPartitions(
            "unit"
        )
    )
    classes, bigrams = cluster_units(contexts, len(vocab), n_classes, sweeps)

    types_per_unit = np.bincount(buckets, n_types, len(vocab))
    types_per_unit -= np.bincount(token_buckets[frequent_indices], minlength=len(vocab))
    types_per_unit[vocab.of(tokens[frequent_indices], END_UNIT)] = 1
    emissions = _estimate_emissions(
        bigrams.sum(0), np.bincount(classes, types_per_unit, n_classes)
    )
    head_counts = pd.Series(token_counts[:n_broadcast], tokens[:n_broadcast])
    tables = ClassTables(
        vocab, classes, _estimate_transitions(bigrams, classes), *emissions, head_counts
    )
    return LanguageModel(
        tables, counts_df.drop("pool"), int(n_tokens.sum()), int(n_types.sum())
    )
