"""Map texts to tokens and clustering units, and count them over a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidalens.llm.arrays import to_binary_array, run_offsets
from vidalens.llm.words import TokenizedTexts, rebatch_by_bytes

# The end-of-text token and its unit, which is also the left context of the first word.
END, END_UNIT = 0, 0

# Words without their own unit are bucketed by a hash of their suffix.
SUFFIX_BYTES = 3
N_SUFFIX_BUCKETS = 1024

# Number of tokens a task pre-aggregates at a time before the shuffle.
_COUNT_BATCH_SIZE = 3_000_000

_CONTEXTS_SCHEMA = "unit bigint, contexts binary, counts binary"


@dataclass(frozen=True)
class HashedTokens:
    """64-bit word hashes of ASCII-lowercased texts, with ``END`` appended to each text."""

    words: TokenizedTexts
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTokens:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = np.insert(words.hashes().view(np.int64), words.bounds[1:], END)
        return cls(words, hashes, words.bounds + np.arange(len(words.bounds)))

    def pools(self) -> np.ndarray:
        """Return each token's suffix bucket, which is its unit unless it is a frequent word."""
        buckets = (
            self.words.hash_of_end(SUFFIX_BYTES) % np.uint64(N_SUFFIX_BUCKETS)
        ).astype(np.int32) + 1
        return np.insert(buckets, self.words.bounds[1:], END_UNIT)


@dataclass(frozen=True)
class UnitVocabulary:
    """Clustering units in index order: ``END_UNIT``, suffix buckets, then ``frequent`` words."""

    frequent: pd.Index

    def __len__(self) -> int:
        return 1 + N_SUFFIX_BUCKETS + len(self.frequent)

    def of(self, hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        rank = self.frequent.get_indexer(hashes)
        return np.where(rank < 0, buckets, 1 + N_SUFFIX_BUCKETS + rank)


def _rebatch_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate chunks of parallel arrays, flushing once they reach ``_COUNT_BATCH_SIZE``."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(first) for first, *_ in buffer) >= _COUNT_BATCH_SIZE:
            batch, buffer = list(map(np.concatenate, zip(*buffer))), []
            yield batch
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its suffix bucket (``pool``) and ``count``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            HashedTokens.of(batch["text"]) for batch in rebatch_by_bytes(batches)
        )
        for hashes, buckets in _rebatch_arrays(
            (tokens.hashes, tokens.pools()) for tokens in tokenized
        ):
            codes, unique_hashes = pd.factorize(hashes)
            token_buckets = np.zeros(len(unique_hashes), np.int32)
            token_buckets[codes] = buckets
            yield pa.record_batch(
                {
                    "token": unique_hashes,
                    "pool": token_buckets,
                    "count": np.bincount(codes),
                }
            )

    partial_df = texts.mapInArrow(
        count_partition, "token bigint, pool int, count bigint"
    )
    return partial_df.groupBy("token").agg(
        F.min("pool").alias("pool"), F.sum("count").alias("count")
    )


def _group_by_unit(
    units: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = run_offsets(units)
    packed = {
        "contexts": to_binary_array(contexts, offsets),
        "counts": to_binary_array(counts, offsets),
    }
    return pa.record_batch({"unit": units[offsets[:-1]], **packed})


def count_unit_contexts(texts: DataFrame, vocab: UnitVocabulary) -> DataFrame:
    """Count all bigrams, returning each ``unit`` with its ``contexts`` and their ``counts``.

    Context ``c`` means unit ``c`` follows, and context ``len(vocab) + c`` means it precedes.
    Contexts are packed as 32-bit integers and counts as 64-bit integers.
    """
    n_units = len(vocab)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            HashedTokens.of(batch["text"]) for batch in rebatch_by_bytes(batches)
        )
        for (right_units,) in _rebatch_arrays(
            (vocab.of(t.hashes, t.pools()),) for t in tokenized
        ):
            left_units = np.roll(right_units, 1)
            for unit, context in (
                (left_units, right_units),
                (right_units, left_units + n_units),
            ):
                pairs, counts = np.unique(unit << 32 | context, return_counts=True)
                yield _group_by_unit(pairs >> 32, pairs.astype(np.int32), counts)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for unit, unit_rows in groupby(rows, itemgetter(0)):
            totals = np.zeros(2 * n_units, np.int64)
            for _, contexts, counts in unit_rows:
                totals[np.frombuffer(contexts, np.int32)] += np.frombuffer(
                    counts, np.int64
                )
            seen_contexts = np.flatnonzero(totals).astype(np.int32)
            yield _group_by_unit(
                np.full(len(seen_contexts), unit), seen_contexts, totals[seen_contexts]
            )

    partial_df = texts.mapInArrow(count_partition, _CONTEXTS_SCHEMA)
    return (
        partial_df.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(merge_counts, _CONTEXTS_SCHEMA)
    )
