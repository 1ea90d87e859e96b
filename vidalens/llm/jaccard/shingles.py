"""Build word shingle sets for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vidalens.llm.arrays import lengths_to_offsets, concat_ranges, row_sums, splitmix64
from vidalens.llm.words import TokenizedTexts

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode ``values``, returning zero-based codes and the distinct count."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _count_shingles(n_words: np.ndarray, width: int) -> np.ndarray:
    return np.maximum(n_words - width + 1, n_words > 0)


def _iter_shingle_columns(
    words: np.ndarray, n_words: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield one array of words per shingle position, zero-padding texts shorter than ``width``."""
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], words.dtype)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words
    starts = concat_ranges(padded_offsets[:-1], _count_shingles(n_words, width))
    for position in range(width):
        yield padded[position:][starts]


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets of ASCII-lowercased texts. Set ``i`` is ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Encode shingles as 64-bit hashes that are stable across batches."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = np.uint64(0)
        for column in _iter_shingle_columns(words.hashes(), words.counts, width):
            hashes = hashes * _HASH_MULTIPLIER + column
        return cls._distinct(splitmix64(hashes), _count_shingles(words.counts, width))

    @classmethod
    def exact(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Encode shingles as collision-free integer codes that are valid only within this batch."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        word_ids, vocab_size = factorize(tokens.values.filter(is_word))
        n_words = row_sums(is_word, tokens.offsets.to_numpy())
        codes, n_codes = 0, 1
        for column in _iter_shingle_columns(word_ids + 1, n_words, width):
            if n_codes * (vocab_size + 1) >= 1 << 63:
                codes, n_codes = factorize(codes)
            codes = codes * (vocab_size + 1) + column
            n_codes = n_codes * (vocab_size + 1)
        return cls._distinct(factorize(codes)[0], _count_shingles(n_words, width))

    @classmethod
    def _distinct(cls, shingles: np.ndarray, counts: np.ndarray) -> ShingleSets:
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return cls(shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets)))
