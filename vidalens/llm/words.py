"""Tokenize batches of texts into word offsets in a shared buffer and 64-bit word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from vidalens.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    row_sums,
    splitmix64,
)

# Words are delimited by ASCII whitespace. Defined both as a regex and as a byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))

# Byte lookup table that also splits on punctuation. Non-ASCII bytes are treated as letters.
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Tasks process whole texts in chunks of about this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 20

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def iter_text_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive texts, each totalling about ``target_bytes``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``.

    Python workers are reused across tasks, so unused Arrow pool memory is released at the end.
    """
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], target_bytes):
            yield batch[chunk]
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``j`` is ``data[starts[j]:][:lengths[j]]``; text ``i`` starts at word ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> TokenizedTexts:
        """Tokenize texts into runs of the bytes flagged in ``word_bytes``. Texts must be non-null."""
        text_bytes = texts.cast(pa.binary()).to_pylist()
        data = b"\n".join([b"", *text_bytes, b"\n" * 8])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2]
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self.hash_of_start(8)
        long_words = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        blocks = self._read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += row_sums(
            splitmix64(blocks ^ splitmix64(offsets)), lengths_to_offsets(n_blocks)
        )
        return splitmix64(hashes + self.lengths.view(np.uint64))

    def hash_of_start(self, n_bytes: int) -> np.ndarray:
        """Hash each word's prefix of ``n_bytes`` bytes (at most eight)."""
        return splitmix64(self._read(self.starts, np.minimum(self.lengths, n_bytes)))

    def hash_of_end(self, n_bytes: int) -> np.ndarray:
        """Hash each word's suffix of ``n_bytes`` bytes (at most eight)."""
        suffix_lengths = np.minimum(self.lengths, n_bytes)
        return splitmix64(
            self._read(self.starts + self.lengths - suffix_lengths, suffix_lengths)
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
