"""Tokenize documents and split them into pieces no longer than a sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vidalens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from vidalens.llm.tokenization import worker_encoder
from vidalens.llm.words import rebatch_by_bytes, sanitize_text

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    doc_indices = lengths_to_row_indices(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into pieces (doc_id, piece, start, length, ids).

    Each document is encoded as its token ids followed by ``end_id``. If that exceeds ``capacity``,
    it is split into full pieces and a remainder. ``ids`` holds little-endian unsigned 32-bit
    integers. ``tokenizer_path`` is a ``tokenizers`` JSON file; if the tokenizer is uncased and
    drops whitespace, ``by_word`` produces the same ids several times faster.

    A null or empty text is encoded as just ``end_id``. Rows with duplicate or null ids are treated
    as separate documents, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            encode = worker_encoder(tokenizer_json.value, by_word)
            yield _split_into_pieces(
                batch["doc_id"], encode(batch["text"]), capacity, end_id
            )

    return docs.select(col("doc_id").cast("bigint"), sanitize_text()).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )
