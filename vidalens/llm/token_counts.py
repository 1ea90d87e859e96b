"""Count tokens per document section or field, encoding each full document once.

Encoding sections separately would count tokens that a model never sees, because merges cross
section boundaries. Instead, the full text is encoded, token character spans are joined to section
intervals, and tokens that cross a boundary are allocated by one of the ``ALLOCATION_RULES``. The
section counts sum to the document total whenever the sections cover the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, length, lit, struct

from vidalens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from vidalens.llm.tokenization import SpanEncoder, span_encoder_factory
from vidalens.llm.words import rebatch_by_bytes, sanitize_text

# How to allocate a token that spans several sections: to the first, to the last, to the one with
# the largest character overlap (ties go to the first), or in proportion to character overlap.
ALLOCATION_RULES = ("first", "last", "majority", "proportional")

# A paragraph ends with a line break and all whitespace that follows it.
PARAGRAPH_END = r"\n\s*"

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint, "
    "n_tokens double, n_crossing bigint, doc_tokens bigint"
)


@dataclass(frozen=True)
class _Sections:
    """Ordered sections of a document batch. ``owners`` holds each section's document row index."""

    owners: np.ndarray
    names: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's allocated token count and how many tokens it shares with others.

    Sections must be sorted and non-overlapping.
    """
    first_section = np.searchsorted(ends, token_starts, "right")
    n_spanned = np.maximum(
        np.searchsorted(starts, token_ends, "left") - first_section, 0
    )
    unshared_counts = np.bincount(
        first_section[n_spanned == 1], minlength=len(starts)
    ) * (ends > starts)

    crossing = np.flatnonzero(n_spanned > 1)
    token = np.repeat(crossing, n_spanned[crossing])
    section = concat_ranges(first_section[crossing], n_spanned[crossing])
    overlap = np.minimum(token_ends[token], ends[section])
    overlap -= np.maximum(token_starts[token], starts[section])
    token = token[overlap > 0]
    section = section[overlap > 0]
    overlap = overlap[overlap > 0]
    group_offsets = run_offsets(token)
    if rule == "proportional":
        weights = overlap / np.bincount(token, overlap)[token]
    else:
        sort_key = {"first": section, "last": -section, "majority": -overlap}[rule]
        weights = np.zeros(len(token))
        weights[np.lexsort((sort_key, token))[group_offsets[:-1]]] = 1
    is_shared = np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))
    return (
        unshared_counts + np.bincount(section, weights, len(starts)).astype(float),
        np.bincount(section[is_shared], minlength=len(starts)),
    )


def _split_into_sections(texts: Sequence[str], section_end: regex.Pattern) -> _Sections:
    ends_by_doc = [
        sorted(
            {
                len(text),
                *(match.end() for match in section_end.finditer(text) if match.end()),
            }
        )
        for text in texts
    ]
    starts = np.array([start for ends in ends_by_doc for start in (0, *ends[:-1])])
    doc_indices = lengths_to_row_indices(np.array([len(ends) for ends in ends_by_doc]))
    return _Sections(
        doc_indices,
        pa.nulls(len(doc_indices), pa.string()),
        starts,
        np.concatenate(ends_by_doc),
    )


def _normalize_sections(
    section_lists: pa.ListArray, text_offsets: np.ndarray
) -> _Sections:
    """Sort sections by start offset, clip them to their text and trim any overlaps."""
    doc_indices = pc.list_parent_indices(section_lists).to_numpy()
    flat_sections = section_lists.flatten()
    names, starts, ends = flat_sections.flatten()
    doc_offsets = text_offsets[doc_indices]
    doc_lengths = np.diff(text_offsets)[doc_indices]
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, doc_lengths)
    ends = np.clip(ends.fill_null(text_offsets[-1]).to_numpy(), starts, doc_lengths)
    order = np.lexsort((ends, starts, doc_indices))
    running_max_end = np.maximum.accumulate(np.r_[0, ends[order] + doc_offsets])
    starts = np.maximum(starts[order], running_max_end[:-1] - doc_offsets)
    return _Sections(
        doc_indices, names.take(order), starts, running_max_end[1:] - doc_offsets
    )


def _count_batch(
    batch: pa.RecordBatch,
    encode_spans: SpanEncoder,
    section_end: regex.Pattern,
    rule: str,
) -> pa.RecordBatch:
    """Count tokens per section for a whole batch, using offsets into the concatenated texts."""
    texts = batch["text"].to_pylist()
    text_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    if "sections" in batch.schema.names:
        sections = _normalize_sections(batch["sections"], text_offsets)
    else:
        sections = _split_into_sections(texts, section_end)

    token_starts, token_ends = zip(*map(encode_spans, texts))
    doc_tokens = np.array([len(starts) for starts in token_starts])
    token_shift = np.repeat(text_offsets[:-1], doc_tokens)
    section_shift = text_offsets[sections.owners]
    token_ends = np.maximum(np.concatenate(token_ends), 1)
    token_starts = np.minimum(np.concatenate(token_starts), token_ends - 1)
    n_tokens, n_crossing = allocate_tokens(
        token_starts + token_shift,
        token_ends + token_shift,
        sections.starts + section_shift,
        sections.ends + section_shift,
        rule,
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(sections.owners),
            "section": concat_ranges(0, np.bincount(sections.owners)).astype(np.int32),
            "name": sections.names,
            "start": sections.starts,
            "end": sections.ends,
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "doc_tokens": doc_tokens[sections.owners],
        }
    )


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    rule: str = "majority",
    section_end: str = PARAGRAPH_END,
    sections: str | None = None,
) -> DataFrame:
    """Return one row of token counts per section of ``docs`` (doc_id, text), without a shuffle.

    The columns are ``doc_id``, ``section`` (zero-based), ``name``, ``start`` and ``end``
    (zero-based character offsets, end exclusive), ``n_tokens`` (an integer unless the rule is
    proportional), ``n_crossing`` (tokens shared with another section) and ``doc_tokens`` (the
    document total).

    Sections end after each match of ``section_end``, unless ``sections`` names an array column of
    (name, start, end). Explicit sections are clipped to the text, null offsets default to the
    text's start or end, and overlaps belong to the section that starts first. Tokens outside all
    sections count only towards ``doc_tokens``. A null or empty array produces no rows.

    A null or empty text is treated as one empty section. A zero-width token is counted with the
    preceding character. Texts are never truncated, rows with duplicate or null ids are counted
    independently, and other columns are ignored.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    encoder_factory = docs.sparkSession.sparkContext.broadcast(
        span_encoder_factory(vocabulary_path)
    )
    pattern = regex.compile(section_end)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_spans = None
        for batch in rebatch_by_bytes(batches):
            encode_spans = encode_spans or encoder_factory.value()
            yield _count_batch(batch, encode_spans, pattern, rule)

    section_cols = (
        [col(sections).cast(_SECTIONS_TYPE).alias("sections")] if sections else []
    )
    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text(), *section_cols)
    count_type = "double" if rule == "proportional" else "bigint"
    counts_df = texts_df.mapInArrow(count_partition, _COUNTS_SCHEMA)
    return counts_df.withColumn("n_tokens", col("n_tokens").cast(count_type))


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    vocabulary_path: str,
    rule: str = "majority",
    separator: str = "\n",
) -> DataFrame:
    """Concatenate ``fields`` with ``separator`` and run ``count_tokens`` with a section per field.

    Each separator belongs to the preceding field. Null fields are treated as empty.
    """
    parts = [concat(sanitize_text(field), lit(separator)) for field in fields[:-1]]
    parts.append(sanitize_text(fields[-1]))
    offsets = list(accumulate(map(length, parts), initial=lit(0)))
    sections = [
        struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        for field, start, end in zip(fields, offsets, offsets[1:])
    ]
    text = concat(*parts).alias("text")
    docs = records.select("doc_id", text, array(sections).alias("fields"))
    return count_tokens(docs, vocabulary_path, rule, sections="fields")
