"""Test token attribution against a brute-force character-level reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import rows
from vidalens.llm.token_counts import (
    ALLOCATION_RULES,
    allocate_tokens,
    count_field_tokens,
    count_tokens,
)
from vidalens.llm.tokenization import get_vocabulary_path

RANKS = get_vocabulary_path("byte_bpe_50k.tiktoken")
JSON = get_vocabulary_path("byte_bpe_50k.json")
SPANS_STRATEGY = st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=20)


def brute_force_token_counts(token_spans, sections, rule):
    counts = [0] * len(sections)
    crossing_counts = [0] * len(sections)
    for span in token_spans:
        overlaps = Counter(
            i
            for pos in range(*span)
            for i, section in enumerate(sections)
            if pos in range(*section)
        )
        for i, n_chars in overlaps.items():
            section_by_rule = {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }
            counts[i] += (
                section_by_rule[rule] == i
                if rule in section_by_rule
                else n_chars / overlaps.total()
            )
            crossing_counts[i] += len(overlaps) > 1
    return counts, crossing_counts


@settings(deadline=None, max_examples=300)
@given(
    SPANS_STRATEGY,
    st.lists(st.integers(0, 36), max_size=14),
    st.sampled_from(ALLOCATION_RULES),
)
def test_allocation_rules_handle_gaps_ties_and_empty_sections(spans, boundaries, rule):
    token_spans = [(start, start + length) for start, length in sorted(spans)]
    sections = list(zip(sorted(boundaries)[::2], sorted(boundaries)[1::2]))
    columns = (
        np.array(pairs, np.int64).reshape(-1, 2).T for pairs in (token_spans, sections)
    )
    counts, crossing_counts = allocate_tokens(*next(columns), *next(columns), rule)
    expected = brute_force_token_counts(token_spans, sections, rule)
    assert (counts.tolist(), crossing_counts.tolist()) == (
        pytest.approx(expected[0]),
        expected[1],
    )


@pytest.mark.parametrize("vocabulary", [RANKS, JSON])
def test_paragraph_token_counts_sum_to_document_total(spark, vocabulary):
    tokenizer = Tokenizer.from_file(JSON)
    rng = Random(0)
    tokenizer.encode_special_tokens = True
    paragraphs = "\n  ".join(generate_text(rng, 30) + " é🙂" for _ in range(5))
    texts = [*EDGE_CASE_TEXTS, paragraphs, "\nstarts and ends\n\n"]
    actual = rows(
        count_tokens(make_documents_df(spark, list(enumerate(texts))), vocabulary).drop(
            "name"
        )
    )
    for doc_id, text in enumerate(texts):
        _, section_indices, starts, ends, counts, crossing_counts, totals = zip(
            *(row for row in actual if row[0] == doc_id)
        )
        token_spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
        assert section_indices == tuple(range(len(section_indices)))
        assert (*starts, len(text or "")) == (0, *ends)
        assert {sum(counts), *totals} == {len(token_spans)}
        assert ([*counts], [*crossing_counts]) == brute_force_token_counts(
            token_spans, [*zip(starts, ends)], "majority"
        )
    assert any(row[5] for row in actual)


def test_counts_tokens_in_long_whitespace_runs_and_duplicate_rows(spark):
    docs = make_documents_df(
        spark, [(1, " " * 1_500_000 + "a"), (None, "a b"), (None, "a b")]
    )
    expected = [(None, 2), (None, 2), (1, 1_500_000)]
    assert rows(count_tokens(docs, RANKS), "doc_id", "n_tokens") == expected
    assert count_tokens(make_documents_df(spark, []), RANKS).isEmpty()


@pytest.mark.parametrize(
    ("rule", "expected"),
    [("first", [1, 0, 1]), ("last", [0, 0, 2]), ("proportional", [0.6, 0, 1.4])],
)
def test_allocates_token_spanning_two_fields(spark, rule, expected):
    docs = spark.sql("SELECT 1 doc_id, 'hel' title, string(NULL) note, 'lo world' text")
    counts_df = count_field_tokens(
        docs, ["title", "note", "text"], RANKS, rule, separator=""
    )
    assert rows(counts_df, "section", "name", "n_tokens") == [
        *zip(range(3), ["title", "note", "text"], expected)
    ]


def test_explicit_sections_are_sorted_clipped_and_made_disjoint(spark):
    sections = [("late", 4, 99), ("early", None, 5), ("inner", 1, 3)]
    schema = (
        "doc_id long, text string, parts array<struct<name string, start int, end int>>"
    )
    docs = spark.createDataFrame(
        [(1, "a b c d", sections), (2, "a", None), (3, "a", [])], schema
    )
    counts_df = count_tokens(docs, RANKS, sections="parts")
    assert rows(counts_df, "section", "name", "start", "end", "n_tokens") == [
        (0, "early", 0, 5, 3),
        (1, "inner", 5, 5, 0),
        (2, "late", 5, 7, 1),
    ]
