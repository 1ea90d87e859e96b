"""Test bin-packing plans against their bounds and round-trip documents through packed sequences."""

from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from vidalens.llm import tokenization
from vidalens.llm.packing import assemble_sequences, cut_pieces, pack_pieces, placement
from vidalens.llm.packing.layouts import best_fit, linear_groups, plan_layouts
from vidalens.llm.tokenization import IdEncoder, get_vocabulary_path

BY_WORD = get_vocabulary_path("word_bpe_49k.json")
BY_BYTE = get_vocabulary_path("byte_bpe_50k.json")
ENCODERS = [IdEncoder(Path(BY_WORD).read_bytes(), by_word) for by_word in (True, False)]
EDGE_CASE_TEXT_STRATEGY = st.text("aJSt'.!_1 \n\x0b\x1c ̸́̌=ΣİÉ漢", max_size=30)


def count_sequences(layouts):
    return sum(layout.count for layout in layouts)


def assert_contiguous(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    per_word_ids, full_text_ids = (
        encode(pa.array(texts)).to_pylist() for encode in ENCODERS
    )
    assert per_word_ids == full_text_ids


@pytest.mark.parametrize(
    "name, value",
    [
        ("REMEMBERED_BYTES", 2000),
        ("_word_hashes", lambda words: np.zeros(len(words), np.uint64)),
    ],
    ids=["full memory", "colliding hashes"],
)
def test_encoder_cache_does_not_affect_token_ids(monkeypatch, name, value):
    monkeypatch.setattr(tokenization, name, value)
    word_encoder = IdEncoder(Path(BY_WORD).read_bytes(), by_word=True)
    rng = Random(0)
    for _ in range(5):
        texts = pa.array([generate_text(rng, 100), "", " "])
        assert word_encoder(texts).to_pylist() == ENCODERS[1](texts).to_pylist()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="by word"):
        IdEncoder(Path(BY_BYTE).read_bytes(), by_word=True)


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    assert linear_groups({9: 1, 8: 4, 5: 2, 4: 2}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 2, 5: 1},
        5: {5: 1, 4: 2},
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**12)),
    st.sampled_from([0, 0.1, 1 / 3]),
    st.integers(1, 40),
)
def test_plan_allocates_exactly_one_slot_per_piece(histogram, small_fraction, n_groups):
    slot_counts = Counter()
    for layout in plan_layouts(histogram, 60, small_fraction, n_groups):
        assert (
            0
            <= layout.free
            == 60 - sum(length * count for length, count in layout.runs)
            < 60
        )
        for length, count in layout.runs:
            slot_counts[length] += layout.count * count
    assert slot_counts == histogram


def test_plan_is_optimal_where_best_fit_is_suboptimal():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(best_fit([], histogram, 100)) == 1100
    assert (
        count_sequences(plan_layouts(histogram, 100, small_share=0.2, n_groups=5))
        == 900
    )


def test_lognormal_lengths_pack_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 200_000).astype(int) % 2048 + 1
    layouts = plan_layouts(
        Counter(lengths.tolist()), 2048, small_share=1 / 3, n_groups=256
    )
    assert count_sequences(layouts) <= 1.002 * lengths.sum() / 2048


@pytest.mark.parametrize(("vocabulary", "by_word"), [(BY_WORD, True), (BY_BYTE, False)])
def test_edge_case_duplicate_and_long_documents_round_trip(spark, vocabulary, by_word):
    tokenizer = Tokenizer.from_file(vocabulary)
    rng = Random(0)
    tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, "a " * 127, "a " * 128, generate_text(rng, 20_000)]
    records = [
        *enumerate(
            texts + [generate_text(rng, rng.randint(10, 70)) for _ in range(200)]
        )
    ]
    records += [records[4], (None, "no id")]
    packed_df = pack_pieces(
        cut_pieces(make_documents_df(spark, records), vocabulary, 128, 7, by_word), 128
    )
    assert_contiguous(packed_df, 128)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))

    def unpack_piece(row):
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        return row.doc_id, row.piece, row.start, ids.tolist()

    def build_expected_pieces(doc_id, text):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        return [
            (doc_id, i // 128, i, ids[i : i + 128]) for i in range(0, len(ids), 128)
        ]

    expected = [piece for record in records for piece in build_expected_pieces(*record)]
    assert sort_rows(map(unpack_piece, packed_df.collect())) == sort_rows(expected)


def test_packs_skewed_lengths_across_shards_and_preserves_columns(spark):
    pieces_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 40, id % 30 + 1) length"
    )
    pieces_df = with_conflicting_columns(pieces_df)
    packed_df = pack_pieces(pieces_df, 100)
    sequence_lengths = assert_contiguous(packed_df, 100)
    assert len(sequence_lengths) <= 1.01 * ceil(sum(sequence_lengths.values()) / 100)
    assert rows(packed_df.drop("sequence_id", "offset")) == rows(
        pieces_df.drop("offset")
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert pack_pieces(cut_pieces(make_documents_df(spark, []), BY_WORD)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.sql("SELECT * FROM VALUES (NULL), (0), (5), (11) t(length)"), 10
        )


def test_placement_is_deterministic_and_splits_hot_keys_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(placement, "SHARD_PIECES", 40)
    monkeypatch.setattr(placement, "_ranked", rank_spy := Mock(wraps=placement._ranked))
    ids_df = spark.range(1500).selectExpr("if(id % 3 = 0, 0, id % 700) doc_id")
    pieces_df = ids_df.selectExpr(
        "*", "20 + 15 * (doc_id % 4) length", "map('a', 1) ticket"
    )
    reordered_df = pieces_df.repartition(5).sortWithinPartitions(-pieces_df.doc_id)
    columns = "sequence_id", "offset", "doc_id"
    packed_rows = rows(pack_pieces(pieces_df, 100), *columns)
    assert rows(pack_pieces(reordered_df, 100), *columns) == packed_rows
    assert len({piece[:2] for piece in packed_rows}) == 1500
    assert (
        rank_spy.call_args.args[0]
        .groupBy(*placement._SHARD)
        .count()
        .filter("count > 80")
        .isEmpty()
    )
