"""Tests for tokenization and word hashing, using Python built-ins as the reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import rows
from vidalens.llm.words import TokenizedTexts, iter_text_slices, sanitize_text

TEXTS_STRATEGY = st.lists(st.text("ab\x00é漢 \t\n\x0b\x1c ", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_match_iff_words_match(texts):
    tokenized = TokenizedTexts.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [text.encode().split() for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hash_depends_on_block_order():
    a, b, c = (letter * 8 for letter in "abc")
    hashes = TokenizedTexts.of(pa.array([a + b + c, a + c + b])).hashes()
    assert hashes[0] != hashes[1]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * n for n in (3, 3, 50, 0, 3)])
    assert list(iter_text_slices(texts, 8)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_sanitizes_null_and_invalid_utf8_text(spark):
    # The byte 0xFF is deliberately invalid UTF-8.
    texts_df = spark.sql(
        "SELECT string(unhex(code)) text FROM VALUES ('61FF'), (NULL) t(code)"
    )
    assert rows(texts_df.select(sanitize_text())) == [("",), ("a�",)]
