"""Heuristic labelling functions that vote a text good or poor, or abstain."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from vidalens.llm.arrays import concat_ranges, row_sums
from vidalens.llm.words import TokenizedTexts

POOR, ABSTAIN, GOOD = -1, 0, 1

# Character class bit flags. A word's shape is the bitwise OR of the classes of its bytes.
LOWER, UPPER, DIGIT, STOP, MARK, EXCLAMATION, SYMBOL, NOT_ASCII = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER | NOT_ASCII

_CHAR_CLASSES = {
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    STOP: ".?",
    MARK: ",;:'\"()-",
    EXCLAMATION: "!",
    0: string.whitespace,
}
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            char_class
            for char_class, chars in _CHAR_CLASSES.items()
            if chr(byte) in chars
        ),
        SYMBOL,
    )
    for byte in range(128)
) + bytes([NOT_ASCII] * 128)

# Lexical diversity is measured in fixed-size windows so that it does not decrease with text length.
_WINDOW_WORDS = 64


class TextFeatures:
    """Word-level features for a batch of texts, used by the labellers and the scorer."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts.of(texts)

    def share(self, word_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``word_values`` for each text, or 0 if the text has no words."""
        return row_sums(word_values, self.words.bounds) / np.maximum(
            self.words.counts, 1
        )

    def has(self, class_mask: int) -> np.ndarray:
        """Return whether each word contains a byte from any of the given character classes."""
        return self.shapes & class_mask > 0

    def earlier(self, word_values: np.ndarray, lag: int = 1) -> np.ndarray:
        """Return the value ``lag`` words before each word, zero-filled at the start of a text."""
        shifted = np.roll(word_values, lag)
        shifted[
            concat_ranges(self.words.bounds[:-1], np.minimum(self.words.counts, lag))
        ] = 0
        return shifted

    def echoes(self, lag: int) -> np.ndarray:
        """Return whether each word equals the word ``lag`` positions before it."""
        return self.hashes == self.earlier(self.hashes, lag)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.words.hashes()

    @cached_property
    def shapes(self) -> np.ndarray:
        char_classes = np.frombuffer(
            self.words.data.translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        return np.bitwise_or.reduceat(char_classes, self.words.starts)

    @cached_property
    def is_new(self) -> np.ndarray:
        """Whether each word is the first occurrence of that word in its window."""
        window_ids = np.cumsum(
            concat_ranges(0, self.words.counts) % _WINDOW_WORDS == 0, dtype=np.uint64
        )
        return ~pd.Index(self.hashes + window_ids).duplicated()

    @cached_property
    def is_plain(self) -> np.ndarray:
        """Whether each word has letters, is not all caps, and has no symbols or exclamation marks."""
        return self.has(LETTER) & ~self.is_shouted & ~self.has(SYMBOL | EXCLAMATION)

    @cached_property
    def is_shouted(self) -> np.ndarray:
        return self.has(UPPER) & ~self.has(LOWER) & (self.words.lengths > 1)

    @cached_property
    def flows(self) -> np.ndarray:
        """Whether each word is plain and follows a different plain word."""
        return self.is_plain & self.earlier(self.is_plain) & ~self.echoes(1)


@dataclass(frozen=True)
class Labeller:
    """Votes when its measure reaches the ``poor`` or ``good`` threshold and abstains in between."""

    name: str
    measure: Callable[[TextFeatures], np.ndarray]
    poor: float
    good: float

    def votes(self, features: TextFeatures) -> np.ndarray:
        scaled_measure = (self.measure(features) - self.poor) / (self.good - self.poor)
        return np.select(
            [scaled_measure <= 0, scaled_measure >= 1], [POOR, GOOD], ABSTAIN
        )


LABELLERS = (
    Labeller("length", lambda f: f.words.counts, poor=5, good=30),
    Labeller("plain_words", lambda f: f.share(f.is_plain), poor=0.7, good=0.85),
    Labeller("running_text", lambda f: f.share(f.flows), poor=0.6, good=0.75),
    Labeller(
        "fresh_plain_words",
        lambda f: f.share(f.is_plain & f.is_new),
        poor=0.45,
        good=0.6,
    ),
    Labeller("variety", lambda f: f.share(f.is_new), poor=0.55, good=0.65),
    Labeller(
        "stutter", lambda f: f.share(f.echoes(1) | f.echoes(2)), poor=0.25, good=0.1
    ),
    Labeller(
        "symbols", lambda f: f.share(f.has(SYMBOL | EXCLAMATION)), poor=0.25, good=0.1
    ),
    Labeller("capitals", lambda f: f.share(f.is_shouted), poor=0.3, good=0.1),
    Labeller("letters", lambda f: f.share(f.has(LETTER)), poor=0.7, good=0.9),
)


def apply_labellers(texts: pa.Array, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller."""
    features = TextFeatures(texts)
    return np.stack(
        [labeller.votes(features) for labeller in labellers], axis=1
    ).astype(np.int8)
