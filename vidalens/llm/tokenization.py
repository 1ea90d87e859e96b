"""Encoding whole texts with published vocabularies.

A vocabulary file is read where the job is submitted and travels with it, so executors need no copy.
"""

from __future__ import annotations

import base64
import os
import string
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from vidalens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    chunk_by_size,
    row_sums,
)
from vidalens.llm.words import TokenizedTexts

# How byte-level vocabularies split a text before merging. A run of white space is matched 65,536
# characters at a time, which changes nothing for shorter runs; longer ones overflow the matcher.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""

# An encoder remembers the ids of this many bytes of words, the first it meets and so the commonest.
REMEMBERED_BYTES = 8 << 20

_IDS = pa.list_(pa.uint32())
_WORD_BYTES_PER_CALL = 4096
_PROBE = "It's  ONE,\ttwo-way!!\n\n 3 \u0301é J\u030c ΟΔΟΣ a_b."
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))

# Characters whose first byte is lower lie before the combining marks.
_FIRST_MARK_BYTE = 0xCC

SpanEncoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _tokenizer(definition: bytes) -> Tokenizer:
    """A tokenizer that neither cuts nor pads, and takes special tokens in a text as plain text."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """The texts with fewer distinct words: A-Z in lower case, and a blank before punctuation.

    A capital that a combining mark may follow stays, as the two cases can compose differently.
    """
    raw = b"".join(texts.cast(pa.binary()).to_pylist()) + b" "
    data = np.frombuffer(raw, np.uint8)
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    lowered = (
        data[:-1] | (is_letter & (data[1:] < _FIRST_MARK_BYTE)).view(np.uint8) * 0x20
    )
    cuts = (
        np.flatnonzero(
            is_letter & np.frombuffer(raw.translate(_IS_PUNCTUATION), bool)[1:]
        )
        + 1
    )
    bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    spaced = to_binary_array(
        np.insert(lowered, cuts, ord(" ")), bounds + np.searchsorted(cuts, bounds)
    )
    return spaced.view(pa.string())


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word, which is 0 for the empty one."""
    spelled = TokenizedTexts.of(words)
    return row_sums(spelled.hashes(), spelled.bounds)


class _WordIdCache:
    """The ids of words met before. A word is found by its hash and confirmed by its letters."""

    def __init__(self) -> None:
        self._words = pa.array([""])
        self._ids = pa.array([[]], _IDS)
        self._sorted_hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """The ids of distinct words, of which only the unknown ones are given to ``encode``."""
        hashes = _word_hashes(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        places = np.searchsorted(self._sorted_hashes, hashes, "right")
        rows = self._rows[places - 1]
        is_new = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_new)
        new_ids = encode(new_words)
        if self._words.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            new_rows = len(self._words) + np.arange(len(new_words))
            self._rows = np.insert(self._rows, places[is_new], new_rows)
            self._sorted_hashes = np.insert(
                self._sorted_hashes, places[is_new], hashes[is_new]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        known_then_new = pa.concat_arrays([self._ids.take(rows[~is_new]), new_ids])
        return known_then_new.take(np.argsort(np.r_[order[~is_new], order[is_new]]))


class IdEncoder:
    """Token ids of texts, by a ``tokenizers`` definition.

    ``by_word`` is for uncased tokenizers that drop white space and part words from punctuation.
    Their ids are those of the words one after another, so each distinct word is encoded once.
    """

    def __init__(self, definition: bytes, by_word: bool) -> None:
        self._tokenizer = _tokenizer(definition)
        self._by_word = by_word
        self._memory = _WordIdCache()
        probe = pa.array([_PROBE])
        if by_word and self._encode_by_word(probe) != self._encode_whole(probe):
            raise ValueError(
                "this tokenizer looks at case or across words: it cannot go by word"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array([encode(text).ids for text in texts.to_pylist()], _IDS)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        split = pc.ascii_split_whitespace(_normalize_texts(texts))
        words = split.values.dictionary_encode()
        per_word = self._memory.ids_of(words.dictionary, self._encode_words).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            per_word.offsets.take(split.offsets), per_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _IDS)]
        for part in chunk_by_size(
            pc.binary_length(words).to_numpy() + 1, _WORD_BYTES_PER_CALL
        ):
            some = words[part].to_pylist()
            tokens = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(tokens.word_ids, np.int64), minlength=len(some)
            )
            ids = pa.array(tokens.ids, pa.uint32())
            encoded.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(counts).astype(np.int32), ids
                )
            )
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def worker_encoder(definition: bytes, by_word: bool) -> IdEncoder:
    """One encoder for all tasks of a Python worker, so that they share the words it remembers."""
    return IdEncoder(definition, by_word)


def _spans_by_offsets(definition: bytes) -> SpanEncoder:
    tokenizer = _tokenizer(definition)

    def spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)

    return spans


def _spans_by_byte_lengths(definition: bytes, pattern: str) -> SpanEncoder:
    lines = map(bytes.split, definition.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    n_bytes = np.zeros(encoding.max_token_value + 1, np.int64)
    n_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        bounds = lengths_to_offsets(
            n_bytes[encoding.encode_to_numpy(text, disallowed_special=())]
        )
        if bounds[-1] == len(text):
            return bounds[:-1], bounds[1:]
        begins_character = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        n_begun = np.cumsum(begins_character)
        return n_begun[bounds[:-1]] - 1, n_begun[bounds[1:] - 1]

    return spans


def span_encoder_factory(
    path: str, pattern: str = SPLIT_PATTERN
) -> Callable[[], SpanEncoder]:
    """What builds, in a task, the function from a text to its tokens' first and end characters.

    ``path`` is a ``tokenizers`` JSON file, or a ``.tiktoken`` rank file that goes with ``pattern``.
    A token that holds only some bytes of a character spans that whole character.
    """
    definition = Path(path).read_bytes()
    if path.endswith(".tiktoken"):
        return partial(_spans_by_byte_lengths, definition, pattern)
    if path.endswith(".json"):
        return partial(_spans_by_offsets, definition)
    raise ValueError(f"{path} is neither a .json nor a .tiktoken vocabulary")
