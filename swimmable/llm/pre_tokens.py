"""Pre-tokenization: split text into spans, including leading spaces, that no piece crosses.

Each batch is split with vectorized operations and dictionary-encoded, so the tokenizer runs once
per distinct pre-token rather than once per word occurrence.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from swimmable.llm.vocabulary import SPACE_MARK, PieceType, Vocabulary

_OTHER, _LETTER, _SPACE, _LINE_BREAK = range(4)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``codes`` index ``distinct``; ``offsets`` delimit each text."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    def totals(self, values: Sequence[int]) -> np.ndarray:
        """Sum ``values``, given per distinct pre-token, over the pre-tokens of each text."""
        prefix_sums = np.cumsum(np.array(values, np.int64)[self.codes])
        return np.diff(np.append(0, prefix_sums)[self.offsets])


class PreTokenizer:
    """Splits text as finely as the pieces allow: by character class, by word, or not at all."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = [
            piece.text
            for piece in vocabulary.of_kind(PieceType.NORMAL)
            if len(piece.text) > 1
        ]
        letters = "".join(filter(str.isalpha, set(string.ascii_letters).union(*pieces)))
        self._opening = " " * vocabulary.leading_space
        self._classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        self._classes[_code_points(letters)] = _LETTER
        self._classes[_code_points(" \n")] = _SPACE, _LINE_BREAK
        for char_group in (letters, " \n"):
            if len(self._cut(pieces).codes) > len(pieces):
                self._classes[_code_points(char_group)] = _OTHER

    def split(self, texts: Sequence[str]) -> PreTokens:
        """Split complete texts into pre-tokens. An empty text produces none."""
        return self._cut(
            [text and self._opening + text.replace(SPACE_MARK, " ") for text in texts]
        )

    def _cut(self, texts: Sequence[str]) -> PreTokens:
        joined = "".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        classes = self._classes.take(_code_points(joined))
        before, after = classes[:-1], classes[1:]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = (after == _LINE_BREAK) | (before != after) & (
            before != _SPACE
        )
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = _split_at_bounds(joined, bounds).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return PreTokens(
            distinct, encoded.indices.to_numpy(), np.searchsorted(bounds, text_bounds)
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _split_at_bounds(text: str, bounds: np.ndarray) -> pa.Array:
    """Split text at the given code point offsets."""
    encoded = text.encode() + b"\0"
    # UTF-8 continuation bytes start with the bits 10; every other byte starts a character.
    char_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) >> 6 != 0b10)
    buffers = map(pa.py_buffer, (char_offsets[bounds], encoded))
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)
