"""Vectorized word tokenization for batches of texts, with offsets and hashed features."""

from __future__ import annotations

import functools
import itertools
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Each token is hashed in full and by prefixes of these lengths, so inflections share features.
PREFIX_LENGTHS = (8, 7, 6, 5, 4)
N_FORMS = 1 + len(PREFIX_LENGTHS)

# Chunk size in code points. A word longer than this is split into multiple tokens.
PIECE_LENGTH = 1 << 18

# Odd base for the polynomial string hash modulo 2^64: 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
# The low bits of a feature encode its kind; full tokens are kind 0.
_KIND_BITS = 3


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in order. A token is a run of letters, marks and digits.

    ``text`` is the index of each token's text; ``start`` and ``end`` are code point offsets in it.
    ``features`` has one column per token: its case-folded ``forms``, previous token and next token.
    """

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], feature_transform: Callable = np.asarray
    ) -> TokenizedTexts:
        """Tokenize texts in chunks, applying ``feature_transform`` to each chunk's features."""
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        positions, features = [], []
        # A token is emitted once the next one is known. Blank sentinels pad both ends of the batch.
        carryover = np.zeros((3 + N_FORMS, 1), np.int64)
        carryover[0] = -1
        for chunk in itertools.chain(
            _tokenize_chunks("\n".join(texts), text_offsets), [carryover]
        ):
            tokens = np.hstack([carryover, chunk])
            positions.append(tokens[:3, 1:-1].astype(np.int32))
            features.append(
                feature_transform(_build_context_features(tokens[0], tokens[3:]))
            )
            carryover = tokens[:, -2:]
        return cls(len(texts), *np.hstack(positions), np.hstack(features))

    @property
    def forms(self) -> np.ndarray:
        """The feature rows for the full tokens and for each prefix length."""
        return self.features[:N_FORMS]

    @functools.cached_property
    def follows(self) -> np.ndarray:
        """A mask of tokens preceded by another token in the same text."""
        return np.diff(self.text, prepend=np.int32(-1)) == 0

    def offsets(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each text's start offset into the selected tokens, plus the final end offset."""
        return np.searchsorted(self.text[selection], np.arange(self.n_texts + 1))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token index of each run within a text where ``mask`` is true."""
        continues_run = mask & np.roll(mask, 1) & self.follows
        is_first = mask & ~continues_run
        is_last = mask & ~np.roll(continues_run, -1)
        return np.flatnonzero(is_first), np.flatnonzero(is_last)

    def touching(self, spans_by_text: Sequence[Sequence[dict] | None]) -> np.ndarray:
        """Return a mask of tokens that overlap any ``start``/``end`` span of their text."""
        overlaps = np.zeros(len(self.text), bool)
        offsets = self.offsets()
        for index, spans in enumerate(spans_by_text):
            text_slice = slice(offsets[index], offsets[index + 1])
            for span in spans or []:
                first = np.searchsorted(
                    self.end[text_slice], np.int32(span["start"]), side="right"
                )
                overlaps[text_slice][
                    first : np.searchsorted(
                        self.start[text_slice], np.int32(span["end"])
                    )
                ] = True
        return overlaps


def _tokenize_chunks(
    joined_text: str, text_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one array per chunk, with rows for its tokens' text indices, starts, ends and forms."""
    pos = 0
    while pos < len(joined_text):
        padded = f"\n{joined_text[pos : pos + PIECE_LENGTH]}\n"
        lowercased = _build_lowercase_table()[
            np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        ]
        in_token = lowercased > 0
        start, end = np.flatnonzero(in_token[1:] != in_token[:-1]).reshape(-1, 2).T
        n_consumed = PIECE_LENGTH
        if len(start) and end[-1] == PIECE_LENGTH and start[-1] > 0:
            n_consumed, start, end = start[-1], start[:-1], end[:-1]

        prefix_sums = np.cumsum(_powers(_HASH_BASE, len(lowercased)) * lowercased)
        inverse_powers = _powers(_HASH_BASE_INVERSE, len(lowercased))[start]
        stops = [end, *(np.minimum(start + length, end) for length in PREFIX_LENGTHS)]
        hashes = np.stack(
            [
                (prefix_sums[stop] - prefix_sums[start]) * inverse_powers
                for stop in stops
            ]
        )
        forms = hashes.view(np.int64) << _KIND_BITS | np.arange(N_FORMS)[:, None]
        text_ids = np.searchsorted(text_offsets, pos + start, side="right") - 1
        yield np.vstack(
            [
                text_ids,
                pos + start - text_offsets[text_ids],
                pos + end - text_offsets[text_ids],
                forms,
            ]
        )
        pos += n_consumed


def _build_context_features(text: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """Build form, previous-token and next-token features for all but the first and last token."""
    prev_token, next_token = (
        forms[0, shift] * (text[shift] == text[1:-1])
        for shift in (np.s_[:-2], np.s_[2:])
    )
    return np.vstack([forms[:, 1:-1], prev_token + N_FORMS, next_token + N_FORMS + 1])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to lowercase, or to 0 for non-word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowercased = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(lowercased, np.uint32)
