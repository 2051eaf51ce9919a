"""SentencePiece encoding and decoding that exactly matches the ``sentencepiece`` library.

BPE is defined by repeatedly merging the highest-scoring adjacent pair. A sequence of pieces is a
valid BPE encoding if and only if each adjacent pair is the encoding of its own characters. Text can
therefore be encoded from left to right: take the longest piece that is compatible with the previous
one, and backtrack if there is none.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from swimmable.llm.columns import map_slices, sanitize_utf8
from swimmable.llm.pre_tokens import PreTokenizer
from swimmable.llm.vocabulary import PieceType, ModelType, Vocabulary, read_model

# Limits for the caches that a Python worker keeps across tasks: encoded words (in bytes) and
# piece-pair compatibility results (in entries of about 40 bytes each).
WORD_CACHE_BYTES = 24 << 20
PAIR_CACHE_SIZE = 650_000

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Sentinel bytes that never occur in UTF-8. 0xFF marks a control id; 0xFE replaces a literal 0xFF.
_CONTROL_BYTE, _INVALID_BYTE = b"\xff", b"\xfe"


def encode(
    text: Column | str,
    model_path: str | None = None,
    *,
    bos: bool = False,
    eos: bool = True,
) -> Column:
    """Encode the full text as token ids, optionally adding BOS and EOS ids.

    Null and empty texts produce no content tokens. Special token names are treated as plain text,
    and ties between merges go to the leftmost pair. Runtime is linear in the text length.

    Rows are encoded independently: duplicates get the same result, other columns are ignored,
    and empty input returns no rows.
    """
    encode_batch = functools.partial(_encode_all, read_model(model_path), bos, eos)
    return map_slices(sanitize_utf8(text), encode_batch, "array<int>")


def decode(ids: Column | str, model_path: str | None = None) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. Null and
    out-of-vocabulary ids are treated as the unknown piece.
    """
    return map_slices(
        ids, functools.partial(_decode_all, read_model(model_path)), "string"
    )


def round_trip(
    text: Column | str,
    model_path: str | None = None,
    *,
    bos: bool = False,
    eos: bool = True,
) -> Column:
    """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
    model = read_model(model_path)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = _encode_all(model, bos, eos, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_all(model, ids)], ["ids", "decoded"]
        )

    return map_slices(
        sanitize_utf8(text), round_trip_batch, "ids array<int>, decoded string"
    )


class Encoder:
    """Backtracking encoder for a BPE vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if vocabulary.model_type != ModelType.BPE:
            raise ValueError(
                f"a merge-type model is needed, not {vocabulary.model_type.name}"
            )
        normal_pieces = vocabulary.of_kind(PieceType.NORMAL)
        self.vocabulary = vocabulary
        self._pre_tokenizer = PreTokenizer(vocabulary)
        self._scores = {piece.text: piece.score for piece in normal_pieces}
        self._ids = {
            piece.text: array("i", [piece.id]).tobytes() for piece in normal_pieces
        }
        self._byte_ids = vocabulary.byte_ids()
        self._shorter = {
            text: self._longest_prefix(text) for text in self._ids if len(text) > 1
        }
        self._matcher = ahocorasick.Automaton()
        for text in self._shorter:
            self._matcher.add_word(text, (len(text) - 1, text))
        self._matcher.make_automaton()
        self._words = _BoundedCache(self._encode_word)
        # Compatibility cache, keyed by left piece and then right piece.
        self._checked: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._n_checked = 0

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token ids of each text, packed as 32-bit integers."""
        distinct, codes, offsets = self._pre_tokenizer.split(texts)
        return _concat_row_parts(self._words.look_up(distinct), codes, offsets)

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            [self._ids.get(part) or self._spell(part) for part in self._split(word)]
        )

    def _spell(self, character: str) -> bytes:
        return array(
            "i", [self._byte_ids[byte] for byte in character.encode()]
        ).tobytes()

    def _split(self, word: str) -> list[str]:
        """Split a word into pieces, emitting out-of-vocabulary characters individually."""
        longest_match = [*word, ""]
        # Matches are ordered by end position, so the last one for each start is the longest.
        for end, (end_offset, piece) in self._matcher.iter(word):
            longest_match[end - end_offset] = piece
        # Each prefix has only one valid encoding, so a failed position never needs to be retried.
        failed_bitset = bytearray(len(word) // 8 + 1)
        stack = [""]
        pos = 0
        piece = longest_match[0]
        pair_cache = self._checked
        while piece:
            end = pos + len(piece)
            if (compatible := pair_cache[stack[-1]].get(piece)) is None:
                compatible = self._check(stack[-1], piece)
            if compatible and not failed_bitset[end >> 3] >> (end & 7) & 1:
                stack.append(piece)
                pos, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = self._shorter[piece]
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = stack.pop()
                pos -= len(piece)
        return stack[1:]

    def _check(self, left: str, right: str) -> bool:
        """Return whether ``left + right`` encodes back to the same pieces. ``left`` may be empty."""
        self._n_checked += 1
        if self._n_checked % PAIR_CACHE_SIZE == 0:
            self._checked.clear()
        compatible = self._merge(left + right) == ([left, right] if left else [right])
        self._checked[left][sys.intern(right)] = compatible
        return compatible

    def _merge(self, text: str) -> list[str]:
        """Run standard BPE: repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in itertools.pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._ids), piece[0])


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        special = {
            PieceType.CONTROL: _CONTROL_BYTE,
            PieceType.UNKNOWN: vocabulary.unknown_text.encode(),
        }
        piece_bytes = [
            special.get(piece.kind, piece.text.encode()) for piece in vocabulary.pieces
        ]
        for byte, piece_id in vocabulary.byte_ids().items():
            piece_bytes[piece_id] = bytes([byte]).replace(_CONTROL_BYTE, _INVALID_BYTE)
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._kinds = np.array([piece.kind for piece in vocabulary.pieces], np.int8)
        self._unknown_id = vocabulary.of_kind(PieceType.UNKNOWN)[0].id
        self._leading_space = vocabulary.leading_space

    def decode(self, rows: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        offsets = np.append(0, np.cumsum(rows.value_lengths().fill_null(0).to_numpy()))
        ids = rows.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        row_bytes = _concat_row_parts(self._spellings, ids, offsets)
        # A multi-byte character cannot span a control id, so decode each side separately.
        texts = [
            "".join(map(_decode_utf8, row.split(_CONTROL_BYTE))) for row in row_bytes
        ]
        return [
            (
                text.removeprefix(" ")
                if text and self._opens_with_space(ids[start:])
                else text
            )
            for text, start in zip(texts, offsets[:-1], strict=True)
        ]

    def _opens_with_space(self, ids: np.ndarray) -> bool:
        """Return whether a leading space in the decoded text is the encoder's dummy prefix."""
        non_control_kinds = (
            kind for kind in map(self._kinds.item, ids) if kind != PieceType.CONTROL
        )
        return self._leading_space and next(non_control_kinds) == PieceType.NORMAL


class _BoundedCache:
    """Memoizes a function, evicting all entries once they exceed ``WORD_CACHE_BYTES``.

    Entries are stored in two Arrow arrays, which use a fifth of the memory of Python objects.
    """

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self._compute = compute
        self._keys, self._values = self._pack([])

    def look_up(self, unique_keys: list[str]) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > WORD_CACHE_BYTES:
            self._keys, self._values = self._pack([])
        # Build the hash table on the requested keys (the small side) and probe with the cached keys.
        matches = (
            pc.index_in(self._keys, pa.array(unique_keys, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(unique_keys), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        keys, values = self._pack([unique_keys[index] for index in misses.tolist()])
        self._keys = pa.concat_arrays([self._keys, keys])
        self._values = pa.concat_arrays([self._values, values])
        return self._values.take(cache_indices)

    def _pack(self, keys: list[str]) -> tuple[pa.Array, pa.Array]:
        return pa.array(keys, pa.string()), pa.array(
            map(self._compute, keys), pa.large_binary()
        )


def _concat_row_parts(
    parts: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Concatenate the ``parts`` indexed by ``codes`` for each row delimited by ``offsets``."""
    _, value_offsets, data = parts.take(codes).buffers()
    bounds = np.frombuffer(value_offsets, np.int64)[offsets].tolist()
    return [data[start:end].to_pybytes() for start, end in itertools.pairwise(bounds)]


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))


def _encode_all(model: bytes, bos: bool, eos: bool, texts: pa.Array) -> pa.Array:
    encoder = _load_encoder(model)
    prefix = array("i", [encoder.vocabulary.bos_id] * bos).tobytes()
    suffix = array("i", [encoder.vocabulary.eos_id] * eos).tobytes()
    packed = (prefix + ids + suffix for ids in encoder.encode(texts.to_pylist()))
    return pa.array(
        [np.frombuffer(ids, np.int32) for ids in packed], pa.list_(pa.int32())
    )


def _decode_all(model: bytes, rows: pa.Array) -> pa.Array:
    return pa.array(_load_decoder(model).decode(rows), pa.string())


@functools.lru_cache(maxsize=1)
def _load_encoder(model: bytes) -> Encoder:
    return Encoder(Vocabulary.parse(model))


@functools.lru_cache(maxsize=1)
def _load_decoder(model: bytes) -> Decoder:
    return Decoder(Vocabulary.parse(model))
