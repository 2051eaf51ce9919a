"""Parse the pieces and settings of a SentencePiece model file."""

from __future__ import annotations

import enum
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"

# Model files encode a space as this character, so the two are indistinguishable in input text.
SPACE_MARK = "▁"

# Protobuf field numbers in the model file, grouped by message.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BOS = 41
_EOS = 42
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5


class PieceType(enum.IntEnum):
    """Piece types, with the enum values used in model files."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class ModelType(enum.IntEnum):
    """Model types, with the enum values used in model files."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class Piece(NamedTuple):
    """A vocabulary entry, with ``SPACE_MARK`` in its text decoded to plain spaces."""

    id: int
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class Vocabulary:
    """A lossless model: no text normalization, and byte fallback for unknown characters."""

    pieces: tuple[Piece, ...]
    model_type: ModelType
    leading_space: bool
    bos_id: int
    eos_id: int
    unknown_text: str

    @classmethod
    def parse(cls, model: bytes) -> Vocabulary:
        """Parse a serialized model, raising ``ValueError`` if it is not lossless."""
        fields = list(_iter_protobuf_fields(model))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields)[n]))
            for n in (_TRAINER, _NORMALIZER)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        pieces = tuple(
            _parse_piece(piece_id, entry) for piece_id, entry in enumerate(entries)
        )
        checks = {
            "rewrites characters": normalizer.get(_CHARACTER_MAP),
            "drops repeated spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "does not mark spaces": not normalizer.get(_MARK_SPACES, True),
            "ends words with their space": trainer.get(_SPACE_AS_SUFFIX),
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "has user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(f"unsupported model: it {', '.join(errors)}")
        return cls(
            pieces,
            ModelType(trainer.get(_MODEL_TYPE, ModelType.UNIGRAM)),
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            trainer.get(_BOS, 1),
            trainer.get(_EOS, 2),
            trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
        )

    def of_kind(self, kind: PieceType) -> list[Piece]:
        return [piece for piece in self.pieces if piece.kind == kind]

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its piece, which is named like ``<0x0A>``."""
        return {
            int(piece.text[1:-1], 16): piece.id
            for piece in self.of_kind(PieceType.BYTE)
        }


def read_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The bytes are shipped to the tasks, so the file only needs to exist on the driver.
    """
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


def _parse_piece(piece_id: int, entry: dict) -> Piece:
    (score,) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
    text = entry[_TEXT].decode().replace(SPACE_MARK, " ")
    return Piece(piece_id, text, score, PieceType(entry.get(_KIND, PieceType.NORMAL)))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value, pos = message[start] & 0x7F, start
    while message[pos] & 0x80:
        pos += 1
        value |= (message[pos] & 0x7F) << 7 * (pos - start)
    return value, pos + 1
