"""Parse the vocabulary and configuration from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARK = "\u2581"
# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece id, with SPACE_MARK replaced by a space in each piece."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    merges_pairs: bool
    adds_space: bool
    unknown_surface: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a lossless BPE or unigram model. It must use byte fallback and must not normalise text."""
        fields = list(_fields(Path(path).read_bytes()))
        pieces = [
            dict(_fields(value)) for field_num, value in fields if field_num == _PIECE
        ]
        trainer, normaliser = (
            dict(_fields(dict(fields).get(field_num, b"")))
            for field_num in (_TRAINER, _NORMALISER)
        )
        piece_types = np.array([piece.get(_KIND, NORMAL) for piece in pieces])
        violations = {
            "is neither BPE nor unigram": trainer.get(_MODEL_KIND, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "normalises its text": normaliser.get(_CHARACTER_MAP)
            or normaliser.get(_SQUEEZES_SPACES, True),
            "marks no spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_MARKS_SPACES, True),
            "has no byte fallback": (piece_types == BYTE).sum() != 256,
            "has user-defined or unused pieces": not np.isin(
                piece_types, (NORMAL, UNKNOWN, CONTROL, BYTE)
            ).all(),
        }
        if any(violations.values()):
            raise ValueError(
                f"the model {path} "
                + " and ".join(
                    reason for reason, failed in violations.items() if failed
                )
            )
        return cls(
            pieces=[piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
            scores=np.array(
                [
                    struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
                    for piece in pieces
                ]
            ),
            kinds=piece_types,
            merges_pairs=trainer.get(_MODEL_KIND) == _BPE,
            adds_space=bool(normaliser.get(_ADDS_SPACE, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()),
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each piece id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if piece_type == BYTE
                else special_surfaces.get(piece_type, piece.encode())
            )
            for piece, piece_type in zip(self.pieces, self.kinds.tolist())
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_num, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_num, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_num, message[pos : pos + size]
            pos += size
