"""Loading of pieces and log scores from a SentencePiece model. Vocabularies are only loaded, never trained."""

import math
import os
from collections.abc import Sequence
from enum import Enum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from commentlens.llm.double_array import NOTHING, DoubleArrayTrie

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
DEFAULT_MODEL = "piece_bpe_32k.model"
# As in SentencePiece: the unknown piece's decoded text, and its penalty relative to the lowest-scoring piece.
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10.0

Kind = Enum("Kind", "TEXT BYTE UNKNOWN CONTROL")


class Piece(NamedTuple):
    """A vocabulary entry. Byte pieces use the form ``<0x0A>``, and spaces are encoded as ``SPACE_MARKER``."""

    spelling: str
    score: float = 0.0
    kind: Kind = Kind.TEXT

    def surface(self) -> bytes:
        """Return the bytes this piece decodes to."""
        if self.kind is Kind.BYTE:
            return bytes([int(self.spelling[1:-1], 16)])
        texts = {
            Kind.TEXT: self.spelling.replace(SPACE_MARKER, " "),
            Kind.UNKNOWN: UNKNOWN_TEXT,
            Kind.CONTROL: "",
        }
        return texts[self.kind].encode()


class Vocabulary(NamedTuple):
    """Lookup tables sent to the executors. Their size depends only on the model: under 2 MB for 32,000 pieces.

    ``fallback`` maps each byte of an out-of-vocabulary character to a piece id. Without byte pieces, the leading byte
    maps to the unknown piece and continuation bytes map to ``NOTHING``. ``stays_in_words`` is true if no piece spans
    a word and the spaces after it.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    fallback: np.ndarray
    fallback_score: float
    stays_in_words: bool


def build_vocabulary(pieces: Sequence[Piece]) -> Vocabulary:
    """Build a vocabulary using each piece's index as its id. Requires all 256 byte pieces or an unknown piece."""
    ids = {
        kind: {
            piece.surface(): idx
            for idx, piece in enumerate(pieces)
            if piece.kind is kind
        }
        for kind in Kind
    }
    if len(ids[Kind.BYTE]) == 256:
        fallback = [ids[Kind.BYTE][bytes([byte])] for byte in range(256)]
    elif ids[Kind.UNKNOWN]:
        fallback = [
            NOTHING if 0x80 <= byte < 0xC0 else min(ids[Kind.UNKNOWN].values())
            for byte in range(256)
        ]
    else:
        raise ValueError("a vocabulary needs all 256 byte pieces, or an unknown piece")
    return Vocabulary(
        trie=DoubleArrayTrie(ids[Kind.TEXT]),
        scores=np.array([piece.score for piece in pieces], np.float64),
        surfaces=pa.array([piece.surface() for piece in pieces], pa.binary()),
        fallback=np.array(fallback, np.int32),
        fallback_score=min(
            (pieces[idx].score for idx in ids[Kind.TEXT].values()), default=0.0
        )
        - UNKNOWN_PENALTY,
        stays_in_words=not any(
            b" " in surface.lstrip(b" ") for surface in ids[Kind.TEXT]
        ),
    )


def read_pieces(model_file: str) -> list[Piece]:
    """Read the pieces from a SentencePiece model file.

    Unigram scores are already log probabilities. BPE scores are integers that only rank the pieces in id order, so
    they are converted to log probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    checks = [(Kind.BYTE, model.is_byte), (Kind.UNKNOWN, model.is_unknown)]
    checks += [(Kind.CONTROL, model.is_control), (Kind.CONTROL, model.is_unused)]
    pieces = [
        Piece(
            model.id_to_piece(idx),
            model.get_score(idx),
            next((kind for kind, check in checks if check(idx)), Kind.TEXT),
        )
        for idx in range(model.get_piece_size())
    ]
    if all(piece.score.is_integer() for piece in pieces):
        ranked_ids = [
            idx for idx, piece in enumerate(pieces) if piece.kind is Kind.TEXT
        ]
        harmonic_sum = math.fsum(1 / rank for rank in range(1, len(ranked_ids) + 1))
        for rank, idx in enumerate(ranked_ids, start=1):
            pieces[idx] = pieces[idx]._replace(
                score=float(np.float32(-math.log(rank * harmonic_sum)))
            )
    return pieces


@cache
def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    return build_vocabulary(
        read_pieces(
            model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
    )
