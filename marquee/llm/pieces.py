"""The piece table of a SentencePiece model, read as a unigram vocabulary."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: How far below the lowest score a character outside the vocabulary lies.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    scores: dict[str, float]
    ids: dict[str, int]
    first_byte: int  # id of byte 0; the other bytes follow
    longest: int
    unknown: float

    @staticmethod
    def marked(text: str | None) -> str:
        """The text with spaces as ``SPACE`` and one before its start; empty stays empty."""
        return SPACE + text.replace(" ", SPACE) if text else ""


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """All ordinary pieces; a piece never joins other characters to a following space.

    Unigram models store log-probabilities, which are used as they are.  Models
    of merged pairs store whole numbers, the rank of each merge; their pieces get
    the log-probability that Zipf's law gives to the rank.
    """
    model = SentencePieceProcessor(model_file=path)
    usual = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    ids = {model.id_to_piece(i): i for i in usual}
    scores = {model.id_to_piece(i): model.get_score(i) for i in usual}
    if all(score == int(score) for score in scores.values()):
        ranked = sorted(ids, key=lambda piece: (-scores[piece], ids[piece]))
        scores = {piece: -math.log(rank * math.log(len(ids))) for rank, piece in enumerate(ranked, 2)}
    if any(SPACE in piece.lstrip(SPACE) for piece in ids):
        raise ValueError("pieces that reach over a space are not supported")
    return Vocabulary(
        scores, ids, model.piece_to_id("<0x00>"), max(map(len, ids)), min(scores.values()) - UNKNOWN_PENALTY
    )
