"""The pieces of a SentencePiece model, as the token operators use them.

A text is split into the sequence of pieces with the highest sum of scores; of
equal sums, the sequence with the fewest tokens wins. A character that no piece
covers becomes one token per UTF-8 byte. As with SentencePiece, a space is put
before the text.

No piece may hold a space after another character, nor a line feed, so texts
fall into pre-tokens that can be split one by one, and each distinct one once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import sentencepiece

SPACE_MARK = "▁"
PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")
# What keeps real-valued scores apart once they are whole numbers.
SCORE_STEPS = 1000


@dataclass(frozen=True)
class Pieces:
    """``ids`` and whole-number ``scores`` by piece text, with plain spaces."""

    ids: dict[str, int]
    scores: dict[str, int]
    byte_ids: tuple[int, ...]
    unknown_score: int

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))


def load_pieces(model_file: str) -> Pieces:
    """Read a model file. Pieces scored far below the ordinary ones, as runs of
    spaces are in some models, count as little worse than the lowest of those."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids = {}, {}, [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = piece.replace(SPACE_MARK, " ")
            if re.search(r"[^ ] |\n", text):
                raise ValueError(f"piece {piece!r} reaches over the end of a pre-token")
            ids[text], scores[text] = i, model.get_score(i)
    steps = 1 if all(s == int(s) for s in scores.values()) else SCORE_STEPS
    lowest = min(s for s in scores.values() if s > -1e8)
    whole = {text: round(max(s, lowest - 5) * steps) for text, s in scores.items()}
    return Pieces(ids, whole, tuple(byte_ids), round((lowest - 10) * steps))


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, with the space that goes before it; none for an empty text."""
    return PRE_TOKEN.findall(" " + text) if text else []
