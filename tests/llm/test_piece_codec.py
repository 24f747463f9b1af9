"""Memory and work that the piece encoder needs. All texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

from larder.llm import piece_codec
from larder.llm.piece_codec import PieceDecoder, PieceEncoder
from larder.llm.queries import pieces


def test_text_of_new_words_is_encoded_in_little_memory():
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(27_000))
    encoder = PieceEncoder(pieces())
    tracemalloc.start()
    try:
        tokens = encoder.encode([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(tokens[0]) > 27_000
    assert peak < 20_000_000


def test_only_beginnings_of_long_pieces_are_searched_for_them(monkeypatch):
    searched, search = [], piece_codec._search

    def watched(keys, wanted, after):
        searched.append(len(keys[0]))
        return search(keys, wanted, after)

    monkeypatch.setattr(piece_codec, "_search", watched)
    model = pieces()
    text = " ".join(f"{a}{b}qx{c}" for a in "xzqj" for b in "vwkz" for c in range(100)) + " because"
    tokens = PieceEncoder(model).encode([text])[0]
    assert PieceDecoder(model).decode(tokens) == text
    assert model.ids[" because"] in tokens
    assert max(searched) < len(text) / 20
