"""Long lines without blanks don't fill the memory of a task."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from leadlens.llm import bpe, tokens


def test_kept_pieces_stay_small(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 300_000)
    monkeypatch.setattr(bpe, "GROUP_CHARS", 5_000)
    rng = random.Random(7)
    definition = tokens.tokenizer_definition()
    library, array = Tokenizer.from_str(definition), bpe.encoder(definition)
    texts = ["".join(rng.choices("日本語中文字的一是不了人我在有他这", k=rng.randint(1, 900))) for _ in range(300)] + ["one two", None]
    known, sizes = bpe.KnownPieces(), []

    def count(pieces):
        sizes.append(known.size)
        ids, bounds = array.encode(pieces)
        return (bounds[1:] - bounds[:-1]).tolist()

    counts = [sum(found) for found in bpe.by_piece(texts, array, known, count)]
    assert counts == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert max(sizes) <= 300_000 and len(known) < 300
