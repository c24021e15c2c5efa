"""Token counts of whole texts, by merging all new words of a batch at once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.llm.bpe import KnownPieces, by_piece, encoder

TOKENIZER = "word_bpe_49k.json"


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


_counts: dict[int, KnownPieces] = {}  # by tokenizer, what this task has counted


def token_count(text: Column | str, definition: str) -> Column:
    """Tokens of each text without begin and end tokens; null and empty texts have none.

    Special tokens written out in a text count as one token each, as in the library.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        bpe = encoder(definition)
        known = _counts.setdefault(hash(definition), KnownPieces())
        sizes = lambda words: np.diff(bpe.encode(words)[1]).tolist()
        return pa.array([sum(found) for found in by_piece((t.as_py() for t in texts), bpe, known, sizes)], pa.int64())

    return count(text)
