"""Document fingerprints that estimate how much of one text another holds.

Every run of five words has a 64-bit hash, and a fingerprint keeps the hashes below a fixed
fraction of their range.  So it grows with its text, and the share of a short text's hashes
that a long one also has estimates how much of the short text lies in the long one.
Fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.llm.words import hashed_words, mix

SHINGLE_WORDS = 5
KEEP_ONE_IN = 4
_HASH = np.dtype(">u8")  # big-endian, so that bytes sort as numbers do


def kept_hashes(hashes: np.ndarray, keep_one_in: int) -> np.ndarray:
    """The distinct hashes below the threshold, sorted; the smallest alone if all lie above."""
    if not len(hashes):
        return hashes
    below = np.unique(hashes[hashes < np.uint64(2**64 // keep_one_in)])
    return below if len(below) else hashes.min(keepdims=True)


def shingle_hashes(words: np.ndarray, shingle_words: int) -> np.ndarray:
    """The hash of each run of words; a shorter text is one run."""
    width = min(shingle_words, len(words))
    n = len(words) - width + 1 if width else 0
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += words[i : i + n] * np.uint64(2 * (i + 5) ** 11 + 1)
    return mix(total)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """The kept hashes of each text as a binary value, eight bytes each in rising order.

    Words are runs of letters and digits whose case doesn't count.  Texts without words,
    null ones too, have an empty fingerprint; all others keep at least their smallest hash.
    """

    @F.arrow_udf("binary")
    def sketch(texts: pa.Array) -> pa.Array:
        found = []
        for words in hashed_words(texts):
            for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                found.append(kept_hashes(shingle_hashes(words.hashes[a:b], shingle_words), keep_one_in).astype(_HASH).tobytes())
        return pa.array(found, pa.binary())

    return sketch(text)


def _pairwise(combine: Callable[[np.ndarray, np.ndarray], object], kind: str) -> Callable[[Column | str, Column | str], Column]:
    """A column function of two fingerprints; null counts as empty."""

    @F.arrow_udf(kind)
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        hashes = lambda x: np.frombuffer(x.as_py() or b"", _HASH)
        return pa.array([combine(hashes(x), hashes(y)) for x, y in zip(a, b, strict=True)])

    return run


def _containment(a: np.ndarray, b: np.ndarray) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the smaller text's shingles that the larger one has, 0 to 1.

    Two texts without words are alike (1); one without words and one with are not (0).
    """
    return _pairwise(_containment, "double")(a, b)


def merged(a: Column | str, b: Column | str, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """The fingerprint of both texts' shingles taken together."""
    return _pairwise(lambda x, y: kept_hashes(np.concatenate((x, y)).astype(np.uint64), keep_one_in).astype(_HASH).tobytes(), "binary")(a, b)
