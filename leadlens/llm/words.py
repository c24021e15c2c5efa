"""Words of a batch of texts as numpy arrays: 64-bit hashes and places, without a Python loop.

A word is a run of letters and digits; capitals from A to Þ count as small letters and
every byte of a non-ASCII character counts as a letter.  Equal words have equal hashes; two
different words share a hash with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20  # texts hashed at once; keeps the byte-wise arrays to some tens of MB
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    """One odd random number per byte; zero for bytes that separate words."""
    values = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    for byte in range(128):
        if not chr(byte).isalnum():
            values[byte] = 0
        elif chr(byte).isupper():
            values[byte] = values[ord(chr(byte).lower())]
    return values


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0xD6E8FEB86659FD93, dtype=np.uint64), dtype=np.uint64)


_VALUES = _byte_values()
_POWERS = _powers(1 << 12)  # places in longer words repeat from the start


@dataclass
class Words:
    """Words of texts ``first`` to ``first + len(bounds) - 2`` of the batch.

    ``bounds[i]`` to ``bounds[i + 1]`` are the words of the i-th of them; ``starts`` and
    ``ends`` are byte places counted from that text's own start.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """The words of each text, a bounded number of bytes at a time; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield _hash(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _hash(first: int, data: np.ndarray, places: np.ndarray) -> Words:
    values = _VALUES[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # U+00C0 to U+00DE are 32 below their small letters
    capitals = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E)]
    values[capitals] = _VALUES[data[capitals] + 32]
    inside = np.concatenate(([False], values != 0, [False]))
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = places[1:-1][places[1:-1] < len(data)]  # a text's first byte starts a word even right after a letter
    begins[edges] = inside[1:-1][edges]
    inner = edges[edges > 0]
    stops[inner - 1] = inside[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    bounds = np.searchsorted(starts, places)
    if not len(starts):
        return Words(first, bounds, np.zeros(0, np.uint64), starts, ends)
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    hashes = np.add.reduceat(values[starts[0] :] * _POWERS[place & (len(_POWERS) - 1)], starts - starts[0])
    base = np.repeat(places[:-1], np.diff(bounds))
    return Words(first, bounds, mix(hashes), starts - base, ends - base)
