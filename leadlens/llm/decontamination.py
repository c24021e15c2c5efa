"""Benchmark passages in documents, found by spaced seeds so that replaced words don't hide them.

A seed is a hash of the words at the marked places of a fixed mask; the places between
don't count.  Seeds of the documents are joined with those of the benchmark.  Each row
carries the words around its seed, so that a match is verified without going back to
the texts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import hashed_words, mix
from leadlens.session import cut_lineage

WINDOW = 13  # words that must agree, but for the replaced ones
AGREE = 0.8
EXACT = 8  # shorter items must agree in all words

# However two words of a window of 12 or 13 are replaced, one of these masks fits between them.
LONG = ("1111100001", "10011111", "110110011", "10101111")
# Of 10 or 11 words two may be replaced, of 8 or 9 one: a third or a half stays whole.
SHORT = {11: ("111",), 10: ("111",), 9: ("1111",), 8: ("1111",)}
MASKS = (*LONG, *("1" * n for n in range(1, EXACT)))

FILTER_BITS = 26  # of a seed, which say whether the benchmark may have it; 8 MB for each task
_BLOCK_BITS = 15  # bits of a bitmap that Spark builds in one value
_AROUND = 2 * WINDOW - 1  # every window that holds a seed lies within so many words
SEED = "struct<seed: bigint, place: bigint, size: bigint, around: binary>"


def masks_for(size: int) -> tuple[str, ...]:
    """The masks that find an item of so many words."""
    return LONG if size >= WINDOW - 1 else SHORT.get(size, ("1" * size,))


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed at each word that has room for the mask."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.full(n, MASKS.index(mask) + 1, np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total += hashes[i : i + n] * np.uint64(2 * (i + 7) ** 9 + 1)
    return mix(total)


def seeds(text: Column | str, masks: Iterable[str] | None = None, bitmap: np.ndarray | None = None) -> Column:
    """Array of a text's seeds: hash, place of the first word, words of the text, and the words around.

    Without ``masks`` each text gets those that find it as an item.  With a ``bitmap`` only
    seeds that it may hold are returned.
    """
    masks = tuple(masks) if masks is not None else None

    @F.arrow_udf(f"array<{SEED}>")
    def find(texts: pa.Array) -> pa.Array:
        rows, found, places, sizes, around = ([np.zeros(0, t)] for t in (np.int64, np.uint64, np.int64, np.int64, f"V{8 * _AROUND}"))
        for words in hashed_words(texts):
            owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
            size = np.diff(words.bounds)
            for mask in masks if masks is not None else MASKS:
                hashes = seed_hashes(words.hashes, mask)
                at = np.arange(len(hashes)) if bitmap is None else np.flatnonzero(_holds(bitmap, hashes))
                at = at[owner[at] == owner[at + len(mask) - 1]]
                if masks is None:
                    fits = np.array([mask in masks_for(n) for n in range(WINDOW)])
                    at = at[fits[np.minimum(size[owner[at]], WINDOW - 1)]]
                rows.append(words.first + owner[at])
                found.append(hashes[at])
                places.append(at - words.bounds[owner[at]])
                sizes.append(size[owner[at]])
                around.append(_neighbours(words.hashes, owner, at))
        rows = np.concatenate(rows)
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(len(texts) + 1)).astype(np.int32)
        column = lambda parts: np.concatenate(parts)[order]
        context = pa.Array.from_buffers(pa.binary(8 * _AROUND), len(rows), [None, pa.py_buffer(column(around).tobytes())])
        values = [pa.array(column(found).view(np.int64)), pa.array(column(places)), pa.array(column(sizes)), context.cast(pa.binary())]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(values, ["seed", "place", "size", "around"]))

    return find(text)


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1


def _neighbours(hashes: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words from WINDOW - 1 before to WINDOW - 1 after each place; zero beyond the text's ends."""
    places = at[:, None] + np.arange(1 - WINDOW, WINDOW)
    inside = np.clip(places, 0, max(len(hashes) - 1, 0))
    found = np.where((inside == places) & (owner[inside] == owner[at][:, None]), hashes[inside], np.uint64(0)) if len(at) else np.zeros((0, _AROUND), np.uint64)
    return np.ascontiguousarray(found).view(f"V{8 * _AROUND}").ravel()


def agreement(text: Column | str, item: Column | str, size: Column | str) -> Column:
    """Struct of ``matched``, the agreeing words of the best passage, and ``start``, its place in ``text``'s context.

    ``matched`` is zero if no passage agrees well enough.
    """

    @F.arrow_udf("struct<matched: bigint, start: bigint>")
    def compare(text: pa.Array, item: pa.Array, size: pa.Array) -> pa.Array:
        words = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(-1, _AROUND)
        a, b, width = words(text), words(item), np.minimum(np.asarray(size), WINDOW)
        inside = (a != 0) & (b != 0)
        sums = lambda x: np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0)))
        equal, inside = sums(inside & (a == b)), sums(inside)
        matched, start = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for n in np.unique(width).tolist():
            rows = np.flatnonzero(width == n)
            run = np.where(inside[rows, n:] - inside[rows, :-n] == n, equal[rows, n:] - equal[rows, :-n], 0)
            start[rows] = run.argmax(axis=1)
            best = run.max(axis=1)
            matched[rows] = np.where(best >= (AGREE * n if n >= EXACT else n), best, 0)
        return pa.StructArray.from_arrays([pa.array(matched), pa.array(start)], ["matched", "start"])

    return compare(text, item, size)


def _bitmap(items: DataFrame) -> np.ndarray:
    """Which leading bits any seed of the benchmark has.  Its size doesn't depend on the benchmark's."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    blocks = items.groupBy(F.shiftright(bit, _BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))).alias("bits")
    )
    bitmap = np.zeros((1 << FILTER_BITS - _BLOCK_BITS, 1 << _BLOCK_BITS - 3), np.uint8)
    for row in blocks.collect():
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` has the columns ``key`` and ``text``; one row per key and item that share a passage."""
    items = benchmark.select(F.col(id_column).alias("item_id"), F.inline(seeds(F.col(text_column))))
    items = cut_lineage(items)
    sizes = [r[0] for r in items.select(F.least("size", F.lit(WINDOW))).distinct().collect()]
    masks = dict.fromkeys(mask for size in sorted(sizes) for mask in masks_for(size))
    found = docs.select("key", F.inline(seeds("text", masks, _bitmap(items))))
    pairs = found.select("key", "seed", "place", F.col("around").alias("text_words")).join(items.drop("place"), "seed")
    passages = pairs.select("key", "item_id", "place", agreement("text_words", "around", "size").alias("p")).where("p.matched > 0")
    first = (F.col("place") + F.col("p.start") - (WINDOW - 1)).alias("first_word")
    best = F.min(F.struct((-F.col("matched")).alias("missed"), "first_word"))  # most words, then the first place
    return passages.select("key", "item_id", "p.matched", first).groupBy("key", "item_id").agg(best.alias("best"))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that share a passage.

    A passage is 13 words in a row, or a whole shorter item, of which at least 80% agree in
    place; items of fewer than 8 words must agree in all.  ``matched_words`` counts the
    agreeing words of the best passage, ``first_word`` is where it starts in the document.
    Null and empty texts share nothing.  Rows with one id, or with none, count as one document.
    """
    found = _overlaps(docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text")), benchmark, "item_id", "text")
    return found.select(F.col("key").alias("doc_id"), "item_id", (-F.col("best.missed")).alias("matched_words"), "best.first_word")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that share no passage with the benchmark."""
    digest = F.md5(F.col(text_column).cast("binary"))
    found = _overlaps(docs.select(digest.alias("key"), F.col(text_column).alias("text")), benchmark, "item_id", "text")
    keys = found.select("key").distinct()
    return docs.join(keys, digest == keys["key"], "left_anti")
