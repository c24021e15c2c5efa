"""Ranked search: the best documents for each of many items, by exact whole-number scores.

A score depends only on how often a document has the items' words, and on its length.  So
documents are cut down to the items' vocabulary, and those with the same counts and length
norm form one class, which is scored once.  The members of a class share its score and
enter the ranking in order of their ids.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import cut_lineage

BLOCK_TERMS = 200_000  # words of items that are searched in one pass over the documents
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CELLS = 4_000_000  # scores that a task holds at once

# Bytes that make up terms, with A to Z lowered; all others become blanks.  A character
# beyond ASCII is made of bytes from 0x80 on, which belong to terms.
_LOWERED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_NO_ID = -(2**63)


def bags(text: Column | str, vocabulary: list[str]) -> Column:
    """Per text a struct: ``n`` counts its terms, ``terms`` and ``counts`` those of the vocabulary, by their place in it."""

    @F.arrow_udf("struct<n: bigint, terms: array<int>, counts: array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        places = {term.encode(): i for i, term in enumerate(vocabulary)}
        totals, terms, counts, ends = [], [], [], [0]
        for text in texts.cast(pa.large_binary()):
            words = (text.as_py() or b"").translate(_LOWERED).split()
            found = Counter(map(places.get, words))
            del found[None]
            totals.append(len(words))
            for place in sorted(found):
                terms.append(place)
                counts.append(found[place])
            ends.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), *lists], ["n", "terms", "counts"])

    return count(text)


@dataclass
class Items:
    """Items and the places of their terms in the shared vocabulary."""

    ids: list[int | None]
    vocabulary: list[str]
    bounds: np.ndarray  # items[bounds[t]:bounds[t + 1]] have term t
    items: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int | None, str]]) -> Items:
        """``rows``: each item's id with each of its terms."""
        ids = sorted({i for i, _ in rows}, key=lambda i: (i is not None, i))
        vocabulary = sorted({t for _, t in rows})
        number, place = {x: i for i, x in enumerate(ids)}, {x: i for i, x in enumerate(vocabulary)}
        pairs = np.array(sorted({(place[t], number[i]) for i, t in rows}), np.int64).reshape(-1, 2)
        return cls(ids, vocabulary, np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1)), pairs[:, 1])

    def scores(self, weights: np.ndarray, row: np.ndarray, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """One row of scores per class, one column per item.

        ``row`` says which class each term and its count belong to.
        """
        parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norms[row]))
        first, n = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        item = self.items[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        total = np.zeros(len(norms) * len(self.ids), np.int64)
        np.add.at(total, np.repeat(row, n) * len(self.ids) + item, np.repeat(parts, n))
        return total.reshape(len(norms), len(self.ids))


@dataclass
class Best:
    """The best documents of one item so far, in order."""

    k: int
    scores: np.ndarray
    ids: np.ndarray

    def add(self, scores: np.ndarray, first: np.ndarray, members: np.ndarray, bounds: np.ndarray) -> None:
        """``members[bounds[c]:bounds[c + 1]]`` are the ids of class c in rising order, ``first`` their smallest ones."""
        least = max(1, self.scores[-1] if len(self.scores) == self.k else 1)
        classes = np.flatnonzero(scores >= least)
        if len(classes) > self.k:
            classes = classes[scores[classes] >= np.partition(scores[classes], -self.k)[-self.k]]
            classes = classes[np.lexsort((first[classes], -scores[classes]))[: self.k]]
        if not len(classes):
            return
        ids = np.concatenate([self.ids, *(members[bounds[c] : bounds[c + 1]] for c in classes)])
        scores = np.concatenate([self.scores, np.repeat(scores[classes], bounds[classes + 1] - bounds[classes])])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _rank_classes(classes: DataFrame, items: Items, weights: np.ndarray, k: int) -> DataFrame:
    """The k best documents per item and task, as ``item_id, doc_id, score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k, np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]
        size = max(1, _CELLS // max(1, len(items.ids)))
        for whole in batches:
            for start in range(0, whole.num_rows, size):
                batch = whole.slice(start, size)
                terms, counts, members = (batch[c].flatten().to_numpy() for c in ("terms", "counts", "members"))
                ends = lambda c: np.append(0, np.cumsum(batch[c].value_lengths().to_numpy()))
                row = np.repeat(np.arange(batch.num_rows), np.diff(ends("terms")))
                scores = items.scores(weights, row, terms, counts.astype(np.int64), batch["norm"].to_numpy())
                bounds = ends("members")
                for i, kept in enumerate(best):
                    kept.add(scores[:, i], members[bounds[:-1]], members, bounds)
        for item, kept in zip(items.ids, best, strict=True):
            ids = pa.array(kept.ids, pa.int64(), mask=kept.ids == _NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), ids, pa.array(kept.scores)], ["item_id", "doc_id", "score"])

    return classes.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    found = cut_lineage(docs.select("doc_id", bags("text", items.vocabulary).alias("bag")).select("doc_id", "bag.*"))
    n_docs, n_terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(found.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count("*")).collect())
    weight = lambda held: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    weights = np.array([weight(holding.get(t, 0)) for t in range(len(items.vocabulary))], np.int64)

    norm = F.expr(f"100 - 50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L")
    same = ["hash", "terms", "counts", "norm"]  # the hash deals classes out, the rest tells them apart
    held = found.where(F.size("terms") > 0).withColumn("norm", norm).withColumn("hash", F.xxhash64("terms", "counts", "norm"))
    # no ranking shows more than the k smallest ids of a class
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    members = held.select(*same, "doc_id", place.alias("place")).where(F.col("place") <= k)
    classes = members.groupBy(*same).agg(F.sort_array(F.collect_list(F.coalesce("doc_id", F.lit(_NO_ID)))).alias("members"))
    return _rank_classes(classes, items, weights, k)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The k documents with the highest scores above zero for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z
    are lowered.  A term in few documents weighs more, and each further occurrence in a
    document adds less, the less the shorter the document is.  Equal scores follow rising ids, a null
    id first.  Ids are whole numbers; each row is a document of its own, even if ids repeat.
    Items that share an id count as one with all their terms.  Null texts have no terms.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    lowered = F.translate(F.col(item_text_column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select(F.col(item_column).cast("long").alias("item_id"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    terms = cut_lineage(terms.distinct())
    n_blocks = terms.count() // BLOCK_TERMS + 1
    blocks = []
    for block in range(n_blocks):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        found = _search_block(docs, Items.of([tuple(r) for r in rows]), k)
        blocks.append(cut_lineage(found) if n_blocks > 1 else found)  # one block's words in memory at a time
    found = blocks[0]
    for block in blocks[1:]:
        found = found.union(block)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
