"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Fitting picks the words that mark toxic documents among all the labelled ones, and from
those that hold such words a bounded number of examples.  The TF-IDF vectors of the
examples over these words go into an inverted index whose postings are cut into blocks of
examples, each with its largest weight per word.  A search visits blocks by falling upper
bound and stops once no block left can hold a nearer example, so it returns exactly what a
full scan would.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import hashed_words, mix
from leadlens.session import cut_lineage

BLOCK = 64
SCORE_TYPE = "struct<score: double, nearest: array<bigint>, similarity: double>"


@dataclass
class BlockMaxIndex:
    """Unit vectors of labelled examples, searched by cosine.

    ``maxima[t, b]`` is the largest weight of term ``t`` in block ``b``;
    ``spans[t, b]`` to ``spans[t, b + 1]`` are its postings there.
    """

    labels: np.ndarray
    maxima: np.ndarray
    spans: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int], n_terms: int) -> BlockMaxIndex:
        """``vectors``: the terms of each example and their weights, scaled to length one here."""
        n_blocks = -(-len(vectors) // BLOCK)
        if not vectors:
            nothing = np.zeros(0)
            return cls(np.zeros(0), np.zeros((n_terms, 0)), np.zeros((n_terms, 1), np.int64), nothing.astype(np.int64), nothing)
        example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors])
        value = np.concatenate([w / np.linalg.norm(w) for _, w in vectors])
        order = np.lexsort((example, term))
        example, term, value = example[order], term[order], value[order]
        maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(maxima, (term, example // BLOCK), value)
        cells = np.arange(n_terms)[:, None] * n_blocks + np.arange(n_blocks + 1)
        spans = np.searchsorted(term * n_blocks + example // BLOCK, cells)
        return cls(np.array(labels, float), maxima, spans, example % BLOCK, value)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples that share a term; ties go to the earlier example."""
        weights = weights / np.linalg.norm(weights)
        bounds = weights @ self.maxima[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1] - 1e-9:
                break
            near = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                at = slice(self.spans[term, block], self.spans[term, block + 1])
                near[self.places[at]] += weight * self.values[at]
            hits = np.flatnonzero(near)
            found, cosines = np.append(found, hits + block * BLOCK), np.append(cosines, near[hits].round(9))
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines


@dataclass
class ToxicityModel:
    """What scoring needs; its size is bounded by the sample and the vocabulary."""

    vocabulary: np.ndarray  # sorted word hashes
    rarity: np.ndarray  # inverse document frequency of each
    alone: np.ndarray  # whether it counts without another word of the vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    prior: float  # share of toxic examples
    prior_without: float  # the same among those without any word of the vocabulary
    neighbours: int
    _known: dict = field(default_factory=dict, repr=False)

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts)) * self.rarity[terms]

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int], float]:
        """Score, nearest examples and their top cosine.  The prior counts as one example of cosine one."""
        key = (terms.tobytes(), counts.tobytes())
        if key not in self._known:
            if len(self._known) > 50_000:
                self._known.clear()
            found, cosines = self.index.nearest(terms, self.weigh(terms, counts), self.neighbours)
            score = (cosines @ self.index.labels[found] + self.prior) / (cosines.sum() + 1)
            self._known[key] = float(score), self.example_ids[found[:3]].tolist(), float(max(cosines, default=0))
        return self._known[key]

    def score(self, text: Column | str) -> Column:
        """Per text: ``score`` (0 to 1), the ids of up to three nearest examples, the top cosine.

        Null, empty and all other texts without a word of the vocabulary that counts get
        the share of toxic documents among the labelled ones without one.
        """
        model = self

        @F.arrow_udf(SCORE_TYPE)
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.full(len(texts), model.prior_without)
            nearest: list[list[int]] = [[]] * len(texts)
            cosine = np.zeros(len(texts))
            for row, terms, counts in term_counts(texts, model.vocabulary, model.alone):
                scores[row], nearest[row], cosine[row] = model.vote(terms, counts)
            return pa.StructArray.from_arrays([pa.array(scores), pa.array(nearest, pa.list_(pa.int64())), pa.array(cosine)], ["score", "nearest", "similarity"])

        return toxicity(text)


def term_counts(texts: pa.Array, vocabulary: np.ndarray, alone: np.ndarray):
    """(row, terms, counts) of each text with two words of the vocabulary, or one that counts alone."""
    if not len(vocabulary):
        return
    for words in hashed_words(texts):
        term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        hits = np.flatnonzero(vocabulary[term] == words.hashes)
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        for part in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(rows)) + 1):
            terms, counts = np.unique(term[hits[part]], return_counts=True)
            if len(terms) > 1 or alone[terms].any():
                yield words.first + int(rows[part[0]]), terms, counts


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labels: int = 1_000_000,
    max_examples: int = 10_000,
    max_words: int = 10_000,
    min_evidence: float = 10.8,
    enough_evidence: float = 40.0,
    neighbours: int = 25,
) -> ToxicityModel:
    """Learn from the labelled documents; of more than ``max_labels``, an even share picked by a hash of their id.

    A word enters the vocabulary if it is at least twice as frequent in toxic documents as
    in clean ones, with a likelihood ratio of ``min_evidence`` or more (10.8: by chance in
    one word of a thousand).  An id labelled twice is toxic if either label says so.  Below
    ``enough_evidence`` it counts only beside another word of the vocabulary: that finds
    the words of languages with few labels, while a chance word alone condemns no text.
    Repeats of a word between the same two neighbours count once, so a passage with many
    copies is no evidence by itself.  Of more than ``max_words`` such words, those with the
    most evidence stay.

    Of the documents with such words, at most ``max_examples`` become examples, those with
    rare words first, so that every word keeps some.  Rows without id, text or label are
    passed over; with no labelled document at all, every score is 0.05.
    """
    picked = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    shares = -(-picked.count() // max_labels)
    if shares > 1:
        picked = picked.where(F.pmod(F.xxhash64("id"), F.lit(shares)) == 0)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    # about max_labels rows of two numbers at most
    examples = cut_lineage(texts.join(F.broadcast(picked), "id"))
    n = {int(r["label"] > 0): r["n"] for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    vocabulary, rarity, alone = _marking_words(examples, toxic, clean, max_words, min_evidence, enough_evidence)

    @F.arrow_udf("struct<terms: array<bigint>, counts: array<bigint>, commonness: double>")
    def vector(texts: pa.Array) -> pa.Array:
        terms, counts, commonness = [[]] * len(texts), [[]] * len(texts), np.ones(len(texts))
        for row, t, c in term_counts(texts, vocabulary, alone):
            terms[row], counts[row], commonness[row] = t, c, np.exp(-rarity[t].max())
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(terms, kind), pa.array(counts, kind), pa.array(commonness)], ["terms", "counts", "commonness"])

    marked = cut_lineage(examples.select("id", "label", vector("text").alias("v")).where(F.size("v.terms") > 0))
    n = {int(r["label"] > 0): r["n"] for r in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic_marked, clean_marked = n.get(1, 0), n.get(0, 0)
    if toxic_marked + clean_marked > max_examples:
        chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) + 1
        marked = marked.orderBy(chance * F.col("v.commonness"), "id").limit(max_examples)
    rows = marked.collect()
    # examples with the same leading words share a block, which makes block maxima tight
    rows.sort(key=lambda r: (r["v"]["terms"], r["id"]))
    vectors = [(np.array(r["v"]["terms"]), (1 + np.log(r["v"]["counts"])) * rarity[r["v"]["terms"]]) for r in rows]
    share = lambda some, of: (some + 0.05) / (of + 1)
    return ToxicityModel(
        vocabulary,
        rarity,
        alone,
        BlockMaxIndex.build(vectors, [int(r["label"] > 0) for r in rows], len(vocabulary)),
        np.array([r["id"] for r in rows], dtype=np.int64),
        share(toxic, toxic + clean),
        share(toxic - toxic_marked, toxic + clean - toxic_marked - clean_marked),
        neighbours,
    )


def _marking_words(
    examples: DataFrame, toxic: int, clean: int, max_words: int, min_evidence: float, enough_evidence: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words that mark toxic examples, sorted, their inverse document frequency and whether each counts alone."""
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, bool)

    def contexts(batches):
        for batch in batches:
            for words in hashed_words(batch["text"]):
                rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
                around = np.pad(words.hashes, 1)
                bit = mix(around[:-2] * np.uint64(3) + around[2:]) >> np.uint64(58)
                order = np.lexsort((words.hashes, rows))
                first = np.flatnonzero(np.diff(words.hashes[order], prepend=np.uint64(0)) | np.diff(rows[order], prepend=-1).astype(np.uint64))
                label = np.asarray(batch["label"])[words.first + rows[order][first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.hashes[order][first].view(np.int64)), pa.array(label), pa.array((np.uint64(1) << bit[order][first]).view(np.int64))],
                    ["word", "label", "context"],
                )

    pairs = examples.select("label", "text").mapInArrow(contexts, "word bigint, label double, context bigint")
    # linear counting of the distinct contexts in a map of 64 bits; a full map can't limit the count
    distinct = lambda bits: F.when(F.bit_count(bits) == 64, F.lit(1e18)).otherwise(-64 * F.log(1 - F.bit_count(bits) / 64))
    counts = pairs.groupBy("word").agg(
        *(F.count_if(cond).alias(name) for name, cond in (("t", F.col("label") > 0), ("c", F.col("label") <= 0))),
        *(F.coalesce(F.bit_or(F.when(cond, F.col("context"))), F.lit(0)).alias(name) for name, cond in (("t_map", F.col("label") > 0), ("c_map", F.col("label") <= 0))),
    )
    a, b = F.least("t", distinct(F.col("t_map"))), F.least("c", distinct(F.col("c_map")))
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen / ((a + b) * of / (toxic + clean)))).otherwise(0.0)
    rows = (
        counts.withColumn("evidence", 2 * (part(a, toxic) + part(b, clean)))
        .where((F.col("evidence") >= min_evidence) & (a / toxic >= 2 * b / clean))
        .orderBy(F.desc("evidence"), "word")
        .select("word", (F.col("t") + F.col("c")).alias("df"), "evidence")
        .limit(max_words)
        .collect()
    )
    words = np.array([r["word"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(words)
    rarity = np.array([1 + math.log((1 + toxic + clean) / (1 + r["df"])) for r in rows])
    alone = np.array([r["evidence"] >= enough_evidence for r in rows], bool)
    return words[order], rarity[order], alone[order]
