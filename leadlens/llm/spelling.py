"""Spelling variants: words one edit apart, found by k-d trees over their letter counts.

One inserted letter raises one count by one, and a replaced letter also lowers another,
so two words that near lie at most two apart.  Words are split over tasks by their length
and by planes through the space of letter counts.  Each word visits only the parts that
it can reach, searches the tree there for one pair of lengths at a time, and compares
letter by letter what the boxes of the tree leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
DIMENSIONS = 32  # code points are counted modulo this; distances can only shrink by it
LEAF = 24  # words compared at once
PART_WORDS = 20_000  # words that a task searches, about
SAMPLE = 50_000  # words, about, that place the planes between parts; all words are searched
_HIGH = 255


@dataclass
class LetterTree:
    """A k-d tree over rows of letter counts.

    Each node knows the box around its points, or, if not ``tight``, around all points
    that its planes let in.
    """

    counts: np.ndarray
    leaf: int = LEAF
    tight: bool = True
    lows: list[np.ndarray] = field(default_factory=list)
    highs: list[np.ndarray] = field(default_factory=list)
    planes: list[tuple[int, int, int, int] | None] = field(default_factory=list)  # letter, largest count on the left, children
    rows: list[np.ndarray | None] = field(default_factory=list)

    def __post_init__(self) -> None:
        whole = np.zeros(DIMENSIONS, np.uint8), np.full(DIMENSIONS, _HIGH, np.uint8)
        self._add(np.arange(len(self.counts)), *whole)

    def _add(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> int:
        points, node = self.counts[rows], len(self.lows)
        if self.tight and len(rows):
            low, high = points.min(axis=0), points.max(axis=0)
        self.lows.append(low)
        self.highs.append(high)
        self.planes.append(None)
        self.rows.append(None)
        if len(rows) > self.leaf:
            cuts = points.mean(axis=0).astype(np.uint8)
            above = (points > cuts).mean(axis=0)
            letter = int(np.argmin(np.abs(above - 0.5)))
            if 0 < above[letter] < 1:
                cut, right = int(cuts[letter]), points[:, letter] > cuts[letter]
                below, beyond = high.copy(), low.copy()
                below[letter], beyond[letter] = cut, cut + 1
                self.planes[node] = letter, cut, self._add(rows[~right], low, below), self._add(rows[right], beyond, high)
                return node
        self.rows[node] = rows
        return node

    def home(self, counts: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        at = np.zeros(len(counts), np.int64)
        todo = [(0, np.arange(len(counts)))]
        while todo:
            node, which = todo.pop()
            if self.planes[node] is None:
                at[which] = node
            elif len(which):
                letter, cut, left, right = self.planes[node]
                above = counts[which, letter] > cut
                todo += [(left, which[~above]), (right, which[above])]
        return at

    def reach(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves, each with the points that get into its box by ``more`` added and ``fewer`` taken letters at most."""
        todo = [(0, np.arange(len(counts)))]
        while todo:
            node, which = todo.pop()
            points, low, high = counts[which], self.lows[node], self.highs[node]
            added = (np.maximum(points, low) - points).sum(axis=1, dtype=np.uint16)
            taken = (points - np.minimum(points, high)).sum(axis=1, dtype=np.uint16)
            which = which[(added <= more) & (taken <= fewer)]
            if not len(which):
                continue
            if self.planes[node] is None:
                yield node, which
            else:
                todo += [(child, which) for child in self.planes[node][2:]]


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points per word; all words have one length."""
    letters = np.array(words, dtype=f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)
    return letters.astype(np.uint8) if letters.max() < 256 else letters


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs per row, up to 255."""
    rows = np.repeat(np.arange(len(letters)), letters.shape[1])
    counts = np.bincount(rows * DIMENSIONS + (letters % DIMENSIONS).ravel(), minlength=len(letters) * DIMENSIONS)
    return np.minimum(counts, _HIGH).astype(np.uint8).reshape(-1, DIMENSIONS)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns row i of ``a`` into row j of ``b``, as a table of i by j.

    Rows of ``b`` are as long as those of ``a``, or longer by one letter.
    """
    a, b, size = a[:, None], b[None], a.shape[1]
    if b.shape[2] == size:
        return np.count_nonzero(a != b, axis=2) == 1
    ahead = np.logical_and.accumulate(a == b[..., :-1], axis=2)  # equal up to this letter
    behind = np.logical_and.accumulate((a == b[..., 1:])[..., ::-1], axis=2)
    return np.count_nonzero(ahead, axis=2) + np.count_nonzero(behind, axis=2) >= size


def near_words(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per word, how many of ``others`` are one edit away, and the first of these in their order (-1 for none).

    Each list has words of one length, and the lengths differ by one at most.
    """
    n_near, first = np.zeros(len(words), np.int64), np.full(len(words), len(others))
    if words and others:
        a, b = code_points(words), code_points(others)
        longer = b.shape[1] - a.shape[1]
        tree = LetterTree(letter_counts(b))
        for leaf, which in tree.reach(letter_counts(a), more=int(longer >= 0), fewer=int(longer <= 0)):
            rows = tree.rows[leaf]
            near = one_edit(b[rows], a[which]).T if longer < 0 else one_edit(a[which], b[rows])
            n_near[which] += np.count_nonzero(near, axis=1)
            first[which] = np.minimum(first[which], np.where(near, rows, len(others)).min(axis=1))
    return n_near, np.where(first < len(others), first, -1)


@dataclass
class WordParts:
    """Parts of a vocabulary by length and letter counts, placed on a sample of it."""

    trees: dict[int, LetterTree]

    @classmethod
    def of(cls, sample: list[str], part_words: float) -> WordParts:
        """Parts that hold about ``part_words`` words of the sample each."""
        by_length: dict[int, list[str]] = {}
        for word in sample:
            by_length.setdefault(len(word), []).append(word)
        trees = {n: LetterTree(letter_counts(code_points(words)), leaf=max(1, int(part_words)), tight=False) for n, words in by_length.items()}
        for tree in trees.values():  # only the planes travel to the tasks
            tree.counts, tree.rows = tree.counts[:0], []
        return cls(trees)

    def visits(self, words: list[str]) -> Iterator[tuple[int, int, int, bool]]:
        """(word, length, part, whether it belongs there) for every part that may hold a near word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(lengths).tolist():
            which = np.flatnonzero(lengths == size)
            counts = letter_counts(code_points([words[i] for i in which]))
            for other in (size - 1, size, size + 1):
                tree = self.trees.get(other)
                home = tree.home(counts) if tree else np.zeros(len(which), np.int64)
                reached = tree.reach(counts, int(other >= size), int(other <= size)) if tree else [(0, np.arange(len(which)))]
                for part, found in reached:
                    for i in found.tolist():
                        yield int(which[i]), other, part, other == size and bool(home[i] == part)

    def spread(self, words: DataFrame) -> DataFrame:
        """The table ``word, n`` with a row for each part that a word belongs to or visits."""
        parts = self

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(parts.visits(batch["word"].to_pylist()))
                word, length, part, home = zip(*found, strict=True) if found else ((),) * 4
                rows = batch.take(pa.array(word, pa.int64()))
                columns = [rows["word"], rows["n"], pa.array(length, pa.int32()), pa.array(part, pa.int32()), pa.array(home, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "length", "part", "home"])

        return words.mapInArrow(visit, "word string, n bigint, length int, part int, home boolean")


def _search_part(rows: pa.Table) -> pa.Table:
    """The near words that one part holds, for its own words and its visitors."""
    rows = rows.select(["word", "n", "home"]).combine_chunks()
    own = rows.filter(rows["home"]).sort_by([("n", "descending"), ("word", "ascending")])
    others, others_n = own["word"].to_pylist(), own["n"].to_numpy()
    words = rows["word"].to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for size in np.unique(lengths).tolist() if others else ():
        which = np.flatnonzero(lengths == size)
        n_near[which], best[which] = near_words([words[i] for i in which], others)
    none = best < 0
    near_n = pa.array(others_n[best] if others else np.zeros(len(words), np.int64), pa.int64(), mask=none)
    near = own["word"].combine_chunks().take(pa.array(best, pa.int64(), mask=none)) if others else pa.nulls(len(words), pa.string())
    return pa.table({"word": rows["word"], "n": rows["n"], "n_near": pa.array(n_near), "near_n": near_n, "near": near})


def letter_runs(text: Column | str) -> Column:
    """The runs of Latin letters in each text, in order; only A to Z are lowered."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = lambda w: F.when(w.rlike(r"^[A-Za-z]+$"), F.lower(w)).otherwise(F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.transform(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)), lowered)


def spelling_variants(
    occurrences: DataFrame, word_column: str = "word", min_length: int = 5, min_count: int = 3, times: int = 2, part_words: int = PART_WORDS
) -> DataFrame:
    """One row per word with the more usual word that it may be a variant of.

    ``occurrences`` has a row each time a word occurs.  Words of fewer than ``min_length``
    letters, or with fewer than ``min_count`` occurrences, don't count, nor do null ones.
    Two words are near if one letter is inserted, deleted or replaced.  Returns ``word``,
    ``form`` (its most frequent near word, the first in code-point order among equals, if
    that is at least ``times`` as frequent; else null), ``root`` (where following the forms
    ends; the word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    """
    words = occurrences.where(F.char_length(word_column) >= min_length).groupBy(F.col(word_column).alias("word")).agg(F.count("*").alias("n"))
    words = cut_lineage(words.where(F.col("n") >= min_count))
    one_in = words.count() // SAMPLE + 1
    sample = [r[0] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word").collect()]
    parts = WordParts.of(sample, part_words / one_in)
    found = parts.spread(words).groupBy("length", "part").applyInArrow(_search_part, "word string, n bigint, n_near bigint, near_n bigint, near string")
    near = found.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near"))).alias("best")
    )
    usual = -F.col("best.n") >= times * F.col("n")
    forms = cut_lineage(near.select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms of each word end.

    Every round doubles the steps taken.  A form is more frequent than its word, so there
    are no circles and few steps.
    """
    steps = cut_lineage(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next")).where("root != next")
        moved = steps.join(onward, "root", "left")
        if not moved.where("next IS NOT NULL").limit(1).count():
            return steps
        steps = cut_lineage(moved.select("word", F.coalesce("next", "root").alias("root")))
