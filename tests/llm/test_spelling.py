"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from leadlens.llm import spelling


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: Counter, times: int = 2) -> set[tuple]:
    near = {w: [v for v in counts if is_near(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= times * counts[w] else None for w, v in best.items()}
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def edit(word: str, rng: random.Random) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abcdeéñ日")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


@pytest.fixture(scope="module")
def counts() -> Counter:
    """Made-up words, many of them edits and edits of edits of others, anagrams and very long ones too."""
    rng = random.Random(2)
    words = {"".join(rng.choices("abcdeé", k=rng.randint(5, 8))) for _ in range(150)} | {"a" * 3000, "a" * 2999 + "b", "a" * 3001}
    for _ in range(3):
        words |= {edit(w, rng) for w in rng.sample(sorted(words), 120)}
    return Counter({w: rng.choice([3, 3, 4, 6, 7, 12, 24, 50, 100]) for w in sorted(words) if len(w) >= 5})


@pytest.mark.parametrize("part_words", [15, 20_000])
def test_variants_equal_a_comparison_of_all_words(spark, counts, part_words):
    rows = [(w, "x", i) for i, w in enumerate(counts.elements())] + [("abcd", "x", 0)] * 9 + [("toorare", "x", 0)] * 2 + [(None, "x", 0)] * 5
    table = spark.createDataFrame(rows, "term string, word string, n int").repartition(4)
    got = spelling.spelling_variants(table, word_column="term", part_words=part_words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert got.count() == len(counts)
    assert set(map(tuple, got.collect())) == plain_variants(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("few",)], "word string")).count() == 0


def test_trees_find_all_near_words():
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abcdefg", k=7)) for _ in range(3000)})
    for others in (words, sorted({edit(w, rng) for w in words})):
        for size in {len(w) for w in others}:
            same = [w for w in others if len(w) == size]
            if abs(size - 7) <= 1:
                n_near, first = spelling.near_words(words, same)
                for i in rng.sample(range(len(words)), 40):
                    want = [j for j, other in enumerate(same) if is_near(words[i], other)]
                    assert (n_near[i], first[i]) == (len(want), want[0] if want else -1)


def test_letter_runs(spark):
    rows = spark.createDataFrame([("It's ÉTÉ, Straße-x÷y Łódź2",), (None,), ("",)], "t string")
    assert [r[0] for r in rows.select(spelling.letter_runs("t")).collect()] == [["it", "s", "ÉtÉ", "straße", "x÷y", "ód"], None, []]


def test_boxes_keep_large_counts():
    counts = spelling.letter_counts(spelling.code_points(["a" * 600, "a" * 600]))
    assert counts.max() == 255 and np.array_equal(counts[0], counts[1])
