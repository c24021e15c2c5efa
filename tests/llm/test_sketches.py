"""Fingerprints of made-up texts against full sets of shingles."""

from __future__ import annotations

import random

import pytest

from leadlens.llm.sketches import containment, fingerprint, merged


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.fixture(scope="module")
def pairs() -> list[tuple[str, str]]:
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeghilnorstü", k=rng.randint(2, 8))) for _ in range(3000)]
    text = lambda n: rng.choices(words, k=n)
    made = []
    for short, long, shared in [(400, 400, 300), (300, 9000, 300), (500, 5000, 250), (400, 400, 0), (2000, 2000, 1000)] * 8:
        common = text(shared)
        made.append((" ".join(common + text(short - shared)), " ".join(text(long - shared) + common)))
    return made


def test_containment_is_estimated_well(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", containment(fingerprint("a"), fingerprint("b")).alias("near")).collect()
    errors = []
    for a, b, near in rows:
        x, y = shingles(a), shingles(b)
        errors.append(near - len(x & y) / min(len(x), len(y)))
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.03


def test_odd_texts(spark):
    texts = [None, "", " \n", "x", "x", "X.", "y", "a b c", "word " * 30000, "word " * 9]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", fingerprint("t").alias("f"))
    prints = [bytes(r.f) for r in sorted(rows.collect())]
    assert prints[0] == prints[1] == prints[2] == b""
    assert all(prints[3:]) and prints[3] == prints[4] == prints[5] != prints[6]
    assert prints[8] == prints[9] and len(prints[8]) == 8
    near = lambda a, b: spark.createDataFrame([(a, b)], "a binary, b binary").select(containment("a", "b")).first()[0]
    assert [near(prints[0], prints[0]), near(None, b""), near(b"", prints[3]), near(prints[3], prints[4]), near(prints[3], prints[6])] == [1, 1, 0, 1, 0]
    assert rows.limit(0).count() == 0


def test_parts_merge_into_the_whole(spark, pairs):
    """Texts of ten parts, cut so that no shingle is lost."""
    words = pairs[-1][1].split()
    rows = spark.createDataFrame([(" ".join(words[:1004]), " ".join(words[1000:]), " ".join(words))], "a string, b string, whole string")
    parts, whole = rows.select(merged(fingerprint("a"), fingerprint("b")), fingerprint("whole")).first()
    assert parts == whole
