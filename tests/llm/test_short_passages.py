"""Benchmark items of any length against a comparison of all places; all texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from leadlens.llm.decontamination import contaminated, masks_for, without_benchmark


def shares(text: str, item: str) -> bool:
    text, item = text.lower().split(), item.lower().split()
    width = min(13, len(item))
    need = 0.8 * width if width >= 8 else width
    return width > 0 and any(
        sum(a == b for a, b in zip(text[i : i + width], item[j : j + width], strict=True)) >= need
        for i in range(len(text) - width + 1)
        for j in range(len(item) - width + 1)
    )


@pytest.mark.parametrize("size", range(8, 14))
def test_masks_fit_between_all_replaced_words(size):
    allowed = int(size - 0.8 * size + 1e-9)
    for gone in combinations(range(size), allowed):
        assert any(
            all(mask[i] == "0" or start + i not in gone for i in range(len(mask))) for mask in masks_for(size) for start in range(size - len(mask) + 1)
        ), gone


def test_items_of_any_length_are_found(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 5))) for _ in range(500)]
    items = [(n, " ".join(rng.choices(words, k=n))) for n in range(1, 16)] + [(40, " ".join(rng.choices(words, k=40))), (41, None), (42, " ")]
    texts = []
    for size, item in items[:-2]:
        for _ in range(16):
            part = item.split()
            for i in rng.sample(range(size), min(size, rng.randint(0, 3))):
                part[i] = "other"
            part = part[rng.randint(0, max(0, size - 13)) :] if rng.random() < 0.3 else part
            texts.append(" ".join(rng.choices(words, k=rng.randint(0, 12)) + part + rng.choices(words, k=rng.randint(0, 12))))
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (-1, "")], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(i, n) for i, text in enumerate(texts) for n, item in items if item and shares(text, item)}
    found = contaminated(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    flagged = {i for i, _ in want}
    kept = without_benchmark(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [-1, *(i for i in range(len(texts)) if i not in flagged)]
    assert kept.where("doc_id IS NULL").count() == 1


def test_the_passage_is_located(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"a b c {item}"), (1, "again"), (2, item.replace("w3", "x"))], "doc_id long, text string")
    rows = contaminated(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.first_word) for r in rows} == {(1, 5, 13, 3), (2, 5, 13, 4)}
