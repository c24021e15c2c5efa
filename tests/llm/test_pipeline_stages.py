"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i * i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (2, c), (3, d), (None, c), (4, a)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(1, a), (None, b), (2, c), (3, d)]


def test_columns_named_like_keys_stay(spark):
    rows = spark.createDataFrame([(1, "a b c", 7), (2, "a b c", 8)], "doc_id long, text string, row_key int")
    assert [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()] == [(1, "a b c", 7)]


@pytest.fixture
def folder(spark, tmp_path):
    """A small corpus: plain texts, a copy, a toxic text, a benchmark passage, a phone number and odd rows."""
    rng = random.Random(3)
    words = [a + b for a in "bcdfghjklmnprst" for b in ("a", "e", "in", "or", "um", "ist")]
    plain = lambda: " ".join(rng.choices(words, k=60))
    toxic = lambda: f"vile {plain()} foul"
    passage = " ".join(rng.choices(words, k=20))
    texts = [plain() for _ in range(800)] + [toxic() for _ in range(200)]
    labels = [(i, 1, int(i >= 800)) for i in range(1000)]
    texts += [texts[5], toxic(), f"{plain()} {passage} {plain()}", f"{plain()} +1 (212) 555-0199 {plain()}", None, ""]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == ids(docs) - {*range(800, 1000), 1001}
    masked = {r.doc_id: r for r in corpus_pipeline.replace_personal_data(spark, kept, folder).collect()}
    assert "555-0199" not in masked[1003].text and masked[1003].n_chars == len(masked[1003].text) and masked[1004].text is None
    packed = ids(corpus_pipeline.run(spark, folder))
    assert packed == {*range(800), 1003, 1004}  # the copy, the toxic texts, the passage and the second empty text are gone


def test_empty_tables(spark, folder, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
