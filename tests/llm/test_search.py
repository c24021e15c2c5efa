"""Ranked search against a plain version and against SQL."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from leadlens.llm import queries, search

TERM = re.compile(search.TERM)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    wanted: dict = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    rows = []
    for item, words in wanted.items():
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in b for _, b in bags) + 1))) for w in words}
        scored = []
        for doc, bag in bags:
            norm = 100 - 50 + 50 * bag.total() * n_docs // max(total, 1)
            score = sum(weight[w] * (10**9 * bag[w] // (1000 * bag[w] + 20 * norm)) for w in words if bag[w])
            if score > 0:
                scored.append((-score, doc is not None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def docs() -> list[tuple[int | None, str | None]]:
    """Made-up texts with large groups of copies, reordered copies, odd texts and repeated and missing ids."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdéñz日19", k=rng.randint(1, 4))) for _ in range(60)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)]
    made += [made[0]] * 70 + [" ".join(reversed(made[0].split()))] * 5 + ["É é ß-x_y", None, "", " \n", "word " * 5000, made[1].upper()]
    return [*enumerate(made), (3, made[3]), (None, made[0]), (None, made[2])]


@pytest.mark.parametrize("k", [3, 50])
@pytest.mark.parametrize("blocks", [1, 3])
def test_ranking_equals_a_plain_version(spark, docs, k, blocks, monkeypatch):
    items = [(i, docs[i][1]) for i in range(12)] + [(20, "É word"), (20, "y x"), (21, None), (22, "!"), (None, docs[4][1])]
    monkeypatch.setattr(search, "BLOCK_TERMS", 10**6 if blocks == 1 else 60)
    monkeypatch.setattr(search, "_CELLS", 100)
    rows = spark.createDataFrame([(i, t, "x", 1.0) for i, t in docs], "doc_id long, text string, hash string, n double").repartition(5)
    got = search.rank_documents(rows, spark.createDataFrame(items, "item_id long, text string"), k=k)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, items, k)


def test_nothing_to_search(spark, docs):
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.rank_documents(rows.limit(0), items).count() == 0
    assert search.rank_documents(rows, items.limit(0)).count() == 0
    assert search.rank_documents(rows.where("text IS NULL"), items).count() == 0


def test_benchmark_search_equals_sql(spark, sf0001):
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf0001, name)}.parquet')")
    got = queries.benchmark_search(spark, sf0001)
    want = tables.sql(queries.BENCHMARK_SEARCH_SQL)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())
