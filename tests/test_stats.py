"""Distributed order statistics against brute-force answers on small made-up data."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.functions.stats import binned_auc, classifier_metrics, confusion_metrics, exact_auc, exact_quantiles, running_totals


def brute_quantile(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_running_totals_cross_partitions(spark):
    rng = np.random.default_rng(7)
    rows = [("a" if i % 3 else None, int(rng.integers(0, 40)), 1) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v long, c long")
    from pyspark.sql import functions as F
    out = running_totals(df, ["g"], "v", {"c": F.col("c")}, partitions=16).collect()
    for r in out:
        before = sum(1 for g, v, _ in rows if g == r["g"] and v < r["v"])
        at = sum(1 for g, v, _ in rows if g == r["g"] and v == r["v"])
        assert (r["c_before"], r["c"]) == (before, at)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 30)), min_size=1, max_size=120))
def test_exact_quantiles_match_brute_force(spark, data):
    df = spark.createDataFrame([(g, float(v)) for g, v in data], "g int, x double")
    probs = {"p0": 0.0, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", probs, partitions=5).collect()}
    for g in {g for g, _ in data}:
        vals = [float(v) for gg, v in data if gg == g]
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(brute_quantile(vals, p))


def test_quantiles_ignore_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0), (1, 4.0)], "g int, x double")
    r = exact_quantiles(df, ["g"], "x", {"m": 0.5}).first()
    assert (r["n"], r["m"]) == (2, 3.0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 10), st.integers(0, 1)), min_size=1, max_size=150))
def test_exact_auc_matches_brute_force(spark, data):
    df = spark.createDataFrame([(g, s / 10.0, y) for g, s, y in data], "g int, score double, y long")
    got = {r["g"]: r["auc"] for r in exact_auc(df, ["g"], "score", "y", partitions=4).collect()}
    for g in {g for g, _, _ in data}:
        scores = [s / 10.0 for gg, s, _ in data if gg == g]
        labels = [y for gg, _, y in data if gg == g]
        want = brute_auc(scores, labels)
        if want is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want)


def test_single_class_auc_is_null(spark):
    df = spark.createDataFrame([(1, 0.2, 1), (1, 0.9, 1)], "g int, score double, y long")
    assert exact_auc(df, ["g"], "score", "y").first()["auc"] is None


def test_binned_auc_close_to_exact(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 3000)
    s = np.clip(rng.normal(0.4 + 0.2 * y, 0.2), 0, 1)
    df = spark.createDataFrame([(1, float(a), int(b)) for a, b in zip(s, y)], "g int, score double, y long")
    exact = exact_auc(df, ["g"], "score", "y").first()["auc"]
    approx = binned_auc(df, ["g"], "score", "y").first()["auc"]
    assert abs(approx - exact) / exact < 0.005


def test_confusion_metrics_small_case(spark):
    # 1 true positive, 1 false negative, 2 false positives, 3 true negatives
    rows = [(0.9, 1), (0.1, 1), (0.8, 0), (0.7, 0), (0.2, 0), (0.3, 0), (0.4, 0)]
    df = spark.createDataFrame([(1, s, y) for s, y in rows], "g int, score double, y long")
    r = confusion_metrics(df, ["g"], "score", "y").first()
    assert (r["tp"], r["fn"], r["fp"], r["tn"]) == (1, 1, 2, 3)
    assert r["accuracy"] == pytest.approx(0.571429, abs=1e-6)
    assert r["weighted_recall"] == pytest.approx(r["accuracy"])
    assert r["weighted_precision"] == pytest.approx(0.630952, abs=1e-6)


def test_adaptive_range_partitions_keep_order(spark):
    rng = np.random.default_rng(11)
    vals = [(int(g), float(x)) for g, x in zip(rng.integers(0, 3, 20000), rng.integers(0, 5000, 20000))]
    df = spark.createDataFrame(vals, "g int, x double")
    # Many small range partitions that adaptive execution merges into fewer.
    settings_ = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    old = {k: spark.conf.get(k) for k in settings_}
    for k, v in settings_.items():
        spark.conf.set(k, v)
    try:
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for g in {g for g, _ in vals}:
        xs = [x for gg, x in vals if gg == g]
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert got[g][name] == pytest.approx(brute_quantile(xs, p))


def test_binned_auc_of_scores_close_together(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 4000)
    s = np.clip(rng.normal(0.309 + 0.002 * y, 0.003), 0.30, 0.32)
    df = spark.createDataFrame([(1, float(a), int(b)) for a, b in zip(s, y)], "g int, score double, y long")
    exact = exact_auc(df, ["g"], "score", "y").first()["auc"]
    assert abs(binned_auc(df, ["g"], "score", "y").first()["auc"] - exact) / exact < 0.005
    assert binned_auc(df.limit(0), ["g"], "score", "y").count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 10), st.sampled_from([0, 1, None])), min_size=1, max_size=80))
def test_metrics_from_one_table_equal_separate_ones(spark, data):
    df = spark.createDataFrame([(g, s / 10.0, y) for g, s, y in data], "g int, score double, y long")
    conf = {r["g"]: r for r in confusion_metrics(df, ["g"], "score", "y").collect()}
    auc = {r["g"]: r["auc"] for r in exact_auc(df, ["g"], "score", "y").collect()}
    got = {r["g"]: r for r in classifier_metrics(df, ["g"], "score", "y", partitions=3).collect()}
    assert got.keys() == conf.keys()
    for g, r in got.items():
        assert tuple(r)[:-1] == pytest.approx(tuple(conf[g])) and r["auc"] == pytest.approx(auc[g])


def test_moments_beside_quantiles(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, 4.0), (1, 9.0), (2, 3.0), (2, None)], "g int, x double")
    rows = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", {"m": 0.5}, moments=True).collect()}
    assert (rows[1]["mean"], rows[1]["max"], rows[2]["stddev"]) == (4.75, 9.0, None)
    assert rows[1]["stddev"] == pytest.approx(np.std([2, 4, 4, 9], ddof=1))
