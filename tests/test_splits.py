"""Keyed splits and traffic arms: stability, nesting and independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadlens.operators import prepare, ranking, rollout
from leadlens.sources import tables


def test_hash_split_ignores_partition_layout(spark, sf001):
    records = tables.lead_records(spark, sf001)
    a = {tuple(r) for r in prepare.hash_split(records.repartition(1)).collect()}
    b = {tuple(r) for r in prepare.hash_split(records.repartition(7, "LeadNumber")).collect()}
    assert a == b
    per_prospect = prepare.hash_split(records).groupBy("ProspectID").agg(F.count_distinct("split").alias("n"))
    assert per_prospect.where("n > 1").count() == 0


def _arrivals(spark, n=2000):
    t = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"prospect-{i % 1500}", "f", t) for i in range(n)]
    return spark.createDataFrame(rows, "LeadNumber long, ProspectID string, arrival_file string, arrived_at timestamp")


def _registry(spark):
    return spark.createDataFrame([("c", "challenger", "salt-a", 0.25, dt.datetime(2025, 4, 1))],
                                 "model_version string, status string, split_salt string, traffic_share double, "
                                 "deployed_at timestamp")


def test_raising_share_only_moves_leads_to_challenger(spark):
    arr, reg = _arrivals(spark), _registry(spark)
    arms = {s: {r["LeadNumber"]: r["arm"] for r in rollout.traffic_split(arr, reg, share=s).collect()}
            for s in (0.0, 0.1, 0.25, 0.5, 1.0)}
    assert set(arms[0.0].values()) == {"champion"} and set(arms[1.0].values()) == {"challenger"}
    for lo, hi in ((0.1, 0.25), (0.25, 0.5), (0.5, 1.0)):
        assert all(arms[hi][k] == "challenger" for k, v in arms[lo].items() if v == "challenger")
    share = sum(v == "challenger" for v in arms[0.25].values()) / len(arms[0.25])
    assert 0.2 < share < 0.3


def test_new_salt_gives_an_independent_split(spark):
    arr, reg = _arrivals(spark), _registry(spark)
    a = {r["LeadNumber"]: r["arm"] for r in rollout.traffic_split(arr, reg, salt="one", share=0.5).collect()}
    b = {r["LeadNumber"]: r["arm"] for r in rollout.traffic_split(arr, reg, salt="two", share=0.5).collect()}
    both = sum(a[k] == "challenger" and b[k] == "challenger" for k in a) / len(a)
    assert 0.2 < both < 0.3


def test_prospect_keeps_its_arm(spark):
    arr, reg = _arrivals(spark), _registry(spark)
    arms = rollout.traffic_split(arr, reg).groupBy("ProspectID").agg(F.count_distinct("arm").alias("n"))
    assert arms.where("n > 1").count() == 0


def test_top_leads_breaks_ties_on_lead_number(spark):
    t = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "a", 30, "m", t, "f", [0.1, 0.9], 1.0), (2, "b", 10, "m", t, "f", [0.1, 0.9], 1.0),
            (3, "c", 20, "m", t, "f", [0.2, 0.8], 1.0), (4, "d", 10, "m", t + dt.timedelta(hours=1), "f",
                                                        [0.0, 1.0], 1.0), (5, "e", 40, "x", t, "f", [0.0, 1.0], 1.0)]
    log = spark.createDataFrame(rows, "score_id long, ProspectID string, LeadNumber long, model_version string, "
                                      "scored_at timestamp, arrival_file string, probability array<double>, "
                                      "prediction double")
    reg = spark.createDataFrame([("m", "champion"), ("x", "shadow")], "model_version string, status string")
    got = [(r["rank"], r["LeadNumber"]) for r in ranking.top_leads(log, reg, k=2).orderBy("rank").collect()]
    assert got == [(1, 10), (2, 30)]
