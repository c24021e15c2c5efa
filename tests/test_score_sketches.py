"""Percentiles from daily sketches against all scores of a period."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import support
from leadlens.operators import monitoring
from leadlens.plans import reports
from leadlens.sources import tables

ERROR = 0.015  # of ranks; a sketch of the default size is off by about half of that


def check_ranks(values, row, probs):
    assert row["n"] == len(values)
    for name, p in probs.items():
        assert sum(v < row[name] for v in values) <= (p + ERROR) * len(values)
        assert sum(v <= row[name] for v in values) >= (p - ERROR) * len(values)


@pytest.fixture(scope="module")
def scores(sf001):
    return support.duck(sf001).sql(
        "SELECT DISTINCT score_id, model_version, CAST(scored_at AS DATE), probability[2] FROM score_log WHERE probability IS NOT NULL").fetchall()


def test_weekly_percentiles(spark, sf001, scores):
    rows = reports.score_percentiles_weekly(spark, sf001).collect()
    weeks = {(m, day - dt.timedelta(days=day.weekday())) for _, m, day, _ in scores}
    assert {(r["model_version"], r["week_start"]) for r in rows} == weeks
    for r in rows:
        values = [p for _, m, day, p in scores if m == r["model_version"] and 0 <= (day - r["week_start"]).days < 7]
        check_ranks(values, r, monitoring.PERCENTILES)


def test_any_period_from_stored_sketches(spark, sf001, scores, tmp_path):
    path = str(tmp_path / "sketches")
    monitoring.daily_score_sketches(tables.score_log(spark, sf001)).write.parquet(path)
    stored = spark.read.parquet(path)
    assert stored.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    days = sorted({day for _, _, day, _ in scores})
    for first, last in ((days[0], days[-1]), (days[1], days[-1]), (days[0], days[0])):
        probs = {"p10": 0.1, "p90": 0.9}
        for r in monitoring.sketched_percentiles(stored.where(F.col("day").between(first, last)), probs).collect():
            check_ranks([p for _, m, day, p in scores if m == r["model_version"] and first <= day <= last], r, probs)


def test_no_scores(spark, sf001):
    assert monitoring.sketched_percentiles(monitoring.daily_score_sketches(tables.score_log(spark, sf001).limit(0))).count() == 0
