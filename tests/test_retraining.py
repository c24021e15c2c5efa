"""The monthly retraining cycle on the stored leads."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from leadlens.plans import retraining
from leadlens.sources import tables


def test_a_run_finds_the_live_model(spark, sf001, tmp_path, monkeypatch):
    """Any model is good enough here; the second run starts alone and compares with the first's model."""
    arrivals, out = tables.lead_arrivals(spark, sf001), str(tmp_path / "out")
    may, june = (datetime(2025, month, 1, 2, tzinfo=timezone.utc) for month in (5, 6))
    rates = iter([None, 0.5, 0.6, 0.7, 0.6])
    monkeypatch.setattr(retraining, "high_priority_rate", lambda *_: next(rates))
    first = retraining.retrain(spark, arrivals, may, out, threshold=0.0)
    assert (first["decision"], first["live_rate"], first["live_since"]) == ("promoted", None, first["run_at"])
    second = retraining.retrain(spark, arrivals, june, out, threshold=0.0)
    assert (second["decision"], second["live_since"]) == ("rolled_back", first["run_at"])
    assert len(os.listdir(f"{out}/models")) == len(os.listdir(f"{out}/alerts")) == 1
    again = retraining.retrain(spark, arrivals, june, out, threshold=0.0)
    assert (again["decision"], again["live_since"]) == ("promoted", again["run_at"])
    assert spark.read.parquet(f"{out}/runs").count() == 2


def test_no_leads(spark, sf001):
    assert retraining.run_times(tables.lead_arrivals(spark, sf001).limit(0)) == []


def test_unlabelled_leads_start_no_run(spark, sf0001):
    """Without labels before mid-April, the run of May has no older lead to go by."""
    known = F.when(F.col("EventTime") >= F.lit(datetime(2025, 4, 15, tzinfo=timezone.utc)), F.col("ContactedAgent"))
    arrivals = tables.lead_arrivals(spark, sf0001).withColumn("ContactedAgent", known)
    assert [run.month for run in retraining.run_times(arrivals)] == [6]
