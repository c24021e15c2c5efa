"""Streaming jobs on small files built here: restarts, redeliveries and upserts."""

from __future__ import annotations

import datetime as dt
import os

from leadlens.spec import ARRIVAL_SCHEMA

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _lead(n, prospect, hours, file_name, file_hours, status="engaged", city="Dunmere", label=1, visits=3):
    return (label, visits, 100, 1.0, "mobile_app", "search", "viewed_listing", "viewed_listing", city, "Aveland",
            status, prospect, n, T0 + dt.timedelta(hours=hours), file_name, T0 + dt.timedelta(hours=file_hours))


def _land(spark, landing, name, rows, order):
    """Write one landed file (made-up leads) with a modification time giving its order."""
    target = os.path.join(landing, f"arrival_file={name}")
    spark.createDataFrame(rows, ARRIVAL_SCHEMA).drop("arrival_file").coalesce(1).write.parquet(target)
    for f in os.listdir(target):
        os.utime(os.path.join(target, f), (1_700_000_000 + 10 * order,) * 2)


def _scores(spark, landing, name, rows, order):
    """Write one made-up score file with a modification time giving its order."""
    from leadlens.streaming.sources import SCORE_LOG_SCHEMA

    target = os.path.join(landing, name)
    spark.createDataFrame(rows, SCORE_LOG_SCHEMA).coalesce(1).write.parquet(target)
    for f in os.listdir(target):
        p = os.path.join(target, f)
        if f.endswith(".parquet"):
            os.link(p, os.path.join(landing, f"{name}.parquet"))
            os.utime(os.path.join(landing, f"{name}.parquet"), (1_700_000_000 + 10 * order,) * 2)


def test_replayed_batch_lands_the_same_rows(spark, tmp_path):
    from leadlens.streaming.landing import land_new

    path = str(tmp_path / "t")
    rows = lambda *ids: spark.createDataFrame([(i, T0 + dt.timedelta(days=i)) for i in ids], "id long, at timestamp")
    land = lambda batch, *ids: sorted(r["id"] for r in land_new(rows(*ids), batch, path, "id", "at", "day").collect())
    assert land(0, 1, 2, 2) == [1, 2]
    assert land(1, 2, 3) == land(1, 2, 3) == [3]
    assert land(0, 1, 2, 2) == [1, 2]


def test_a_batch_opens_only_its_own_days(spark, tmp_path):
    """A damaged folder of another day doesn't matter."""
    from leadlens.streaming.landing import land_new

    path = str(tmp_path / "t")
    rows = lambda *ids: spark.createDataFrame([(i, T0 + dt.timedelta(days=i)) for i in ids], "id long, at timestamp")
    land_new(rows(1, 2), 0, path, "id", "at", "day")
    (tmp_path / "t" / "day=2025-03-02" / "batch=0" / "broken.parquet").write_bytes(b"not a table")
    assert [r["id"] for r in land_new(rows(2, 9), 1, path, "id", "at", "day").collect()] == [9]
