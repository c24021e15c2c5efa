"""UTC days, weeks and hours don't depend on the session's time zone."""

from __future__ import annotations

import pytest

from leadlens.functions.columns import utc_day, utc_hour, week_start


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_parts(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT timestamp_micros(id) AS t FROM VALUES (1741564799999999), (1741564800000000), (-1), (NULL) AS x(id)")
        got = times.selectExpr("t").select(utc_day("t").cast("string"), week_start("t").cast("string"), utc_hour("t").cast("double")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [
        ("2025-03-09", "2025-03-03", 1741561200.0),
        ("2025-03-10", "2025-03-10", 1741564800.0),
        ("1969-12-31", "1969-12-29", -3600.0),
        (None, None, None),
    ]
