"""New category values among arriving leads."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.operators.monitoring import unseen_categories
from leadlens.sources import tables


def test_rows_of_known_values_are_not_gathered_by_value(spark, sf001):
    """Also where the lead table counts as too large to be sent to every task."""
    arrivals, records = tables.lead_arrivals(spark, sf001), tables.lead_records(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        found = unseen_categories(arrivals, records)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        rows = {(r["column_name"], r["value"]): (r["n_leads"], r["first_event"]) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan.split("InMemoryRelation")[0]  # how rows meet the new values, whatever comes before
    known = {r[0] for r in records.select("City").distinct().collect()}
    cities = arrivals.groupBy("City").agg(F.count_distinct("LeadNumber"), F.min("EventTime")).collect()
    assert {v: got for (c, v), got in rows.items() if c == "City"} == {r[0]: (r[1], r[2]) for r in cities if r[0] not in known and r[0] is not None}
