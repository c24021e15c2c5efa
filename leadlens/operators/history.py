"""What was known about a prospect at any moment: inputs with the time they became known, and look-ups as of a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.operators.served import first_copies
from leadlens.session import cut_lineage
from leadlens.spec import CATEGORY_COLUMNS, NUMERIC_COLUMNS

INPUTS = (*NUMERIC_COLUMNS, *CATEGORY_COLUMNS)


def known_inputs(arrivals: DataFrame) -> DataFrame:
    """One row per lead: its prospect, ``known_from`` (the arrival of its first copy), EventTime and the model inputs."""
    leads = first_copies(arrivals, ["ProspectID", "EventTime", *INPUTS])
    return leads.select("ProspectID", F.col("arrived_at").alias("known_from"), "LeadNumber", "EventTime", *INPUTS)


def inputs_as_of(questions: DataFrame, known: DataFrame, at: str) -> DataFrame:
    """Each question (a row with a ProspectID and a time ``at``) with what was known of that prospect then.

    Adds ``n_leads``, the leads known by that time, ``current_lead``, the one of them with
    the latest EventTime (ties to the larger number), and its inputs.

    Leads and questions are sorted together by prospect and time over the whole cluster.
    Each range starts from what the ranges before it knew, so a prospect with very many
    leads is spread over several tasks."""
    lead = F.struct("EventTime", "LeadNumber", *INPUTS)
    asked = [c for c in questions.columns if c != "ProspectID"]
    kind = known.select(lead.alias("lead")).schema["lead"].dataType
    leads = known.select("ProspectID", F.col("known_from").alias("_at"), lead.alias("_lead"),
                         F.lit(None).cast(questions.select(F.struct(*asked).alias("q")).schema["q"].dataType).alias("_asked"))
    rows = leads.unionByName(questions.select(
        "ProspectID", F.col(at).alias("_at"), F.lit(None).cast(kind).alias("_lead"), F.struct(*asked).alias("_asked")))
    order = ["_at", F.col("_lead").isNull()]  # a lead that arrives at that very moment is known
    ranges = cut_lineage(rows.repartitionByRange("ProspectID", *order).withColumn("_range", F.spark_partition_id()))
    sums = lambda: [F.count("_lead").alias("_n"), F.max("_lead").alias("_latest")]
    earlier = Window.partitionBy("ProspectID").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("ProspectID", "_range").agg(*sums()).select(
        "ProspectID", "_range", F.sum("_n").over(earlier).alias("_n_before"), F.max("_latest").over(earlier).alias("_latest_before"))
    within = Window.partitionBy("ProspectID", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranges.select("ProspectID", "_range", "_asked", F.count("_lead").over(within).alias("_n"), F.max("_lead").over(within).alias("_latest"))
    found = local.where(F.col("_asked").isNotNull()).join(before, ["ProspectID", "_range"])
    latest = found.withColumn("_latest", F.greatest("_latest", "_latest_before"))
    return latest.select(
        "ProspectID", "_asked.*", (F.col("_n") + F.coalesce("_n_before", F.lit(0))).alias("n_leads"),
        F.col("_latest.LeadNumber").alias("current_lead"), *[F.col(f"_latest.{c}").alias(c) for c in INPUTS])
