"""Handing hot leads to people: who calls whom, and who may be called or mailed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.stats import running_totals
from leadlens.operators.evaluation import champion_only
from leadlens.operators.monitoring import lead_regions
from leadlens.operators.served import valid_scores
from leadlens.spec import PRIORITY_THRESHOLD


def hot_leads(score_log: DataFrame, registry: DataFrame, threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """One row per prospect with a champion score above ``threshold``: the latest such score, ties to the larger score_id."""
    hot = valid_scores(champion_only(score_log, registry)).where(F.col("score") > threshold)
    latest = F.max(F.struct("scored_at", "score_id", "LeadNumber", F.col("score").alias("p_contact"))).alias("s")
    return hot.groupBy("ProspectID").agg(latest).select("ProspectID", "s.LeadNumber", "s.score_id", "s.scored_at", "s.p_contact")


def assign_to_agents(leads: DataFrame, arrivals: DataFrame, regions: DataFrame, n_agents: int = 10) -> DataFrame:
    """Deal each region's hot leads to its ``n_agents`` agents in turn, the highest score first.

    A lead's place in its region comes from running totals over the whole cluster, so a
    region with most of the leads is not sorted in one task."""
    placed = leads.join(lead_regions(arrivals, regions), "LeadNumber", "left").select(
        F.coalesce("region", F.lit("unknown")).alias("region"),
        F.struct((-F.col("p_contact")).alias("falling"), "score_id", "ProspectID", "LeadNumber", "p_contact").alias("lead"))
    ranked = running_totals(placed, ["region"], "lead", {"n": F.lit(1).cast("long")})
    before = F.col("n_before")
    return ranked.select(
        "lead.ProspectID", "lead.LeadNumber", "lead.p_contact", "region",
        (before % n_agents + 1).cast("int").alias("agent"), (F.floor(before / n_agents) + 1).alias("queue_position"))


def _says_yes(column: str) -> Column:
    return F.coalesce(F.lower(F.trim(F.col(column), F.lit(" \t\r\n"))) == "yes", F.lit(False))


def contact_permissions(leads: DataFrame, records: DataFrame) -> DataFrame:
    """Whether each lead's prospect may be called and mailed: not after an opt-out in any of its records."""
    opted = records.where(_says_yes("OptOutCall") | _says_yes("OptOutEmail")).groupBy("ProspectID").agg(
        F.bool_or(_says_yes("OptOutCall")).alias("no_call"), F.bool_or(_says_yes("OptOutEmail")).alias("no_email"))
    may = lambda c: ~F.coalesce(F.col(c), F.lit(False))
    return leads.join(opted, "ProspectID", "left").select(
        "ProspectID", "LeadNumber", "p_contact", may("no_call").alias("may_call"), may("no_email").alias("may_email"))
