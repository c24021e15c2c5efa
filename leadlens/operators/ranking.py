"""Priority tiers and call lists from served scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.columns import priority
from leadlens.operators.evaluation import champion_only
from leadlens.operators.served import distinct_scores, earliest_scores, first_copies, valid_scores
from leadlens.spec import PRIORITY_THRESHOLD


def priority_tier(score_log: DataFrame, threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Each served score's P(contact) and tier: 'high' above the threshold, else 'regular'."""
    return valid_scores(score_log).select(
        "score_id", "LeadNumber", "model_version", "score", priority("score", threshold).alias("tier"))


def emitted_scores(score_log: DataFrame, threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Every distinct emitted score with P(contact), the stored prediction and a tier
    (null for a failed score)."""
    return distinct_scores(score_log).select(
        "score_id", "ProspectID", "LeadNumber", "model_version", "scored_at", "p_contact", "prediction",
        priority("p_contact", threshold).alias("priority"))


def top_leads(score_log: DataFrame, registry: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best champion-scored leads, ties to the smaller LeadNumber.

    The ordered limit keeps k rows per partition before merging, so only k x
    partitions rows ever meet in one task."""
    s = earliest_scores(champion_only(score_log, registry))
    top = s.orderBy(F.col("score").desc(), F.col("LeadNumber").asc()).limit(k)
    # At most k rows remain: numbering them in one window is cheap.
    w = Window.orderBy(F.col("score").desc(), F.col("LeadNumber").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "LeadNumber", "ProspectID", "score")


def top_leads_per_segment(score_log: DataFrame, arrivals: DataFrame, registry: DataFrame, segment: str,
                          k: int = 5) -> DataFrame:
    """The ``k`` best champion-scored leads of every value of a lead column (taken from
    the lead's first copy, as stored, null a group of its own).

    The rank filter becomes a per-partition group limit before the shuffle, so a
    segment holding a third of all leads still sends only k rows per partition."""
    s = earliest_scores(champion_only(score_log, registry))
    segments = first_copies(arrivals, [segment]).select("LeadNumber", segment)
    s = s.join(segments, "LeadNumber", "left")
    w = Window.partitionBy(segment).orderBy(F.col("score").desc(), F.col("LeadNumber").asc())
    ranked = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(segment, F.col("rank").cast("int").alias("rank"), "LeadNumber", "score")


def top_leads_per_city(score_log: DataFrame, arrivals: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best champion-scored leads of every city."""
    return top_leads_per_segment(score_log, arrivals, registry, "City", k)
