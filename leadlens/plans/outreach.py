"""Jobs that hand scored leads on: to agents, to outreach feeds and to later training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import history, outreach
from leadlens.session import scratch_path
from leadlens.sources import tables as t
from leadlens.sources.files import write_table


def assign_leads_to_agents(spark: SparkSession, tables_dir: str, n_agents: int = 10) -> DataFrame:
    """Every current hot lead with an agent of its region and its place in that agent's queue."""
    leads = outreach.hot_leads(t.score_log(spark, tables_dir), t.model_registry(spark, tables_dir))
    return outreach.assign_to_agents(leads, t.lead_arrivals(spark, tables_dir), t.city_regions(spark, tables_dir), n_agents)


def outreach_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current hot leads with what they allow; writes those who may be called to
    ``out_dir/crm`` and those who may be mailed to ``out_dir/email``, replacing both."""
    out = out_dir or scratch_path(spark, "feeds")
    leads = outreach.hot_leads(t.score_log(spark, tables_dir), t.model_registry(spark, tables_dir))
    allowed = outreach.contact_permissions(leads, t.lead_records(spark, tables_dir)).persist()
    write_table(allowed.where("may_call").select("ProspectID", "LeadNumber", "p_contact"), f"{out}/crm")
    write_table(allowed.where("may_email").select("ProspectID", "LeadNumber", "p_contact"), f"{out}/email")
    return allowed


def features_as_of_score(spark: SparkSession, tables_dir: str, known_path: str | None = None) -> DataFrame:
    """Every served score with its prospect's model inputs as known when it was given.

    The inputs with the time they became known are stored at ``known_path``, where
    ``history.inputs_as_of`` can look up any prospect at any time."""
    path = known_path or scratch_path(spark, "known-inputs")
    write_table(history.known_inputs(t.lead_arrivals(spark, tables_dir)), path)
    scores = t.score_log(spark, tables_dir).dropDuplicates(["score_id"]).select("score_id", "ProspectID", "scored_at")
    found = history.inputs_as_of(scores, spark.read.parquet(path), "scored_at")
    return found.select("score_id", "ProspectID", "scored_at", "n_leads", "current_lead", *[F.col(c) for c in history.INPUTS])
