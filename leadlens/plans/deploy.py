"""Blue-green deployment: serve a gated model beside the current champion, watch
conversion for a day, then promote it or roll back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.stats import exact_auc
from leadlens.operators.profile import with_totals
from leadlens.operators.rollout import rollout_conversion_check
from leadlens.operators.served import labelled_scores
from leadlens.session import scratch_path
from leadlens.sources import tables
from leadlens.sources.files import write_table


def deployment_decision(arrivals: DataFrame, registry: DataFrame, scores: DataFrame, window_hours: float = 24.0,
                        min_auc: float = 0.7) -> DataFrame:
    """One row per model in the rollout: its role (blue = serving champion, green = the
    newly deployed challenger), the watched leads routed to it, their contact rate, the
    decision and the status each model holds afterwards.

    The challenger is promoted only on evidence: both arms have known outcomes, its
    served scores reach ``min_auc``, and conversion did not drop.  Otherwise the champion
    stays and the challenger is retired."""
    arms = rollout_conversion_check(arrivals, registry, window_hours)
    models = registry.where(F.col("status").isin("champion", "challenger")).select(
        "model_version", F.col("status").alias("status_before"),
        F.when(F.col("status") == "champion", "blue").otherwise("green").alias("role"),
        F.col("status").alias("arm"))
    joined = models.join(arms, "arm", "left")
    challengers = registry.where(F.col("status") == "challenger").select("model_version")
    served = labelled_scores(scores, arrivals).join(challengers, "model_version", "left_semi")
    gate = exact_auc(served, ["model_version"], "score", "ContactedAgent").agg(F.min("auc").alias("_auc"))
    verdict = arms.agg(F.coalesce(F.max("rollback"), F.lit(False)).alias("_dropped"),
                       F.count_if(F.col("n_labelled") > 0).alias("_arms"))
    decided = with_totals(with_totals(joined, verdict), gate)
    proven = (F.col("_arms") >= 2) & (F.coalesce(F.col("_auc"), F.lit(0.0)) >= min_auc)
    decided = decided.withColumn("_rb", F.col("_dropped") | ~proven)
    after = (F.when(F.col("_rb") & (F.col("role") == "green"), "retired")
             .when(F.col("_rb"), "champion")
             .when(F.col("role") == "green", "champion")
             .otherwise("retired"))
    return decided.select(
        "model_version", "role", "status_before",
        F.coalesce(F.col("n_leads"), F.lit(0)).alias("n_leads"),
        F.coalesce(F.col("n_labelled"), F.lit(0)).alias("n_labelled"),
        "conversion_rate",
        F.when(F.col("_rb"), "rollback").otherwise("promote").alias("decision"),
        after.alias("status_after"))


def blue_green_deploy(spark: SparkSession, tables_dir: str, window_hours: float = 24.0,
                      out_dir: str | None = None) -> DataFrame:
    """Decide the rollout and write the updated registry (``out_dir/registry``)."""
    registry = tables.model_registry(spark, tables_dir)
    arrivals, scores = tables.lead_arrivals(spark, tables_dir), tables.score_log(spark, tables_dir)
    decision = deployment_decision(arrivals, registry, scores, window_hours).cache()
    changes = decision.select("model_version", F.col("status_after"))
    updated = registry.join(changes, "model_version", "left").withColumn(
        "status", F.coalesce(F.col("status_after"), F.col("status"))).drop("status_after")
    updated = updated.withColumn("traffic_share", F.when(F.col("status") == "champion", F.lit(1.0))
                                 .when(F.col("status") == "retired", F.lit(0.0)).otherwise(F.col("traffic_share")))
    write_table(updated.select(*registry.columns), f"{out_dir or scratch_path(spark, 'deploy')}/registry")
    return decision
