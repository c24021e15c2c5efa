"""Model rollout: stable traffic split, conversion check after a deploy, and the
weekly retraining decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.columns import week_start
from leadlens.functions.stats import exact_auc
from leadlens.operators.evaluation import champion_only
from leadlens.operators.monitoring import feature_drift, unseen_values
from leadlens.operators.profile import with_totals
from leadlens.operators.served import first_copies, labelled_scores, status_models


def arm(key: str | Column, salt: Column, share: Column) -> Column:
    """'challenger' when the keyed hash falls below share * 2^32, else 'champion'.
    Raising the share only moves leads from champion to challenger."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(F.concat(salt, F.lit(":"), k)), 1, 8), 16, 10).cast("long")
    return F.when(h.cast("double") < share * float(2**32), "challenger").otherwise("champion")


def _challenger_params(registry: DataFrame, salt: str | None, share: float | None) -> DataFrame:
    """One row: the split salt and share, given or taken from the challenger's registry entry."""
    reg = status_models(registry, "challenger").agg(
        F.max("split_salt").alias("_salt"), F.max("traffic_share").alias("_share"),
        F.max("deployed_at").alias("_deployed_at"))
    return reg.select(
        (F.lit(salt) if salt is not None else F.col("_salt")).alias("_salt"),
        (F.lit(float(share)) if share is not None else F.col("_share")).alias("_share"),
        "_deployed_at")


def traffic_split(arrivals: DataFrame, registry: DataFrame, salt: str | None = None,
                  share: float | None = None) -> DataFrame:
    """Arm of each arrived lead (its first copy); leads of one prospect share an arm."""
    leads = first_copies(arrivals, ["ProspectID"]).select("LeadNumber", "ProspectID")
    joined = with_totals(leads, _challenger_params(registry, salt, share))
    return joined.select("LeadNumber", "ProspectID", arm("ProspectID", F.col("_salt"), F.col("_share")).alias("arm"))


def rollout_conversion_check(arrivals: DataFrame, registry: DataFrame, window_hours: float = 24.0,
                             salt: str | None = None, share: float | None = None) -> DataFrame:
    """Contact rates per arm for leads captured in the first ``window_hours`` after the
    challenger deployed; ``rollback`` when the challenger's arm converts less."""
    leads = first_copies(arrivals, ["ProspectID", "EventTime", "ContactedAgent"])
    joined = with_totals(leads, _challenger_params(registry, salt, share))
    end = F.col("_deployed_at") + F.make_dt_interval(secs=F.lit(float(window_hours) * 3600.0))
    in_window = (F.col("EventTime") >= F.col("_deployed_at")) & (F.col("EventTime") < end)
    g = joined.where(in_window).groupBy(arm("ProspectID", F.col("_salt"), F.col("_share")).alias("arm")).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count("ContactedAgent").alias("n_labelled"),
        F.count_if(F.col("ContactedAgent") == 1).alias("n_contacted"))
    g = g.withColumn("conversion_rate", F.try_divide(F.col("n_contacted"), F.col("n_labelled")))
    rates = g.agg(F.max(F.when(F.col("arm") == "challenger", F.col("conversion_rate"))).alias("_ch"),
                  F.max(F.when(F.col("arm") == "champion", F.col("conversion_rate"))).alias("_cp"))
    out = with_totals(g, rates)
    return out.select("arm", "n_leads", "n_labelled", "n_contacted", "conversion_rate",
                      F.coalesce(F.col("_ch") < F.col("_cp"), F.lit(False)).alias("rollback"))


def retrain_triggers(score_log: DataFrame, arrivals: DataFrame, records: DataFrame, registry: DataFrame,
                     kl_threshold: float = 0.1, auc_floor: float = 0.8) -> DataFrame:
    """Per capture week: champion AUC, largest feature drift and count of new category
    values; retrain when any of them crosses its limit."""
    leads = first_copies(arrivals, ["EventTime"]).select("LeadNumber", week_start("EventTime").alias("week_start"))
    weeks = leads.select("week_start").distinct()
    s = labelled_scores(champion_only(score_log, registry), arrivals, ["EventTime"]) \
        .withColumn("week_start", week_start("EventTime"))
    auc = exact_auc(s, ["week_start"], "score", "ContactedAgent").select("week_start",
                                                                         F.col("auc").alias("champion_auc"))
    drift = feature_drift(arrivals, records, kl_threshold).groupBy("week_start").agg(F.max("kl").alias("max_kl"))
    new = unseen_values(arrivals, records).withColumn("week_start", week_start("EventTime")) \
        .groupBy("week_start").agg(F.count_distinct("column_name", "value").alias("n_new_values"))
    out = weeks.join(auc, "week_start", "left").join(drift, "week_start", "left").join(new, "week_start", "left")
    out = out.withColumn("n_new_values", F.coalesce(F.col("n_new_values"), F.lit(0)).cast("long"))
    retrain = (F.coalesce(F.col("champion_auc") < auc_floor, F.lit(False))
               | F.coalesce(F.col("max_kl") > kl_threshold, F.lit(False))
               | (F.col("n_new_values") > 0))
    return out.select("week_start", "champion_auc", "max_kl", "n_new_values", retrain.alias("retrain"))
