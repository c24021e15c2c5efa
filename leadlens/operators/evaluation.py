"""Quality of served models against known outcomes.

Every report scores a lead once per model (its earliest score) and labels it by
its first-delivered copy.  Confusion counts and exact AUC come from one
distributed table of distinct scores, so inputs are joined once and nothing is
collected per model into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.columns import utc_day, week_start
from leadlens.functions.stats import binned_auc, classifier_metrics, exact_auc
from leadlens.operators.profile import with_totals
from leadlens.operators.served import earliest_scores, first_copies, labelled_scores, status_models, valid_scores
from leadlens.session import cut_lineage
from leadlens.spec import DECISION_THRESHOLD, PRIORITY_THRESHOLD

SEGMENT_COLUMNS = ("LeadCaptureChannel", "ReferralSource", "City", "Country")


def champion_only(score_log: DataFrame, registry: DataFrame, status: str = "champion") -> DataFrame:
    return score_log.join(status_models(registry, status).select("model_version"), "model_version", "left_semi")


def evaluate_scores(score_log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per model: confusion counts, accuracy, weighted and positive-class precision
    and recall, and exact AUC over its labelled leads."""
    s = labelled_scores(score_log, arrivals)
    return classifier_metrics(s, ["model_version"], "score", "ContactedAgent", DECISION_THRESHOLD)


def live_model_health(score_log: DataFrame, arrivals: DataFrame, floor: float = 0.8) -> DataFrame:
    """Daily AUC per model (day of the score), flagging days below ``floor``."""
    s = labelled_scores(score_log, arrivals).withColumn("day", utc_day("scored_at"))
    auc = exact_auc(s, ["model_version", "day"], "score", "ContactedAgent")
    return auc.select(
        "model_version", "day",
        (F.col("n_pos") + F.col("n_neg")).alias("n_leads"),
        F.col("n_pos").alias("n_contacted"),
        "auc",
        F.coalesce(F.col("auc") < floor, F.lit(False)).alias("alert"),
    )


def segment_metrics(score_log: DataFrame, arrivals: DataFrame, registry: DataFrame,
                    segments: tuple[str, ...] = SEGMENT_COLUMNS) -> DataFrame:
    """Champion quality per value of each segment column (null a segment of its own)."""
    s = labelled_scores(champion_only(score_log, registry), arrivals, segments)
    long = s.unpivot(["LeadNumber", "score", "ContactedAgent"], list(segments), "segment_column", "segment_value")
    keys = ["segment_column", "segment_value"]
    m = classifier_metrics(long, keys, "score", "ContactedAgent", DECISION_THRESHOLD)
    return m.select(*keys, "n_leads", (F.col("tp") + F.col("fn")).alias("n_contacted"), "accuracy", "positive_precision",
                    "positive_recall", "auc")


def conversion_by_bucket(score_log: DataFrame, arrivals: DataFrame, registry: DataFrame,
                         n_buckets: int = 10) -> DataFrame:
    """Observed contact rate per champion score bucket (a score of 1.0 in the top bucket)."""
    s = labelled_scores(champion_only(score_log, registry), arrivals)
    bucket = (F.least(F.floor(F.col("score") * float(n_buckets)), F.lit(n_buckets - 1)) + 1).cast("int")
    g = s.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count_if(F.col("ContactedAgent") == 1).alias("n_contacted"),
        F.avg("score").alias("mean_score"),
    )
    return g.select("bucket", "n_leads", "n_contacted",
                    (F.col("n_contacted") / F.col("n_leads")).alias("conversion_rate"), "mean_score")


def weekly_calibration(score_log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Mean predicted against actual contact rate per model and week of capture."""
    s = labelled_scores(score_log, arrivals, ["EventTime"]).withColumn("week_start", week_start("EventTime"))
    g = s.groupBy("model_version", "week_start").agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.avg("score").alias("mean_predicted"),
        F.avg((F.col("ContactedAgent") == 1).cast("double")).alias("actual_rate"),
    )
    return g.withColumn("gap", F.col("mean_predicted") - F.col("actual_rate"))


def weekly_outcomes(score_log: DataFrame, arrivals: DataFrame, threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Predicted against actual contacts per week of capture, for a log with one score per lead."""
    leads = first_copies(arrivals, ["ContactedAgent", "EventTime"])
    s = cut_lineage(valid_scores(score_log).select("LeadNumber", "score").join(leads, "LeadNumber").select(
        week_start("EventTime").alias("week_start"), "score", "ContactedAgent"))
    g = s.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("score") > threshold).alias("n_high"),
        F.avg("score").alias("mean_score"),
        F.count("ContactedAgent").alias("n_labelled"),
        F.count_if(F.col("ContactedAgent") == 1).alias("n_contacted"),
    ).withColumn("contact_rate", F.try_divide("n_contacted", "n_labelled"))
    return g.join(exact_auc(s, ["week_start"], "score", "ContactedAgent").select("week_start", "auc"), "week_start", "left")


def high_priority_conversion_weekly(score_log: DataFrame, arrivals: DataFrame, registry: DataFrame,
                                    threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Weekly contact rate of high-priority against regular champion leads."""
    s = labelled_scores(champion_only(score_log, registry), arrivals, ["EventTime"])
    tier = F.when(F.col("score") > threshold, "high").otherwise("regular")
    g = s.groupBy(week_start("EventTime").alias("week_start"), tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count_if(F.col("ContactedAgent") == 1).alias("n_contacted"),
    )
    return g.withColumn("conversion_rate", F.col("n_contacted") / F.col("n_leads"))


def approx_auc_binned(score_log: DataFrame, arrivals: DataFrame, registry: DataFrame, n_bins: int = 1000) -> DataFrame:
    """Champion AUC from at most ``n_bins`` score bins, with exact lead counts."""
    s = labelled_scores(champion_only(score_log, registry), arrivals).withColumn("_g", F.lit(1))
    b = binned_auc(s, ["_g"], "score", "ContactedAgent", n_bins)
    return b.select((F.col("n_pos") + F.col("n_neg")).alias("n_leads"), F.col("n_pos").alias("n_contacted"),
                    F.col("auc").alias("auc_approx"))


def _pair_scores(score_log: DataFrame, registry: DataFrame, a: str, b: str) -> DataFrame:
    """Earliest scores of the models with statuses ``a`` and ``b`` side by side, per lead both scored."""
    versions = registry.where(F.col("status").isin(a, b)).select("model_version", "status")
    s = earliest_scores(score_log.join(versions.select("model_version"), "model_version", "left_semi"))
    # Already dealt out by lead, so bringing a lead's two scores together moves no rows.
    of = lambda status: F.max(F.when(F.col("status") == status, F.struct("model_version", "score", "scored_at")))
    both = s.join(versions, "model_version").groupBy("LeadNumber").agg(of(a).alias("a"), of(b).alias("b"))
    return both.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "LeadNumber", F.col("a.score").alias("p_a"), F.col("a.scored_at").alias("at_a"),
        F.col("b.score").alias("p_b"), F.col("b.scored_at").alias("at_b"))


def compare_models(score_log: DataFrame, arrivals: DataFrame, registry: DataFrame,
                   champion: str = "champion", challenger: str = "challenger") -> DataFrame:
    """Champion against challenger on the leads both scored: disagreement, mean
    absolute score difference and each side's AUC over the labelled common leads."""
    pairs = _pair_scores(score_log, registry, champion, challenger)
    labels = first_copies(arrivals, ["ContactedAgent"]).select("LeadNumber", "ContactedAgent")
    pairs = cut_lineage(pairs.join(labels, "LeadNumber", "left").select("p_a", "p_b", "ContactedAgent"))
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count_if((F.col("p_a") > 0.5) != (F.col("p_b") > 0.5)).alias("n_disagree"),
        F.avg(F.abs(F.col("p_b") - F.col("p_a"))).alias("mean_abs_diff"),
        F.count_if(F.col("ContactedAgent").isNotNull()).alias("n_labelled"),
    )
    long = pairs.where(F.col("ContactedAgent").isNotNull()).select(
        "ContactedAgent", F.inline(F.array(F.struct(F.lit("a").alias("side"), F.col("p_a").alias("p")),
                                           F.struct(F.lit("b").alias("side"), F.col("p_b").alias("p")))))
    auc = exact_auc(long, ["side"], "p", "ContactedAgent")
    auc_row = auc.agg(F.max(F.when(F.col("side") == "a", F.col("auc"))).alias("champion_auc"),
                      F.max(F.when(F.col("side") == "b", F.col("auc"))).alias("challenger_auc"))
    names = registry.agg(F.max(F.when(F.col("status") == champion, F.col("model_version"))).alias("champion"),
                         F.max(F.when(F.col("status") == challenger, F.col("model_version"))).alias("challenger"))
    one = with_totals(with_totals(names, stats), auc_row)
    empty = F.col("n_common") == 0
    return one.select(
        "champion", "challenger", "n_common",
        F.when(~empty, F.col("n_disagree")).alias("n_disagree"),
        "mean_abs_diff",
        F.when(~empty, F.col("n_labelled")).alias("n_labelled"),
        "champion_auc", "challenger_auc",
    )


def shadow_comparison(score_log: DataFrame, registry: DataFrame, champion: str = "champion",
                      shadow: str = "shadow", threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Daily agreement of a shadow model with the champion (day of the shadow score)."""
    pairs = _pair_scores(score_log, registry, champion, shadow)
    return pairs.groupBy(utc_day("at_b").alias("day")).agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count_if((F.col("p_a") > 0.5) != (F.col("p_b") > 0.5)).alias("n_disagree"),
        F.avg(F.col("p_b") - F.col("p_a")).alias("mean_diff"),
        F.count_if(F.col("p_a") > threshold).alias("n_high_champion"),
        F.count_if(F.col("p_b") > threshold).alias("n_high_shadow"),
    )
