"""Report jobs: each binds the stored lead tables in ``tables_dir`` to an operator
and returns the report as a DataFrame (lazy; nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import evaluation, monitoring, prepare, profile, ranking, rollout
from leadlens.sources import tables as t


def _records(spark, d):
    return t.lead_records(spark, d)


# --- lead table profiling and preparation -------------------------------------------------

def hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.hash_split(_records(spark, tables_dir))


def split_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.split_row_counts(_records(spark, tables_dir))


def matching_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.matching_actions(_records(spark, tables_dir))


def preview_leads(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return prepare.preview_leads(_records(spark, tables_dir), n)


def clean_lead_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.clean_lead_table(prepare.labelled(_records(spark, tables_dir)))


def cleaning_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.cleaning_null_report(_records(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_balance(_records(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(_records(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.numeric_summary(_records(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(_records(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_values(_records(spark, tables_dir))


def column_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_agreement(_records(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(_records(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    return profile.histogram(_records(spark, tables_dir), bins=bins)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(_records(spark, tables_dir))


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.category_variants(_records(spark, tables_dir))


# --- served scores --------------------------------------------------------------------------

def priority_tier(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    return ranking.priority_tier(t.score_log(spark, tables_dir), threshold)


def query_emitted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score emitted so far, read from the durable score table (any session can read it)."""
    return ranking.emitted_scores(t.score_log(spark, tables_dir))


def top_leads(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ranking.top_leads(t.score_log(spark, tables_dir), t.model_registry(spark, tables_dir), k)


def top_leads_per_city(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ranking.top_leads_per_city(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir),
                                      t.model_registry(spark, tables_dir), k)


def evaluate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.evaluate_scores(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir))


def live_model_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.live_model_health(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir))


def segment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.segment_metrics(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir),
                                      t.model_registry(spark, tables_dir))


def conversion_by_bucket(spark: SparkSession, tables_dir: str, n_buckets: int = 10) -> DataFrame:
    return evaluation.conversion_by_bucket(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir),
                                           t.model_registry(spark, tables_dir), n_buckets)


def weekly_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.weekly_calibration(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir))


def high_priority_conversion_weekly(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    return evaluation.high_priority_conversion_weekly(
        t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir), t.model_registry(spark, tables_dir),
        threshold)


def approx_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_auc_binned(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir),
                                        t.model_registry(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.compare_models(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir),
                                     t.model_registry(spark, tables_dir))


def shadow_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.shadow_comparison(t.score_log(spark, tables_dir), t.model_registry(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.score_distribution(t.score_log(spark, tables_dir))


def score_percentiles_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score percentiles per model and week, from one small sketch per model and day."""
    sketches = monitoring.daily_score_sketches(t.score_log(spark, tables_dir))
    return monitoring.sketched_percentiles(sketches, period={"week_start": F.trunc("day", "week")})


def score_distribution_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.score_distribution_by_region(
        t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir), t.city_regions(spark, tables_dir),
        t.model_registry(spark, tables_dir))


def disparate_impact(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    return monitoring.disparate_impact(
        t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir), t.city_regions(spark, tables_dir),
        t.model_registry(spark, tables_dir), threshold)


def approx_score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_score_percentiles(t.score_log(spark, tables_dir))


def scoring_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.scoring_latency(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir))


# --- arriving leads -------------------------------------------------------------------------

def approx_distinct_prospects_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_distinct_prospects_daily(t.lead_arrivals(spark, tables_dir))


def stream_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.stream_throughput(t.lead_arrivals(spark, tables_dir))


def stream_lag_per_file(spark: SparkSession, tables_dir: str, late_after_seconds: float = 86400.0) -> DataFrame:
    return monitoring.stream_lag_per_file(t.lead_arrivals(spark, tables_dir), late_after_seconds)


def repeat_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.repeat_prospects(t.lead_arrivals(spark, tables_dir), _records(spark, tables_dir))


def data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.data_quality(t.lead_arrivals(spark, tables_dir))


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.unseen_categories(t.lead_arrivals(spark, tables_dir), _records(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    return monitoring.feature_drift(t.lead_arrivals(spark, tables_dir), _records(spark, tables_dir), threshold)


def lead_funnel_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.lead_funnel_by_channel(t.lead_arrivals(spark, tables_dir), t.score_log(spark, tables_dir),
                                             t.model_registry(spark, tables_dir))


def score_stability_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.score_stability_weekly(t.score_log(spark, tables_dir), t.model_registry(spark, tables_dir))


def traffic_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollout.traffic_split(t.lead_arrivals(spark, tables_dir), t.model_registry(spark, tables_dir))


def rollout_conversion_check(spark: SparkSession, tables_dir: str, window_hours: float = 24.0) -> DataFrame:
    return rollout.rollout_conversion_check(t.lead_arrivals(spark, tables_dir), t.model_registry(spark, tables_dir),
                                            window_hours)


def retrain_triggers(spark: SparkSession, tables_dir: str, kl_threshold: float = 0.1) -> DataFrame:
    return rollout.retrain_triggers(t.score_log(spark, tables_dir), t.lead_arrivals(spark, tables_dir),
                                    _records(spark, tables_dir), t.model_registry(spark, tables_dir), kl_threshold)
