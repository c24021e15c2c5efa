"""The whole flow from raw CSV exports to queryable scores; each step shares only files with the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators.evaluation import weekly_outcomes
from leadlens.plans.ingest import prepare_lead_data
from leadlens.plans.training import train_lead_model
from leadlens.sources.csv_lines import export_file_lines
from leadlens.streaming import jobs


def csv_export_to_scores(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Prepare the CSV exports in file or folder ``exports``, train on their training split
    and score the rest as a stream.

    Below ``out`` lie ``train``, ``stream``, ``model``, ``metrics``, ``scores`` and
    ``quarantine`` (rows with a negative visit count)."""
    prepare_lead_data(spark, export_file_lines(spark, exports), f"{out}/train", f"{out}/stream")
    train_lead_model(spark, spark.read.parquet(f"{out}/train"), f"{out}/model", f"{out}/metrics")
    scores = jobs.stream_score_arrivals(spark, f"{out}/model", f"{out}/stream", out, max_files_per_trigger=None)
    return scores.drop("arrival_file")


def score_stream_to_monitoring(spark: SparkSession, model_path: str, landing: str, arrivals: DataFrame, out: str,
                               version: str = "current") -> DataFrame:
    """Score arriving leads into a score log and compare predicted with actual contacts per week from it."""
    return weekly_outcomes(jobs.score_to_log(spark, model_path, version, landing, out), arrivals)
