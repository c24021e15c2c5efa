"""Scores corrected by observed contact rates, with an isotonic curve per model."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.served import labelled_scores, valid_scores
from leadlens.session import cut_lineage, scratch_path
from leadlens.sources import tables as t


def fit_curves(known: DataFrame, out_dir: str) -> dict[str, str]:
    """Fit and save one curve per model in ``known`` (model_version, score, ContactedAgent); returns their paths.

    A curve never falls and has the least squared error.  It learns from one row per
    distinct score, so it costs no more when more leads share a score."""
    points = cut_lineage(known.groupBy("model_version", "score").agg(
        F.avg((F.col("ContactedAgent") == 1).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("n")))
    curve = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol="calibrated")
    paths = {}
    for i, row in enumerate(points.select("model_version").distinct().orderBy("model_version").collect()):
        paths[row[0]] = f"{out_dir}/curve-{i}"
        curve.fit(points.where(F.col("model_version") == row[0])).write().overwrite().save(paths[row[0]])
    return paths


def apply_curves(scores: DataFrame, paths: dict[str, str]) -> DataFrame:
    """``scores`` (with model_version and score) with ``calibrated``, null for models without a curve."""
    of = lambda model: scores.where(F.col("model_version") == model)
    rest = scores.where(~F.col("model_version").isin(list(paths))) if paths else scores
    parts = [rest.withColumn("calibrated", F.lit(None).cast("double"))]
    return reduce(DataFrame.unionByName, parts + [IsotonicRegressionModel.load(path).transform(of(m)) for m, path in paths.items()])


def calibrate_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every served score with the contact rate that its model's scores turned out to mean.
    The curves are saved under ``out_dir``, to correct later scores."""
    log = t.score_log(spark, tables_dir)
    paths = fit_curves(labelled_scores(log, t.lead_arrivals(spark, tables_dir)), out_dir or scratch_path(spark, "calibration"))
    scores = cut_lineage(valid_scores(log).select("score_id", "model_version", "score"))
    return apply_curves(scores, paths).select("score_id", "model_version", F.col("score").alias("p_contact"), "calibrated")
