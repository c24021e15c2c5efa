"""Training jobs: fit the lead model on the fit split, evaluate it on the
validation split, save the model and its metrics.

Run as its own entry point::

    python -m leadlens.plans.training --records <lead_records parquet dir or file> \
        --model <model path> --metrics <metrics path>
"""

from __future__ import annotations

import argparse
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.stats import classifier_metrics
from leadlens.operators.features import feature_stages, forest
from leadlens.operators.prepare import is_fit, is_training, labelled, valid_visits
from leadlens.operators.profile import with_totals
from leadlens.sources.files import save_metrics, save_model
from leadlens.spec import LEAD_SPEC, MODEL_COLUMNS, FeatureSpec

METRIC_COLUMNS = ("auc", "accuracy", "weighted_precision", "weighted_recall", "positive_precision",
                  "positive_recall", "n_fit", "n_validation")

ROWS_PER_TASK = 200_000  # training rows in one part, at most about


def training_rows(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows used for training, rows left out for a negative visit count), both
    labelled and on the training side of the split, with a ``fit`` flag."""
    side = labelled(records).where(is_training()).select(*MODEL_COLUMNS).withColumn("fit", is_fit())
    return side.where(valid_visits(side)), side.where(~valid_visits(side))


def with_p_contact(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p_contact", F.element_at(vector_to_array("probability"), 2))


def dealt_out(rows: DataFrame, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows in even parts by lead number.

    Trees keep much more per row than a compressed table does, so parts are made by number
    of rows.  The same leads come in the same parts and order however they are stored, and
    give the same model."""
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / per_task))
    return rows.repartition(parts, LEAD_SPEC.lead_key).sortWithinPartitions(LEAD_SPEC.lead_key)


def fit_pipeline(pipeline: Pipeline, fit_rows: DataFrame) -> PipelineModel:
    """Fit every stage on ``fit_rows``, dealt out evenly."""
    rows = dealt_out(fit_rows).persist()
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def fit_model(fit_rows: DataFrame, spec: FeatureSpec = LEAD_SPEC) -> PipelineModel:
    """Fit features and forest on ``fit_rows`` only.

    The forest reads its rows several times, so their feature vectors are made once and kept meanwhile."""
    rows = dealt_out(fit_rows).persist()
    vectors = None
    try:
        features = Pipeline(stages=feature_stages(spec)).fit(rows)
        vectors = features.transform(rows).select("features", spec.label).persist()
        return PipelineModel([*features.stages, forest(spec).fit(vectors)])
    finally:
        if vectors is not None:
            vectors.unpersist()
        rows.unpersist()


def holdout_metrics(model: PipelineModel, rows: DataFrame, spec: FeatureSpec = LEAD_SPEC) -> DataFrame:
    """AUC, accuracy, weighted and positive-class precision and recall on ``rows``,
    from one scoring pass (confusion counts and an exact AUC)."""
    scored = with_p_contact(model.transform(rows)).select(F.lit(1).alias("_g"), spec.label, "p_contact")
    return classifier_metrics(scored, ["_g"], "p_contact", spec.label)


def train(records: DataFrame, spec: FeatureSpec = LEAD_SPEC) -> tuple[PipelineModel, DataFrame, int]:
    """Fit on the fit split; return (model, one-row metrics, rows left out for negative visits)."""
    rows, left_out = training_rows(records)
    rows = rows.persist()
    fit_rows = rows.where("fit")
    validation = rows.where(~F.col("fit"))
    model = fit_model(fit_rows, spec)
    counts = rows.agg(F.count_if("fit").alias("n_fit"), F.count_if(~F.col("fit")).alias("n_validation"))
    m = holdout_metrics(model, validation, spec)
    metrics = with_totals(m, counts).select(*METRIC_COLUMNS)
    metrics = metrics.cache()
    metrics.count()
    rows.unpersist()
    return model, metrics, left_out.count()


def train_lead_model(spark: SparkSession, records: DataFrame, model_path: str, metrics_path: str,
                     spec: FeatureSpec = LEAD_SPEC) -> DataFrame:
    """Fit, evaluate, save the model (overwriting) and the metrics as a JSON table.
    Write errors propagate."""
    model, metrics, n_left_out = train(records, spec)
    save_model(model, model_path)
    save_metrics(metrics.withColumn("n_left_out_negative_visits", F.lit(n_left_out).cast("long")), metrics_path)
    return metrics


def main(argv: list[str] | None = None) -> None:
    from leadlens.session import build_session

    ap = argparse.ArgumentParser(description="Train the lead-scoring model")
    ap.add_argument("--records", required=True, help="Parquet path of the lead table")
    ap.add_argument("--model", required=True, help="where to save the fitted pipeline")
    ap.add_argument("--metrics", required=True, help="where to write the metrics JSON table")
    args = ap.parse_args(argv)
    spark = build_session("leadlens-train")
    metrics = train_lead_model(spark, spark.read.parquet(args.records), args.model, args.metrics)
    metrics.show(truncate=False)


if __name__ == "__main__":
    main()
