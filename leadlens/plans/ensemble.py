"""The lead forest together with boosted trees, as one saved model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.stats import classifier_metrics
from leadlens.operators import features as feat
from leadlens.plans.training import fit_pipeline, training_rows
from leadlens.session import scratch_path
from leadlens.sources import tables
from leadlens.sources.files import save_metrics, save_model
from leadlens.spec import LEAD_SPEC, FeatureSpec

MEMBERS = ("forest", "boosted")
SCORES = ("p_forest", "p_boosted", "p_ensemble")


def ensemble_pipeline(spec: FeatureSpec = LEAD_SPEC, rounds: int = 20, depth: int = 4) -> Pipeline:
    """The lead features, the forest and gradient-boosted trees; each member has its own output columns."""
    boosted = GBTClassifier(labelCol=spec.label, featuresCol="features", maxIter=rounds, maxDepth=depth, seed=spec.forest.seed)
    members = [m.setProbabilityCol(f"{name}_probability").setRawPredictionCol(f"{name}_raw").setPredictionCol(f"{name}_prediction")
               for name, m in zip(MEMBERS, (feat.forest(spec), boosted))]
    return Pipeline(stages=[*feat.feature_stages(spec), *members])


def ensemble_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with each member's probability of contact and ``p_ensemble``, their mean."""
    p = {f"p_{name}": F.element_at(vector_to_array(f"{name}_probability"), 2) for name in MEMBERS}
    return model.transform(rows).withColumns(p).withColumn("p_ensemble", (F.col("p_forest") + F.col("p_boosted")) / 2)


def ensemble_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit both members on the fit split and score the validation rows.

    Saves the ensemble as one model, and the AUC and accuracy of all three scores, under
    ``out_dir`` (``model`` and ``metrics``)."""
    out = out_dir or scratch_path(spark, "ensemble")
    rows, _ = training_rows(tables.lead_records(spark, tables_dir))
    rows = rows.persist()
    model = fit_pipeline(ensemble_pipeline(), rows.where("fit"))
    save_model(model, f"{out}/model")
    scored = ensemble_scores(model, rows.where(~F.col("fit"))).select("ProspectID", "LeadNumber", LEAD_SPEC.label, *SCORES).persist()
    long = scored.unpivot([LEAD_SPEC.label], list(SCORES), "model", "score")
    save_metrics(classifier_metrics(long, ["model"], "score", LEAD_SPEC.label).select("model", "n_leads", "auc", "accuracy"), f"{out}/metrics")
    rows.unpersist()
    return scored
