"""Why a lead got its score: what each model input adds to it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.served import first_copies
from leadlens.plans.scoring import ensure_model, split_negative_visits
from leadlens.plans.training import with_p_contact
from leadlens.sources import tables
from leadlens.sources.files import load_model
from leadlens.spec import LEAD_SPEC, MODEL_COLUMNS, FeatureSpec


def input_effects(model: PipelineModel, leads: DataFrame, spec: FeatureSpec = LEAD_SPEC) -> DataFrame:
    """Per lead its probability of contact, ``effect_<input>`` (how much lower it is without that
    input) and ``main_input``, the one with the largest effect (ties to the first by name).

    Each lead is scored once as it is and once for every input left out."""
    inputs = (*spec.numeric, *spec.categorical)
    keys = [spec.lead_key, spec.identifier]
    left_out = F.explode(F.array(F.lit(""), *map(F.lit, inputs))).alias("without")
    cases = leads.select(*keys, *inputs, left_out).select(
        *keys, "without", *[F.when(F.col("without") != c, F.col(c)).alias(c) for c in inputs])
    scored = with_p_contact(model.transform(cases)).select(*keys, "without", "p_contact")
    case = lambda c: F.max(F.when(F.col("without") == c, F.col("p_contact")))
    wide = scored.groupBy(*keys).agg(case("").alias("p_contact"), *[case(c).alias(f"p_{c}") for c in inputs])
    effects = wide.select(*keys, "p_contact", *[(F.col("p_contact") - F.col(f"p_{c}")).alias(f"effect_{c}") for c in inputs])
    largest = F.array_min(F.array(*[F.struct((0.0 - F.col(f"effect_{c}")).alias("falling"), F.lit(c).alias("name")) for c in inputs]))
    return effects.withColumn("main_input", largest["name"])


def explain_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """What each input adds to the score of every arrived lead (its first-delivered copy)."""
    leads, _ = split_negative_visits(first_copies(tables.lead_arrivals(spark, tables_dir), MODEL_COLUMNS))
    return input_effects(load_model(ensure_model(spark, tables_dir, model_path)), leads)
