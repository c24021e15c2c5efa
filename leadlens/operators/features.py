"""Feature pipeline: mean imputation, visit buckets, frequency-ordered category
indexes, one-hot blocks and the assembled vector, all as stock MLlib stages.

The stages are fitted on the fit split only.  The helpers below expose each
step's output as a plain DataFrame (scalars and arrays, no vectors) so that it
can be checked, stored or compared outside Spark.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, Imputer, ImputerModel, OneHotEncoder, StringIndexer, StringIndexerModel, \
    VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.spec import LEAD_SPEC, FeatureSpec


def index_col(c: str) -> str:
    return f"{c}_index"


def onehot_col(c: str) -> str:
    return f"{c}_ohe"


def imputer(spec: FeatureSpec = LEAD_SPEC) -> Imputer:
    # Output keeps the input type, so long columns get the mean truncated toward zero.
    return Imputer(strategy="mean", inputCols=list(spec.numeric), outputCols=list(spec.numeric))


def bucketizer(spec: FeatureSpec = LEAD_SPEC) -> Bucketizer:
    return Bucketizer(splits=list(spec.bucket_edges), inputCol=spec.bucketed, outputCol=spec.bucket_column)


def indexer(spec: FeatureSpec = LEAD_SPEC) -> StringIndexer:
    # One multi-column indexer: one pass over the data for all vocabularies.
    # frequencyDesc orders by falling count, ties by value; null and unseen get index k.
    return StringIndexer(
        inputCols=list(spec.categorical), outputCols=[index_col(c) for c in spec.categorical],
        handleInvalid="keep", stringOrderType="frequencyDesc",
    )


def encoder(spec: FeatureSpec = LEAD_SPEC) -> OneHotEncoder:
    # dropLast drops the extra null/unseen index, so that value encodes as all zeros.
    return OneHotEncoder(
        inputCols=[index_col(c) for c in spec.categorical], outputCols=[onehot_col(c) for c in spec.categorical],
        dropLast=True,
    )


def assembler(spec: FeatureSpec = LEAD_SPEC) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(spec.dense_inputs) + [onehot_col(c) for c in spec.categorical], outputCol="features")


def forest(spec: FeatureSpec = LEAD_SPEC) -> RandomForestClassifier:
    p = spec.forest
    return RandomForestClassifier(
        labelCol=spec.label, featuresCol="features", numTrees=p.num_trees, maxDepth=p.max_depth,
        maxBins=p.max_bins, impurity=p.impurity, seed=p.seed, featureSubsetStrategy=p.feature_subset,
    )


def feature_stages(spec: FeatureSpec = LEAD_SPEC) -> list:
    return [imputer(spec), bucketizer(spec), indexer(spec), encoder(spec), assembler(spec)]


def fit_imputer(fit_rows: DataFrame, spec: FeatureSpec = LEAD_SPEC) -> ImputerModel:
    """Means of the numeric columns over fit rows; fails clearly when a column has no value."""
    counts = fit_rows.agg(*[F.count(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in spec.numeric])
    empty = [c for c, n in counts.first().asDict().items() if n == 0]
    if empty:
        raise ValueError(f"cannot impute {', '.join(empty)}: no non-null, non-NaN value in the fit rows")
    return imputer(spec).fit(fit_rows)


def fit_indexer(fit_rows: DataFrame, spec: FeatureSpec = LEAD_SPEC) -> StringIndexerModel:
    return indexer(spec).fit(fit_rows)


def vocabularies(model: StringIndexerModel | PipelineModel, spec: FeatureSpec = LEAD_SPEC) -> dict[str, list[str]]:
    """Column -> vocabulary in index order, read from a fitted indexer or pipeline."""
    if isinstance(model, PipelineModel):
        model = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    return dict(zip(spec.categorical, model.labelsArray))


def imputed(rows: DataFrame, model: ImputerModel, spec: FeatureSpec = LEAD_SPEC) -> DataFrame:
    return model.transform(rows).select(spec.identifier, spec.lead_key, *spec.numeric)


def visit_buckets(rows: DataFrame, model: ImputerModel, spec: FeatureSpec = LEAD_SPEC) -> DataFrame:
    """Imputed visits and their bucket; a negative count gets a null bucket and
    ``valid = false`` instead of stopping the job."""
    filled = model.transform(rows)
    ok = F.col(spec.bucketed) >= 0
    staged = filled.withColumn("_v", F.when(ok, F.col(spec.bucketed)).cast("double"))
    bucketed = Bucketizer(splits=list(spec.bucket_edges), inputCol="_v", outputCol="bucket",
                          handleInvalid="keep").transform(staged)
    return bucketed.select(
        spec.identifier, spec.lead_key, spec.bucketed,
        F.when(ok, F.col("bucket")).alias("bucket"),
        F.coalesce(ok, F.lit(False)).alias("valid"),
    )


def string_index_table(fit_rows: DataFrame, spec: FeatureSpec = LEAD_SPEC) -> DataFrame:
    """Vocabulary rows (column_name, value, n_fit, idx) computed with DataFrame
    aggregations: counts per value, ranked by falling count then value."""
    long = fit_rows.unpivot([], list(spec.categorical), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_fit"))
    # One row per distinct value: the ranking window is as small as the vocabularies.
    w = Window.partitionBy("column_name").orderBy(F.col("n_fit").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def one_hot_slots(rows: DataFrame, model: StringIndexerModel, spec: FeatureSpec = LEAD_SPEC) -> DataFrame:
    """Per row and category column: the vocabulary width and the row's indicator
    slot, null when the value is null or unseen (an all-zero block)."""
    vocab = vocabularies(model, spec)
    indexed = model.transform(rows)
    parts = ", ".join(
        f"'{c}', CAST({len(vocab[c])} AS INT), "
        f"CASE WHEN `{index_col(c)}` < {len(vocab[c])} THEN CAST(`{index_col(c)}` AS INT) END"
        for c in spec.categorical
    )
    return indexed.selectExpr(
        spec.identifier, spec.lead_key, f"stack({len(spec.categorical)}, {parts}) AS (column_name, width, slot)")


def feature_vectors(rows: DataFrame, feature_model: PipelineModel, spec: FeatureSpec = LEAD_SPEC) -> DataFrame:
    """Each row's assembled features as a dense array of doubles."""
    return feature_model.transform(rows).select(
        spec.identifier, spec.lead_key, vector_to_array("features").alias("features"))


def slot_sources(feature_model: PipelineModel, spec: FeatureSpec = LEAD_SPEC) -> list[str]:
    """The model input that each vector slot comes from, in slot order."""
    vocab = vocabularies(feature_model, spec)
    return list(spec.dense_inputs) + [c for c in spec.categorical for _ in vocab[c]]
