"""Invariants of the trained lead model, its saved form and batch against stream scoring."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ImputerModel, StringIndexerModel
from pyspark.sql import functions as F

from leadlens.operators import features as feat
from leadlens.operators.monitoring import data_quality
from leadlens.operators.prepare import is_fit, is_training, modelling_rows
from leadlens.plans import training
from leadlens.plans.training import dealt_out, train_lead_model
from leadlens.sources import tables


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    out = tmp_path_factory.mktemp("model")
    metrics = train_lead_model(spark, tables.lead_records(spark, sf001), str(out / "model"), str(out / "metrics"))
    return metrics.first(), str(out / "model"), str(out / "metrics")


def test_metrics_are_sane(trained):
    m, _, _ = trained
    for k in ("auc", "accuracy", "weighted_precision", "weighted_recall", "positive_precision", "positive_recall"):
        assert 0.0 <= m[k] <= 1.0
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])
    assert m["n_validation"] >= 500 and m["auc"] >= 0.75


def test_training_rows_come_in_even_parts(spark, sf001):
    """However few files the table has, and in the same order whatever order it is stored in."""
    rows = tables.lead_records(spark, sf001).select("LeadNumber").distinct()
    parts = [dealt_out(r, per_task=100).rdd.glom().map(lambda part: [r[0] for r in part]).collect()
             for r in (rows.coalesce(1), rows.orderBy(F.desc("LeadNumber")))]
    assert parts[0] == parts[1] and max(map(len, parts[0])) < 200


def test_counts_match_split(spark, sf001, trained):
    m, _, _ = trained
    rows = modelling_rows(tables.lead_records(spark, sf001)).where(is_training())
    assert m["n_fit"] == rows.where(is_fit()).count()
    assert m["n_validation"] == rows.where(~is_fit()).count()


def test_metrics_table_written(spark, trained):
    _, _, metrics_path = trained
    row = spark.read.json(metrics_path).first()
    assert row["n_validation"] == trained[0]["n_validation"]
    assert "n_left_out_negative_visits" in row.asDict()


def test_statistics_come_from_fit_rows_only(spark, sf001, trained):
    _, model_path, _ = trained
    model = PipelineModel.load(model_path)
    fit = modelling_rows(tables.lead_records(spark, sf001)).where(is_training() & is_fit())
    imp = next(s for s in model.stages if isinstance(s, ImputerModel))
    means = fit.agg(*[F.avg(c).alias(c) for c in ("TotalVisits", "TotalBrowsingTime",
                                                   "AvgListingsViewedPerSession")]).first()
    surrogate = imp.surrogateDF.first()
    for c in means.asDict():
        assert surrogate[c] == pytest.approx(means[c])
    idx = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    vocab = feat.string_index_table(fit).collect()
    for col, labels in zip(feat.LEAD_SPEC.categorical, idx.labelsArray):
        expect = [r["value"] for r in sorted((r for r in vocab if r["column_name"] == col), key=lambda r: r["idx"])]
        assert list(labels) == expect


def _stage(spark, arrivals, landing):
    """Land each arrival file as its own file, oldest first by modification time."""
    arrivals.repartition("arrival_file").write.partitionBy("arrival_file").parquet(landing)
    order = [r["arrival_file"] for r in arrivals.groupBy("arrival_file").agg(F.min("arrived_at").alias("t"))
             .orderBy("t", "arrival_file").collect()]
    for i, name in enumerate(order):
        d = os.path.join(landing, f"arrival_file={name}")
        for f in os.listdir(d):
            os.utime(os.path.join(d, f), (1_700_000_000 + 10 * i,) * 2)
    return order


def test_forest_learns_from_kept_vectors(spark, sf0001, monkeypatch):
    """The forest reads its rows several times; their vectors aren't made anew each time."""
    kept, make = [], training.forest

    class Watched:
        def __init__(self, spec):
            self.forest = make(spec)

        def fit(self, rows):
            kept.append(rows.is_cached)
            return self.forest.fit(rows)

    monkeypatch.setattr(training, "forest", Watched)
    rows = modelling_rows(tables.lead_records(spark, sf0001))
    assert "probability" in training.fit_model(rows).transform(rows).columns and kept == [True]
