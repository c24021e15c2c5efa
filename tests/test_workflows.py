"""Blue-green deployment decision and the exploration workflow, end to end on sf0.001."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.operators.prepare import labelled, valid_visits
from leadlens.plans import deploy, notebook
from leadlens.sources import tables


def test_blue_green_decision_is_consistent(spark, sf0001, tmp_path):
    rows = {r["role"]: r for r in deploy.blue_green_deploy(spark, sf0001, out_dir=str(tmp_path)).collect()}
    assert set(rows) == {"blue", "green"}
    decision = {r["decision"] for r in rows.values()}
    assert len(decision) == 1
    if decision == {"rollback"}:
        assert (rows["blue"]["status_after"], rows["green"]["status_after"]) == ("champion", "retired")
    else:
        assert (rows["blue"]["status_after"], rows["green"]["status_after"]) == ("retired", "champion")
    registry = spark.read.parquet(str(tmp_path / "registry"))
    assert registry.where(F.col("status") == "champion").count() == 1
    assert registry.count() == tables.model_registry(spark, sf0001).count()


def test_promotion_needs_evidence(spark, sf001):
    """Without outcomes, or with scores that don't rank leads well enough, the champion stays."""
    arrivals, registry, scores = (tables.read_table(spark, sf001, t) for t in ("lead_arrivals", "model_registry", "score_log"))
    unknown = arrivals.withColumn("ContactedAgent", F.lit(None).cast("long"))
    for rows, min_auc in ((unknown, 0.0), (arrivals, 1.01)):
        decided = deploy.deployment_decision(rows, registry, scores, min_auc=min_auc).collect()
        assert {(r["role"], r["decision"], r["status_after"]) for r in decided} == {("blue", "rollback", "champion"), ("green", "rollback", "retired")}


def test_exploration_workflow_agrees_with_itself(spark, sf0001, tmp_path):
    r = notebook.notebook_prototype_run(spark, sf0001, out_dir=str(tmp_path)).first()
    records = tables.lead_records(spark, sf0001)
    usable = labelled(records).where(valid_visits(records)).count()
    assert r["n_rows"] == records.count()
    assert r["n_train"] + r["n_test"] == usable
    assert r["n_streamed"] == r["n_test"]
    assert abs(r["hand_accuracy"] - r["streamed_accuracy"]) < 1e-12
    assert spark.sql("SELECT count(*) AS n FROM scored_leads").first()["n"] == r["n_test"]
