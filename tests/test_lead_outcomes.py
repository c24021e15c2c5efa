"""Calibration, explanations and the ensemble: the laws that their results keep."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel

import support
from leadlens.functions.stats import exact_auc
from leadlens.plans import calibration, ensemble
from leadlens.sources import tables
from leadlens.spec import LEAD_SPEC

INPUTS = (*LEAD_SPEC.numeric, *LEAD_SPEC.categorical)


def isotonic(points: list[tuple[float, float, int]]) -> list[tuple[float, float]]:
    """Least-squares rising values by pooling neighbours that fall; ``points``: score, mean label, count."""
    blocks: list[list] = []
    for x, y, n in sorted(points):
        blocks.append([y, n, [x]])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            y2, n2, xs = blocks.pop()
            y1, n1, first = blocks.pop()
            blocks.append([(y1 * n1 + y2 * n2) / (n1 + n2), n1 + n2, first + xs])
    return [(x, y) for y, _, xs in blocks for x in xs]


def between(curve: list[tuple[float, float]], x: float) -> float:
    below, above = [p for p in curve if p[0] <= x], [p for p in curve if p[0] >= x]
    if not below or not above:
        return curve[0][1] if not below else curve[-1][1]
    (a, y), (b, z) = below[-1], above[0]
    return y if a == b else y + (z - y) * (x - a) / (b - a)


def test_calibrated_scores(spark, sf001):
    con = support.duck(sf001)
    labels = dict(con.sql("SELECT LeadNumber, ContactedAgent FROM lead_arrivals QUALIFY row_number() OVER (PARTITION BY LeadNumber "
                          "ORDER BY arrived_at, arrival_file) = 1").fetchall())
    scores = con.sql("SELECT DISTINCT score_id, model_version, LeadNumber, scored_at, probability[2] FROM score_log WHERE probability IS NOT NULL").fetchall()
    first = {}
    for score_id, model, lead, at, p in sorted(scores, key=lambda r: (r[3], r[0])):
        first.setdefault((model, lead), p)
    known = defaultdict(lambda: defaultdict(list))
    for (model, lead), p in first.items():
        if labels.get(lead) is not None:
            known[model][p].append(int(labels[lead] == 1))
    curves = {m: isotonic([(x, sum(ys) / len(ys), len(ys)) for x, ys in by.items()]) for m, by in known.items()}
    got = {r["score_id"]: r for r in calibration.calibrate_scores(spark, sf001).collect()}
    assert got.keys() == {s[0] for s in scores}
    for score_id, model, _, _, p in scores[::7]:
        r = got[score_id]
        assert (r["model_version"], r["p_contact"]) == (model, p)
        assert r["calibrated"] == (pytest.approx(between(curves[model], p)) if model in curves else None)


def test_scores_without_labels_have_no_curve(spark, tmp_path):
    scores = spark.createDataFrame([("m", 0.5), ("n", 0.1)], "model_version string, score double")
    known = spark.createDataFrame([("m", 0.2, 0), ("m", 0.4, 1)], "model_version string, score double, ContactedAgent long")
    curves = calibration.fit_curves(known, str(tmp_path))
    assert {tuple(r) for r in calibration.apply_curves(scores, curves).collect()} == {("m", 0.5, 1.0), ("n", 0.1, None)}
    assert calibration.apply_curves(scores, calibration.fit_curves(known.limit(0), str(tmp_path))).where("calibrated IS NULL").count() == 2


def test_ensemble(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    scored = ensemble.ensemble_model(spark, sf001, out)
    assert scored.columns == ["ProspectID", "LeadNumber", "ContactedAgent", "p_forest", "p_boosted", "p_ensemble"]
    for r in scored.collect():
        assert r["p_ensemble"] == pytest.approx((r["p_forest"] + r["p_boosted"]) / 2) and 0 <= r["p_forest"] <= 1 >= r["p_boosted"] >= 0
    metrics = {r["model"]: r for r in spark.read.json(f"{out}/metrics").collect()}
    for name in ensemble.SCORES:
        auc = exact_auc(scored.selectExpr("1 AS g", name, "ContactedAgent"), ["g"], name, "ContactedAgent").first()["auc"]
        assert metrics[name]["auc"] == pytest.approx(auc) and auc > 0.75
    arrivals = tables.lead_arrivals(spark, sf001).where("TotalVisits IS NULL OR TotalVisits >= 0").drop("ContactedAgent").limit(50)
    assert ensemble.ensemble_scores(PipelineModel.load(f"{out}/model"), arrivals).where("p_ensemble BETWEEN 0 AND 1").count() == 50
