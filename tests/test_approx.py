"""Approximate reports against exact answers computed in DuckDB over the same tables."""

from __future__ import annotations

import support
from leadlens.plans import reports


def test_percentiles_within_rank_error(spark, sf001):
    con = support.duck(sf001)
    got = {r["model_version"]: r for r in reports.approx_score_percentiles(spark, sf001).collect()}
    scores = con.sql("SELECT DISTINCT score_id, model_version, probability[2] AS s FROM score_log "
                     "WHERE probability IS NOT NULL").fetchall()
    for model, row in got.items():
        vals = [s for _, m, s in scores if m == model]
        n = len(vals)
        assert row["n"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[name]
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_distinct_prospects_within_five_percent(spark, sf001):
    con = support.duck(sf001)
    exact = dict(con.sql("SELECT CAST(EventTime AS DATE), count(DISTINCT ProspectID) FROM lead_arrivals GROUP BY 1")
                 .fetchall())
    rows = dict(con.sql("SELECT CAST(EventTime AS DATE), count(*) FROM lead_arrivals GROUP BY 1").fetchall())
    for r in reports.approx_distinct_prospects_daily(spark, sf001).collect():
        assert r["n_rows"] == rows[r["day"]]
        assert abs(r["approx_prospects"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_binned_auc_within_half_percent(spark, sf001):
    exact = {r["model_version"]: r["auc"] for r in reports.evaluate_scores(spark, sf001).collect()}
    champion = support.duck(sf001).sql("SELECT model_version FROM model_registry WHERE status = 'champion'") \
        .fetchall()[0][0]
    r = reports.approx_auc_binned(spark, sf001).first()
    assert abs(r["auc_approx"] - exact[champion]) / exact[champion] <= 0.005
