"""The monthly retraining cycle: train, gate, watch for a day, keep or roll back.

Each run leaves a record, its model and any alert in one folder.  A run finds the live
model there, so it can start alone, and a repeated run replaces its own record.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.stats import exact_auc
from leadlens.plans.modeling import gate_leads, gate_window
from leadlens.plans.training import fit_model, with_p_contact
from leadlens.session import scratch_path
from leadlens.sources import tables
from leadlens.sources.files import exists, load_model, save_model, write_table
from leadlens.spec import LEAD_SPEC, PRIORITY_THRESHOLD

log = logging.getLogger(__name__)

RUN_HOUR = 2  # UTC, on the first of each month
RUN_SCHEMA = ("run_at timestamp, n_fit long, n_holdout long, holdout_auc double, new_rate double, live_rate double, "
              "decision string, live_since timestamp")


def live_model(spark: SparkSession, out_dir: str, before: datetime) -> datetime | None:
    """The run whose model was live just before ``before``; None if no model was."""
    if not exists(spark, f"{out_dir}/runs"):
        return None
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{out_dir}/runs").where(F.col("run_at") < F.lit(before))
    found = runs.agg(F.max(F.when(F.col("decision") == "promoted", F.unix_seconds("run_at")))).first()[0]
    return None if found is None else datetime.fromtimestamp(found, timezone.utc)


def _folder(out_dir: str, kind: str, run_at: datetime) -> str:
    return f"{out_dir}/{kind}/at={run_at:%Y-%m-%dT%H}"


def high_priority_rate(model: PipelineModel, leads: DataFrame, threshold: float = PRIORITY_THRESHOLD) -> float | None:
    """The contact rate of the leads that the model scores above ``threshold``; None if it does so for none."""
    called = with_p_contact(model.transform(leads)).where(F.col("p_contact") > threshold)
    return called.agg(F.avg((F.col(LEAD_SPEC.label) == 1).cast("double"))).first()[0]


def holdout_auc(rows: DataFrame) -> tuple[PipelineModel | None, float | None, int, int]:
    """(model, its AUC on the holdout, fit rows, holdout rows); no model unless both sides have both classes."""
    contacted = F.col(LEAD_SPEC.label) == 1
    sides = {r["holdout"]: r for r in rows.groupBy("holdout").agg(F.count(F.lit(1)).alias("n"), F.count_if(contacted).alias("pos")).collect()}
    n_fit, n_holdout = (sides[side]["n"] if side in sides else 0 for side in (False, True))
    if len(sides) < 2 or not all(0 < r["pos"] < r["n"] for r in sides.values()):
        return None, None, n_fit, n_holdout
    model = fit_model(rows.where(~F.col("holdout")))
    scored = with_p_contact(model.transform(rows.where("holdout"))).withColumn("_g", F.lit(1))
    return model, exact_auc(scored, ["_g"], "p_contact", LEAD_SPEC.label).first()["auc"], n_fit, n_holdout


def retrain(spark: SparkSession, arrivals: DataFrame, run_at: datetime, out_dir: str, days: int = 30, threshold: float = 0.85) -> Row:
    """One run: learn from the last ``days`` days, and go live if the holdout AUC exceeds
    ``threshold`` and the day after shows no lower contact rate than the live model's."""
    return _retrain(spark, gate_leads(arrivals), run_at, out_dir, days, threshold)


def _retrain(spark: SparkSession, leads: DataFrame, run_at: datetime, out_dir: str, days: int = 30, threshold: float = 0.85) -> Row:
    live = live_model(spark, out_dir, run_at)
    rows = gate_window(leads, run_at, days).persist()
    model, auc, n_fit, n_holdout = holdout_auc(rows)
    rows.unpersist()
    new_rate = live_rate = None
    decision = "rejected"
    if auc is not None and auc > threshold:
        watched = gate_window(leads, run_at + timedelta(days=1), 1).persist()
        new_rate = high_priority_rate(model, watched)
        live_rate = high_priority_rate(load_model(_folder(out_dir, "models", live)), watched) if live else None
        watched.unpersist()
        decision = "rolled_back" if None not in (new_rate, live_rate) and new_rate < live_rate else "promoted"
    if decision == "promoted":
        save_model(model, _folder(out_dir, "models", run_at))
        live = run_at
    result = spark.createDataFrame([(run_at, n_fit, n_holdout, auc, new_rate, live_rate, decision, live)], RUN_SCHEMA)
    if decision != "promoted":
        message = f"retraining of {run_at:%Y-%m-%d} {decision}: holdout AUC {auc}, contact rate {new_rate} against {live_rate}; live model kept"
        log.warning(message)
        result.select("run_at", F.lit(message).alias("alert")).write.mode("overwrite").parquet(_folder(out_dir, "alerts", run_at))
    result.write.mode("overwrite").parquet(_folder(out_dir, "runs", run_at))
    return result.first()


def run_times(arrivals: DataFrame, days: int = 30) -> list[datetime]:
    """The monthly runs whose window holds usable leads (labelled, with a valid visit count), and before whose window there are some."""
    return _run_times(gate_leads(arrivals), days)


def _run_times(leads: DataFrame, days: int = 30) -> list[datetime]:
    first, last = leads.agg(F.min(F.unix_seconds("EventTime")), F.max(F.unix_seconds("EventTime"))).first()
    if first is None:
        return []
    first, last = (datetime.fromtimestamp(s, timezone.utc) for s in (first, last))
    run, found = first.replace(day=1, hour=RUN_HOUR, minute=0, second=0, microsecond=0), []
    while run <= last + timedelta(days=days):
        if first < run - timedelta(days=days) and not gate_window(leads, run, days).isEmpty():
            found.append(run)
        run = (run + timedelta(days=32)).replace(day=1)
    return found


def automated_retraining(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every monthly run that the arrived leads allow, in order, with its figures and decision.

    The leads' first copies are worked out once and stored; each run reads its own days of them."""
    out, stored = out_dir or scratch_path(spark, "retraining"), scratch_path(spark, "usable-leads")
    write_table(gate_leads(tables.lead_arrivals(spark, tables_dir)), stored)
    leads = spark.read.parquet(stored)
    for run_at in _run_times(leads):
        _retrain(spark, leads, run_at, out)
    if not exists(spark, f"{out}/runs"):
        return spark.createDataFrame([], RUN_SCHEMA)
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{out}/runs")
    return runs.drop("at")
