"""Building blocks over served scores and arrived leads.

Served scores can be delivered twice (same ``score_id``, identical rows), a model
can score one lead several times, and a lead can be delivered in several files.
These helpers settle each case once so that every report uses the same rules:

* a repeated ``score_id`` counts once;
* a model's score of a lead is its earliest (ties to the smaller ``score_id``);
* a lead's fields come from its first copy: the row from the earliest file by
  ``arrived_at``, then ``arrival_file``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.columns import p_contact

def distinct_scores(score_log: DataFrame) -> DataFrame:
    """One row per ``score_id`` (copies of a score are identical), with ``p_contact``."""
    return score_log.dropDuplicates(["score_id"]).withColumn("p_contact", p_contact("probability"))


def valid_scores(score_log: DataFrame) -> DataFrame:
    """Distinct scores that carry a probability, with ``score`` = P(contact)."""
    return (
        score_log.where(F.col("probability").isNotNull())
        .dropDuplicates(["score_id"])
        .withColumn("score", p_contact("probability"))
    )


def earliest_scores(score_log: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One score per (model_version, LeadNumber): the earliest, ties to the smaller score_id.

    Repeated deliveries of a score are identical, so they fall together here
    without a separate de-duplication shuffle.  Output: model_version,
    LeadNumber, ProspectID, score_id, scored_at, score and any ``extra`` columns.
    """
    carried = ["ProspectID", *extra]
    # Partitioned by LeadNumber alone, the result joins the lead tables (also keyed
    # by LeadNumber) without another shuffle; a model rarely scores a lead more than
    # twice, so little map-side combining is lost.
    best = (
        score_log.where(F.col("probability").isNotNull())
        .repartition("LeadNumber")
        .groupBy("model_version", "LeadNumber")
        .agg(F.min(F.struct(
            F.col("scored_at"), F.col("score_id"), p_contact("probability").alias("score"),
            *[F.col(c) for c in carried],
        )).alias("_s"))
    )
    return best.select(
        "model_version", "LeadNumber",
        *[F.col(f"_s.{c}").alias(c) for c in carried],
        F.col("_s.score_id").alias("score_id"),
        F.col("_s.scored_at").alias("scored_at"),
        F.col("_s.score").alias("score"),
    )


def first_copies(arrivals: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The first copy of each LeadNumber in ``arrivals``: the row from the earliest
    file by ``arrived_at``, then ``arrival_file``.  Copies within one file are
    identical, so the minimum over (arrived_at, arrival_file, row) is that row.

    ``columns`` limits what is carried (LeadNumber is always kept); default all.
    """
    cols = [c for c in (columns or arrivals.columns) if c not in ("LeadNumber", "arrived_at", "arrival_file")]
    best = arrivals.groupBy("LeadNumber").agg(
        F.min(F.struct(F.col("arrived_at"), F.col("arrival_file"), *[F.col(c) for c in cols])).alias("_f")
    )
    out = ["LeadNumber", F.col("_f.arrived_at").alias("arrived_at"), F.col("_f.arrival_file").alias("arrival_file")]
    out += [F.col(f"_f.{c}").alias(c) for c in cols]
    return best.select(*out)


def status_models(registry: DataFrame, status: str) -> DataFrame:
    """model_version (and registry fields) of the models with the given status."""
    return registry.where(F.col("status") == status)


def labelled_scores(score_log: DataFrame, arrivals: DataFrame, lead_columns: Sequence[str] = ()) -> DataFrame:
    """Earliest score per model and lead, joined to the lead's label from its first
    copy; unlabelled leads are left out."""
    leads = first_copies(arrivals, ["ContactedAgent", *lead_columns]).where(F.col("ContactedAgent").isNotNull())
    return earliest_scores(score_log).join(leads.drop("arrived_at", "arrival_file"), "LeadNumber", "inner")
