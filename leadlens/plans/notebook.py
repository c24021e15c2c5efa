"""The exploration workflow end to end, as one job.

Profile the lead table, apply the exploration cleaning, split without a seed,
train on the cleaned columns, compute accuracy by hand from counts, export the
held-out part as CSV, then stream that export through the model into a table
and query it with SQL.  The same cleaning is applied before training and before
scoring.  The scored table is a durable file sink by default (a view named
``scored_leads`` is registered over it); ``sink="memory"`` keeps it in the
driver for interactive use on small data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.operators.prepare import CLEANING_DROPS, clean_lead_table, labelled, valid_visits
from leadlens.operators.profile import class_balance, null_counts, with_totals
from leadlens.plans.training import fit_model, with_p_contact
from leadlens.session import scratch_path
from leadlens.sources import tables
from leadlens.sources.files import CSV_FORMAT, CSV_READ_OPTIONS, write_csv
from leadlens.spec import LEAD_SPEC, MODEL_SCHEMA


def notebook_prototype_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           sink: str = "parquet", view: str = "scored_leads") -> DataFrame:
    out = out_dir or scratch_path(spark, "notebook")
    records = tables.lead_records(spark, tables_dir)
    balance = class_balance(records).where(F.col("label") == 1).select("share").first()
    nulls = null_counts(records).agg(F.sum("n_null").alias("n")).first()["n"]

    spec = LEAD_SPEC.without(*CLEANING_DROPS)
    cleaned = clean_lead_table(labelled(records)).where(valid_visits(records))
    train, test = cleaned.randomSplit([0.7, 0.3])
    train, test = train.cache(), test.cache()
    model = fit_model(train, spec)
    scored = model.transform(test)
    hand = scored.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("prediction") == F.col("ContactedAgent")).alias("correct")).first()
    accuracy = hand["correct"] / hand["n"] if hand["n"] else None

    export = f"{out}/test_csv"
    write_csv(test, export)
    stream_schema = T.StructType([f for f in MODEL_SCHEMA.fields if f.name in test.columns])
    rows = spark.readStream.format(CSV_FORMAT).schema(stream_schema).options(**CSV_READ_OPTIONS).load(export)
    live = with_p_contact(model.transform(clean_lead_table(rows, drops=CLEANING_DROPS))).select(
        "ProspectID", "ContactedAgent", "prediction", "p_contact")
    if sink == "memory":
        q = live.writeStream.format("memory").queryName(view).outputMode("append") \
            .trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = live.writeStream.format("parquet").option("path", f"{out}/scored") \
            .option("checkpointLocation", f"{out}/_checkpoints/scored").trigger(availableNow=True).start()
        q.awaitTermination()
        spark.read.parquet(f"{out}/scored").createOrReplaceTempView(view)
    summary = spark.sql(
        f"SELECT count(*) AS n_streamed, count_if(p_contact > 0.7) AS n_high, "
        f"avg(CAST(prediction = ContactedAgent AS DOUBLE)) AS streamed_accuracy FROM {view}")
    info = spark.createDataFrame(
        [(records.count(), train.count(), test.count(), float(balance["share"]) if balance else None,
          int(nulls or 0), float(accuracy) if accuracy is not None else None)],
        "n_rows long, n_train long, n_test long, contact_share double, n_null_cells long, hand_accuracy double")
    train.unpersist()
    test.unpersist()
    return with_totals(info, summary)
