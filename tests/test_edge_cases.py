"""Parsing, feature and split edge cases on small rows built here."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import types as T

from leadlens.functions.columns import hash_prefix, priority
from leadlens.operators import features as feat
from leadlens.operators import profile
from leadlens.sources.files import read_csv, write_csv, write_shards
from leadlens.spec import LEAD_SPEC, MODEL_SCHEMA, RAW_COLUMN_NAMES


def lines_df(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def _lead_line(**over):
    vals = {c: "" for c in RAW_COLUMN_NAMES}
    vals.update({"ProspectID": "p-1", "LeadNumber": "7", "ContactedAgent": "1", "TotalVisits": "3"})
    vals.update(over)
    return ",".join(vals[c] for c in RAW_COLUMN_NAMES)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up values exercising quoting, blanks, empty strings and nulls
    awkward = ['a,b', 'say "hi"', '  padded  ', '', None, 'Maréchal-sur-Lisse', 'x' * 5000, 'line\nbreak']
    rows = [(1, 2, 3, 1.5, v, v, v, v, v, v, v, f"p{i}", i) for i, v in enumerate(awkward)]
    df = spark.createDataFrame(rows, MODEL_SCHEMA)
    target = str(tmp_path / "out")
    write_csv(df, target)
    back = read_csv(spark, target, MODEL_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(Exception):
        write_csv(df, target)


def test_shards_are_bounded(spark, tmp_path):
    target = str(tmp_path / "shards")
    write_shards(spark.range(5), target, 100)
    import pyarrow.parquet as pq

    files = [os.path.join(target, f) for f in os.listdir(target) if f.endswith(".parquet")]
    assert len(files) <= 100
    assert sum(1 for f in files if pq.read_metadata(f).num_rows > 0) == 5


def test_numeric_summary_small(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "TotalVisits long")
    r = profile.numeric_summary(df, ["TotalVisits"]).first()
    assert r["n"] == 3 and r["mean"] == pytest.approx(1.666667, abs=1e-6)
    assert r["stddev"] == pytest.approx(0.577350, abs=1e-6)


def test_null_counts_empty_table_is_zero(spark):
    df = spark.createDataFrame([], "a long, b string")
    assert {r["column_name"]: r["n_null"] for r in profile.null_counts(df).collect()} == {"a": 0, "b": 0}


def test_imputer_truncates_long_mean(spark):
    spec = LEAD_SPEC
    rows = [(1, 10, 1.0), (2, 10, float("nan")), (2, 10, None), (None, 10, 4.0)]
    df = spark.createDataFrame(rows, "TotalVisits long, TotalBrowsingTime long, AvgListingsViewedPerSession double")
    model = feat.fit_imputer(df, spec)
    out = model.transform(df).collect()
    assert out[3]["TotalVisits"] == 1
    assert out[1]["AvgListingsViewedPerSession"] == pytest.approx(2.5)
    assert out[2]["AvgListingsViewedPerSession"] == pytest.approx(2.5)


def test_imputer_fails_clearly_without_values(spark):
    df = spark.createDataFrame([(None, 1, 1.0)], "TotalVisits long, TotalBrowsingTime long, AvgListingsViewedPerSession double")
    with pytest.raises(ValueError, match="TotalVisits"):
        feat.fit_imputer(df)


def test_bucketizer_edges_and_negative(spark):
    b = Bucketizer(splits=[0.0, 5.0, float("inf")], inputCol="x", outputCol="b")
    df = spark.createDataFrame([(0.0,), (5.0,), (float("inf"),), (None,)], "x double")
    assert [r["b"] for r in b.transform(df).collect()] == [0.0, 1.0, 1.0, None]
    with pytest.raises(Exception):
        b.transform(spark.createDataFrame([(-1.0,)], "x double")).collect()


def test_visit_buckets_flag_negative_instead_of_failing(spark):
    fit = spark.createDataFrame([("a", 1, 4, 10, 1.0), ("b", 2, None, 10, 1.0)],
                                "ProspectID string, LeadNumber long, TotalVisits long, TotalBrowsingTime long, "
                                "AvgListingsViewedPerSession double")
    rows = fit.union(spark.createDataFrame([("c", 3, -1, 10, 1.0)], fit.schema))
    out = {r["LeadNumber"]: r for r in feat.visit_buckets(rows, feat.fit_imputer(fit)).collect()}
    assert (out[2]["TotalVisits"], out[2]["bucket"], out[2]["valid"]) == (4, 0.0, True)
    assert (out[3]["bucket"], out[3]["valid"]) == (None, False)


def test_indexer_order_and_unseen(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (None,), (None,)], "v string")
    model = StringIndexer(inputCol="v", outputCol="i", handleInvalid="keep", stringOrderType="frequencyDesc").fit(fit)
    assert model.labels == ["c", "a", "b"]
    test = spark.createDataFrame([("c",), ("a",), ("b",), (None,), ("zzz",)], "v string")
    idx = [r["i"] for r in model.transform(test).collect()]
    assert idx == [0.0, 1.0, 2.0, 3.0, 3.0]
    enc = OneHotEncoder(inputCol="i", outputCol="o").fit(model.transform(fit))
    vecs = [r["o"] for r in enc.transform(model.transform(test)).collect()]
    assert all(v.size == 3 for v in vecs) and vecs[3].numNonzeros() == 0


def test_assembler_rejects_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    with pytest.raises(Exception):
        VectorAssembler(inputCols=["a", "b"], outputCol="f").transform(df).collect()


def test_priority_boundary(spark):
    df = spark.createDataFrame([(0.7,), (0.70001,), (None,)], "s double")
    assert [r["t"] for r in df.select(priority("s").alias("t")).collect()] == ["regular", "high", None]


def test_hash_prefix(spark):
    r = spark.createDataFrame([("x",)], "k string").select(hash_prefix("42", "k").alias("h")).first()
    import hashlib
    assert r["h"] == hashlib.md5(b"42:x").hexdigest()[:8]


def test_one_hot_slots_width(spark):
    fit = spark.createDataFrame([(c, "x", "y", "z", "w", "v", "p", 1) for c in ["a", "a", "b"]],
                                "LeadCaptureChannel string, ReferralSource string, LastAction string, City string, "
                                "Country string, LeadStatusTag string, ProspectID string, LeadNumber long")
    model = feat.fit_indexer(fit)
    test = fit.union(spark.createDataFrame([("new", None, "y", "z", "w", "v", "q", 2)], fit.schema))
    out = {(r["LeadNumber"], r["column_name"]): r for r in feat.one_hot_slots(test, model).collect()}
    assert out[(2, "LeadCaptureChannel")]["width"] == 2 and out[(2, "LeadCaptureChannel")]["slot"] is None
    assert out[(2, "ReferralSource")]["slot"] is None
    assert out[(1, "LeadCaptureChannel")]["slot"] in (0, 1)


def test_text_like_the_null_mark_survives_csv(spark, tmp_path):
    from leadlens.sources.files import read_csv, write_csv

    rows = [("\\N", 1), (None, 2), ("", 3), ("\\\\N", 4), ("N", 5)]
    df = spark.createDataFrame(rows, "a string, n int")
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), df.schema).collect()), key=lambda r: r[1]) == rows


def test_profile_of_an_empty_table(spark):
    from leadlens.operators.profile import column_profile

    rows = column_profile(spark.createDataFrame([], "a string, b int")).collect()
    assert sorted((r["column_name"], r["n_rows"], r["top_value"]) for r in rows) == [("a", 0, None), ("b", 0, None)]


def test_drift_tells_null_from_the_text_null(spark):
    from leadlens.operators.monitoring import binned_features
    from leadlens.spec import ARRIVAL_SCHEMA

    row = lambda city: tuple(city if f.name == "City" else None for f in ARRIVAL_SCHEMA.fields)
    bins = binned_features(spark.createDataFrame([row("null"), row(None)], ARRIVAL_SCHEMA)).where("feature = 'City'")
    assert {r["bin"] for r in bins.collect()} == {"null", None}
