"""From CSV files to scores, and from scores to the monitoring reports."""

from __future__ import annotations

import datetime as dt

import pytest

from leadlens.operators.evaluation import evaluate_scores
from leadlens.operators.prepare import fill_categories
from leadlens.operators.ranking import top_leads
from leadlens.sources import tables
from support import normalise


@pytest.fixture(scope="module")
def exports(spark, sf0001, tmp_path_factory):
    """The stored export lines as one CSV file each."""
    folder = str(tmp_path_factory.mktemp("exports") / "csv")
    lines = tables.lead_export_lines(spark, sf0001).repartition("file_name").sortWithinPartitions("file_name", "line_no")
    lines.select("file_name", "line").write.partitionBy("file_name").text(folder)
    return folder


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_placeholders_count_as_null(spark):
    df = spark.createDataFrame([("Select", "Select", "Select"), (None, "select", None)], "City string, LeadStatusTag string, ReferralSource string")
    assert [tuple(r) for r in fill_categories(df, placeholders=("Select",)).collect()] == [(None, "No Status", "Unknown"), (None, "select", "Unknown")]
