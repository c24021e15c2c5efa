"""Column roles, schemas and model settings of the lead-scoring data.

The raw lead export has 37 columns bound by position; the modelling table keeps
13 of them.  A ``FeatureSpec`` names what the model reads so that the same
description drives training, scoring and monitoring.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# The 37 columns of the raw lead export, in file order, with their types.
RAW_LEAD_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("ProspectID", T.StringType()),
    ("LeadNumber", T.LongType()),
    ("LeadCaptureChannel", T.StringType()),
    ("ReferralSource", T.StringType()),
    ("OptOutEmail", T.StringType()),
    ("OptOutCall", T.StringType()),
    ("ContactedAgent", T.LongType()),
    ("TotalVisits", T.LongType()),
    ("TotalBrowsingTime", T.LongType()),
    ("AvgListingsViewedPerSession", T.DoubleType()),
    ("LastAction", T.StringType()),
    ("Country", T.StringType()),
    ("Specialization", T.StringType()),
    ("How_did_you_hear_about_us", T.StringType()),
    ("What_is_your_current_occupation", T.StringType()),
    ("What_matters_most_to_you_in_choosing_this_house", T.StringType()),
    ("Search", T.StringType()),
    ("Magazine", T.StringType()),
    ("Newspaper_Article", T.StringType()),
    ("Site_Forums", T.StringType()),
    ("Newspaper", T.StringType()),
    ("Digital_Advertisement", T.StringType()),
    ("Through_Recommendations", T.StringType()),
    ("Receive_More_Updates_About_Our_Houses", T.StringType()),
    ("LeadStatusTag", T.StringType()),
    ("LeadQuality", T.StringType()),
    ("Update_me_on_Site_Content", T.StringType()),
    ("Get_updates_on_DM_Content", T.StringType()),
    ("LeadProfile", T.StringType()),
    ("City", T.StringType()),
    ("Asymmetric_Activity_Index", T.StringType()),
    ("Asymmetric_Profile_Index", T.StringType()),
    ("Asymmetric_Activity_Score", T.LongType()),
    ("Asymmetric_Profile_Score", T.LongType()),
    ("I_agree_to_pay_the_amount_through_cheque", T.StringType()),
    ("a_free_copy_of_House_Buying_101", T.StringType()),
    ("FinalEngagementAction", T.StringType()),
)

RAW_LEAD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_LEAD_COLUMNS])
RAW_COLUMN_NAMES = [n for n, _ in RAW_LEAD_COLUMNS]

LABEL = "ContactedAgent"
NUMERIC_COLUMNS = ("TotalVisits", "TotalBrowsingTime", "AvgListingsViewedPerSession")
CATEGORY_COLUMNS = ("LeadCaptureChannel", "ReferralSource", "LastAction", "City", "Country", "LeadStatusTag")
GEO_COLUMNS = ("City", "Country")

# The modelling table: label, numerics, categoricals, identifiers (training and stream file order).
MODEL_COLUMNS = (
    "ContactedAgent", "TotalVisits", "TotalBrowsingTime", "AvgListingsViewedPerSession",
    "LeadCaptureChannel", "ReferralSource", "LastAction", "FinalEngagementAction",
    "City", "Country", "LeadStatusTag", "ProspectID", "LeadNumber",
)

_TYPES = dict(RAW_LEAD_COLUMNS)
MODEL_SCHEMA = T.StructType([T.StructField(c, _TYPES[c], True) for c in MODEL_COLUMNS])

# Schema of arriving lead files: the modelling columns plus capture time and delivery file.
ARRIVAL_SCHEMA = T.StructType(
    list(MODEL_SCHEMA.fields)
    + [
        T.StructField("EventTime", T.TimestampType(), True),
        T.StructField("arrival_file", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

# Upper edges of the visit buckets: nine buckets, the last open to +inf.
VISIT_EDGES = (0.0, 10.0, 20.0, 50.0, 75.0, 100.0, 150.0, 200.0, 300.0, float("inf"))

# Hash-split salts and cut points (first 8 hex digits of md5(salt:key)).
STREAM_SALT = "42"
STREAM_CUT = "b3333333"  # 0.7 of 2^32: below is training, at or above is stream
FIT_SALT = "fit"
FIT_CUT = "cccccccc"  # 0.8 of 2^32: below is fit, at or above is validation

PRIORITY_THRESHOLD = 0.7
DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    seed: int = 42
    feature_subset: str = "sqrt"


@dataclass(frozen=True)
class FeatureSpec:
    """What the model reads and how each input is turned into features."""

    label: str = LABEL
    identifier: str = "ProspectID"
    lead_key: str = "LeadNumber"
    numeric: tuple[str, ...] = NUMERIC_COLUMNS
    bucketed: str = "TotalVisits"
    bucket_edges: tuple[float, ...] = VISIT_EDGES
    categorical: tuple[str, ...] = CATEGORY_COLUMNS
    forest: ForestParams = field(default_factory=ForestParams)

    @property
    def bucket_column(self) -> str:
        return f"{self.bucketed}_bucket"

    @property
    def dense_inputs(self) -> tuple[str, ...]:
        """Vector inputs before the one-hot blocks: the bucket, then the other numerics."""
        return (self.bucket_column,) + tuple(c for c in self.numeric if c != self.bucketed)

    @property
    def input_columns(self) -> tuple[str, ...]:
        """Model inputs in vector order, as named in the model registry."""
        return self.dense_inputs + self.categorical

    def without(self, *columns: str) -> "FeatureSpec":
        return replace(self, categorical=tuple(c for c in self.categorical if c not in columns))

    def with_forest(self, **kw) -> "FeatureSpec":
        return replace(self, forest=replace(self.forest, **kw))


LEAD_SPEC = FeatureSpec()
