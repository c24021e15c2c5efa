"""Row selection, keyed splits and cleaning of the modelling table.

Splits are keyed hashes of the prospect id rather than ``randomSplit``: the same
prospect lands in the same split on every run, on any partition layout, in batch
and in streams, and in any engine that has md5.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.columns import hash_prefix
from leadlens.operators.profile import with_totals
from leadlens.spec import CATEGORY_COLUMNS, FIT_CUT, FIT_SALT, LABEL, MODEL_COLUMNS, STREAM_CUT, STREAM_SALT

# Exploration cleaning: fill values for nulls, and columns dropped afterwards.
CLEANING_FILLS = {"LeadStatusTag": "No Status", "ReferralSource": "Unknown"}
CLEANING_DROPS = ("City", "Country", "LastAction")


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is present; other nulls stay."""
    return df.dropna(subset=[label])


def valid_visits(df: DataFrame) -> Column:
    """Visit counts the bucketizer accepts: null (imputed later) or non-negative."""
    return F.col("TotalVisits").isNull() | (F.col("TotalVisits") >= 0)


def modelling_rows(df: DataFrame) -> DataFrame:
    """Labelled rows with a usable visit count, as the model is trained on."""
    return labelled(df).where(valid_visits(df))


def is_training(key: str = "ProspectID") -> Column:
    """The 70% training side of the first split (null key counts as stream)."""
    return F.coalesce(hash_prefix(STREAM_SALT, key) < F.lit(STREAM_CUT), F.lit(False))


def is_fit(key: str = "ProspectID") -> Column:
    """Within training, the 80% fit side of the second split."""
    return F.coalesce(hash_prefix(FIT_SALT, key) < F.lit(FIT_CUT), F.lit(False))


def split_label(key: str = "ProspectID") -> Column:
    """'fit', 'validation' or 'stream' for the two-stage split (56/14/30)."""
    return F.when(~is_training(key), "stream").when(is_fit(key), "fit").otherwise("validation")


def hash_split(records: DataFrame) -> DataFrame:
    """Each labelled row with its split; rows of one prospect always share a split."""
    return labelled(records).select("ProspectID", "LeadNumber", split_label().alias("split"))


def split_row_counts(records: DataFrame) -> DataFrame:
    """Rows per split among labelled rows, plus an 'unlabelled' row over the whole table."""
    tagged = records.select(F.when(F.col(LABEL).isNull(), "unlabelled").otherwise(split_label()).alias("split"))
    counts = tagged.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = tagged.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("split") != "unlabelled").alias("_labelled"),
    )
    joined = with_totals(counts, totals)
    share = F.when(F.col("split") == "unlabelled", F.col("n_rows") / F.col("_all")).otherwise(
        F.col("n_rows") / F.col("_labelled"))
    return joined.select("split", "n_rows", share.alias("share"))


def matching_actions(records: DataFrame, left: str = "LastAction", right: str = "FinalEngagementAction") -> DataFrame:
    """Rows where two columns are equal exactly; a null on either side never matches."""
    return records.where(F.col(left) == F.col(right)).select("ProspectID", "LeadNumber", left, right)


def fill_categories(df: DataFrame, fills: Mapping[str, str] = CLEANING_FILLS,
                    placeholders: Sequence[str] = ()) -> DataFrame:
    """Null categories filled per column; ``placeholders`` such as 'Select' count as null in every category."""
    if placeholders:
        columns = [c for c in (*CATEGORY_COLUMNS, "FinalEngagementAction") if c in df.columns]
        df = df.withColumns({c: F.when(~F.col(c).isin(*placeholders), F.col(c)) for c in columns})
    return df.fillna(dict(fills))


def clean_lead_table(df: DataFrame, fills: Mapping[str, str] = CLEANING_FILLS,
                     drops: Sequence[str] = CLEANING_DROPS, placeholders: Sequence[str] = ()) -> DataFrame:
    """The exploration cleaning: fill the status and referral gaps, drop geography and
    last action.  Applies the same way to training rows and to rows being scored."""
    keep = [c for c in MODEL_COLUMNS if c not in drops]
    return fill_categories(df, fills, placeholders).select(*keep)


def cleaning_null_report(records: DataFrame, fills: Mapping[str, str] = CLEANING_FILLS,
                         drops: Sequence[str] = CLEANING_DROPS) -> DataFrame:
    """Null counts of each modelling column of the labelled rows before and after
    the cleaning, in one pass; dropped columns have no count after."""
    rows = labelled(records)
    after_expr = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()}
    one = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"b_{c}") for c in MODEL_COLUMNS],
        *[F.count_if(after_expr.get(c, F.col(c)).isNull()).alias(f"a_{c}")
          for c in MODEL_COLUMNS if c not in drops],
    )
    stack = ", ".join(
        f"'{c}', b_{c}, " + ("CAST(NULL AS BIGINT)" if c in drops else f"a_{c}") for c in MODEL_COLUMNS
    )
    return one.selectExpr(
        "n_rows", f"stack({len(MODEL_COLUMNS)}, {stack}) AS (column_name, n_null_before, n_null_after)"
    ).select("column_name", "n_rows", "n_null_before", "n_null_after")


def training_split(records: DataFrame) -> DataFrame:
    """Labelled rows on the training side of the first split."""
    return labelled(records).where(is_training())


def preview_leads(records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` training-side labelled rows by LeadNumber (a repeatable order)."""
    return training_split(records).orderBy("LeadNumber").limit(n).select(*MODEL_COLUMNS)
