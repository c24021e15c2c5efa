"""Profiling of the raw lead table: frequencies, nulls, summaries and distributions.

Every report is one pass over the table in long format (one row per column and
value) followed by small aggregations, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.stats import exact_quantiles
from leadlens.spec import LABEL, NUMERIC_COLUMNS

VALUE_COUNT_COLUMNS = ("Country", "City", "LeadStatusTag", "ReferralSource")
ACTION_COLUMNS = ("LastAction", "FinalEngagementAction")


def with_totals(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global ``agg``) to every row.

    The aggregate becomes one scalar subquery, computed once and read as a
    constant, so no join (and no shuffle of ``groups``) is needed."""
    packed = totals.select(F.struct(*totals.columns).alias("_t")).scalar()
    return groups.select("*", *[packed.getField(c).alias(c) for c in totals.columns])


def long_format(df: DataFrame, columns: Sequence[str], value_name: str = "value") -> DataFrame:
    """One row per input row and column: (column_name, value as text)."""
    return df.unpivot([], [F.col(c).cast("string").alias(c) for c in columns], "column_name", value_name)


def class_balance(records: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value (null its own group), with the share of all rows and of labelled rows."""
    counts = records.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = records.agg(F.count(F.lit(1)).alias("_all"), F.count(label).alias("_labelled"))
    return with_totals(counts, totals).select(
        "label",
        "n_rows",
        F.try_divide(F.col("n_rows"), F.col("_all")).alias("share"),
        F.when(F.col("label").isNotNull(), F.try_divide(F.col("n_rows"), F.col("_labelled"))).alias("labelled_share"),
    )


def value_counts(records: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequency table per column; values compare exactly and null is one value."""
    return long_format(records, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_values(records: DataFrame, columns: Sequence[str] = ACTION_COLUMNS) -> DataFrame:
    """Distinct stored values per column, null included."""
    return long_format(records, columns).distinct()


def numeric_summary(records: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column, as numbers."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"sd_{c}"),
                 F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}")]
    one = records.agg(*aggs)
    stack = ", ".join(f"'{c}', n_{c}, mean_{c}, sd_{c}, min_{c}, max_{c}" for c in columns)
    return one.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, n, mean, stddev, min_value, max_value)")


def null_counts(records: DataFrame) -> DataFrame:
    """Nulls in every column, in one pass; empty strings and placeholders are values."""
    cols = records.columns
    one = records.agg(F.count(F.lit(1)).alias("n_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return one.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, n_null)", "n_rows")


def column_agreement(records: DataFrame, left: str = "LastAction", right: str = "FinalEngagementAction") -> DataFrame:
    """How often two columns agree exactly; nulls count in the total but never match."""
    return records.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(left) == F.col(right)).alias("n_equal"),
    ).select("n_rows", "n_equal", F.try_divide(F.col("n_equal"), F.col("n_rows")).alias("share"))


def box_stats(records: DataFrame, value: str = "TotalBrowsingTime", label: str = LABEL) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of ``value`` per label value."""
    rows = records.where(F.col(label).isNotNull() & F.col(value).isNotNull()).select(
        F.col(label).alias("label"), F.col(value).cast("double").alias("_x"))
    q = exact_quantiles(rows, ["label"], "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select(
        "label", "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # One row per label value, of which there are two.
    joined = rows.join(F.broadcast(fences), "label")
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    return joined.groupBy("label").agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )


def histogram(records: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, bins: int = 10) -> DataFrame:
    """Equal-width histograms: ``bins`` bins between each column's min and max, empty
    bins included; the maximum falls in the last bin.  A constant column has one bin."""
    values = records.unpivot([], [F.col(c).cast("double").alias(c) for c in columns], "column_name", "_x") \
        .where(F.col("_x").isNotNull())
    ranges = values.groupBy("column_name").agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    b = F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)))
    counts = values.join(F.broadcast(ranges), "column_name").groupBy("column_name", b.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    frame = ranges.select(
        "column_name", "_lo", "_hi", "_w",
        F.explode(F.sequence(F.lit(1), F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.lit(bins))))
        .alias("bin"),
    )
    lower = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * F.col("_w"))
    upper = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w"))
    return frame.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


def _rendered(df: DataFrame, c: str) -> tuple:
    """(text, numeric sort key, text sort key, is_text) for one column's values."""
    dt = df.schema[c].dataType
    x = F.col(c)
    if isinstance(dt, T.StringType):
        return x, F.lit(None).cast("double"), x, F.lit(True)
    return x.cast("string"), x.cast("double"), F.lit(None).cast("string"), F.lit(False)


def column_profile(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column in one pass: rows, nulls, distinct non-null values, the most frequent
    value (ties to the smaller value) with its count, and the longest text."""
    cols = list(columns or records.columns)
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[e.alias(n) for e, n in zip(_rendered(records, c),
                                                                           ("value", "_num", "_str", "_text"))])
        for c in cols
    ]))
    long = records.select(cells)
    vc = long.groupBy("column_name", "value", "_num", "_str", "_text").agg(F.count(F.lit(1)).alias("_cnt"))
    nonnull = F.col("value").isNotNull()
    # Most frequent first, then the smaller value: the minimum of (-count, value).
    top_order = F.when(nonnull, F.struct(-F.col("_cnt"), F.col("_num"), F.col("_str")))
    g = vc.groupBy("column_name").agg(
        F.sum("_cnt").alias("n_rows"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("_cnt"))), F.lit(0)).alias("n_null"),
        F.count_if(nonnull).alias("n_distinct"),
        F.min_by(F.col("value"), top_order).alias("_top_any"),
        F.max(F.when(nonnull, F.col("_cnt"))).alias("_top_count"),
        F.max(F.when(nonnull & F.col("_text"), F.length("value"))).alias("max_length"),
    )
    every = records.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    g = every.join(g, "column_name", "left")  # an empty table has a row per column too
    return g.select(
        "column_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_null", "n_distinct")),
        F.col("_top_any").alias("top_value"),
        F.coalesce(F.col("_top_count"), F.lit(0)).cast("long").alias("top_count"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def category_variants(records: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS + ACTION_COLUMNS[:1]
                      + ("LeadCaptureChannel",)) -> DataFrame:
    """Category values that differ only in case or surrounding blanks.

    One row per column and normalised form (trimmed, lower case) that is spelled in
    more than one way: the number of spellings, their rows, and the spellings
    themselves in code-point order.  Shows where raw exports split one category into
    several model categories."""
    long = long_format(records, columns).where(F.col("value").isNotNull())
    spellings = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    norm = F.lower(F.trim(F.col("value")))
    g = spellings.groupBy("column_name", norm.alias("normalised")).agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n").alias("n_rows"),
        F.array_sort(F.collect_list("value")).alias("spellings"))
    return g.where(F.col("n_spellings") > 1)
