"""Monitoring of served scores and arriving leads: distributions, fairness,
latency, input rate, data quality, drift and new categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.columns import seconds_between, utc_day, utc_hour, week_start
from leadlens.functions.stats import exact_quantiles
from leadlens.operators.evaluation import champion_only
from leadlens.operators.profile import with_totals
from leadlens.operators.served import distinct_scores, earliest_scores, first_copies, valid_scores
from leadlens.session import cut_lineage
from leadlens.spec import CATEGORY_COLUMNS, MODEL_COLUMNS, PRIORITY_THRESHOLD

QUALITY_COLUMNS = tuple(c for c in MODEL_COLUMNS if c not in ("ProspectID", "LeadNumber"))

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SKETCH_K = 400

# Drift bins for the numeric inputs: lower edges, each bin including its lower edge, the last open.
DRIFT_EDGES = {
    "TotalVisits": (0, 10, 20, 50, 75, 100, 150, 200, 300),
    "TotalBrowsingTime": (0, 100, 300, 600, 1000),
    "AvgListingsViewedPerSession": (0, 1, 2, 4, 8),
}


def score_distribution(score_log: DataFrame) -> DataFrame:
    """Per model: count, mean, sample standard deviation and continuous percentiles of P(contact)."""
    q = exact_quantiles(valid_scores(score_log), ["model_version"], "score",
                        PERCENTILES, moments=True)
    return q.select("model_version", "n", "mean", "stddev", "p05", "p25", "p50", "p75", "p95")


def daily_score_sketches(score_log: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """Per model and UTC day of scoring: the number of scores and a KLL sketch of them.

    A sketch takes some kilobytes however many scores it stands for, and sketches of
    several days merge into that of the whole period.  Ranks are off by about 2 / k at most."""
    s = valid_scores(score_log)
    return s.groupBy("model_version", utc_day("scored_at").alias("day")).agg(
        F.count("score").alias("n"), F.kll_sketch_agg_double("score", F.lit(k)).alias("sketch"))


def sketched_percentiles(sketches: DataFrame, probs: Mapping[str, float] = PERCENTILES,
                         period: Mapping[str, Column] | None = None) -> DataFrame:
    """Percentiles of the scores behind daily sketches, per model and, if given, per named ``period`` of ``day``."""
    keys = ["model_version", *(column.alias(name) for name, column in (period or {}).items())]
    merged = sketches.where(F.col("n") > 0).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("model_version", *(period or {}), "n",
                         *(F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias(name) for name, p in probs.items()))


def lead_regions(arrivals: DataFrame, regions: DataFrame) -> DataFrame:
    """Region of each lead from the exact City of its first copy; 'unknown' otherwise.
    The city table is a small lookup, broadcast once its size is checked."""
    cities = first_copies(arrivals, ["City"]).select("LeadNumber", "City")
    lookup = regions.select("City", "region")
    return cities.join(lookup, "City", "left").select(
        "LeadNumber", F.coalesce(F.col("region"), F.lit("unknown")).alias("region"))


def champion_scores_by_region(score_log: DataFrame, arrivals: DataFrame, regions: DataFrame,
                              registry: DataFrame) -> DataFrame:
    s = earliest_scores(champion_only(score_log, registry))
    return s.join(lead_regions(arrivals, regions), "LeadNumber", "left") \
        .withColumn("region", F.coalesce(F.col("region"), F.lit("unknown")))


def score_distribution_by_region(score_log: DataFrame, arrivals: DataFrame, regions: DataFrame,
                                 registry: DataFrame) -> DataFrame:
    s = champion_scores_by_region(score_log, arrivals, regions, registry)
    q = exact_quantiles(s, ["region"], "score", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, moments=True)
    return q.select("region", F.col("n").alias("n_leads"), F.col("mean").alias("mean_score"),
                    F.col("stddev").alias("stddev_score"), "p25", "p50", "p75")


def disparate_impact(score_log: DataFrame, arrivals: DataFrame, regions: DataFrame, registry: DataFrame,
                     threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """High-priority rate per region over the highest region's rate."""
    s = champion_scores_by_region(score_log, arrivals, regions, registry)
    g = s.groupBy("region").agg(F.count(F.lit(1)).alias("n_leads"),
                                F.count_if(F.col("score") > threshold).alias("n_high"))
    g = g.withColumn("high_rate", F.col("n_high") / F.col("n_leads"))
    best = g.agg(F.max("high_rate").alias("_best"))
    return with_totals(g, best).select(
        "region", "n_leads", "n_high", "high_rate",
        F.when(F.col("_best") > 0, F.col("high_rate") / F.col("_best")).alias("impact_ratio"))


def approx_score_percentiles(score_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles per model in one bounded-memory
    pass (rank error at most n / accuracy); each value is one of the scores."""
    s = valid_scores(score_log)
    g = s.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("model_version", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_distinct_prospects_daily(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximately distinct prospects per capture day (HyperLogLog++, bounded memory)."""
    return arrivals.groupBy(utc_day("EventTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ProspectID", rsd).alias("approx_prospects"))


def file_arrival_times(arrivals: DataFrame) -> DataFrame:
    """One row per arrival file with its landing time (all rows of a file share it)."""
    return arrivals.groupBy("arrival_file").agg(F.min("arrived_at").alias("file_arrived_at"))


def scoring_latency(score_log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Seconds from a file's arrival to each of its scores: percentiles and maximum
    per model and day of scoring.  Failed scores count; unknown files do not."""
    s = distinct_scores(score_log).join(file_arrival_times(arrivals), "arrival_file", "inner")
    s = s.select("model_version", utc_day("scored_at").alias("day"),
                 seconds_between("scored_at", "file_arrived_at").alias("latency"))
    q = exact_quantiles(s, ["model_version", "day"], "latency", {"p50": 0.5, "p95": 0.95, "p99": 0.99},
                        moments=True)
    return q.select("model_version", "day", "n", "p50", "p95", "p99", F.col("max").alias("max_latency"))


def stream_throughput(arrivals: DataFrame) -> DataFrame:
    """Files, rows and distinct leads landing per hour of arrival."""
    g = arrivals.groupBy(utc_hour("arrived_at").alias("hour_start")).agg(
        F.count_distinct("arrival_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("LeadNumber").alias("n_leads"))
    return g.withColumn("rows_per_second", F.col("n_rows") / 3600.0)


def stream_lag_per_file(arrivals: DataFrame, late_after_seconds: float = 86400.0) -> DataFrame:
    """Per arrived file: capture-time bounds, the lag of its oldest lead and the rows
    that arrived more than ``late_after_seconds`` after capture."""
    g = arrivals.groupBy("arrival_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("EventTime").alias("min_event"),
        F.max("EventTime").alias("max_event"),
        F.count_if(seconds_between("arrived_at", "EventTime") > late_after_seconds).alias("n_late"))
    return g.select("arrival_file", "arrived_at", "n_rows", "min_event", "max_event",
                    seconds_between("arrived_at", "min_event").alias("max_lag_seconds"), "n_late")


def repeat_prospects(arrivals: DataFrame, records: DataFrame) -> DataFrame:
    """Prospects with two or more distinct leads: counts, files, time span, and
    whether the prospect is also in the training leads."""
    g = arrivals.groupBy("ProspectID").agg(
        F.count_distinct("LeadNumber").alias("n_leads"),
        F.count_distinct("arrival_file").alias("n_files"),
        F.min("EventTime").alias("first_event"),
        F.max("EventTime").alias("last_event"))
    known = records.select("ProspectID").distinct().withColumn("in_training", F.lit(True))
    return g.where(F.col("n_leads") >= 2).join(known, "ProspectID", "left").select(
        "ProspectID", "n_leads", "n_files", "first_event", "last_event",
        F.coalesce(F.col("in_training"), F.lit(False)).alias("in_training"))


def failing_validation(prefix: str = "") -> Column:
    """A row fails validation with a negative numeric value or a label other than null, 0 or 1."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return F.coalesce(
        (c("TotalVisits") < 0) | (c("TotalBrowsingTime") < 0) | (c("AvgListingsViewedPerSession") < 0)
        | (c("ContactedAgent").isNotNull() & ~c("ContactedAgent").isin(0, 1)),
        F.lit(False))


def quality_counts(columns: Sequence[str] = QUALITY_COLUMNS) -> list[Column]:
    """Aggregates: rows, rows failing validation, and nulls of each column as ``n_null_<column>``."""
    return [F.count(F.lit(1)).alias("n_rows"), F.count_if(failing_validation()).alias("n_invalid"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_null_{c}") for c in columns]]


def quality_report(counts: DataFrame, ids: Sequence[str] = ("arrival_file",), columns: Sequence[str] = QUALITY_COLUMNS) -> DataFrame:
    """Rows of :func:`quality_counts` as one row per column: nulls, their rate, and the rows failing validation."""
    stack = ", ".join(f"'{c}', `n_null_{c}`" for c in columns)
    long = counts.selectExpr(*ids, "n_rows", "n_invalid", f"stack({len(columns)}, {stack}) AS (column_name, n_null)")
    return long.select(*ids, "column_name", "n_rows", "n_null", (F.col("n_null") / F.col("n_rows")).alias("null_rate"), "n_invalid")


def data_quality(arrivals: DataFrame, columns: Sequence[str] = QUALITY_COLUMNS) -> DataFrame:
    """Per arrived file and modelling column: null count and rate, and the file's
    rows failing validation.  Works per micro-batch too (one file per batch)."""
    return quality_report(arrivals.groupBy("arrival_file").agg(*quality_counts(columns)), columns=columns)


def category_values(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, ids: Sequence[str] = ()) -> DataFrame:
    """Non-null category values in long format: ids, column_name, value."""
    return df.unpivot(list(ids), list(columns), "column_name", "value").where(F.col("value").isNotNull())


def known_values(records: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    return category_values(records.select(*columns), columns).distinct()


def unseen_values(arrivals: DataFrame, records: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                  ids: Sequence[str] = ("LeadNumber", "EventTime")) -> DataFrame:
    """Arriving (column, value) cells whose value the training leads never had.

    The tables' distinct values are compared first, and only the new ones are looked up in the
    cells.  So a value that many leads share is never gathered in one task; cells of new
    values are dealt out by the first of ``ids`` as well."""
    value = ["column_name", "value"]
    arriving = cut_lineage(known_values(arrivals, columns))  # cut, or the comparison would move to the cells
    new = arriving.join(known_values(records, columns), value, "left_anti").cache()
    new.count()  # its size is known from here on, and few values are sent to every task
    return category_values(arrivals, columns, ids).join(new, value, "left_semi").repartition(*value, *ids[:1])


def unseen_categories(arrivals: DataFrame, records: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """New category values with the leads carrying them and their first sighting."""
    return unseen_values(arrivals, records, columns).groupBy("column_name", "value").agg(
        F.count_distinct("LeadNumber").alias("n_leads"), F.min("EventTime").alias("first_event"))


def drift_bin(column: str, edges: Sequence[float] | None) -> Column:
    """Bin label of a value: the exact value for categories; for numerics the bin of
    the largest lower edge at or below it, 'negative' below zero.  Null stays null, a bin of its own."""
    x = F.col(column)
    if edges is None:
        return x.cast("string")
    expr = F.when(x.isNull(), None).when(x < 0, "negative")
    for lo in reversed(edges):
        expr = expr.when(x >= lo, f">={lo}")
    return expr.otherwise("below_first_edge")


def binned_features(df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Long format (ids, feature, bin) of the nine model inputs' drift bins."""
    feats = {c: DRIFT_EDGES.get(c) for c in (*DRIFT_EDGES, *CATEGORY_COLUMNS)}
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), drift_bin(f, e).alias("bin"))
                               for f, e in feats.items()]))
    return df.select(*ids, cells)


def feature_drift(arrivals: DataFrame, records: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Weekly KL(current || baseline) per model input in nats, add-one smoothed over
    the bins seen in the baseline or that week, with an alert above ``threshold``.

    With U the union of bins, N = n + |U| and L = ln(n_base + |U|) - ln(N), every
    baseline bin missing from the week adds (L - ln(q + 1)) / N.  Those terms are
    summed from per-feature baseline totals, so only the week's own bins are joined
    to the baseline; no (week, bin) pairs are generated.
    """
    baseline = records.dropDuplicates(["LeadNumber"])
    base = binned_features(baseline).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("q_n"))
    base_stats = base.groupBy("feature").agg(F.count(F.lit(1)).alias("n_bins_base"),
                                             F.sum(F.log(F.col("q_n") + 1)).alias("s_log_q"))
    n_base = baseline.agg(F.count(F.lit(1)).cast("double").alias("n_base"))
    current = first_copies(arrivals, [*DRIFT_EDGES, *CATEGORY_COLUMNS, "EventTime"]) \
        .withColumn("week_start", week_start("EventTime"))
    cur = binned_features(current, ["week_start"]).groupBy("week_start", "feature", "bin") \
        .agg(F.count(F.lit(1)).alias("p_n"))
    q = F.coalesce(F.col("q_n"), F.lit(0))
    base = base.select(F.col("feature").alias("feature_b"), F.col("bin").alias("bin_b"), "q_n")
    same = (F.col("feature") == F.col("feature_b")) & F.col("bin").eqNullSafe(F.col("bin_b"))
    weekly = cur.join(base, same, "left").groupBy("week_start", "feature").agg(
        F.sum("p_n").alias("n_current"),
        F.count(F.lit(1)).alias("n_bins_week"),
        F.count_if(F.col("q_n").isNull()).alias("n_new_bins"),
        F.sum((F.col("p_n") + 1) * (F.log(F.col("p_n") + 1) - F.log(q + 1))).alias("a"),
        F.sum(F.when(F.col("q_n").isNotNull(), F.log(F.col("q_n") + 1))).alias("c"),
    )
    t = with_totals(weekly.join(base_stats, "feature", "left"), n_base)
    b = F.coalesce(F.col("n_bins_base"), F.lit(0))
    u = b + F.col("n_new_bins")
    n = F.col("n_current") + u
    ln_ratio = F.log(F.col("n_base") + u) - F.log(n)
    shared = F.col("n_bins_week") - F.col("n_new_bins")
    kl = (F.col("a") + (F.col("n_current") + F.col("n_bins_week")) * ln_ratio
          + (b - shared) * ln_ratio - F.coalesce(F.col("s_log_q"), F.lit(0.0)) + F.coalesce(F.col("c"), F.lit(0.0))) / n
    return t.select("week_start", "feature", F.col("n_current").cast("long").alias("n_current"), kl.alias("kl"),
                    (kl > threshold).alias("alert"))


def lead_funnel_by_channel(arrivals: DataFrame, score_log: DataFrame, registry: DataFrame,
                           threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Per capture channel (as stored, null a group) and capture week: leads captured
    (first copies), leads the champion scored, high-priority leads, leads with a known
    outcome and leads that contacted an agent, to see where leads drop out."""
    leads = first_copies(arrivals, ["LeadCaptureChannel", "EventTime", "ContactedAgent"])
    scores = earliest_scores(champion_only(score_log, registry)).select("LeadNumber", "score")
    joined = leads.join(scores, "LeadNumber", "left")
    g = joined.groupBy(F.col("LeadCaptureChannel").alias("channel"), week_start("EventTime").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count("score").alias("n_scored"),
        F.count_if(F.col("score") > threshold).alias("n_high"),
        F.count("ContactedAgent").alias("n_labelled"),
        F.count_if(F.col("ContactedAgent") == 1).alias("n_contacted"))
    return g.withColumn("contact_rate", F.try_divide(F.col("n_contacted"), F.col("n_labelled")))


def score_stability_weekly(score_log: DataFrame, registry: DataFrame, n_bins: int = 10) -> DataFrame:
    """Population stability index of the champion's weekly score distribution against
    its first week: scores in ``n_bins`` equal-width bins of [0, 1], add-one smoothed,
    PSI = sum over bins of (p - q) ln(p / q)."""
    s = earliest_scores(champion_only(score_log, registry)).select(
        week_start("scored_at").alias("week_start"),
        F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int").alias("bin"))
    counts = s.groupBy("week_start", "bin").agg(F.count(F.lit(1)).alias("c"))
    weeks = counts.groupBy("week_start").agg(F.sum("c").alias("n"))
    first_week = weeks.agg(F.min("week_start")).scalar()
    ref = counts.where(F.col("week_start") == first_week).select("bin", F.col("c").alias("c_ref"))
    ref_n = ref.agg(F.sum("c_ref").alias("n_ref"))
    # A fixed fan-out of n_bins rows per week, so empty bins take part in the sum.
    frame = weeks.select("week_start", "n", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    t = with_totals(frame.join(counts, ["week_start", "bin"], "left").join(F.broadcast(ref), "bin", "left"), ref_n)
    p = (F.coalesce(F.col("c"), F.lit(0)) + 1) / (F.col("n") + n_bins)
    q = (F.coalesce(F.col("c_ref"), F.lit(0)) + 1) / (F.col("n_ref") + n_bins)
    return t.groupBy("week_start").agg(F.first("n").alias("n_scores"), F.sum((p - q) * F.log(p / q)).alias("psi"))
