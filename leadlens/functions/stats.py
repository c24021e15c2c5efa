"""Distributed order statistics: running totals, exact quantiles and exact AUC.

A window ordered inside one big group (all scores of the champion, say) runs in a
single task.  These helpers avoid that: rows are first collapsed to one row per
distinct (group, value), range-partitioned over (group, value) across the whole
cluster and materialised, and each range partition then adds the totals of the
partitions before it.  No task ever holds more than one range partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import cut_lineage

_PID = "_range_pid"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Mapping[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """One row per distinct (keys, order) value with, for every named sum,
    ``<name>`` (its total at this value), ``<name>_before`` (the total over
    strictly smaller values of ``order`` in the same key group) and
    ``<name>_total`` (the whole group's).

    Rows with a null ``order`` value are ignored.
    """
    keys = list(keys)
    names = list(sums)
    distinct = (
        df.where(F.col(order).isNotNull())
        .groupBy(*keys, order)
        .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    )
    # Range partitions are fixed once materialised, so the partition totals and
    # the rows they are added to always agree.  Without an explicit count, adaptive
    # execution merges small neighbouring ranges; merged ranges stay in order.
    sort_keys = [*[F.col(k).asc_nulls_first() for k in keys], F.col(order).asc()]
    spread = distinct.repartitionByRange(partitions, *sort_keys) if partitions else \
        distinct.repartitionByRange(*sort_keys)
    ranged = cut_lineage(spread.withColumn(_PID, F.spark_partition_id()))
    per_part = ranged.groupBy(_PID, *keys).agg(*[F.sum(c).alias(c) for c in names])
    earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # Keys of the small side are renamed so the join never refers to one column twice.
    bases = per_part.select(
        *[F.col(k).alias(f"_b_{k}") for k in (_PID, *keys)],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_base") for c in names],
        *[F.sum(c).over(Window.partitionBy(*keys)).alias(f"{c}_total") for c in names],
    )
    within = Window.partitionBy(_PID, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        _PID, *keys, order, *names,
        *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"{c}_local") for c in names],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in (_PID, *keys)]
    joined = local.join(bases, cond, "inner")
    return joined.select(
        *keys, order, *names,
        *[(F.col(f"{c}_local") + F.col(f"{c}_base")).alias(f"{c}_before") for c in names],
        *[f"{c}_total" for c in names],
    )


def _holds_rank(r: Column) -> Column:
    """True on the distinct value whose run of sorted positions contains rank ``r``."""
    return (F.col("_c_before") <= r) & (r < F.col("_c_before") + F.col("_c"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    partitions: int | None = None,
    moments: bool = False,
) -> DataFrame:
    """Continuous quantiles per key group: the p-quantile of n sorted values lies at
    0-based position (n - 1) * p, interpolated linearly between neighbours.

    Returns one row per key group with a non-null value: the keys, ``n`` and one
    column per named probability; with ``moments`` also ``mean``, ``stddev`` (of a
    sample) and ``max``, from the same table of distinct values.
    """
    keys = list(keys)
    x, n = F.col(value).cast("double"), F.col("_c_total")
    t = running_totals(df, keys, value, {"_c": F.lit(1).cast("long"), "_s": x}, partitions)
    aggs = [F.first(n).alias("n")]
    for name, p in probs.items():
        pos = (n - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when(_holds_rank(lo), x)).alias(f"{name}__lo"))
        aggs.append(F.max(F.when(_holds_rank(hi), x)).alias(f"{name}__hi"))
        aggs.append(F.first(pos).alias(f"{name}__pos"))
    if moments:
        mean = F.col("_s_total") / n
        squares = F.sum(F.col("_c") * (x - mean) * (x - mean))
        aggs += [F.first(mean).alias("mean"), squares.alias("_squares"), F.max(x).alias("max")]
    grouped = t.groupBy(*keys).agg(*aggs)
    out = [*keys, "n"]
    for name in probs:
        lo_v, hi_v, pos = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__pos")
        frac = pos - F.floor(pos)
        out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    if moments:
        out += ["mean", F.when(F.col("n") > 1, F.sqrt(F.col("_squares") / (F.col("n") - 1))).alias("stddev"), "max"]
    return grouped.select(*out)


def _class_counts(df: DataFrame, keys: list[str], score: str, label: str, partitions: int | None) -> DataFrame:
    """Positives and negatives at each distinct score, below it and in the whole group."""
    sums = {"_pos": (F.col(label) == 1).cast("long"), "_neg": (F.col(label) != 1).cast("long")}
    return running_totals(df.where(F.col(label).isNotNull()), keys, score, sums, partitions)


def _wins() -> Column:
    """How often a positive outscores a negative, a tie counting one half."""
    return F.sum(F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg") / 2.0)).alias("_wins")


def _auc(n_pos: Column, n_neg: Column) -> Column:
    return F.when((n_pos > 0) & (n_neg > 0), F.col("_wins") / (n_pos.cast("double") * n_neg.cast("double")))


def exact_auc(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    partitions: int | None = None,
) -> DataFrame:
    """Area under the ROC curve per key group: the chance that a random positive
    outscores a random negative, tied scores counting one half.

    Returns the keys, ``n_pos``, ``n_neg`` and ``auc`` (null when a class is missing).
    """
    keys = list(keys)
    t = _class_counts(df, keys, score, label, partitions)
    g = t.groupBy(*keys).agg(_wins(), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    return g.select(*keys, "n_pos", "n_neg", _auc(F.col("n_pos"), F.col("n_neg")).alias("auc"))


def classifier_metrics(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    threshold: float = 0.5,
    partitions: int | None = None,
) -> DataFrame:
    """Confusion counts, the rates of :func:`confusion_metrics` and the exact ``auc`` per
    key group, all from one table of distinct scores.  Rows without a score don't count."""
    keys = list(keys)
    above = F.col(score) > threshold
    count = lambda which, c: F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0))
    g = _class_counts(df, keys, score, label, partitions).groupBy(*keys).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("n_leads"),
        count(above, "_pos").alias("tp"), count(above, "_neg").alias("fp"),
        count(~above, "_pos").alias("fn"), count(~above, "_neg").alias("tn"),
        _wins(),
    )
    auc = _auc(F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn"))
    return g.select(*keys, "n_leads", "tp", "fp", "fn", "tn", *_rates(), auc.alias("auc"))


def binned_auc(df: DataFrame, keys: Sequence[str], score: str, label: str, n_bins: int = 1000) -> DataFrame:
    """AUC from at most ``n_bins`` score bins; scores sharing a bin count as tied.

    The bins are cut at quantiles of all scores, so they are as fine where scores lie
    close together.  No ordering of all rows is needed."""
    keys = list(keys)
    rows = cut_lineage(df.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        *keys, F.col(score).cast("double").alias("_score"), F.col(label).alias("_label")))
    steps = [i / n_bins for i in range(1, n_bins)]
    cuts = sorted(set(rows.agg(F.percentile_approx("_score", steps, 20 * n_bins)).first()[0] or [0.0]))
    bins = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_score", outputCol="_bin")
    binned = bins.transform(rows).groupBy(*keys, "_bin").agg(
        F.sum((F.col("_label") == 1).cast("long")).alias("_pos"), F.sum((F.col("_label") != 1).cast("long")).alias("_neg"))
    # At most n_bins rows per group: an ordered window over them is cheap.
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = binned.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    g = cum.groupBy(*keys).agg(_wins(), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    return g.select(*keys, "n_pos", "n_neg", _auc(F.col("n_pos"), F.col("n_neg")).alias("auc"))


def _rates() -> list[Column]:
    """Accuracy, precision and recall from the columns n_leads, tp, fp, fn and tn."""
    n = F.col("n_leads").cast("double")
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    pos_prec = F.when(tp + fp > 0, tp / (tp + fp))
    neg_prec = F.when(tn + fn > 0, tn / (tn + fn))
    weighted = F.coalesce((tp + fn) / n * pos_prec, F.lit(0.0)) + F.coalesce((tn + fp) / n * neg_prec, F.lit(0.0))
    accuracy = (tp + tn) / n
    return [
        accuracy.alias("accuracy"),
        weighted.alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
        pos_prec.alias("positive_precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("positive_recall"),
    ]


def confusion_metrics(df: DataFrame, keys: Sequence[str], score: str, label: str,
                      threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rates per key group, predicting positive when score > threshold."""
    keys = list(keys)
    pred = F.col(score) > threshold
    actual = F.col(label) == 1
    g = df.where(F.col(label).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count_if(pred & actual).alias("tp"),
        F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & actual).alias("fn"),
        F.count_if(~pred & ~actual).alias("tn"),
    )
    return g.select(*keys, "n_leads", "tp", "fp", "fn", "tn", *_rates())
