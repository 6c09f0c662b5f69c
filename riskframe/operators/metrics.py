"""Model metrics as distributed aggregations: exact and binned ROC AUC,
log loss and accuracy, and early-stopping round selection on AUC curves.

Exact AUC needs, for every distinct score, the number of negatives with a
lower score. A global running sum would run in one task, so scores are cut
into ranges at approximate quantiles; each range sums its own negatives with
a window, and a small table of per-range totals (bounded by the number of
ranges, not by the data) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import col

DEFAULT_RANGES = 256


def _score_splits(df: DataFrame, score: str, ranges: int) -> list[float]:
    probs = [i / ranges for i in range(1, ranges)]
    qs = df.approxQuantile(score, probs, 1.0 / (4 * ranges)) if ranges > 1 else []
    inner = sorted({float(q) for q in qs})
    return [float("-inf")] + inner + [float("inf")]


def score_ranges(df: DataFrame, score: str, ranges: int = DEFAULT_RANGES, out: str = "__range") -> DataFrame:
    """Add an order-preserving range id of ``score`` (approximate quantile cuts)."""
    splits = _score_splits(df.where(col(score).isNotNull()), score, ranges)
    if len(splits) <= 2:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=score, outputCol=out, handleInvalid="keep").transform(df)


def roc_auc(df: DataFrame, score: str = "score", label: str = "label",
            groups: Sequence[str] = (), ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Exact ROC AUC per group: ``n``, ``positives`` and ``auc``, ties counted as half.

    AUC = sum over distinct scores of pos x (negatives below + negatives at / 2),
    divided by P x N; null when a class is absent. Rows with a null score or
    label are left out. Higher scores should mean the positive class.
    """
    g = list(groups)
    used = df.where(col(score).isNotNull() & col(label).isNotNull())
    per_score = (used.groupBy(*g, col(score).alias("__s"))
                 .agg(F.sum(col(label).cast("long")).alias("__pos"),
                      F.count(F.lit(1)).alias("__cnt"))
                 .withColumn("__neg", F.col("__cnt") - F.col("__pos")))
    ranged = score_ranges(per_score, "__s", ranges)
    totals = ranged.groupBy(*g, "__range").agg(F.sum("__neg").alias("__rneg"))
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__rneg").over(
        Window.partitionBy(*g).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    keys = g + ["__range"]
    joined = ranged.join(offsets.select(*keys, "__off"), keys)
    below = F.coalesce(F.sum("__neg").over(Window.partitionBy(*keys).orderBy("__s")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    credit = joined.withColumn("__credit", F.col("__pos") * (F.col("__off") + below + F.col("__neg") / 2.0))
    agg = credit.groupBy(*g).agg(F.coalesce(F.sum("__cnt"), F.lit(0)).alias("n"), F.coalesce(F.sum("__pos"), F.lit(0)).alias("positives"),
                                 F.sum("__neg").alias("__N"), F.sum("__credit").alias("__c"))
    auc = F.when((F.col("positives") > 0) & (F.col("__N") > 0),
                 F.col("__c") / (F.col("positives") * F.col("__N")))
    return agg.select(*g, F.col("n").cast("long"), F.col("positives").cast("long"), auc.alias("auc"))


def roc_auc_binned(df: DataFrame, score: str = "score", label: str = "label",
                   groups: Sequence[str] = (), bins: int = 4096) -> DataFrame:
    """Approximate ROC AUC from ``bins`` quantile ranges of the score.

    Pairs that fall in the same range count as ties, so the error is at most
    the share of positive-negative pairs sharing a range (about 1 / bins for
    a continuous score). Only a bins-sized table is sorted; ``n`` and
    ``positives`` are exact.
    """
    g = list(groups)
    used = df.where(col(score).isNotNull() & col(label).isNotNull()).select(
        *g, col(score).cast("double").alias("__s"), col(label).cast("long").alias("__y"))
    ranged = score_ranges(used, "__s", bins)
    per = ranged.groupBy(*g, "__range").agg(F.sum("__y").alias("__pos"), F.count(F.lit(1)).alias("__cnt"))
    per = per.withColumn("__neg", F.col("__cnt") - F.col("__pos"))
    below = F.coalesce(F.sum("__neg").over(Window.partitionBy(*g).orderBy("__range")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    credit = per.withColumn("__credit", F.col("__pos") * (below + F.col("__neg") / 2.0))
    agg = credit.groupBy(*g).agg(F.coalesce(F.sum("__cnt"), F.lit(0)).alias("n"), F.coalesce(F.sum("__pos"), F.lit(0)).alias("positives"),
                                 F.sum("__neg").alias("__N"), F.sum("__credit").alias("__c"))
    auc = F.when((F.col("positives") > 0) & (F.col("__N") > 0),
                 F.col("__c") / (F.col("positives") * F.col("__N")))
    return agg.select(*g, F.col("n").cast("long"), F.col("positives").cast("long"), auc.alias("auc"))


def logloss_accuracy(df: DataFrame, prob: str = "score", label: str = "label", eps: float = 1e-7,
                     groups: Sequence[str] = ()) -> DataFrame:
    """Mean binary cross-entropy (probabilities clipped to [eps, 1 - eps]) and accuracy at 0.5."""
    used = df.where(col(prob).isNotNull() & col(label).isNotNull())
    p = F.least(F.greatest(col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = col(label).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    hit = ((p > 0.5).cast("double") == y).cast("double")
    return used.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("logloss"),
                                     F.avg(hit).alias("accuracy"))


def best_round(curves: DataFrame, patience: int, metric: str = "auc", round_col: str = "round",
               groups: Sequence[str] = ()) -> DataFrame:
    """Early stopping on a metric curve, per group.

    Rounds are read in order. A round is a gain when its metric is strictly
    above every earlier one (null is never a gain); reading stops once
    ``patience`` rounds pass without a gain, or at the last round. Returns
    ``best_round``, ``best_<metric>`` and ``last_round`` per group.
    """
    g = list(groups)
    w = Window.partitionBy(*g).orderBy(round_col)
    prior = F.max(col(metric)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    gain = col(metric).isNotNull() & (prior.isNull() | (col(metric) > prior))
    marked = curves.withColumn("__gain_round", F.when(gain, col(round_col)))
    marked = marked.withColumn("__last_gain", F.coalesce(
        F.max("__gain_round").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    since = col(round_col) - F.col("__last_gain")
    stop = marked.withColumn("__stop", since >= patience)
    first_stop = F.min(F.when(F.col("__stop"), col(round_col))).over(Window.partitionBy(*g))
    last_read = F.coalesce(first_stop, F.max(col(round_col)).over(Window.partitionBy(*g)))
    read = stop.withColumn("__last_read", last_read).where(col(round_col) <= F.col("__last_read"))
    summary = read.groupBy(*g).agg(
        F.max("__last_read").alias("last_round"),
        F.max_by(col(round_col), F.struct(F.coalesce(col(metric), F.lit(float("-inf"))),
                                          -col(round_col))).alias("best_round"),
        F.max(col(metric)).alias(f"best_{metric}"))
    return summary.select(*g, F.col("best_round").cast("int"), F.col(f"best_{metric}"),
                          F.col("last_round").cast("int"))


def mean_curve(curves: DataFrame, metric: str = "auc", round_col: str = "round") -> DataFrame:
    """Average a per-fold metric curve over folds, round by round."""
    return curves.groupBy(round_col).agg(F.avg(col(metric)).alias(metric))
