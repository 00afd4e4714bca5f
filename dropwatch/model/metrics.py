"""Threshold choice and evaluation over scored rows, distributed end to end.

Cumulative true/false positive counts over scores in descending order are built
from bucketed prefix sums: distinct scores are grouped into a fixed number of score
buckets, bucket totals (a table of at most ``SCORE_BUCKETS + 1`` rows) give each
bucket's offset, and a window per bucket finishes the running sums. No step sorts
all scores in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.settings import F_BETA

SCORE_BUCKETS = 1024


def stand_in_score(scaled_index: Column) -> Column:
    """A deterministic score in [0, 1]: the scaled crisis index over 100, clipped."""
    return F.least(F.greatest(scaled_index / 100, F.lit(0.0)), F.lit(1.0))


def cumulative_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score s: its positives and negatives and the counts of rows scoring >= s.

    Columns: s, pos, neg, tp, fp, total_pos, total_neg.
    """
    per = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    bucket = F.least(F.greatest(F.floor(F.col("s") * SCORE_BUCKETS), F.lit(0)), F.lit(SCORE_BUCKETS)).cast("int")
    per = per.withColumn("b", bucket)
    totals = per.groupBy("b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    before = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "b", F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("off_p"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("off_n"),
        F.sum("bp").over(Window.partitionBy()).alias("total_pos"),
        F.sum("bn").over(Window.partitionBy()).alias("total_neg"))
    running = Window.partitionBy("b").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return per.join(F.broadcast(offsets), "b").select(
        "s", "pos", "neg",
        (F.col("off_p") + F.sum("pos").over(running)).alias("tp"),
        (F.col("off_n") + F.sum("neg").over(running)).alias("fp"),
        "total_pos", "total_neg")


def f_beta(precision: Column, recall: Column, beta: float = F_BETA) -> Column:
    b2 = beta * beta
    return F.when(precision + recall > 0, (1 + b2) * precision * recall / (b2 * precision + recall)).otherwise(0.0)


def tune_threshold(scored: DataFrame, beta: float = F_BETA, score: str = "score", label: str = "label") -> DataFrame:
    """The distinct score maximising F-beta (ties: the higher score), with its F, precision and recall."""
    cum = cumulative_counts(scored, score, label)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("total_pos")), F.lit(0.0))
    cand = cum.select(F.col("s").alias("threshold"), precision.alias("precision"), recall.alias("recall")).withColumn(
        "f_beta", f_beta(F.col("precision"), F.col("recall"), beta))
    best = cand.agg(F.max_by(F.struct("threshold", "f_beta", "precision", "recall"),
                             F.struct("f_beta", "threshold")).alias("b"))
    return best.select("b.threshold", "b.f_beta", "b.precision", "b.recall")


def evaluate(scored: DataFrame, threshold_row: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at the threshold of the one-row ``threshold_row`` and trapezoidal PR-AUC.

    The PR curve takes, for each distinct score in descending order, the precision and
    recall of predicting scores >= it, starting from (0, first precision). A point's
    predecessor is the same counts less its own rows, so no ordering across rows is
    needed beyond the cumulative counts. Precision is 0 when nothing is predicted.
    """
    thr = threshold_row.select(F.col("threshold").cast("double").alias("threshold"))
    at = scored.select(F.col(score).alias("_s"), F.col(label).alias("_l")).crossJoin(F.broadcast(thr))
    pred = F.col("_s") >= F.col("threshold")
    counts = at.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_l") == 1).alias("n_positive"),
        F.count_if(pred & (F.col("_l") == 1)).alias("tp"), F.count_if(pred).alias("n_pred"))
    point = thr.join(counts, "threshold", "left").na.fill(0, ["n_rows", "n_positive", "tp", "n_pred"])
    cum = cumulative_counts(scored, score, label)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("total_pos")), F.lit(0.0))
    tp0, fp0 = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    prev_prec = F.coalesce(F.try_divide(tp0, tp0 + fp0), prec)
    prev_rec = F.coalesce(F.try_divide(tp0, F.col("total_pos")), F.lit(0.0))
    area = cum.agg(F.coalesce(F.sum((rec - prev_rec) * (prec + prev_prec) / 2), F.lit(0.0)).alias("pr_auc"))
    return point.crossJoin(area).select(
        "threshold",
        F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("n_positive")), F.lit(0.0)).alias("recall"),
        "pr_auc", F.col("n_rows").cast("long").alias("n_rows"), F.col("n_positive").cast("long").alias("n_positive"))
