"""How far features have moved from their history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.functions.dates import as_date
from dropwatch.sinks.tables import materialise

#: Days before the run's date that count as current.
CURRENT_DAYS = 30
#: Bins of about equal shares of the past values.
BINS = 10
#: Smaller shares of a bin are read as this one.
LEAST_SHARE = 0.0001


def value_counts(history: DataFrame, features: Sequence[str], as_of: str | dt.date) -> DataFrame:
    """``feature, value, past, current``: how often each value occurs before and in the current days.

    Values are rounded to 6 decimals. Unusable ones share the value null and count nowhere.
    """
    day = as_date(as_of)
    is_current = F.col("date") >= F.date_sub(day, CURRENT_DAYS)
    typed = history.where(F.col("date") <= day).select(is_current.alias("is_current"), *[F.col(f).cast("double").alias(f) for f in features])
    long = typed.unpivot("is_current", list(features), "feature", "value")
    usable = ~F.isnan("value") & (F.abs("value") != float("inf"))
    value = F.when(usable, F.round("value", 6)).alias("value")
    return long.select("feature", "is_current", value).groupBy("feature", "value").agg(
        F.count_if(F.col("value").isNotNull() & ~F.col("is_current")).alias("past"),
        F.count_if(F.col("value").isNotNull() & F.col("is_current")).alias("current"))


def past_cuts(counts: DataFrame) -> DataFrame:
    """``feature, n, cuts``: the distinct values that part the past values into ``BINS`` shares.

    Values are spread over tasks by ranges. A value's rank is what earlier ranges hold plus its rank in its own
    range, so no task sorts a whole feature.
    """
    past = counts.where("past > 0").select("feature", "value", "past")
    ranged = materialise(past.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "drift-ranges")
    parts = ranged.groupBy("feature", "part").agg(F.sum("past").alias("held"))
    of_feature = Window.partitionBy("feature")
    before = parts.select(
        "feature", "part", F.sum("held").over(of_feature).alias("n"),
        (F.sum("held").over(of_feature.orderBy("part")) - F.col("held")).alias("before"))
    up_to = F.col("before") + F.sum("past").over(Window.partitionBy("feature", "part").orderBy("value"))
    ranked = ranged.join(before, ["feature", "part"]).withColumn("up_to", up_to)
    # The number of tenths reached with this value exceeds that before it.
    reached = F.least(F.lit(BINS - 1), F.floor(BINS * F.col("up_to") / F.col("n")))
    is_cut = reached > F.floor(BINS * (F.col("up_to") - F.col("past")) / F.col("n"))
    return ranked.groupBy("feature").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.when(is_cut, F.col("value")))).alias("cuts"))


def feature_drift(history: DataFrame, features: Sequence[str], as_of: str | dt.date) -> DataFrame:
    """Per feature: values and means of both sides, and the population stability index between them.

    A mean or index is null where a side that it needs has no values. A history without rows up to ``as_of`` gives no rows.
    """
    counts = materialise(value_counts(history, features, as_of), "drift-values")
    binned = counts.join(past_cuts(counts).select("feature", "cuts"), "feature", "left").withColumn(
        "bin", F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut < F.col("value"))))
    bins = binned.groupBy("feature", "bin").agg(
        F.sum("past").alias("past"), F.sum("current").alias("current"),
        F.sum(F.col("value") * F.col("past")).alias("past_sum"), F.sum(F.col("value") * F.col("current")).alias("current_sum"))
    of_feature = Window.partitionBy("feature")  # ten rows each
    p, q = (F.greatest(F.try_divide(F.col(side), F.sum(side).over(of_feature)), F.lit(LEAST_SHARE)) for side in ("past", "current"))
    shares = bins.withColumn("moved", (q - p) * F.ln(q / p))
    return shares.groupBy("feature").agg(
        F.sum("past").alias("n_past"), F.sum("current").alias("n_current"),
        F.try_divide(F.sum("past_sum"), F.sum("past")).alias("mean_past"),
        F.try_divide(F.sum("current_sum"), F.sum("current")).alias("mean_current"),
        F.when((F.sum("past") > 0) & (F.sum("current") > 0), F.sum("moved")).alias("psi"))
