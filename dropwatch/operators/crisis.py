"""The crisis index: first principal component of standardised negativity and search interest.

For two standardised columns the correlation matrix is [[1, r], [r, 1]], whose first
principal direction is (1, sign r) / sqrt(2); so the fit needs only moments and one
covariance sign, all from a single aggregation, plus a second pass for the range.
The fit is a one-row table that is broadcast onto the rows it scores.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_APPLY_COLUMNS = ["mean_neg", "sd_neg", "mean_trend", "sd_trend", "sign", "const_neg", "const_trend",
                  "min_index", "max_index"]
FIT_COLUMNS = ["n_rows", "mean_neg", "sd_neg", "mean_trend", "sd_trend", "sign", "min_index", "max_index"]


def _index(neg: Column, trend: Column) -> Column:
    """Raw index of (neg, trend) against the fit columns present on the row."""
    z1 = (neg - F.col("mean_neg")) / F.col("sd_neg")
    z2 = (trend - F.col("mean_trend")) / F.col("sd_trend")
    both = (z1 + F.col("sign") * z2) / math.sqrt(2.0)
    return (F.when(F.col("const_neg") & F.col("const_trend"), z1)
            .when(F.col("const_neg"), z2)
            .when(F.col("const_trend"), z1)
            .otherwise(both))


def fit_crisis_basis(history: DataFrame) -> DataFrame:
    """One row: moments, direction sign, score range and constant-column flags.

    History rows need both values non-null and not NaN; repeated observations all
    count. Population deviations of 0 are replaced by 1.
    """
    valid = history.where(F.col("negative_ratio").isNotNull() & F.col("trend_value").isNotNull()
                          & ~F.isnan("negative_ratio") & ~F.isnan("trend_value"))
    moments = valid.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("negative_ratio").alias("mean_neg"), F.stddev_pop("negative_ratio").alias("sd_neg_raw"),
        F.avg("trend_value").alias("mean_trend"), F.stddev_pop("trend_value").alias("sd_trend_raw"),
        F.covar_pop("negative_ratio", "trend_value").alias("cov"))
    moments = moments.select(
        "n_rows", "mean_neg", "mean_trend",
        F.when(F.col("sd_neg_raw") == 0, F.lit(1.0)).otherwise(F.col("sd_neg_raw")).alias("sd_neg"),
        F.when(F.col("sd_trend_raw") == 0, F.lit(1.0)).otherwise(F.col("sd_trend_raw")).alias("sd_trend"),
        F.when(F.coalesce(F.col("cov"), F.lit(0.0)) >= 0, F.lit(1)).otherwise(F.lit(-1)).alias("sign"),
        (F.col("sd_neg_raw") == 0).alias("const_neg"), (F.col("sd_trend_raw") == 0).alias("const_trend"))
    scored = valid.crossJoin(F.broadcast(moments)).select(
        _index(F.col("negative_ratio"), F.col("trend_value")).alias("p"))
    rng = scored.agg(F.min("p").alias("min_index"), F.max("p").alias("max_index"))
    return moments.crossJoin(rng)


def crisis_index_fit(history: DataFrame) -> DataFrame:
    return fit_crisis_basis(history).select(*FIT_COLUMNS)


def apply_crisis_index(rows: DataFrame, basis: DataFrame, neg: str = "negative_ratio",
                       trend: str = "trend_value") -> DataFrame:
    """Add ``crisis_index`` and its unclipped 0-100 scaling on the fitted range (a zero range reads as 1)."""
    fit = F.broadcast(basis.select(*_APPLY_COLUMNS))
    joined = rows.crossJoin(fit)
    p = _index(F.col(neg), F.col(trend))
    span = F.col("max_index") - F.col("min_index")
    scaled = 100 * (F.col("crisis_index") - F.col("min_index")) / F.when(span == 0, F.lit(1.0)).otherwise(span)
    out = joined.withColumn("crisis_index", p).withColumn("crisis_index_scaled", scaled)
    return out.drop(*_APPLY_COLUMNS)
