"""Feature history: the full weekday feature and label table used for training and research.

Unlike a scoring run it never fills backwards, so no row sees a later signal, and it
covers each company's whole price history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.operators.calendar import align_to_calendar
from dropwatch.operators.crisis import apply_crisis_index
from dropwatch.operators.timeseries import (daily_return, fill_forward, forward_drop_label, rolling_volatility,
                                            series_window)
from dropwatch.plans.master import FEATURE_COLUMNS, derived_features, merge_on_spine

BACKFILL_COLUMNS = ["company", "date", "close", "volume", "daily_return", "volatility_7d", "negative_ratio",
                    "trend_value", "hotfix_count", "crisis_index", "crisis_index_scaled", "market_cap",
                    *FEATURE_COLUMNS, "label"]


def write_by_month(history: DataFrame, out_dir: str) -> DataFrame:
    """Write the table to the new folder ``out_dir``, partitioned by ``month``, and return it as read from there."""
    monthly = history.withColumn("month", F.date_format("date", "yyyy-MM"))
    monthly.hint("rebalance", "month").write.partitionBy("month").parquet(out_dir)
    return history.sparkSession.read.schema(monthly.schema).parquet(out_dir).select(*history.columns)


def feature_history_backfill(bars: DataFrame, window_votes: DataFrame, peaks: DataFrame, hotfixes: DataFrame,
                             basis: DataFrame, publishers: DataFrame) -> DataFrame:
    """Weekday rows from each company's first to last bar with features and the drop label.

    ``window_votes`` are daily votes on launch or patch window dates (no lower bound);
    ``peaks`` the daily peak negative interest; ``hotfixes`` the daily hotfix counts.
    """
    cal = align_to_calendar(bars)
    w = series_window()
    nxt, label = forward_drop_label(F.col("close"), w=w)
    prices = cal.withColumn("daily_return", daily_return(F.col("close"), w)).withColumn("label", label)
    prices = prices.withColumn("volatility_7d", rolling_volatility(F.col("daily_return"), w=w)).drop("is_filled")
    merged = merge_on_spine(prices, {
        "negative_ratio": window_votes.select("company", "date", (F.col("negative_ratio") * 100).alias("value")),
        "trend_value": peaks.select("company", "date", F.col("trend_value").cast("double").alias("value")),
        "hotfix_count": hotfixes.select("company", "date", F.col("hotfix_count").cast("long").alias("value"))})
    filled = merged.select(
        "company", "date", "label",
        F.coalesce("close", F.lit(0.0)).alias("close"),
        F.coalesce("volume", F.lit(0).cast("long")).alias("volume"),
        F.coalesce("daily_return", F.lit(0.0)).alias("daily_return"),
        F.coalesce("volatility_7d", F.lit(0.0)).alias("volatility_7d"),
        F.coalesce(fill_forward(F.col("negative_ratio"), w), F.lit(0.0)).alias("negative_ratio"),
        F.coalesce(fill_forward(F.col("trend_value"), w), F.lit(0.0)).alias("trend_value"),
        F.coalesce("hotfix_count", F.lit(0).cast("long")).alias("hotfix_count"))
    indexed = apply_crisis_index(filled, basis).join(publishers.select("company", "market_cap"), "company", "left")
    return derived_features(indexed, bounded=False).select(*BACKFILL_COLUMNS)
