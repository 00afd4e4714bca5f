"""Master stage: daily signals merged onto weekday price rows, filled, indexed and featured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.functions.dates import as_date
from dropwatch.operators.crisis import apply_crisis_index
from dropwatch.operators.timeseries import (ewma_bounded, ewma_by_company, fill_both_ways, fill_forward,
                                            safe_pct_change, series_window)
from dropwatch.operators.trends import NEGATIVE_CATEGORIES
from dropwatch.settings import NEGATIVITY_SPAN, RETURN_SPAN

MASTER_COLUMNS = ["date", "company", "close", "volume", "window_start", "daily_return", "volatility_7d",
                  "negative_ratio", "trend_value", "hotfix_count", "crisis_index", "crisis_index_scaled",
                  "market_cap"]

FEATURE_COLUMNS = ["log_volume", "log_market_cap", "ema_5_return", "ema_3_neg", "panic_signal",
                   "crisis_volume_ratio", "neg_ratio_pct_chg"]


def merge_on_spine(spine: DataFrame, signals: dict[str, DataFrame]) -> DataFrame:
    """Left-join daily signals onto spine rows by (company, date) with a single exchange.

    ``signals`` maps an output column to a frame of (company, date, value) with one row
    per key. Spine rows and signal rows are unioned, hash-partitioned on ``company``
    and grouped by (company, date); the later per-company windows reuse that same
    partitioning, so merging and filling shuffle once. Signals on dates without a
    spine row are dropped.
    """
    spine_cols = [c for c in spine.columns if c not in ("company", "date")]
    typed = {c: spine.schema[c].dataType for c in spine_cols}
    parts = [spine.select("company", "date", *spine_cols, F.lit(True).alias("_spine"),
                          *[F.lit(None).cast(df.schema["value"].dataType).alias(n) for n, df in signals.items()])]
    for name, df in signals.items():
        parts.append(df.select(
            "company", "date", *[F.lit(None).cast(typed[c]).alias(c) for c in spine_cols], F.lit(False).alias("_spine"),
            *[(F.col("value") if n == name else F.lit(None).cast(d.schema["value"].dataType)).alias(n)
              for n, d in signals.items()]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    merged = union.repartition("company").groupBy("company", "date").agg(
        F.bool_or("_spine").alias("_spine"),
        *[F.max(c).alias(c) for c in spine_cols], *[F.max(n).alias(n) for n in signals])
    return merged.where("_spine").drop("_spine")


def run_signals(sentiment: DataFrame, trend: DataFrame, hotfixes: DataFrame) -> dict[str, DataFrame]:
    """The three daily signals of a run: negativity in percent, peak negative interest, hotfixes."""
    return {
        "negative_ratio": sentiment.select("company", "date", (F.col("negative_ratio") * 100).alias("value")),
        "trend_value": trend.where(F.col("category").isin(*NEGATIVE_CATEGORIES)).groupBy("company", "date").agg(
            F.max("value").cast("double").alias("value")),
        "hotfix_count": hotfixes.select("company", "date", F.col("hotfix_count").cast("long").alias("value")),
    }


def master_dataset(finance: DataFrame, signals: dict[str, DataFrame], basis: DataFrame,
                   publishers: DataFrame, rejected: DataFrame) -> DataFrame:
    """The master table of one run.

    ``rejected`` lists companies to leave out (bad app id or market cap).
    """
    kept = finance.join(rejected.select("company").distinct(), "company", "left_anti")
    merged = merge_on_spine(kept, signals)
    w = series_window()
    filled = merged.select(
        *[c for c in merged.columns if c not in ("negative_ratio", "trend_value", "hotfix_count")],
        fill_both_ways(F.col("negative_ratio"), w).alias("negative_ratio"),
        fill_both_ways(F.col("trend_value"), w).alias("trend_value"),
        F.coalesce(F.col("hotfix_count"), F.lit(0).cast("long")).alias("hotfix_count"))
    indexed = apply_crisis_index(filled, basis)
    caps = publishers.select("company", "market_cap")
    return indexed.join(caps, "company", "left").select(*MASTER_COLUMNS)


def latest_row(master: DataFrame) -> DataFrame:
    """Each company's row with the greatest date, as a grouped ``max_by`` (combines map-side)."""
    cols = [c for c in master.columns if c not in ("company",)]
    return master.groupBy("company").agg(F.max_by(F.struct(*cols), F.col("date")).alias("r")).select(
        "company", "r.*")


def override_hotfix_count(latest: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the latest row's hotfix count with the analyst's entry for the previous day.

    The latest entry (by entered_at, then override_id) for the exact company and
    ``date - 1`` is taken; it applies only when its count is non-null and >= 0.
    """
    rows = latest.select("company", "date", "hotfix_count", F.date_sub("date", 1).alias("for_date"))
    chosen = overrides.groupBy("company", "for_date").agg(
        F.max_by(F.col("hotfix_count"), F.struct("entered_at", "override_id")).alias("entry"),
        F.count(F.lit(1)).alias("_n"))
    joined = rows.join(chosen, ["company", "for_date"], "left")
    valid = F.col("entry").isNotNull() & (F.col("entry") >= 0)
    return joined.select("company", "date",
                         F.when(valid, F.col("entry").cast("long")).otherwise(F.col("hotfix_count")).alias("hotfix_count"),
                         valid.alias("overridden"))


def crisis_leaderboard(latest: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` companies by scaled crisis index (ties: company name, binary order).

    The limit is the feature of this report; ``orderBy().limit()`` runs as a per-partition
    top-k followed by a merge of k rows per partition.
    """
    top = latest.orderBy(F.col("crisis_index_scaled").desc_nulls_last(), F.col("company").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("crisis_index_scaled").desc_nulls_last(), F.col("company").asc()))
    return top.select(rank.cast("int").alias("rank"), "company", "date", "crisis_index_scaled",
                      "negative_ratio", "trend_value")


def derived_features(master: DataFrame, bounded: bool = True) -> DataFrame:
    """The seven model features over each company's rows in date order.

    With ``bounded`` (one run's trimmed window, a few dozen rows per company) the moving
    averages fold a list of values; over full histories they run in blocks.
    """
    w = series_window()
    base = master.withColumn("log_volume", F.log1p(F.col("volume").cast("double"))).withColumn(
        "log_market_cap", F.coalesce(F.log1p(F.col("market_cap")), F.lit(0.0)))
    if bounded:
        with_ema = base.withColumn("ema_5_return", ewma_bounded(F.col("daily_return"), RETURN_SPAN, w)).withColumn(
            "ema_3_neg", ewma_bounded(F.col("negative_ratio"), NEGATIVITY_SPAN, w))
    else:
        with_ema = ewma_by_company(base, {"ema_5_return": ("daily_return", RETURN_SPAN),
                                          "ema_3_neg": ("negative_ratio", NEGATIVITY_SPAN)})
    return with_ema.withColumn("panic_signal", F.col("negative_ratio") * F.col("log_volume")).withColumn(
        "crisis_volume_ratio", F.col("crisis_index_scaled") * F.col("log_volume")).withColumn(
        "neg_ratio_pct_chg", safe_pct_change(F.col("negative_ratio"), w))


def signal_history(calendar_rows: DataFrame, negativity: DataFrame, peaks: DataFrame, basis: DataFrame,
                   both_ways: bool) -> DataFrame:
    """Full-history weekday signals: negativity (percent) and peak interest filled per company,
    then the crisis index. Forward then backward when ``both_ways``, else forward only;
    what remains is 0."""
    merged = merge_on_spine(calendar_rows, {
        "negative_ratio": negativity.select("company", "date", (F.col("negative_ratio") * 100).alias("value")),
        "trend_value": peaks.select("company", "date", F.col("trend_value").cast("double").alias("value"))})
    w = series_window()

    def fill(c: str):
        if both_ways:
            return fill_both_ways(F.col(c), w)
        return F.coalesce(fill_forward(F.col(c), w), F.lit(0.0))

    filled = merged.withColumn("negative_ratio", fill("negative_ratio")).withColumn("trend_value", fill("trend_value"))
    return apply_crisis_index(filled, basis)
