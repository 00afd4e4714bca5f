"""Daily price bars as downloaded: cleaning and a per-ticker quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions.dates import is_weekday, iso_weekday, weekdays_between

BAR_COLUMNS = ["company", "ticker", "trade_date", "open", "high", "low", "close", "adj_close",
               "volume", "currency"]


def nan_to_null(c: str) -> F.Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))


def ingest_price_bars(bars: DataFrame, publishers: DataFrame) -> DataFrame:
    """One bar per company and trade date, from the latest download.

    Tickers map to companies by exact text; bars of unknown tickers are dropped.
    A NaN close or adjusted close becomes null (a zero stays). Weekend bars are kept.
    Bars are hash-partitioned on ``company`` before the de-duplication, so the grouping
    and every later per-company window (calendar, returns, labels) share one exchange;
    a company's bars are bounded by its trading days, so no partition is hot.
    """
    tickers = publishers.where(F.col("ticker").isNotNull()).select("company", "ticker")
    cleaned = bars.join(tickers, "ticker").select(
        "company", "ticker", "trade_date", "open", "high", "low",
        nan_to_null("close").alias("close"), nan_to_null("adj_close").alias("adj_close"),
        "volume", "currency", "fetched_at")
    payload = F.struct(*[c for c in BAR_COLUMNS if c not in ("company", "trade_date")])
    latest = cleaned.repartition("company").groupBy("company", "trade_date").agg(
        F.max_by(payload, F.col("fetched_at")).alias("bar"))
    return latest.select(
        "company", "bar.ticker", "trade_date", "bar.open", "bar.high", "bar.low", "bar.close",
        "bar.adj_close", "bar.volume", "bar.currency", iso_weekday(F.col("trade_date")).alias("weekday"))


def price_bar_quality(bars: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per ticker: repeats, weekend bars, missing weekdays and unusable closes.

    Two-level aggregation: first per ticker and day (which also counts distinct days
    exactly), then per ticker; missing weekdays come from a closed-form weekday count.
    """
    bad_close = F.col("close").isNull() | F.isnan("close") | (F.col("close") == 0)
    per_day = bars.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_close).alias("bad_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"))
    per_ticker = per_day.groupBy("ticker").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_if(~is_weekday(F.col("trade_date"))).alias("n_weekend_days"),
        F.count_if(is_weekday(F.col("trade_date"))).alias("n_weekday_bars"),
        F.sum("bad_close").alias("n_bad_close"),
        F.sum("null_volume").alias("n_null_volume"))
    companies = publishers.where(F.col("ticker").isNotNull()).select("ticker", "company")
    return per_ticker.join(companies, "ticker", "left").select(
        "ticker", "company",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_days").cast("long").alias("n_days"),
        (F.col("n_rows") - F.col("n_days")).cast("long").alias("n_repeated"),
        "first_date", "last_date",
        F.col("n_weekend_days").cast("long").alias("n_weekend_days"),
        (weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("n_weekday_bars"))
        .cast("long").alias("n_missing_weekdays"),
        F.col("n_bad_close").cast("long").alias("n_bad_close"),
        F.col("n_null_volume").cast("long").alias("n_null_volume"))
