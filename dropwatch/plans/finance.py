"""Finance stage: the weekday price table of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions.dates import as_date
from dropwatch.operators.calendar import align_weekdays
from dropwatch.operators.timeseries import daily_return, rolling_volatility, series_window
from dropwatch.settings import LOOKBACK_DAYS, WARMUP_DAYS


def finance_features(bars: DataFrame, as_of, lookback: int = LOOKBACK_DAYS,
                     warmup: int = WARMUP_DAYS) -> DataFrame:
    """Weekday close, volume, return and 7-row volatility for the ``lookback`` days before ``as_of``.

    ``bars`` are cleaned bars (``ingest_price_bars``). Bars of [as_of - lookback - warmup,
    as_of) are read (the filter reaches the parquet scan); the calendar covers
    [as_of - lookback - warmup, as_of]; the statistics run over that whole span and the
    warm-up is trimmed afterwards, then remaining nulls become 0.
    """
    day = as_date(as_of)
    start = F.date_sub(day, lookback + warmup)
    window_start = F.date_sub(day, lookback)
    obs = (bars.where((F.col("trade_date") >= start) & (F.col("trade_date") < day))
           .select("company", F.col("trade_date").alias("date"), "close", "volume"))
    cal = align_weekdays(obs, ["close", "volume"], start=start, end=day)
    w = series_window()
    with_ret = cal.withColumn("daily_return", daily_return(F.col("close"), w))
    with_vol = with_ret.withColumn("volatility_7d", rolling_volatility(F.col("daily_return"), w=w))
    return with_vol.where(F.col("date") >= window_start).select(
        "company", "date",
        F.coalesce("close", F.lit(0.0)).alias("close"),
        F.coalesce("volume", F.lit(0).cast("long")).alias("volume"),
        window_start.alias("window_start"),
        F.coalesce("daily_return", F.lit(0.0)).alias("daily_return"),
        F.coalesce("volatility_7d", F.lit(0.0)).alias("volatility_7d"))
