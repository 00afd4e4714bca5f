"""Review windows around launches and patches: the dates on which reviews are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions.dates import as_date
from dropwatch.settings import LAUNCH_WINDOW_DAYS, LOOKBACK_DAYS, PATCH_WINDOW_DAYS


def _window_dates(df: DataFrame, day_col: str, offsets: tuple[int, int], lower) -> DataFrame:
    lo, hi = offsets
    days = F.sequence(F.date_add(F.col(day_col), lo), F.date_add(F.col(day_col), hi))
    out = df.where(F.col(day_col).isNotNull()).select("company", F.explode(days).alias("date"))
    return out if lower is None else out.where(F.col("date") >= lower)


def launch_window(launch_days: DataFrame, as_of, lookback: int = LOOKBACK_DAYS,
                  offsets: tuple[int, int] = LAUNCH_WINDOW_DAYS) -> DataFrame:
    """Launch day to +3, kept from ``as_of - lookback`` on; no upper bound."""
    lower = None if as_of is None else F.date_sub(as_date(as_of), lookback)
    return _window_dates(launch_days, "launch_day", offsets, lower)


def patch_window(local_dates: DataFrame, as_of, lookback: int = LOOKBACK_DAYS,
                 offsets: tuple[int, int] = PATCH_WINDOW_DAYS) -> DataFrame:
    """Local patch day -3 to +3, kept from ``as_of - lookback`` on; overlaps give one row."""
    lower = None if as_of is None else F.date_sub(as_date(as_of), lookback)
    return _window_dates(local_dates, "local_date", offsets, lower).distinct()


def target_dates(launch: DataFrame, patch: DataFrame) -> DataFrame:
    """Distinct union of launch and patch window dates, flagging where each date comes from."""
    both = launch.select("company", "date", F.lit(True).alias("l"), F.lit(False).alias("p")).unionByName(
        patch.select("company", "date", F.lit(False).alias("l"), F.lit(True).alias("p")))
    return both.groupBy("company", "date").agg(
        F.bool_or("l").alias("from_launch"), F.bool_or("p").alias("from_patch"))
