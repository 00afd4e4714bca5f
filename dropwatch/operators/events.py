"""Event studies: price reactions around patches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.operators.timeseries import series_window


def next_weekday(day):
    """The day itself on Monday-Friday, else the following Monday."""
    return F.date_add(day, F.when(F.weekday(day) == 5, 2).when(F.weekday(day) == 6, 1).otherwise(0))


def patch_return_event_study(patches: DataFrame, calendar_rows: DataFrame, horizon: int = 3) -> DataFrame:
    """Return from the close before each patch's first weekday to the close ``horizon - 1`` rows after it.

    Calendar rows are every weekday of a company's bar range, so the event row is the
    patch date's next weekday (or the first row when the patch predates the prices):
    one equi-join on (company, date), with the base and end closes read by
    ``lag``/``lead`` on the calendar first.
    """
    w = series_window()
    cal = calendar_rows.select("company", "date", F.lag("close").over(w).alias("base"),
                               F.lead("close", horizon - 1).over(w).alias("end"))
    span = calendar_rows.groupBy("company").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    dated = patches.where(F.col("patch_date").isNotNull()).select("company", "build_id", "is_hotfix", "patch_date")
    events = dated.join(span, "company").withColumn(
        "target", F.greatest(next_weekday(F.col("patch_date")), F.col("first_date")))
    events = events.withColumn("target", F.when(F.col("target") <= F.col("last_date"), F.col("target")))
    joined = events.join(cal.withColumnRenamed("date", "target"), ["company", "target"], "left")
    ret = F.when(F.col("base") != 0, (F.try_divide(F.col("end"), F.col("base")) - 1) * 100)
    return joined.select("company", "build_id", "is_hotfix", "patch_date", F.col("target").alias("event_date"),
                         ret.alias("cum_return_3d"))
