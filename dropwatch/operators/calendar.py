"""Weekday calendars per company and price series aligned onto them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch.functions.dates import as_date, is_weekday


def business_day_spine(companies: DataFrame, start, end) -> DataFrame:
    """One row per company and Monday-Friday date in [start, end]; no holiday calendar.

    Generated per company row with ``sequence`` + ``explode``: no join, no shuffle.
    """
    days = F.filter(F.sequence(as_date(start), as_date(end)), lambda d: F.weekday(d) < 5)
    return companies.select("company", F.explode(days).alias("date"))


def align_weekdays(obs: DataFrame, values: list[str], start: Column | None = None,
                   end: Column | None = None) -> DataFrame:
    """Put each company's observations onto a weekday calendar and fill gaps forward.

    ``obs`` holds at most one row per (company, date). The calendar runs from ``start``
    to ``end`` when given (literal dates), else from the company's first to last
    observation (weekend ones included). Weekend observations only bound the range;
    they never appear and never feed a fill. Each value column is filled separately
    from its last non-null value; a leading gap stays null. ``is_filled`` marks weekdays
    without an observation.

    Plan: a single exchange on ``company``. Calendar dates are generated next to the
    company's first observation (``explode`` keeps the partitioning), so the fill
    window and the duplicate check share that one sort.
    """
    by_company = Window.partitionBy("company")
    first_row = Window.partitionBy("company").orderBy("date")
    lo = start if start is not None else F.min("date").over(by_company)
    hi = end if end is not None else F.max("date").over(by_company)
    staged = (obs.withColumn("_lo", lo).withColumn("_hi", hi)
              .withColumn("_rn", F.row_number().over(first_row)))
    empty = {v: F.lit(None).cast(obs.schema[v].dataType) for v in values}
    own = F.when(is_weekday(F.col("date")),
                 F.array(F.struct(F.col("date").alias("date"), F.lit(True).alias("_bar"),
                                  *[F.col(v).alias(v) for v in values])))
    calendar = F.when(F.col("_rn") == 1, F.transform(
        F.filter(F.sequence(F.col("_lo"), F.col("_hi")), lambda d: F.weekday(d) < 5),
        lambda d: F.struct(d.alias("date"), F.lit(False).alias("_bar"),
                           *[empty[v].alias(v) for v in values])))
    entry_type = T.ArrayType(T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("_bar", T.BooleanType())]
        + [T.StructField(v, obs.schema[v].dataType) for v in values]))
    none = F.array().cast(entry_type)
    entries = F.concat(F.coalesce(own.cast(entry_type), none), F.coalesce(calendar.cast(entry_type), none))
    rows = staged.select("company", F.explode(entries).alias("_e")).select("company", "_e.*")
    if start is not None:
        rows = rows.where((F.col("date") >= start) & (F.col("date") <= end))
    ordered = Window.partitionBy("company").orderBy("date", F.col("_bar").desc())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.select(
        "company", "date", "_bar",
        F.lag("date").over(ordered).alias("_prev_date"),
        *[F.last(v, ignorenulls=True).over(running).alias(v) for v in values])
    keep = F.col("_bar") | F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("date"))
    return filled.where(keep).select("company", "date", *values, (~F.col("_bar")).alias("is_filled"))


def align_to_calendar(bars: DataFrame) -> DataFrame:
    """Full-history weekday close and volume per company from cleaned bars."""
    obs = bars.select("company", F.col("trade_date").alias("date"), "close", "volume")
    return align_weekdays(obs, ["close", "volume"])
