"""How far each share has fallen from its previous high, and whether it recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_drawdown_report(calendar: DataFrame) -> DataFrame:
    """Each company's deepest fall from a previous high over its weekday closes.

    Closes that are null, NaN or not above 0 are skipped. ``max_drawdown_pct`` is 0 and the peak, trough
    and recovery columns are null for a share that never fell. One exchange on ``company`` serves
    both windows and the grouping.
    """
    by_company = Window.partitionBy("company")
    so_far = by_company.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    priced = calendar.where((F.col("close") > 0) & ~F.isnan("close")).select(
        "company", "date", "close", F.max("close").over(so_far).alias("high"))
    fallen = priced.withColumn("drawdown", (F.col("close") / F.col("high") - 1) * 100)
    deepest = fallen.withColumn("low", F.min(F.struct("drawdown", "date", "close", "high")).over(by_company))
    report = deepest.groupBy("company").agg(
        F.first("low").alias("low"),
        F.min(F.when(F.col("close") == F.col("low.high"), F.col("date"))).alias("peak_date"),
        F.min(F.when((F.col("date") > F.col("low.date")) & (F.col("close") >= F.col("low.high")), F.col("date"))
              ).alias("recovery_date"),
        F.max_by("drawdown", "date").alias("current_drawdown_pct"))
    fell = F.col("low.drawdown") < 0
    return report.select(
        "company", F.col("low.drawdown").alias("max_drawdown_pct"),
        F.when(fell, F.col("peak_date")).alias("peak_date"), F.when(fell, F.col("low.high")).alias("peak_close"),
        F.when(fell, F.col("low.date")).alias("trough_date"), F.when(fell, F.col("low.close")).alias("trough_close"),
        F.when(fell, F.col("recovery_date")).alias("recovery_date"), "current_drawdown_pct")
