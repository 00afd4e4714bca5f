"""Search-interest responses: one row per request, day and keyword list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_interest(responses: DataFrame) -> DataFrame:
    """One row per response row and keyword position; null values and partial days are kept."""
    pos = responses.select(
        "fetch_id", "company", "geo", "fetched_at", "date", "is_partial", "values",
        F.posexplode("keywords").alias("i", "raw_keyword"))
    return pos.select(
        "fetch_id", "company", "geo", "fetched_at", "date", "is_partial", "raw_keyword",
        F.try_element_at(F.col("values"), F.col("i") + 1).cast("int").alias("value"))
