"""Reproducible company-level splits and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_BUCKETS = 5


def entity_holdout(companies: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Whole companies to folds 1..n-1 or the test set (bucket 0).

    bucket = first 8 hex digits of MD5(company, UTF-8) as an unsigned integer, mod n.
    """
    h = F.conv(F.substring(F.md5(F.col("company")), 1, 8), 16, 10).cast("long")
    bucket = F.pmod(h, F.lit(n_buckets)).cast("int")
    out = companies.select("company").distinct().withColumn("bucket", bucket)
    return out.select("company", "bucket",
                      F.when(F.col("bucket") == 0, "test").otherwise("train").alias("role"),
                      F.when(F.col("bucket") != 0, F.col("bucket")).cast("int").alias("fold"))


def class_balance(labelled: DataFrame) -> DataFrame:
    """Weight n / (2 * n_class) per label present; weights times counts sum to n."""
    counts = labelled.groupBy(F.col("label").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("n"))
    return counts.crossJoin(F.broadcast(total)).select(
        "label", "n_rows", (F.col("n") / (2 * F.col("n_rows"))).alias("weight"))
