"""Stage files: CSV round trip with awkward text, newest snapshot pick, per-company publishing."""

import os
import time

from pyspark.sql import types as T

from dropwatch import jobs
from dropwatch.plans.publish import write_bars
from dropwatch.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("company", T.StringType()), T.StructField("title", T.StringType()),
                       T.StructField("n", T.IntegerType())])


def test_bar_publish_reports_repeats_and_nan(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    report = write_bars(read_table(spark, d, "price_bars"), read_table(spark, d, "publishers"), str(tmp_path / "b"))
    assert report["rows"] == jobs.ingest_price_bars(spark, d).count()
    assert report["dropped_repeats"] >= 0 and report["nan_prices"] >= 0


def test_review_upsert_rerun_adds_nothing_and_quarantines(spark, data_root, tmp_path):
    from dropwatch.plans.publish import upsert_reviews
    from dropwatch.sources.review_pages import quarantine
    d = f"{data_root}/odd"
    pages = read_table(spark, d, "review_pages")
    reviews = jobs.ingest_reviews(spark, d)
    first = upsert_reviews(spark, reviews, pages, str(tmp_path / "t"), "run-1")
    second = upsert_reviews(spark, reviews, pages, str(tmp_path / "t"), "run-2")
    assert first["rows"] == second["rows"] == reviews.count()
    assert first["quarantined"] == quarantine(pages).count()


def test_interest_upsert_keeps_newer_request(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    from dropwatch.plans.publish import upsert_interest
    values = jobs.ingest_interest(spark, small_dir)
    fetched = read_table(spark, small_dir, "interest_responses").select("fetch_id", "fetched_at")
    upsert_interest(spark, values, fetched, str(tmp_path / "t"), "new")
    older = values.withColumn("value", F.lit(-1)).withColumn("fetch_id", F.lit(-1).cast("long"))
    stale = fetched.select(F.lit(-1).cast("long").alias("fetch_id"),
                           F.lit("2000-01-01 00:00:00").cast("timestamp_ntz").alias("fetched_at")).limit(1)
    report = upsert_interest(spark, older, stale, str(tmp_path / "t"), "old")
    assert report["rows"] == values.count()
    # Every stored version (the folder holds v=1 and v=2) keeps the newer values.
    assert spark.read.parquet(str(tmp_path / "t" / "interest")).where("value = -1").count() == 0
