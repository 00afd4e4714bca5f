"""Properties: results do not depend on row order, partitioning or other companies."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropwatch import jobs
from dropwatch.operators import crisis, timeseries
from dropwatch.plans.finance import finance_features
from dropwatch.sources.prices import ingest_price_bars
from dropwatch.sources.tables import read_table
from tests.oracle import normalise

values = st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
                  min_size=1, max_size=12)


@settings(max_examples=8, deadline=None)
@given(values)
def test_fill_both_ways_is_idempotent(spark, xs):
    rows = [("C", dt.date(2024, 1, 1) + dt.timedelta(days=i), x) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "company string, date date, x double")
    once = df.withColumn("x", timeseries.fill_both_ways(F.col("x")))
    twice = once.withColumn("x", timeseries.fill_both_ways(F.col("x")))
    assert [r["x"] for r in once.orderBy("date").collect()] == [r["x"] for r in twice.orderBy("date").collect()]


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


def test_finance_ignores_row_order_and_partition_count(spark, small_dir):
    bars = read_table(spark, small_dir, "price_bars")
    pubs = read_table(spark, small_dir, "publishers")
    base = rows_of(finance_features(ingest_price_bars(bars, pubs), "2025-12-31"))
    shuffled = bars.orderBy(F.rand(7)).repartition(5)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows_of(finance_features(ingest_price_bars(shuffled, pubs), "2025-12-31"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base == other


def test_adding_a_company_leaves_the_others_unchanged(spark, small_dir):
    bars = read_table(spark, small_dir, "price_bars")
    pubs = read_table(spark, small_dir, "publishers")
    first = pubs.select("company").orderBy("company").first()["company"]
    without = rows_of(finance_features(ingest_price_bars(bars, pubs.where(F.col("company") != first)), "2025-12-31"))
    full = finance_features(ingest_price_bars(bars, pubs), "2025-12-31").where(F.col("company") != first)
    assert rows_of(full) == without


def test_history_scores_span_exactly_0_to_100(spark, small_dir):
    hist = read_table(spark, small_dir, "crisis_history")
    basis = crisis.fit_crisis_basis(hist)
    valid = hist.where(F.col("negative_ratio").isNotNull() & F.col("trend_value").isNotNull()
                       & ~F.isnan("negative_ratio") & ~F.isnan("trend_value"))
    scored = crisis.apply_crisis_index(valid, basis).agg(F.min("crisis_index_scaled").alias("lo"),
                                                         F.max("crisis_index_scaled").alias("hi")).first()
    assert math.isclose(scored["lo"], 0.0, abs_tol=1e-9) and math.isclose(scored["hi"], 100.0, abs_tol=1e-9)


def test_vote_ratios_sum_to_one(spark, small_dir):
    bad = jobs.daily_review_votes(spark, small_dir).where(
        F.abs(F.col("negative_ratio") + F.col("positive_ratio") - 1) > 1e-12).count()
    assert bad == 0
