"""Approximate aggregates stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from dropwatch import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_reviewers_within_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    approx = {r["company"]: r for r in jobs.approx_distinct_reviewers(spark, d).collect()}
    exact = jobs.ingest_reviews(spark, d).where(F.col("author_id").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("author_id").alias("k")).collect()
    assert approx and len(approx) == len(exact)
    for r in exact:
        a = approx[r["company"]]
        assert a["n_reviews"] == r["n"]
        bound = 1 if r["k"] < 20 else 0.05 * r["k"]
        assert abs(a["approx_authors"] - r["k"]) <= bound


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_playtime_quantiles_rank_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["company"]: r for r in jobs.playtime_quantiles(spark, d).collect()}
    values = jobs.ingest_reviews(spark, d).where(F.col("playtime_at_review").isNotNull()).groupBy("company").agg(
        F.sort_array(F.collect_list("playtime_at_review")).alias("v")).collect()
    for r in values:
        v, g = r["v"], got[r["company"]]
        n = len(v)
        assert g["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == g[col]]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1
