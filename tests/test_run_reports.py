"""Feature drift against a plain version, and the account of an ingest run."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dropwatch import jobs
from dropwatch.operators.drift import feature_drift
from dropwatch.sinks.tables import KeyedTable
from dropwatch.sources.tables import Tables

AS_OF = dt.date(2025, 12, 31)


def plain_drift(rows: list[dict], feature: str) -> tuple:
    usable = [(r["date"], round(float(r[feature]), 6)) for r in rows if r["date"] <= AS_OF and r[feature] is not None and math.isfinite(r[feature])]
    first = AS_OF - dt.timedelta(30)
    past, current = sorted(v for d, v in usable if d < first), [v for d, v in usable if d >= first]
    cuts = sorted({next(v for i, v in enumerate(past) if 10 * sum(x <= v for x in past[i:]) + 10 * i >= k * len(past)) for k in range(1, 10)}) if past else []
    psi = None
    if past and current:
        psi = 0.0
        for low, high in zip([-math.inf, *cuts], [*cuts, math.inf]):
            p, q = (max(0.0001, sum(low < v <= high for v in side) / len(side)) for side in (past, current))
            psi += (q - p) * math.log(q / p)
    mean = lambda side: sum(side) / len(side) if side else None
    return len(past), len(current), mean(past), mean(current), psi


def test_feature_drift(spark):
    """Made-up features: spread, skewed, constant, mostly null, without one of the sides, and without any value."""
    rng, rows = random.Random(3), []
    for i in range(400):
        day = AS_OF - dt.timedelta(i % 100 - 2)
        recent = day >= AS_OF - dt.timedelta(30)
        rows.append({"date": day, "spread": rng.gauss(0.5 if recent else 0, 1), "few": float(rng.choice([0, 0, 0, 1, 2])), "constant": 7.0,
                     "odd": rng.choice([None, math.nan, math.inf, -math.inf, -0.0, 1e12, 0.1234567]),
                     "past_only": None if recent else 1.5, "current_only": 2.5 if recent else None, "nothing": None})
    features = [c for c in rows[0] if c != "date"]
    history = spark.createDataFrame(rows, "date date, " + ", ".join(f"{f} double" for f in features)).repartition(5)
    got = {r.feature: tuple(r)[1:] for r in feature_drift(history, features, AS_OF).collect()}
    assert set(got) == set(features)
    for feature in features:
        assert got[feature] == pytest.approx(plain_drift(rows, feature), nan_ok=False), feature
    assert feature_drift(history.where("false"), features, AS_OF).count() == 0


def test_ingest_run_accounts_for_every_record(spark, small_dir, tmp_path):
    out_dir, t = str(tmp_path / "run"), Tables(spark, small_dir)
    report = {}
    for _ in range(2):
        last, report = report, defaultdict(dict)
        for r in jobs.ingest_run_report(spark, small_dir, out_dir).collect():
            report[r.source][r.outcome] = r.n_records
    assert report == last and all(n > 0 for outcomes in report.values() for n in outcomes.values())

    reviews, values = jobs.flatten_review_pages(spark, small_dir), jobs.unpivot_interest(spark, small_dir)
    records = {"publishers": t.publishers, "price_bars": t.price_bars, "review_pages": t.review_pages, "reviews": reviews, "interest_values": values}
    assert {s: sum(report[s].values()) for s in records} == {s: df.count() for s, df in records.items()}
    assert report["publishers"].get("rejected", 0) == jobs.validate_entities(spark, small_dir).select("company").distinct().count()
    assert report["reviews"]["kept"] == reviews.select("company", "recommendation_id").distinct().count()
    rows = [*jobs.extract_patch_rows(spark, small_dir).select("company", "build_text").collect(), *jobs.scan_patch_exports(spark, small_dir).select("company", "build_text").collect()]
    builds = [(r.company, int(r.build_text)) for r in rows if r.build_text and r.build_text.strip().isdigit()]
    outcomes = report["patch_rows"]
    assert (outcomes.get("bad_build", 0), outcomes.get("repeated", 0)) == (len(rows) - len(builds), len(builds) - len(set(builds)))

    for name, keys, query in (("reviews", ["company", "recommendation_id"], jobs.ingest_reviews), ("patches", ["company", "build_id"], jobs.ingest_patches),
                              ("interest", ["company", "geo", "raw_keyword", "date"], jobs.ingest_interest)):
        want = query(spark, small_dir)
        table = KeyedTable(spark, f"{out_dir}/{name}", keys, want.schema)
        assert table.current_version() == 1
        assert table.read().exceptAll(want).isEmpty() and table.read().count() == want.count()
    bad = spark.read.parquet(f"{out_dir}/quarantine")
    assert bad.count() == report["review_pages"].get("status", 0) + report["review_pages"].get("unparsable", 0) + report["review_pages"].get("no_reviews_list", 0)
    assert bad.where(F.col("body").isNull()).isEmpty()
