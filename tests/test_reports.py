"""Hand-computed cases for the report jobs, on small made-up frames."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dropwatch import jobs
from dropwatch.operators import patches, trends
from dropwatch.operators.complaints import complaint_terms, negative_review_surges
from dropwatch.operators.drawdown import price_drawdown_report

D = dt.date
DAY = dt.timedelta(days=1)


def closes(spark, company, values):
    return spark.createDataFrame([(company, D(2024, 1, 1) + i * DAY, v) for i, v in enumerate(values)],
                                 "company string, date date, close double")


def test_drawdown_with_recovery(spark):
    rows = closes(spark, "C", [100.0, 120.0, None, 90.0, float("nan"), 96.0, 0.0, 120.0, 114.0])
    got = price_drawdown_report(rows).first()
    assert (round(got.max_drawdown_pct, 6), got.peak_date, got.peak_close) == (-25, D(2024, 1, 2), 120)
    assert (got.trough_date, got.trough_close, got.recovery_date) == (D(2024, 1, 4), 90, D(2024, 1, 8))
    assert round(got.current_drawdown_pct, 6) == -5


def test_a_share_that_never_fell_has_no_peak(spark):
    got = price_drawdown_report(closes(spark, "C", [1.0, 1.0, 2.0])).first()
    assert tuple(got) == ("C", 0, None, None, None, None, None, 0)


VOTES = "company string, date date, total_votes long, negative_votes long"


def test_surge_of_two_days_and_patch_before(spark):
    daily = [1] * 28 + [4, 5, 2]
    votes = spark.createDataFrame([("C", D(2024, 1, 1) + i * DAY, 10, n) for i, n in enumerate(daily)], VOTES)
    patched = spark.createDataFrame([("C", D(2024, 1, 26)), ("E", D(2024, 1, 29))], "company string, local_date date")
    got = negative_review_surges(votes, patched).collect()
    assert [tuple(r) for r in got] == [("C", D(2024, 1, 29), D(2024, 1, 30), 2, 20, 9, D(2024, 1, 30), 1.0, True)]
    assert not negative_review_surges(votes, patched.where("company = 'E'")).first().after_patch


def test_days_without_votes_end_a_surge_and_count_as_zero(spark):
    votes = spark.createDataFrame([("C", D(2024, 1, 1), 3, 3), ("C", D(2024, 1, 3), 4, 3), ("C", D(2024, 3, 1), 2, 2)], VOTES)
    none = spark.createDataFrame([], "company string, local_date date")
    got = negative_review_surges(votes, none).orderBy("start_date").collect()
    assert [(r.start_date, r.n_days, round(r.baseline, 6)) for r in got] == [
        (D(2024, 1, 1), 1, 0), (D(2024, 1, 3), 1, round(3 / 28, 6))]


def test_complaint_terms(spark):
    # Made-up reviews.
    rows = spark.createDataFrame(
        [("C", "Crash crash!", False), ("C", "lag", False), ("C", "no crash", True), ("C", "렉 1", None), ("C", None, True)],
        "company string, review string, voted_up boolean")
    got = {r.term: (r.n_negative, r.n_positive, r.odds_ratio) for r in complaint_terms(rows).collect()}
    assert set(got) == {"crash", "lag", "no"}
    assert got["crash"][:2] == (1, 1) and got["crash"][2] == pytest.approx((1.5 * 1.5) / (1.5 * 1.5))


def test_patch_date_texts(spark):
    texts = ["2025/03/05", "5 March 2025", "05 mar 2025", "March 5, 2025", "March 5, 2025", "Sept 5 2025",
             "2025-03-05 10:00", "30 February 2025", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "date_text string")
    got = {r.date_text: (r.n_rows, r.patch_date) for r in patches.patch_date_texts(rows, rows.limit(0)).collect()}
    day = D(2025, 3, 5)
    assert got == {"2025/03/05": (1, day), "5 March 2025": (1, day), "05 mar 2025": (1, day), "March 5, 2025": (2, day),
                   "Sept 5 2025": (1, None), "2025-03-05 10:00": (1, None), "30 February 2025": (1, None), "": (1, None)}


def test_every_company_has_sentiment_or_a_reason(spark, small_dir):
    missing = [r.company for r in jobs.companies_without_sentiment(spark, small_dir).collect()]
    rated = {r.company for r in jobs.review_sentiment(spark, small_dir).select("company").distinct().collect()}
    known = {r.company for r in jobs.Tables(spark, small_dir).publishers.collect()}
    assert len(missing) == len(set(missing)) and not rated & set(missing) and known <= rated | set(missing)


def test_interest_segments(spark):
    # Made-up requests: the second and third link up, the fourth shares no day; a partial day links nothing.
    tax = spark.createDataFrame([("bug", "en", "bug", "bug")], "term string, lang string, category string, concept string")
    requests = {1: (1, [50, 100], []), 2: (2, [50, 100], []), 3: (3, [50, 100], []), 4: (10, [100, 20], [11]), 5: (11, [100, 40], [])}
    cells = [(k, "C", "", dt.datetime(2024, 2, k), D(2024, 1, first + i), first + i in partial, "G bug", v)
             for k, (first, values, partial) in requests.items() for i, v in enumerate(values)]
    unpivoted = spark.createDataFrame(cells, "fetch_id long, company string, geo string, fetched_at timestamp, "
                                             "date date, is_partial boolean, raw_keyword string, value int")
    got = [(r.segment, r.date.day, round(r.value, 6)) for r in
           trends.interest_rescaled_series(unpivoted, tax).orderBy("segment", "date").collect()]
    assert got == [(1, 1, 12.5), (1, 2, 25), (1, 3, 50), (1, 4, 100), (2, 10, 100), (2, 11, 20), (3, 11, 100), (3, 12, 40)]
