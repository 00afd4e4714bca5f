"""Hand-computed cases for single operators, on small frames built here (with odd rows)."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from dropwatch.functions.dates import epoch_local_date, parse_launch_date, parse_mixed_dates, weekdays_between
from dropwatch.functions.text import is_hotfix, last_token
from dropwatch.model.metrics import evaluate, tune_threshold
from dropwatch.operators import calendar, crisis, event_windows, reviews, timeseries, trends
from dropwatch.sources.patch_exports import scan_patch_exports
from dropwatch.sources.patch_pages import extract_patch_rows

D = dt.date


def series(spark, values, col="x", start=D(2024, 1, 1)):
    rows = [("C", start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"company string, date date, {col} double")


def collect(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def approx(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=1e-6))
               for x, y in zip(a, b)) and len(a) == len(b)


def test_weekday_spine_counts_23_days(spark):
    comp = spark.createDataFrame([("C",)], "company string")
    assert calendar.business_day_spine(comp, D(2024, 1, 1), D(2024, 1, 31)).count() == 23
    row = spark.range(1).select(weekdays_between(F.lit(D(2024, 1, 1)), F.lit(D(2024, 1, 31))).alias("n")).first()
    assert row["n"] == 23


def test_monday_takes_friday_bar_and_weekend_bar_is_ignored(spark):
    bars = spark.createDataFrame([("C", D(2024, 1, 5), 10.0, 5), ("C", D(2024, 1, 6), 99.0, 7),
                                  ("C", D(2024, 1, 9), 11.0, 6)],
                                 "company string, trade_date date, close double, volume long")
    out = {r["date"]: r for r in calendar.align_to_calendar(bars).collect()}
    assert out[D(2024, 1, 8)]["close"] == 10.0 and out[D(2024, 1, 8)]["volume"] == 5
    assert out[D(2024, 1, 8)]["is_filled"] and D(2024, 1, 6) not in out


def test_daily_return_and_volatility(spark):
    df = series(spark, [100, 110, 110, 99, 99, 108.9, 108.9, 98.01], "close")
    ret = df.withColumn("r", timeseries.daily_return(F.col("close")))
    assert approx(collect(ret, "r"), [None, 10, 0, -10, 0, 10, 0, -10])
    vol = ret.withColumn("v", timeseries.rolling_volatility(F.col("r")))
    assert approx(collect(vol, "v"), [None] * 7 + [8.164966])


def test_fill_both_ways(spark):
    df = series(spark, [None, None, 20, None, 50]).unionByName(
        spark.createDataFrame([("E", D(2024, 1, 1), None)], "company string, date date, x double"))
    out = df.withColumn("f", timeseries.fill_both_ways(F.col("x")))
    assert collect(out.where("company = 'C'"), "f") == [20, 20, 20, 20, 50]
    assert collect(out.where("company = 'E'"), "f") == [0]


def test_ewma_bounded_and_grouped_agree_with_hand_values(spark):
    df = series(spark, [3, 6, 0, 9])
    b5 = collect(df.withColumn("e", timeseries.ewma_bounded(F.col("x"), 5)), "e")
    b3 = collect(df.withColumn("e", timeseries.ewma_bounded(F.col("x"), 3)), "e")
    assert approx(b5, [3, 4, 2.666667, 4.777778]) and approx(b3, [3, 4.5, 2.25, 5.625])
    g = timeseries.ewma_by_company(df, {"e5": ("x", 5), "e3": ("x", 3)})
    assert approx(collect(g, "e5"), b5) and approx(collect(g, "e3"), b3)


def test_safe_pct_change(spark):
    out = series(spark, [0, 0, 50, 25, 0]).withColumn("p", timeseries.safe_pct_change(F.col("x")))
    assert approx(collect(out, "p"), [0, 0, 0, -0.5, -1])


def test_forward_drop_label(spark):
    df = series(spark, [100, 99, 97, 100, 101, 102], "close")
    _, label = timeseries.forward_drop_label(F.col("close"))
    assert collect(df.withColumn("l", label), "l") == [1, 1, 0, None, None, None]


def test_epoch_local_date_in_seoul(spark):
    df = spark.createDataFrame([(1704121199,), (1704121200,)], "s long")
    out = [r[0] for r in df.select(epoch_local_date(F.col("s"), F.lit("Asia/Seoul"))).collect()]
    assert out == [D(2024, 1, 1), D(2024, 1, 2)]


def test_hotfix_flag(spark):
    titles = [None, "No Title", "HOTFIX 2", "hot fix", "no title yet", "Update"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(is_hotfix(F.col("t"))).collect()] == [1, 1, 1, 0, 0, 0]


def test_date_parsing(spark):
    texts = ["2025-03-20", "March 20, 2025", "20 Mar 2025", "2025/03/20", "TBA", "", None, "2025-02-30",
             " 5 march 2025 ", "September 25 2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    launch = [r[0] for r in df.select(parse_launch_date(F.col("t"))).collect()]
    assert launch[:4] == [D(2025, 3, 20)] * 4 and launch[4:8] == [None] * 4 and launch[8] == D(2025, 3, 5)
    mixed = [r[0] for r in df.select(parse_mixed_dates(F.col("t"))).collect()]
    assert mixed[9] == D(2025, 9, 25)


def test_keyword_classification(spark):
    tax = spark.createDataFrame([("버그", "ko", "bug", "bug")], "term string, lang string, category string, concept string")
    kws = spark.createDataFrame([("Big Game 버그",), ("Big Game lag",)], "raw_keyword string")
    out = trends.classify(kws.withColumn("term", last_token(F.col("raw_keyword"))), tax)
    got = {r["raw_keyword"]: (r["lang"], r["category"], r["concept"]) for r in out.collect()}
    assert got == {"Big Game 버그": ("ko", "bug", "bug"), "Big Game lag": ("?", "?", "lag")}


def test_peak_over_negative_categories(spark):
    vals = spark.createDataFrame([("C", D(2024, 1, 1), 40, "bug"), ("C", D(2024, 1, 1), 70, "sentiment_neg"),
                                  ("C", D(2024, 1, 1), 100, "sentiment_pos")],
                                 "company string, date date, value int, category string")
    assert trends.daily_peak_interest(vals).first()["trend_value"] == 70


def test_crisis_index_fit_and_apply(spark):
    hist = spark.createDataFrame([("C", 0.0, 0.0), ("C", 10.0, 40.0), ("C", 20.0, 20.0), ("C", 30.0, 60.0),
                                  ("C", None, 5.0), ("C", float("nan"), 5.0)],
                                 "company string, negative_ratio double, trend_value double")
    fit = crisis.fit_crisis_basis(hist)
    f = fit.first()
    assert f["n_rows"] == 4 and math.isclose(f["mean_neg"], 15) and math.isclose(f["sd_neg"], 11.180340, abs_tol=1e-6)
    assert math.isclose(f["min_index"], -1.897367, abs_tol=1e-6) and math.isclose(f["max_index"], 1.897367, abs_tol=1e-6)
    rows = spark.createDataFrame([(1, 15.0, 30.0), (2, 0.0, 30.0), (3, 45.0, 90.0)],
                                 "k int, negative_ratio double, trend_value double")
    out = crisis.apply_crisis_index(rows, fit).orderBy("k").collect()
    assert approx([r["crisis_index"] for r in out], [0, -0.948683, 3.794733])
    assert approx([r["crisis_index_scaled"] for r in out], [50, 25, 150])


def test_constant_history_column_uses_other_score(spark):
    hist = spark.createDataFrame([(5.0, 1.0), (5.0, 3.0)], "negative_ratio double, trend_value double")
    rows = spark.createDataFrame([(5.0, 3.0)], "negative_ratio double, trend_value double")
    out = crisis.apply_crisis_index(rows, crisis.fit_crisis_basis(hist)).first()
    assert math.isclose(out["crisis_index"], 1.0) and math.isclose(out["crisis_index_scaled"], 100.0)


def test_threshold_and_evaluation_example(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.7, 1), (0.4, 1), (0.2, 0)], "score double, label int")
    best = tune_threshold(scored).first()
    assert math.isclose(best["threshold"], 0.4) and math.isclose(best["f_beta"], 0.817185, abs_tol=1e-6)
    ev = evaluate(scored, spark.createDataFrame([(0.4,)], "threshold double")).first()
    assert math.isclose(ev["precision"], 0.75) and math.isclose(ev["recall"], 1.0)
    assert math.isclose(ev["pr_auc"], 0.763889, abs_tol=1e-6) and ev["n_rows"] == 5 and ev["n_positive"] == 3


def test_votes_and_playtime_filter(spark):
    occ = spark.createDataFrame(
        [(1, "C", "english", i, 1704121200, up, pt) for i, (up, pt) in
         enumerate([(True, 60), (True, 61), (True, 600), (False, 70), (False, 59), (True, None)])],
        "fetch_id long, company string, page_language string, recommendation_id long, timestamp_created long, "
        "voted_up boolean, playtime_at_review long")
    pubs = spark.createDataFrame([("C", None)], "company string, tz string")
    q = reviews.qualifying_reviews(occ)
    assert q.count() == 4
    v = reviews.daily_review_votes(q, pubs).first()
    assert (v["total_votes"], v["positive_votes"], v["negative_votes"]) == (4, 3, 1)
    assert math.isclose(v["negative_ratio"], 0.25) and math.isclose(v["positive_ratio"], 0.75)


def test_launch_and_patch_windows(spark):
    launch = spark.createDataFrame([("C", D(2023, 12, 30))], "company string, launch_day date")
    assert collect(event_windows.launch_window(launch, D(2024, 1, 31)), "date") == [D(2024, 1, 1), D(2024, 1, 2)]
    local = spark.createDataFrame([("C", D(2024, 1, 10)), ("C", D(2024, 1, 12))], "company string, local_date date")
    dates = collect(event_windows.patch_window(local, D(2024, 1, 31)), "date")
    assert dates == [D(2024, 1, d) for d in range(7, 16)]


def test_csv_export_with_bom_quotes_and_short_lines(spark):
    # Made-up export for the test: BOM, CRLF, doubled quotes, an empty quoted title and a short line.
    content = ("﻿Date,Day,Time,Patch_Title,Build_ID,Patch_Link\r\n"
               '2025-03-05,Wednesday,10:00,"a ""b"", c",1,\r\n'
               '2025-03-06,Thursday,,"",2,/x\r\n'
               '2025-03-07,Friday,09:00,"Hotfix 1"\n\n')
    df = spark.createDataFrame([(1, "C", dt.datetime(2026, 1, 1), content)],
                               "export_id long, company string, uploaded_at timestamp, content string")
    rows = scan_patch_exports(df).orderBy("date_text").collect()
    assert [r["title"] for r in rows] == ['a "b", c', "", "Hotfix 1"]
    assert rows[0]["link"] is None and rows[1]["time_text"] is None and rows[2]["build_text"] is None


def test_html_rows_skip_short_rows_and_handle_bare_titles(spark):
    # Made-up patch-history page for the test.
    html = ('<title>G · Patches</title><tbody id="js-builds">'
            "<tr><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td></tr>"
            "<tr><td>2025-03-05</td><td>Wed</td><td> 10:00 </td><td>Plain &amp; simple</td><td>p</td><td>w</td>"
            "<td>77</td></tr>"
            '<tr><td>2025-03-06</td><td>Thu</td><td>11:00</td><td><a href="/n/78/">Hotfix &lt;1&gt;</a></td>'
            "<td>p</td><td>w</td><td>78</td></tr></tbody>")
    pages = spark.createDataFrame([(1, "C", "https://h.example/app/1/", dt.datetime(2026, 1, 1), html)],
                                  "page_id long, company string, url string, fetched_at timestamp, html string")
    rows = extract_patch_rows(pages).orderBy("build_text").collect()
    assert [(r["title"], r["link"], r["time_text"]) for r in rows] == [
        ("Plain & simple", "", "10:00"), ("Hotfix <1>", "https://h.example/n/78/", "11:00")]


def test_target_dates_flags(spark):
    launch = spark.createDataFrame([("C", D(2024, 1, 9))], "company string, date date")
    patch = spark.createDataFrame([("C", D(2024, 1, 9)), ("C", D(2024, 1, 10))], "company string, date date")
    got = {r["date"]: (r["from_launch"], r["from_patch"]) for r in event_windows.target_dates(launch, patch).collect()}
    assert got == {D(2024, 1, 9): (True, True), D(2024, 1, 10): (False, True)}


def test_merge_onto_spine_keeps_weekday_rows_only(spark):
    from dropwatch.plans.master import merge_on_spine
    spine = spark.createDataFrame([("C", D(2024, 1, 5), 1.0), ("C", D(2024, 1, 8), 2.0)],
                                  "company string, date date, close double")
    sig = spark.createDataFrame([("C", D(2024, 1, 5), 10.0), ("C", D(2024, 1, 7), 90.0)],
                                "company string, date date, value double")
    out = merge_on_spine(spine, {"neg": sig})
    filled = out.withColumn("neg", timeseries.fill_both_ways(F.col("neg")))
    assert collect(filled, "neg") == [10.0, 10.0] and out.count() == 2


@pytest.mark.parametrize("n", [1, 7, 40])
def test_weekdays_between_matches_enumeration(spark, n):
    start = D(2024, 2, 28)
    end = start + dt.timedelta(days=n)
    expected = sum(1 for i in range(n + 1) if (start + dt.timedelta(days=i)).weekday() < 5)
    got = spark.range(1).select(weekdays_between(F.lit(start), F.lit(end))).first()[0]
    assert got == expected


def test_rescaled_series_stitches_overlapping_requests(spark):
    # Made-up requests for the test: the second is scaled 2x against the first on the shared days.
    tax = spark.createDataFrame([("bug", "en", "bug", "bug")], "term string, lang string, category string, concept string")
    cells = ([(1, "C", "", dt.datetime(2024, 2, 1), D(2024, 1, d), False, "G bug", v)
              for d, v in zip(range(1, 5), [10, 20, 40, 20])]
             + [(2, "C", "", dt.datetime(2024, 2, 2), D(2024, 1, d), False, "G bug", v)
                for d, v in zip(range(3, 7), [80, 40, 100, 50])])
    unpivoted = spark.createDataFrame(cells, "fetch_id long, company string, geo string, fetched_at timestamp, "
                                             "date date, is_partial boolean, raw_keyword string, value int")
    out = trends.interest_rescaled_series(unpivoted, tax)
    got = [r["value"] for r in out.orderBy("date").collect()]
    assert approx(got, [20, 40, 80, 40, 100, 50])
    assert [r["n_requests"] for r in out.orderBy("date").collect()] == [1, 1, 2, 2, 1, 1]


def test_patch_pages_of_one_file_are_parsed_by_several_tasks(spark):
    row = "<tr>" + "".join(f"<td>{c}</td>" for c in ("1 May 2025", "Thursday", "10:00", "Hotfix", "", "", "77")) + "</tr>"
    html = f'<table><tbody id="js-builds">{row}</tbody></table>'  # made up for the test
    pages = spark.createDataFrame([(i, "C", "https://example.org/", dt.datetime(2025, 5, 2), html) for i in range(40)],
                                  "page_id long, company string, url string, fetched_at timestamp, html string").coalesce(1)
    tasks = extract_patch_rows(pages).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 40 and len(tasks) > 1


def test_latest_interest_is_grouped_by_hash(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [("a bug", 9, early, 1), ("a bug", 2, late, 2), ("a bug", 3, late, 3), ("b bug", 9, None, 4), ("b bug", 5, early, None),
            ("c bug", -1, None, 6), ("c bug", -2, None, 7), ("d bug", 8, early, 8), ("d bug", 9, late, None)]
    frame = spark.createDataFrame([("C", "", D(2024, 1, 1), word, fetch, at, value) for word, fetch, at, value in rows],
                                  "company string, geo string, date date, raw_keyword string, fetch_id long, fetched_at timestamp_ntz, value int")
    terms = spark.createDataFrame([("bug", "en", "bug", "bug")], "term string, lang string, category string, concept string")
    found = trends.ingest_interest(frame, terms)
    assert {r["raw_keyword"]: (r["fetch_id"], r["value"]) for r in found.collect()} == {
        "a bug": (3, 3), "b bug": (5, 0), "c bug": (-1, 6), "d bug": (9, 0)}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
