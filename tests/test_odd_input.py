"""Odd input that must cost no more than itself. All rows here are made up for the test."""

import json

from pyspark.sql import functions as F

from dropwatch.functions.dates import parse_mixed_dates
from dropwatch.functions.text import decode_entities
from dropwatch.sinks.tables import LOG_SCHEMA, KeyedTable, write_counted
from dropwatch.sources.patch_exports import scan_patch_exports
from dropwatch.sources.review_pages import PAGE_SCHEMA, flatten_review_pages, parse_pages


def test_one_odd_field_keeps_the_page(spark):
    reviews = [{"recommendationid": "1", "author": {"steamid": "7", "playtime_at_review": 70.5}, "timestamp_created": 5, "voted_up": True},
               {"recommendationid": "2", "author": {"playtime_at_review": "many"}, "timestamp_created": "6", "voted_up": False}]
    row = (1, "c", "9", "english", "*", None, 200, json.dumps({"success": 1, "reviews": reviews}))
    got = flatten_review_pages(spark.createDataFrame([row], PAGE_SCHEMA))
    assert [(r.recommendation_id, r.timestamp_created, r.voted_up, r.playtime_at_review) for r in got.collect()] == [(1, 5, True, 70), (2, 6, False, None)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_an_odd_element_costs_only_itself(spark):
    good = {"recommendationid": "1", "author": {"playtime_at_review": 70}, "timestamp_created": 5, "voted_up": True}
    for odd, kept in (({**good, "author": 5}, (1, 5, True, None)), ({**good, "author": []}, (1, 5, True, None)), (5, (None,) * 4), (None, (None,) * 4), ([good], (None,) * 4)):
        row = (1, "c", "9", "english", "*", None, 200, json.dumps({"reviews": [good, odd]}))
        got = flatten_review_pages(spark.createDataFrame([row], PAGE_SCHEMA)).collect()
        assert [tuple(r)[3:] for r in got] == [(1, 5, True, 70), kept]


def test_bad_pages_are_told_apart(spark):
    bodies = [("{}", 502, "status"), ("{\"reviews\":[", 200, "unparsable"), ("[1]", 200, "unparsable"), (None, 200, "unparsable"),
              ("{\"reviews\":5}", 200, "no_reviews"), ("{\"reviews\":null}", 200, "no_reviews"), ("{\"reviews\":[]}", 200, None)]
    pages = spark.createDataFrame([(i, "c", "9", "english", "*", None, s, b) for i, (b, s, _) in enumerate(bodies)], PAGE_SCHEMA)
    assert {r.fetch_id: r.bad_reason for r in parse_pages(pages).collect()} == {i: reason for i, (_, _, reason) in enumerate(bodies)}


def test_dates_have_days_of_one_or_two_digits(spark):
    texts = {"005 March 2025": None, "5 March 2025": "2025-03-05", "05 mar 2025": "2025-03-05", "March 005, 2025": None, "30 February 2025": None,
             " 2025/03/05\n": "2025-03-05", "2025-03-05 10:00": None, "Sept 5 2025": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_mixed_dates(F.col("t")).cast("string").alias("d")).collect()
    assert {r.t: r.d for r in got} == texts


def test_entities(spark):
    texts = ["&#8217;a&mdash;b&eacute;", "&amp;lt;", "x & y &unknown; &#x1F600;", "&nbsp;&#0;", "plain"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(decode_entities(F.col("t"))).collect()]
    assert got == ["’a—bé", "&lt;", "x & y &unknown; 😀", "\xa0&#0;", "plain"]


def test_empty_first_field_of_an_export(spark):
    content = 'Date,Day,Time,Patch_Title,Build_ID,Patch_Link\n,Monday,10:00,"a ""b"", c",12,'
    row = scan_patch_exports(spark.createDataFrame([(1, "c", "f", None, content)], "export_id long, company string, file_name string, uploaded_at timestamp, content string")).first()
    assert (row.date_text, row.day, row.time_text, row.title, row.build_text, row.link) == (None, "Monday", "10:00", 'a "b", c', "12", None)


def test_quotes_inside_a_bare_field_are_text(spark):
    content = 'Date,Day,Time,Patch_Title,Build_ID,Patch_Link\n5 March 2025,Monday,10:00,Fix 6" gun,12,"x, ""y"""\n"open,a,b,c'
    exports = spark.createDataFrame([(1, "c", "f", None, content)], "export_id long, company string, file_name string, uploaded_at timestamp, content string")
    first, second = sorted(scan_patch_exports(exports).collect(), key=lambda r: r.date_text, reverse=True)[::-1]
    assert (second.title, second.build_text, second.link) == ('Fix 6" gun', "12", 'x, "y"') and first.date_text == '"open'


def test_counts_are_the_rows_written(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    assert write_counted(rows, f"{tmp_path}/t", ["k"], dynamic=True) == {"rows": 3}
    assert write_counted(rows.where("k = 'a'"), f"{tmp_path}/t", ["k"], dynamic=True) == {"rows": 1}
    assert write_counted(rows.where("v > 9"), f"{tmp_path}/none", ["k"]) == {"rows": 0}


def test_each_tag_of_a_merge_is_logged(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/keyed", ["version"], LOG_SCHEMA)
    rows = spark.createDataFrame([(1, "x", 1, None)], LOG_SCHEMA)
    assert table.merge(rows, ["one", "two"])
    assert table.applied("one") and table.applied_tags() == {"one", "two"}
    assert not table.merge(rows, ["two", "one"])
