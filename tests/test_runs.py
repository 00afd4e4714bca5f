"""Runs with side effects: keyed merges, the resumable refresh, the month-end upsert."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from dropwatch import jobs
from dropwatch.plans.refresh import STAGES, daily_refresh_run, read_stage
from dropwatch.sinks.tables import KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType()),
                       T.StructField("t", T.IntegerType())])


def test_keyed_table_merge_is_idempotent_and_prefers_newer(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "kt"), ["k"], SCHEMA)
    assert table.merge(spark.createDataFrame([(1, "a", 2), (2, "b", 1)], SCHEMA), "batch=0")
    assert not table.merge(spark.createDataFrame([(1, "zzz", 9)], SCHEMA), "batch=0")
    table.merge(spark.createDataFrame([(1, "old", 1), (3, "c", 1)], SCHEMA), "batch=1", prefer=["t"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", 2), (2, "b", 1), (3, "c", 1)]


def test_refresh_resumes_after_a_stop(spark, small_dir, tmp_path):
    out = str(tmp_path / "refresh")
    first = daily_refresh_run(spark, small_dir, out, stop_after="ingest_reviews").collect()
    assert [r["status"] for r in first] == ["done"] * 3
    full = {r["stage"]: r for r in daily_refresh_run(spark, small_dir, out).collect()}
    assert [full[s]["status"] for s, _ in STAGES[:3]] == ["skipped"] * 3
    assert all(full[s]["status"] == "done" for s, _ in STAGES[3:])
    again = {r["stage"]: r for r in daily_refresh_run(spark, small_dir, out).collect()}
    assert all(r["status"] == "skipped" for r in again.values())
    assert {s: r["rows"] for s, r in again.items()} == {s: r["rows"] for s, r in full.items()}
    assert full["finance_features"]["rows"] == jobs.finance_features(spark, small_dir).count()
    assert read_stage(spark, out, "master_dataset").count() == full["master_dataset"]["rows"]
    for stage in ("review_sentiment", "trend_summary", "master_dataset"):
        assert full[stage]["rows"] == getattr(jobs, stage)(spark, small_dir).count(), stage


def test_refresh_resumes_after_an_empty_stage_and_scores_as_elsewhere(spark, small_dir, tmp_path):
    out, day = str(tmp_path / "early"), "2023-06-30"  # before any review or search
    first = {r["stage"]: r["rows"] for r in daily_refresh_run(spark, small_dir, out, day, stop_after="trend_summary").collect()}
    assert first["review_sentiment"] == first["trend_summary"] == 0
    again = {r["stage"]: r["status"] for r in daily_refresh_run(spark, small_dir, out, day, stop_after="master_dataset").collect()}
    assert again["trend_summary"] == "skipped" and again["master_dataset"] == "done"
    late = str(tmp_path / "late")
    daily_refresh_run(spark, small_dir, late)
    got = {r.company: r.drop_probability for r in read_stage(spark, late, "predict_risk").collect()}
    assert got == pytest.approx({r.company: r.drop_probability for r in jobs.predict_risk(spark, small_dir).collect()})


def test_refresh_writes_no_folder_per_company(spark, small_dir, tmp_path):
    out = str(tmp_path / "refresh")
    daily_refresh_run(spark, small_dir, out, stop_after="master_dataset").collect()
    for stage in ("finance_features", "review_sentiment", "trend_summary", "master_dataset"):
        table = read_stage(spark, out, stage)
        assert table.select("company").distinct().count() > 1
        assert len({f.rsplit("/", 1)[0] for f in table.inputFiles()}) == 1, stage


def test_refresh_fails_without_bundle_after_writing_earlier_stages(spark, small_dir, tmp_path):
    out = str(tmp_path / "refresh")
    with pytest.raises(FileNotFoundError):
        daily_refresh_run(spark, small_dir, out, bundle_dir=str(tmp_path / "no-bundle")).collect()
    assert read_stage(spark, out, "master_dataset").count() > 0
