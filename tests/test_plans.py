"""Plan shape: filters reach the scans, the pipeline stages stay JVM-side, merges shuffle once."""

from dropwatch import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_finance_pushes_the_date_range_into_the_scan(spark, small_dir):
    text = plan(jobs.finance_features(spark, small_dir))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in text


def test_pipeline_stages_use_no_python_udfs(spark, small_dir):
    for name in ("finance_features", "review_sentiment", "trend_summary", "master_dataset"):
        text = plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_master_merge_and_fills_share_one_exchange_on_company(spark, small_dir):
    text = plan(jobs.master_dataset(spark, small_dir))
    merge_part = text.split("Window")[0]
    assert merge_part.count("Exchange hashpartitioning(company") <= 1
