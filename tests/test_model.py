"""Training, bundle round trip and scoring on the smallest tables, with small ensembles."""

import datetime as dt
import os
import shutil

import pytest
import pyarrow.compute as pc
import pyarrow.parquet as pq

from dropwatch import jobs


def test_evaluation_builds_the_history_once(spark, small_dir, monkeypatch):
    calls, build = [], jobs.feature_history_backfill
    monkeypatch.setattr(jobs, "feature_history_backfill", lambda *a, **k: calls.append(a) or build(*a, **k))
    assert jobs.evaluate_model(spark, small_dir).count() == 1
    assert len(calls) == 1
