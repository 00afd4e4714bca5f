"""The daily refresh: every stage for one as_of, each written once, resumable after a stop.

Each stage's table is written under ``<out>/<stage>/as_of=<date>/run=<id>``; only
after the write succeeds is a completion marker appended. A rerun skips every stage
that has a marker and redoes the first one without, so a stop at any point leaves
finished stages untouched and the final tables and counts equal an uninterrupted
run. A half-written run folder is never referenced by a marker.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch import jobs
from dropwatch.model import scoring
from dropwatch.model.bundle import bundle_exists, load_bundle
from dropwatch.operators import crisis, entities, event_windows, patches, reviews, trends
from dropwatch.plans import finance, master
from dropwatch.settings import DEFAULT_AS_OF
from dropwatch.sinks.tables import RunMarkers, write_counted
from dropwatch.sources import review_pages
from dropwatch.sources.tables import Tables

_MONTH_COLUMNS = {"trade_month": "trade_date", "local_month": "local_date", "month": "date"}


class _Run:
    """Stage inputs of one run: landed tables, and the tables earlier stages wrote.

    Later stages read what earlier ones wrote instead of recomputing it, which cuts the
    lineage between stages and parses each raw payload once per run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date, bundle_dir: str | None):
        self.spark, self.data_dir, self.as_of, self.bundle_dir = spark, data_dir, as_of, bundle_dir
        self.t = Tables(spark, data_dir)
        self.written: dict[str, DataFrame] = {}

    def out(self, stage: str) -> DataFrame:
        df = self.written[stage]
        return df.drop(*[c for c in _MONTH_COLUMNS if c in df.columns])

    def validate_entities(self):
        return jobs.validate_entities(self.spark, self.data_dir)

    def ingest_price_bars(self):
        return jobs.ingest_price_bars(self.spark, self.data_dir)

    def ingest_reviews(self):
        return jobs.ingest_reviews(self.spark, self.data_dir)

    def ingest_patches(self):
        return jobs.ingest_patches(self.spark, self.data_dir)

    def ingest_interest(self):
        return jobs.ingest_interest(self.spark, self.data_dir)

    def finance_features(self):
        return finance.finance_features(self.out("ingest_price_bars"), self.as_of)

    def review_sentiment(self):
        # Sentiment counts every review occurrence (retried pages included), so it reads
        # the pages rather than the de-duplicated reviews table.
        pubs = self.t.publishers
        launch = event_windows.launch_window(entities.parse_launch_dates(pubs), self.as_of)
        patch = event_windows.patch_window(patches.patch_local_date(self.out("ingest_patches"), pubs), self.as_of)
        votes = reviews.daily_review_votes(reviews.qualifying_reviews(
            review_pages.flatten_review_pages(self.t.review_pages)), pubs)
        return reviews.review_sentiment(votes, event_windows.target_dates(launch, patch), self.as_of)

    def trend_summary(self):
        return trends.trend_summary(self.out("ingest_interest"), self.t.publishers, self.t.keyword_terms, self.as_of)

    def master_dataset(self):
        signals = master.run_signals(self.out("review_sentiment"), self.out("trend_summary"),
                                     patches.daily_hotfix_count(self.out("ingest_patches")))
        return master.master_dataset(self.out("finance_features"), signals,
                                     crisis.fit_crisis_basis(self.t.crisis_history), self.t.publishers,
                                     entities.entity_data_failures(self.t.publishers).select("company").distinct())

    def predict_risk(self):
        path = self.bundle_dir
        if path is None:
            path = jobs.ensure_bundle(self.spark, self.data_dir)
        elif not bundle_exists(self.spark, path):
            raise FileNotFoundError(f"no model bundle at {path}; earlier stages are written")
        bundle = load_bundle(self.spark, path)
        # The index is measured on the basis that the model was trained with, as everywhere else.
        written = self.out("master_dataset").select(*master.MASTER_COLUMNS).drop("crisis_index", "crisis_index_scaled")
        rows = master.derived_features(crisis.apply_crisis_index(written, bundle.basis))
        latest = master.latest_row(rows)
        overridden = master.override_hotfix_count(latest, self.t.hotfix_overrides).select("company", "hotfix_count")
        return scoring.predict(latest.drop("hotfix_count").join(overridden, "company"), bundle)


# Stages in run order, with the columns their tables are partitioned by. Only months are: a folder for
# every company would take longer to write and to list than its few rows take to compute.
STAGES = (
    ("validate_entities", None),
    ("ingest_price_bars", ["trade_month"]),
    ("ingest_reviews", ["local_month"]),
    ("ingest_patches", None),
    ("ingest_interest", ["month"]),
    ("finance_features", None),
    ("review_sentiment", None),
    ("trend_summary", None),
    ("master_dataset", None),
    ("predict_risk", None),
)

STATUS_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("as_of", T.DateType()),
    T.StructField("rows", T.LongType()), T.StructField("status", T.StringType()),
])


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def read_marked(spark: SparkSession, done: Row) -> DataFrame:
    """The table that a marker names. An empty one has no file to take its columns from."""
    return spark.read.schema(T.StructType.fromJson(json.loads(done["columns"]))).parquet(done["location"])


def daily_refresh_run(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF,
                      bundle_dir: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) every stage for ``as_of``; one status row per stage.

    ``stop_after`` ends the run after that stage, as an interrupted run would.
    """
    day = _as_date(as_of)
    markers = RunMarkers(spark, out_dir)
    run = _Run(spark, data_dir, day, bundle_dir)
    status = []
    for name, parts in STAGES:
        done = markers.find(name, day)
        if done is not None:
            run.written[name] = read_marked(spark, done)
            status.append((name, day, int(done["rows"]), "skipped"))
        else:
            df = getattr(run, name)()
            for part, src in _MONTH_COLUMNS.items():
                if parts and part in parts:
                    df = df.withColumn(part, F.date_format(F.col(src), "yyyy-MM"))
            location = f"{out_dir.rstrip('/')}/{name}/as_of={day.isoformat()}/run={uuid.uuid4().hex[:12]}"
            counts = write_counted(df, location, parts)
            markers.record(name, day, counts["rows"], location, df.schema)
            run.written[name] = spark.read.schema(df.schema).parquet(location)
            status.append((name, day, int(counts["rows"]), "done"))
        if stop_after == name:
            break
    return spark.createDataFrame(status, STATUS_SCHEMA)


def read_stage(spark: SparkSession, out_dir: str, stage: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The table a finished stage wrote for ``as_of``."""
    done = RunMarkers(spark, out_dir).find(stage, _as_date(as_of))
    if done is None:
        raise FileNotFoundError(f"stage {stage} has not finished for {as_of}")
    return read_marked(spark, done)
