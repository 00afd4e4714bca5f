"""Jobs over the landed tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``. Jobs are
lazy: they build one Spark plan and leave the action to the caller, except where a
job is a run of stages with side effects (refresh, upsert, training, streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.functions.dates import as_date
from dropwatch.operators import calendar, complaints, crisis, drawdown, drift, entities, event_windows, patches, reviews, timeseries, trends
from dropwatch.plans import backfill, finance, master
from dropwatch.model import bundle as model_bundle_io
from dropwatch.model import backtest, holdout, metrics, scoring, stacking, training
from dropwatch.session import state_root
from dropwatch.settings import DEFAULT_AS_OF, LOOKBACK_DAYS, MIN_PLAYTIME_MINUTES, REVIEW_LANGUAGES, WARMUP_DAYS
from dropwatch.sinks.tables import materialise
from dropwatch.sources import interest, patch_exports, patch_pages, prices, review_pages
from dropwatch.sources.tables import Tables


# ---------------------------------------------------------------- prices

def ingest_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars: one per company and trade date, latest download, NaN prices as null."""
    t = Tables(spark, data_dir)
    return prices.ingest_price_bars(t.price_bars, t.publishers)


def price_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker gaps, repeats, weekend bars and unusable closes of the raw bars."""
    t = Tables(spark, data_dir)
    return prices.price_bar_quality(t.price_bars, t.publishers)


def business_day_spine(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekdays of [as_of - 40, as_of] for every company with a ticker."""
    t = Tables(spark, data_dir)
    day = as_date(as_of)
    listed = t.publishers.where(F.col("ticker").isNotNull())
    return calendar.business_day_spine(listed, F.date_sub(day, LOOKBACK_DAYS + WARMUP_DAYS), day)


def align_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-history weekday close and volume per company, gaps filled from the last bar."""
    return calendar.align_to_calendar(ingest_price_bars(spark, data_dir))


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of the weekday close against the previous weekday."""
    cal = align_to_calendar(spark, data_dir)
    return cal.select("company", "date", "close",
                      timeseries.daily_return(F.col("close")).alias("daily_return"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the last seven weekday returns, null until seven are present."""
    ret = daily_return(spark, data_dir)
    return ret.select("company", "date", "daily_return",
                      timeseries.rolling_volatility(F.col("daily_return")).alias("volatility_7d"))


def finance_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The finance table of the run at ``as_of``."""
    return finance.finance_features(ingest_price_bars(spark, data_dir), as_of)


def forward_drop_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label weekdays whose next three closes fall 2% or more below today's close."""
    cal = align_to_calendar(spark, data_dir)
    nxt, label = timeseries.forward_drop_label(F.col("close"))
    return cal.select("company", "date", "close", nxt.alias("min_next_3"), label.alias("label"))


def price_drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's deepest fall from a previous high, with dates and recovery."""
    return drawdown.price_drawdown_report(align_to_calendar(spark, data_dir))


# ---------------------------------------------------------------- entities

def parse_launch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's typed launch date read as a calendar date, null when unreadable."""
    return entities.parse_launch_dates(Tables(spark, data_dir).publishers)


def entity_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and brand keys without spaces."""
    return entities.entity_slug(Tables(spark, data_dir).publishers)


# ---------------------------------------------------------------- patches

def extract_patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the builds table of every landed patch-history page."""
    return patch_pages.extract_patch_rows(Tables(spark, data_dir).patch_pages)


def extract_page_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game name and file-safe slug of every patch-history page."""
    return patch_pages.extract_page_title(Tables(spark, data_dir).patch_pages)


def latest_patch_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently fetched patch-history page per company."""
    return patch_pages.latest_patch_page(Tables(spark, data_dir).patch_pages)


def scan_patch_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch rows of the uploaded CSV exports."""
    return patch_exports.scan_patch_exports(Tables(spark, data_dir).patch_exports)


def ingest_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parsed patch per company and build, merged from pages and exports."""
    t = Tables(spark, data_dir)
    return patches.ingest_patches(patch_pages.extract_patch_rows(t.patch_pages),
                                  patch_exports.scan_patch_exports(t.patch_exports))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date texts of all patch rows with the date read from each, null where none can be read."""
    t = Tables(spark, data_dir)
    return patches.patch_date_texts(patch_pages.extract_patch_rows(t.patch_pages),
                                    patch_exports.scan_patch_exports(t.patch_exports))


def is_hotfix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotfix flag of every merged patch."""
    return ingest_patches(spark, data_dir).select("company", "build_id", "patch_title", "is_hotfix")


def patch_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local calendar date of every timed patch in its company's zone."""
    return patches.patch_local_date(ingest_patches(spark, data_dir), Tables(spark, data_dir).publishers)


def daily_hotfix_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotfixes and builds per company and unconverted patch date."""
    return patches.daily_hotfix_count(ingest_patches(spark, data_dir))


def monthly_hotfix_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds, hotfixes and hotfix share per company and month."""
    return patches.monthly_hotfix_activity(ingest_patches(spark, data_dir))


# ---------------------------------------------------------------- review windows

def launch_window(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Launch day to +3 per company, from as_of - 30 on."""
    launch = entities.parse_launch_dates(Tables(spark, data_dir).publishers)
    return event_windows.launch_window(launch, as_of)


def patch_window(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Local patch day -3 to +3 per company, from as_of - 30 on."""
    return event_windows.patch_window(patch_local_date(spark, data_dir), as_of)


def target_dates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dates on which reviews are counted: the union of launch and patch windows."""
    return event_windows.target_dates(launch_window(spark, data_dir, as_of),
                                      patch_window(spark, data_dir, as_of))


# ---------------------------------------------------------------- reviews

def flatten_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review occurrence of every good page, repeats kept."""
    return review_pages.flatten_review_pages(Tables(spark, data_dir).review_pages)


def qualifying_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences from English or Korean feeds with at least an hour played."""
    return reviews.qualifying_reviews(flatten_review_pages(spark, data_dir))


def review_local_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local creation date of every distinct review in its company's zone."""
    t = Tables(spark, data_dir)
    return reviews.review_local_dates(reviews.zoned_occurrences(t.review_pages, t.publishers))


def daily_review_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-history vote counts and ratios per company and local day."""
    return reviews.daily_review_votes(qualifying_reviews(spark, data_dir), Tables(spark, data_dir).publishers)


def reviews_in_event_windows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Qualifying occurrences on target dates up to as_of."""
    t = Tables(spark, data_dir)
    qualifying = reviews.qualifying_reviews(reviews.zoned_occurrences(t.review_pages, t.publishers))
    return reviews.reviews_in_event_windows(qualifying, target_dates(spark, data_dir, as_of), as_of)


def review_sentiment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The sentiment table of the run at as_of: daily votes on launch and patch window dates."""
    return reviews.review_sentiment(daily_review_votes(spark, data_dir), target_dates(spark, data_dir, as_of), as_of)


def companies_without_sentiment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Companies for which the sentiment table at as_of has no row, and why."""
    return reviews.companies_without_sentiment(Tables(spark, data_dir).publishers, daily_review_votes(spark, data_dir),
                                               target_dates(spark, data_dir, as_of), as_of)


def negative_review_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes in which negative reviews suddenly pile up, and whether a patch came just before."""
    return complaints.negative_review_surges(daily_review_votes(spark, data_dir), patch_local_date(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set each game's negative reviews apart from its positive ones."""
    fields = ["language", "review", "voted_up", "playtime_at_review"]
    distinct = reviews.distinct_reviews(Tables(spark, data_dir).review_pages, fields)
    return complaints.complaint_terms(distinct.where(
        F.col("language").isin(*REVIEW_LANGUAGES) & (F.col("playtime_at_review") >= MIN_PLAYTIME_MINUTES)))


def launch_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes in each game's launch window."""
    launch = entities.parse_launch_dates(Tables(spark, data_dir).publishers)
    return reviews.launch_sentiment_summary(daily_review_votes(spark, data_dir), launch)


def patch_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in negativity around every hotfix's local day."""
    merged = ingest_patches(spark, data_dir)
    local = patches.patch_local_date(merged, Tables(spark, data_dir).publishers)
    hotfixes = local.join(merged.where(F.col("is_hotfix") == 1).select("company", "build_id"),
                          ["company", "build_id"], "left_semi")
    return reviews.patch_sentiment_shift(daily_review_votes(spark, data_dir), hotfixes)


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct review of the good pages, from its latest fetch."""
    t = Tables(spark, data_dir)
    return reviews.ingest_reviews(t.review_pages, t.publishers)


def review_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and feed: pages, failures, retries and whether the crawl finished."""
    t = Tables(spark, data_dir)
    return reviews.review_feed_audit(t.review_pages, flatten_review_pages(spark, data_dir))


def duplicate_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated reviews and retried pages per company."""
    t = Tables(spark, data_dir)
    return reviews.duplicate_review_audit(t.review_pages, flatten_review_pages(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct review authors per company."""
    return reviews.approx_distinct_reviewers(
        reviews.distinct_reviews(Tables(spark, data_dir).review_pages, ["author_id"]))


def playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile playtime at review per company."""
    return reviews.playtime_quantiles(
        reviews.distinct_reviews(Tables(spark, data_dir).review_pages, ["playtime_at_review"]))


def validate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with unusable entity data or missing sources, one reason per row."""
    t = Tables(spark, data_dir)
    tickers = t.price_bars.select("ticker").distinct()
    parsed = review_pages.parse_pages(t.review_pages)
    reviewed = parsed.where("n_reviews > 0").select("company").distinct()
    interest = t.interest_responses.select("company").distinct()
    return entities.validate_entities(t.publishers, tickers, reviewed, interest)


# ---------------------------------------------------------------- search interest

def unpivot_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per interest response row and keyword."""
    return interest.unpivot_interest(Tables(spark, data_dir).interest_responses)


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term, language, category and concept of every distinct raw keyword."""
    return trends.classify_keywords(unpivot_interest(spark, data_dir), Tables(spark, data_dir).keyword_terms)


def ingest_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest classified value per company, geo, keyword and day."""
    return trends.ingest_interest(unpivot_interest(spark, data_dir), Tables(spark, data_dir).keyword_terms)


def expand_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight keywords each company requests."""
    return trends.expand_keywords(Tables(spark, data_dir).publishers)


def complete_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed day times every requested keyword, gaps as 0."""
    grid = trends.complete_keywords(ingest_interest(spark, data_dir), expand_keywords(spark, data_dir))
    return grid.select("company", "date", "raw_keyword", "geo", "value")


def trend_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The trend table of the run at as_of."""
    t = Tables(spark, data_dir)
    return trends.trend_summary(ingest_interest(spark, data_dir), t.publishers, t.keyword_terms, as_of)


def daily_peak_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak negative search interest per company and day."""
    return trends.daily_peak_interest(ingest_interest(spark, data_dir))


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of review negativity and negative search interest per company."""
    return trends.signal_correlation(daily_review_votes(spark, data_dir), daily_peak_interest(spark, data_dir))


def interest_rescaled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping requests stitched into one comparable series per company, geo and keyword."""
    return trends.interest_rescaled_series(unpivot_interest(spark, data_dir), Tables(spark, data_dir).keyword_terms)


# ---------------------------------------------------------------- master table

def crisis_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crisis-index basis fitted on the observation history (one row)."""
    return crisis.crisis_index_fit(Tables(spark, data_dir).crisis_history)


def _basis(spark: SparkSession, data_dir: str) -> DataFrame:
    return crisis.fit_crisis_basis(Tables(spark, data_dir).crisis_history)


def fill_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-history weekday negativity and search interest, filled forward, backward, then 0."""
    rows = align_to_calendar(spark, data_dir).select("company", "date")
    merged = master.merge_on_spine(rows, {
        "negative_ratio": daily_review_votes(spark, data_dir).select(
            "company", "date", (F.col("negative_ratio") * 100).alias("value")),
        "trend_value": daily_peak_interest(spark, data_dir).select(
            "company", "date", F.col("trend_value").cast("double").alias("value"))})
    w = timeseries.series_window()
    return merged.select("company", "date",
                         timeseries.fill_both_ways(F.col("negative_ratio"), w).alias("negative_ratio"),
                         timeseries.fill_both_ways(F.col("trend_value"), w).alias("trend_value"))


def crisis_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and scaled crisis index of every full-history weekday."""
    return crisis.apply_crisis_index(fill_both_ways(spark, data_dir), _basis(spark, data_dir)).select(
        "company", "date", "crisis_index", "crisis_index_scaled")


def rejected_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies left out of the master table: bad app id or market cap."""
    return entities.entity_data_failures(Tables(spark, data_dir).publishers).select("company").distinct()


class MasterInputs:
    """The as_of-independent inputs of the master table, built once per data folder.

    Several runs composed from the same objects share their subplans, so Spark reuses
    the exchanges (and the JSON and HTML parsing under them) across runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        t = Tables(spark, data_dir)
        self.publishers, self.taxonomy = t.publishers, t.keyword_terms
        self.bars = ingest_price_bars(spark, data_dir)
        merged = ingest_patches(spark, data_dir)
        self.local_dates = patches.patch_local_date(merged, t.publishers)
        self.hotfixes = patches.daily_hotfix_count(merged)
        self.launch = entities.parse_launch_dates(t.publishers)
        self.votes = daily_review_votes(spark, data_dir)
        self.values = ingest_interest(spark, data_dir)
        self.basis = _basis(spark, data_dir)
        self.rejected = rejected_companies(spark, data_dir)

    def materialised(self) -> MasterInputs:
        """Write the inputs that take a parse or a join, for jobs that make many runs of them."""
        for name in ("bars", "local_dates", "hotfixes", "votes", "values"):
            setattr(self, name, materialise(getattr(self, name), name.replace("_", "-")))
        return self

    def stages(self, as_of) -> dict[str, DataFrame]:
        """The finance, sentiment and trend tables of the run at as_of."""
        targets = event_windows.target_dates(event_windows.launch_window(self.launch, as_of),
                                             event_windows.patch_window(self.local_dates, as_of))
        return {"finance": finance.finance_features(self.bars, as_of),
                "sentiment": reviews.review_sentiment(self.votes, targets, as_of),
                "trend": trends.trend_summary(self.values, self.publishers, self.taxonomy, as_of)}

    def merged(self, stages: dict[str, DataFrame]) -> DataFrame:
        """The master table made of one run's stages."""
        signals = master.run_signals(stages["sentiment"], stages["trend"], self.hotfixes)
        return master.master_dataset(stages["finance"], signals, self.basis, self.publishers, self.rejected)

    def master(self, as_of) -> DataFrame:
        return self.merged(self.stages(as_of))


def master_dataset(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The master table of the run at as_of."""
    return MasterInputs(spark, data_dir).master(as_of)


def latest_row(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each company's most recent master row at as_of."""
    return master.latest_row(master_dataset(spark, data_dir, as_of)).select(
        "company", "date", "close", "daily_return", "negative_ratio", "trend_value", "hotfix_count",
        "crisis_index_scaled")


def override_hotfix_count(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest rows with the analyst's hotfix count for the previous day, when valid."""
    return master.override_hotfix_count(latest_row(spark, data_dir, as_of), Tables(spark, data_dir).hotfix_overrides)


def crisis_leaderboard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ten companies with the highest scaled crisis index on their latest row."""
    return master.crisis_leaderboard(latest_row(spark, data_dir, as_of))


def derived_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The seven model features of every master row."""
    return master.derived_features(master_dataset(spark, data_dir, as_of)).select(
        "company", "date", *master.FEATURE_COLUMNS)


def ewma_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Span-5 moving average of return and span-3 of negativity per company."""
    return derived_features(spark, data_dir, as_of).select("company", "date", "ema_5_return", "ema_3_neg")


def safe_pct_change(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day-over-day fractional change of negativity, 0 where undefined."""
    rows = master_dataset(spark, data_dir, as_of)
    return rows.select("company", "date", "negative_ratio",
                       timeseries.safe_pct_change(F.col("negative_ratio")).alias("neg_ratio_pct_chg"))


def window_review_votes(spark: SparkSession, data_dir: str, merged: DataFrame) -> DataFrame:
    """Daily votes on any launch or patch window date of the company, with no lower bound.

    ``merged`` are the patches of ``ingest_patches``.
    """
    launch = event_windows.launch_window(entities.parse_launch_dates(Tables(spark, data_dir).publishers), None)
    local = patches.patch_local_date(merged, Tables(spark, data_dir).publishers)
    patch = event_windows.patch_window(local, None)
    targets = event_windows.target_dates(launch, patch)
    return daily_review_votes(spark, data_dir).join(targets.select("company", "date"), ["company", "date"],
                                                    "left_semi")


def feature_history_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full-history weekday features and drop labels for every company with bars, written by month.

    ``out_dir`` must not exist yet; without it a fresh folder under the shared state root is used.
    """
    from dropwatch.session import new_state_dir
    t = Tables(spark, data_dir)
    merged = materialise(ingest_patches(spark, data_dir), "patches")  # review windows and hotfix counts both read them
    history = backfill.feature_history_backfill(
        ingest_price_bars(spark, data_dir), window_review_votes(spark, data_dir, merged),
        daily_peak_interest(spark, data_dir), patches.daily_hotfix_count(merged), _basis(spark, data_dir), t.publishers)
    return backfill.write_by_month(history, out_dir or new_state_dir(spark, "feature-history"))


def patch_return_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative three-weekday share-price reaction to every dated patch."""
    from dropwatch.operators.events import patch_return_event_study as study
    return study(ingest_patches(spark, data_dir), align_to_calendar(spark, data_dir))


# ---------------------------------------------------------------- model

def entity_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with bars assigned to four training folds or the test set by MD5 of the name."""
    return holdout.entity_holdout(ingest_price_bars(spark, data_dir).select("company"))


def _labelled_history(spark: SparkSession, data_dir: str, role: str, history: DataFrame | None = None) -> DataFrame:
    """Labelled rows of the companies with ``role``, from ``history`` if that is at hand."""
    hist = (feature_history_backfill(spark, data_dir) if history is None else history).where(F.col("label").isNotNull())
    roles = entity_holdout(spark, data_dir).where(F.col("role") == role).select("company")
    return hist.join(roles, "company", "left_semi")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights over the labelled history of training companies."""
    return holdout.class_balance(_labelled_history(spark, data_dir, "train"))


def _stand_in(rows: DataFrame) -> DataFrame:
    return rows.select("label", metrics.stand_in_score(F.col("crisis_index_scaled")).alias("score"))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F0.7-optimal cut-off over training companies, scored by the clipped scaled crisis index."""
    return metrics.tune_threshold(_stand_in(_labelled_history(spark, data_dir, "train")))


def evaluate_model(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Precision, recall and PR-AUC on test companies for the stand-in score."""
    history = feature_history_backfill(spark, data_dir)
    if threshold is None:
        thr = metrics.tune_threshold(_stand_in(_labelled_history(spark, data_dir, "train", history))).select("threshold")
    else:
        thr = spark.range(1).select(F.lit(float(threshold)).alias("threshold"))
    return metrics.evaluate(_stand_in(_labelled_history(spark, data_dir, "test", history)), thr)


def risk_verdict(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, threshold: float = 0.5) -> DataFrame:
    """Verdict per company from the clipped scaled crisis index of its latest row."""
    latest = latest_row(spark, data_dir, as_of)
    p = metrics.stand_in_score(F.col("crisis_index_scaled"))
    return latest.select("company", "date", p.alias("drop_probability"),
                         scoring.verdict(p, F.lit(float(threshold))).alias("verdict"))


def risk_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report rows for a stand-in bundle (threshold 0.5, only precision 0.6 stored)."""
    scored = risk_verdict(spark, data_dir, as_of, 0.5).select("company", "date", "drop_probability")
    meta = spark.createDataFrame([(0.5, {"precision": 0.6})], "threshold double, metrics map<string,double>")
    return scoring.report(scored, meta)


def default_bundle_dir(spark: SparkSession, data_dir: str) -> str:
    """The model store for a data folder: a fixed folder under the shared state root."""
    import hashlib
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{state_root(spark)}/risk-model-{key}"


def train_risk_model(spark: SparkSession, data_dir: str, bundle_dir: str | None = None,
                     params: stacking.StackParams | None = None) -> DataFrame:
    """Train the stacked drop model on the feature history and save its bundle."""
    bundle_dir = bundle_dir or default_bundle_dir(spark, data_dir)
    return training.train_risk_model(
        spark, feature_history_backfill(spark, data_dir), entity_holdout(spark, data_dir),
        _basis(spark, data_dir), bundle_dir, params=params)


def ensure_bundle(spark: SparkSession, data_dir: str) -> str:
    """The default bundle of a data folder, trained first when the store is empty."""
    path = default_bundle_dir(spark, data_dir)
    if not model_bundle_io.bundle_exists(spark, path):
        train_risk_model(spark, data_dir, path)
    return path


def fit_stacking(spark: SparkSession, data_dir: str, params: stacking.StackParams | None = None) -> DataFrame:
    """Fit the stacked model to the current tables: out-of-fold base and meta scores of its training rows."""
    companies = entity_holdout(spark, data_dir).where(F.col("role") == "train")
    rows = training.labelled_rows(feature_history_backfill(spark, data_dir), companies)
    return stacking.fit_stacking(training.weighted(rows), params=params)[1]


def walk_forward_backtest(spark: SparkSession, data_dir: str, year: int = 2025, params: stacking.StackParams | None = None) -> DataFrame:
    """Warnings of each quarter of ``year`` by a model that was trained on earlier rows alone."""
    return backtest.walk_forward(spark, feature_history_backfill(spark, data_dir), year, params=params)


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved bundle back and list what it holds: features, threshold, metrics, stages."""
    b = model_bundle_io.load_bundle(spark, ensure_bundle(spark, data_dir))
    stages = [type(s).__name__ for s in b.stack.stages]
    return b.meta.select(F.lit(b.path).alias("path"), "features", "threshold", "metrics", "n_train", "n_test",
                         F.array(*[F.lit(s) for s in stages]).alias("stages"))


def predict_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, bundle_dir: str | None = None) -> DataFrame:
    """Score each company's latest row with the bundle and report probability, verdict and metrics.

    With an explicit ``bundle_dir`` a missing bundle is an error; without one the data
    folder's default store is used, trained on first use.
    """
    path = bundle_dir if bundle_dir is not None else ensure_bundle(spark, data_dir)
    bundle = model_bundle_io.load_bundle(spark, path)
    t = Tables(spark, data_dir)
    inputs = MasterInputs(spark, data_dir)
    inputs.basis = bundle.basis
    rows = master.derived_features(inputs.master(as_of))
    latest = master.latest_row(rows)
    overridden = master.override_hotfix_count(latest, t.hotfix_overrides).select("company", "hotfix_count")
    latest = latest.drop("hotfix_count").join(overridden, "company")
    return scoring.predict(latest, bundle)


def feature_drift_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How far each model feature of the last 30 days has moved from its history."""
    return drift.feature_drift(feature_history_backfill(spark, data_dir), stacking.DEFAULT_FEATURES, as_of)


# ---------------------------------------------------------------- runs with side effects

def ingest_run_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables of every source and count what became of each landed record.

    Without ``out_dir`` a fresh folder under the shared state root is used. A rerun leaves the tables as they are.
    """
    from dropwatch.plans.publish import ingest_run
    from dropwatch.session import new_state_dir
    return ingest_run(Tables(spark, data_dir), out_dir or new_state_dir(spark, "ingest-run"))


def publish_stage_files(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the finance, sentiment, trend and master tables as one CSV file per company; report what each file holds.

    Without ``out_dir`` a fresh folder under the shared state root is used. A rerun replaces the files.
    """
    from dropwatch.session import new_state_dir
    from dropwatch.sinks.stage_files import publish
    out_dir = out_dir or new_state_dir(spark, "stage-files")
    inputs = MasterInputs(spark, data_dir)
    stages = {name: materialise(table, f"{name}-stage") for name, table in inputs.stages(as_of).items()}
    report = [publish(table, name, out_dir) for name, table in {**stages, "master": inputs.merged(stages)}.items()]
    return report[0].unionByName(report[1]).unionByName(report[2]).unionByName(report[3])


def daily_refresh_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                      bundle_dir: str | None = None) -> DataFrame:
    """Run every stage for as_of, writing each stage's table; resumes when ``out_dir`` holds an earlier run.

    Without ``out_dir`` a fresh folder under the shared state root is used.
    """
    from dropwatch.plans.refresh import daily_refresh_run as run
    from dropwatch.session import new_state_dir
    return run(spark, data_dir, out_dir or new_state_dir(spark, "refresh"), as_of, bundle_dir)


def risk_outcome_review(spark: SparkSession, data_dir: str, bundle_dir: str | None = None, snapshot_dir: str | None = None,
                        year: int = 2025) -> DataFrame:
    """Verdicts on the month-end snapshots of ``year`` and what the shares did in the next three weekdays.

    Without ``bundle_dir`` the data folder's default store is used, trained on first use.
    """
    from dropwatch.plans.history import month_ends
    from dropwatch.plans.snapshots import risk_outcome_review as run
    from dropwatch.session import new_state_dir
    return run(spark, data_dir, bundle_dir or ensure_bundle(spark, data_dir), snapshot_dir or new_state_dir(spark, "snapshots"), month_ends(year))


def upsert_master_table(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                        year: int = 2025) -> DataFrame:
    """The persistent master table after merging the month-end runs of ``year``."""
    from dropwatch.plans.history import month_ends, upsert_master_table as run
    from dropwatch.session import new_state_dir
    return run(spark, data_dir, table_dir or new_state_dir(spark, "master-table"), month_ends(year))


# ---------------------------------------------------------------- streams

def _stream_state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    from dropwatch.session import new_state_dir
    return state_dir or new_state_dir(spark, name)


def stream_patch_builds(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Builds detected from patch pages streamed from the data folder; resumes from ``state_dir``."""
    from dropwatch.streaming.patch_builds import stream_patch_builds as run
    return run(spark, data_dir, _stream_state(spark, "stream-patch-builds", state_dir))


def stream_review_votes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily votes maintained from streamed review pages, each review counted once."""
    from dropwatch.streaming.review_votes import stream_review_votes as run
    return run(spark, data_dir, _stream_state(spark, "stream-review-votes", state_dir),
               Tables(spark, data_dir).publishers)


def stream_quarantine(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bad review pages of both crawlers, set aside from the stream with reason and body."""
    from dropwatch.streaming.quarantine import stream_quarantine as run
    return run(spark, data_dir, _stream_state(spark, "stream-quarantine", state_dir))


def stream_interest_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Newest interest value per key from streamed responses."""
    from dropwatch.streaming.interest import stream_interest_upsert as run
    return run(spark, data_dir, _stream_state(spark, "stream-interest", state_dir),
               Tables(spark, data_dir).keyword_terms)


def stream_drop_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Drop alerts from streamed price bars."""
    from dropwatch.streaming.drop_alerts import stream_drop_alerts as run
    return run(spark, data_dir, _stream_state(spark, "stream-drop-alerts", state_dir),
               Tables(spark, data_dir).publishers)
