"""Review operators: qualifying occurrences, local dates, daily votes and audits.

Vote counts are pre-aggregated before any join: occurrences are first counted per
company and 15-minute UTC bucket (map-side combined), and only those buckets meet
the zone table. Every zone offset in use is a multiple of 15 minutes, so a bucket
falls on one local date and the counts are exact. A hot company therefore shuffles
at most 96 rows per day instead of all its reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions.dates import as_date, epoch_local_date, epoch_utc_date
from dropwatch.operators.patches import with_zone
from dropwatch.settings import LAUNCH_WINDOW_DAYS, MIN_PLAYTIME_MINUTES, REVIEW_LANGUAGES
from dropwatch.sources.review_pages import FULL_REVIEW, flatten_review_pages, parse_pages

BUCKET_SECONDS = 900


def qualifying_reviews(occurrences: DataFrame, languages=REVIEW_LANGUAGES,
                       min_playtime: int = MIN_PLAYTIME_MINUTES) -> DataFrame:
    """Occurrences from the requested feeds with at least ``min_playtime`` minutes played."""
    return occurrences.where(F.col("page_language").isin(*languages)
                             & (F.col("playtime_at_review") >= min_playtime))


def zoned_occurrences(pages: DataFrame, publishers: DataFrame) -> DataFrame:
    """Every review occurrence with the ``zone`` of its company.

    The zone joins the pages, one row for up to a hundred reviews, before they are parsed and
    exploded. So each body is read once and no join moves single reviews.
    """
    return flatten_review_pages(with_zone(pages, publishers), keep=("zone",))


def review_local_dates(zoned: DataFrame) -> DataFrame:
    """One row per distinct review with its UTC and local creation dates."""
    distinct = zoned.groupBy("company", "recommendation_id").agg(
        F.max("timestamp_created").alias("timestamp_created"), F.max("zone").alias("zone"))
    return distinct.select(
        "company", "recommendation_id", "timestamp_created", "zone",
        epoch_utc_date(F.col("timestamp_created")).alias("utc_date"),
        epoch_local_date(F.col("timestamp_created"), F.col("zone")).alias("local_date"))


def daily_review_votes(qualifying: DataFrame, publishers: DataFrame) -> DataFrame:
    """Vote counts and ratios per company and local day over qualifying occurrences."""
    buckets = qualifying.where(F.col("timestamp_created").isNotNull()).groupBy(
        "company", (F.floor(F.col("timestamp_created") / BUCKET_SECONDS) * BUCKET_SECONDS).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("total"),
          F.count_if(F.col("voted_up")).alias("positive"),
          F.count_if(~F.col("voted_up")).alias("negative"))
    local = with_zone(buckets, publishers).withColumn(
        "date", epoch_local_date(F.col("bucket"), F.col("zone")))
    daily = local.groupBy("company", "date").agg(
        F.sum("total").cast("long").alias("total_votes"),
        F.sum("positive").cast("long").alias("positive_votes"),
        F.sum("negative").cast("long").alias("negative_votes"))
    return daily.withColumn("negative_ratio", F.col("negative_votes") / F.col("total_votes")).withColumn(
        "positive_ratio", F.col("positive_votes") / F.col("total_votes"))


def review_sentiment(daily_votes: DataFrame, targets: DataFrame, as_of) -> DataFrame:
    """Daily votes on the company's target dates up to ``as_of``."""
    keys = targets.select("company", "date")
    return daily_votes.where(F.col("date") <= as_date(as_of)).join(keys, ["company", "date"], "left_semi")


def companies_without_sentiment(publishers: DataFrame, daily_votes: DataFrame, targets: DataFrame, as_of) -> DataFrame:
    """Companies with no sentiment row at ``as_of``: none of their event dates has a qualifying review."""
    n_targets = targets.groupBy("company").agg(F.count(F.lit(1)).alias("n_target_dates"))
    last = daily_votes.where(F.col("date") <= as_date(as_of)).groupBy("company").agg(F.max("date").alias("last_review_date"))
    missing = publishers.select("company").distinct().join(
        review_sentiment(daily_votes, targets, as_of).select("company").distinct(), "company", "left_anti")
    n = F.coalesce("n_target_dates", F.lit(0)).cast("long")
    return missing.join(n_targets, "company", "left").join(last, "company", "left").select(
        "company", F.when(n == 0, "no_target_dates").otherwise("no_qualifying_reviews").alias("reason"),
        n.alias("n_target_dates"), "last_review_date")


def reviews_in_event_windows(qualifying: DataFrame, targets: DataFrame, as_of) -> DataFrame:
    """Qualifying occurrences whose local date is a target date up to ``as_of``, each kept once.

    The occurrences carry their ``zone``.
    """
    local = epoch_local_date(F.col("timestamp_created"), F.col("zone"))
    rows = qualifying.withColumn("local_date", local).where(F.col("local_date") <= as_date(as_of))
    keys = targets.select("company", F.col("date").alias("local_date"))
    return rows.join(keys, ["company", "local_date"], "left_semi").select(
        "fetch_id", "company", "recommendation_id", "local_date", "voted_up")


def launch_sentiment_summary(daily_votes: DataFrame, launch_days: DataFrame,
                             offsets=LAUNCH_WINDOW_DAYS) -> DataFrame:
    """Votes in each game's launch window (launch day to +3)."""
    lo, hi = offsets
    days = launch_days.where(F.col("launch_day").isNotNull()).select(
        "company", "launch_day",
        F.explode(F.sequence(F.date_add("launch_day", lo), F.date_add("launch_day", hi))).alias("date"))
    joined = days.join(daily_votes.select("company", "date", "total_votes", "negative_votes"),
                       ["company", "date"], "left")
    out = joined.groupBy("company", "launch_day").agg(
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("long").alias("total_votes"),
        F.coalesce(F.sum("negative_votes"), F.lit(0)).cast("long").alias("negative_votes"))
    return out.withColumn("negative_ratio", F.try_divide(F.col("negative_votes"), F.col("total_votes")))


def patch_sentiment_shift(daily_votes: DataFrame, hotfix_days: DataFrame) -> DataFrame:
    """Negativity in the 3 days before each hotfix's local day against the 4 days from it on.

    Each hotfix becomes 7 (date, side) rows joined to the daily counts by equality,
    so overlapping hotfixes reuse the same counts without a range join.
    """
    offsets = F.array(*[F.lit(i) for i in range(-3, 4)])
    days = hotfix_days.select("company", "build_id", "local_date", F.explode(offsets).alias("offset")).select(
        "company", "build_id", "local_date", F.date_add("local_date", F.col("offset")).alias("date"),
        (F.col("offset") >= 0).alias("after"))
    joined = days.join(daily_votes.select("company", "date", "total_votes", "negative_votes"),
                       ["company", "date"], "left")
    out = joined.groupBy("company", "build_id", "local_date").agg(
        F.coalesce(F.sum(F.when(~F.col("after"), F.col("total_votes"))), F.lit(0)).cast("long").alias("n_before"),
        F.coalesce(F.sum(F.when(F.col("after"), F.col("total_votes"))), F.lit(0)).cast("long").alias("n_after"),
        F.sum(F.when(~F.col("after"), F.col("negative_votes"))).alias("neg_before"),
        F.sum(F.when(F.col("after"), F.col("negative_votes"))).alias("neg_after"))
    before = F.try_divide(F.col("neg_before"), F.col("n_before"))
    after = F.try_divide(F.col("neg_after"), F.col("n_after"))
    return out.select("company", "build_id", "local_date", "n_before", "n_after",
                      before.alias("neg_ratio_before"), after.alias("neg_ratio_after"),
                      (after - before).alias("shift"))


REVIEW_FIELDS = {
    "author_id": "r.author.steamid", "language": "r.language", "review": "r.review",
    "timestamp_created": "r.timestamp_created", "timestamp_updated": "r.timestamp_updated",
    "voted_up": "r.voted_up", "playtime_at_review": "r.author.playtime_at_review",
}


def distinct_reviews(pages: DataFrame, fields: list[str]) -> DataFrame:
    """One row per company and review from good pages with only the named ``fields``, so that no other is
    shuffled. A repeated review is taken from the latest fetch (then the largest fetch id).

    Fields are those of ``REVIEW_FIELDS`` and columns of the pages.
    """
    listed = parse_pages(pages, FULL_REVIEW).withColumn("r", F.explode_outer("reviews")).where("r is not null")
    payload = F.struct(*[F.col(REVIEW_FIELDS.get(f, f)).alias(f) for f in fields])
    return listed.groupBy("company", F.col("r.recommendationid").try_cast("long").alias("recommendation_id")).agg(
        F.max_by(payload, F.struct("fetched_at", "fetch_id")).alias("p")).select(
        "company", "recommendation_id", "p.*")


def ingest_reviews(pages: DataFrame, publishers: DataFrame) -> DataFrame:
    """One row per company and review with its local date. Text is kept byte for byte."""
    latest = distinct_reviews(with_zone(pages, publishers), [*REVIEW_FIELDS, "zone"])
    return latest.withColumn("local_date", epoch_local_date(F.col("timestamp_created"), F.col("zone"))).drop("zone")


def review_feed_audit(pages: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Per company and requested feed: pages, failures, whether the crawl reached its end."""
    parsed = parse_pages(pages)
    page_stats = parsed.groupBy("company", "language").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if("good").alias("n_good"),
        F.count_if(F.col("http_status").isNull() | (F.col("http_status") != 200)).alias("n_failed_status"),
        F.coalesce(F.bool_or(F.col("good") & (F.size("reviews") == 0)), F.lit(False)).alias("reached_end"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("request_cursor").alias("n_distinct_cursors"))
    distinct_reviews = occurrences.where(F.col("recommendation_id").isNotNull()).select(
        "company", F.col("page_language").alias("language"), "recommendation_id").distinct().groupBy(
        "company", "language").agg(F.count(F.lit(1)).alias("n_distinct_reviews"))
    return page_stats.join(distinct_reviews, ["company", "language"], "left").select(
        "company", "language", "n_pages", "n_good", (F.col("n_pages") - F.col("n_good")).alias("n_failed"),
        "n_failed_status", "reached_end",
        F.coalesce("n_distinct_reviews", F.lit(0)).cast("long").alias("n_distinct_reviews"),
        "first_fetched_at", "last_fetched_at", "n_distinct_cursors")


def duplicate_review_audit(pages: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Repeated reviews and retried pages per company with a good page.

    Retried pages are counted per (company, feed, cursor, body) group as its size less
    one; the body is grouped by its SHA-256 and length (computed in the parsing pass)
    rather than shuffled whole.
    """
    parsed = parse_pages(pages)
    good = parsed.where("good")
    page_counts = parsed.groupBy("company").agg(F.count_if(~F.col("good")).alias("n_bad_pages"))
    retried = good.groupBy(
        "company", "language", "request_cursor", "body_hash", "body_len").agg(
        F.count(F.lit(1)).alias("n")).groupBy("company").agg(
        F.sum(F.col("n") - 1).cast("long").alias("n_retried_pages"))
    per_review = occurrences.groupBy("company", "recommendation_id").agg(F.count(F.lit(1)).alias("n"))
    review_stats = per_review.groupBy("company").agg(
        F.sum("n").cast("long").alias("n_occurrences"),
        F.count("recommendation_id").alias("n_reviews"),
        F.count_if(F.col("recommendation_id").isNotNull() & (F.col("n") > 1)).alias("n_repeated"))
    companies = good.select("company").distinct()
    return (companies.join(review_stats, "company", "left").join(retried, "company", "left")
            .join(page_counts, "company", "left").select(
        "company",
        F.coalesce("n_occurrences", F.lit(0)).cast("long").alias("n_occurrences"),
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
        F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("n_retried_pages", F.lit(0)).cast("long").alias("n_retried_pages"),
        F.coalesce("n_bad_pages", F.lit(0)).cast("long").alias("n_bad_pages")))


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact review count and HyperLogLog++ author count per company (relative error ~``rsd``)."""
    authored = reviews.where(F.col("author_id").isNotNull())
    return authored.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.approx_count_distinct("author_id", rsd).cast("long").alias("approx_authors"))


def playtime_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of playtime at review per company.

    ``percentile_approx`` returns values present in the data, with rank error at most
    n / ``accuracy``.
    """
    timed = reviews.where(F.col("playtime_at_review").isNotNull())
    q = F.percentile_approx("playtime_at_review", [0.5, 0.9], accuracy)
    return timed.groupBy("company").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "company", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))
