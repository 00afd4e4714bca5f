"""Entity-level operators over the publishers table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions.dates import parse_launch_date, resolve_zone
from dropwatch.functions.text import remove_spaces, strip_ws


def parse_launch_dates(publishers: DataFrame) -> DataFrame:
    return publishers.select("company", F.col("launch_date").alias("launch_text"),
                             parse_launch_date(F.col("launch_date")).alias("launch_day"))


def entity_slug(publishers: DataFrame) -> DataFrame:
    """Company and brand keys without spaces, for naming per-company outputs."""
    return publishers.select("company", remove_spaces(F.col("company")).alias("company_slug"),
                             remove_spaces(F.col("en_brand")).alias("brand_slug"))


def entity_data_failures(publishers: DataFrame) -> DataFrame:
    """Companies whose own entity data is unusable: (company, reason) for a bad app id or market cap."""
    app = strip_ws(F.col("app_id"))
    cap = F.col("market_cap")
    checks = [("bad_app_id", app.isNull() | ~app.rlike("^[0-9]+$")),
              ("bad_market_cap", cap.isNull() | F.isnan(cap) | (cap < 0))]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return publishers.select("company", F.explode(reasons).alias("reason"))


def validate_entities(publishers: DataFrame, bar_tickers: DataFrame, review_companies: DataFrame,
                      interest_companies: DataFrame) -> DataFrame:
    """One row per company and failed check, with the company's resolved zone.

    ``bar_tickers``, ``review_companies`` and ``interest_companies`` are the distinct
    tickers with bars, companies with a good review page holding a review, and
    companies with interest rows; their ``distinct`` combines map-side, so the joins
    see at most one row per key.
    """
    pubs = (publishers
            .join(bar_tickers.select("ticker", F.lit(True).alias("has_bars")), "ticker", "left")
            .join(review_companies.select("company", F.lit(True).alias("has_reviews")), "company", "left")
            .join(interest_companies.select("company", F.lit(True).alias("has_interest")), "company", "left"))
    app = strip_ws(F.col("app_id"))
    cap = F.col("market_cap")
    checks = [
        ("bad_app_id", app.isNull() | ~app.rlike("^[0-9]+$")),
        ("bad_market_cap", cap.isNull() | F.isnan(cap) | (cap < 0)),
        ("no_brand", strip_ws(F.col("en_brand")).isNull() | (strip_ws(F.col("en_brand")) == "")),
        ("no_prices", F.col("ticker").isNull() | F.col("has_bars").isNull()),
        ("no_reviews", F.col("has_reviews").isNull()),
        ("no_interest", F.col("has_interest").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return pubs.select("company", F.explode(reasons).alias("reason"), resolve_zone(F.col("tz")).alias("zone"))
