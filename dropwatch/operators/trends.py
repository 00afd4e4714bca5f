"""Search-interest operators: keyword classification, latest values, trend table, peaks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch.functions.dates import as_date
from dropwatch.functions.text import last_token, strip_ws
from dropwatch.settings import LOOKBACK_DAYS, TREND_EVENT

# The search terms requested per company: English terms with the English brand
# worldwide, Korean terms with the Korean brand in Korea.
REQUESTED_TERMS = (
    ("en", "", ("crash", "bug", "optimization", "patch")),
    ("ko", "KR", ("최적화", "버그", "패치", "업데이트")),
)

# Categories that count as negative interest.
NEGATIVE_CATEGORIES = ("bug", "sentiment_neg")


def classify(df: DataFrame, taxonomy: DataFrame, term_col: str = "term") -> DataFrame:
    """Attach lang, category and concept of the exact term; unknown terms get '?', '?', term.

    The taxonomy is a fixed list of a few dozen terms that does not grow with the
    data, so it is broadcast.
    """
    tax = F.broadcast(taxonomy.select(F.col("term").alias("_t"), F.col("lang").alias("_lang"),
                                      F.col("category").alias("_cat"), F.col("concept").alias("_concept")))
    joined = df.join(tax, F.col(term_col) == F.col("_t"), "left")
    return joined.withColumn("lang", F.coalesce("_lang", F.lit("?"))).withColumn(
        "category", F.coalesce("_cat", F.lit("?"))).withColumn(
        "concept", F.coalesce("_concept", F.col(term_col))).drop("_t", "_lang", "_cat", "_concept")


def classify_keywords(unpivoted: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every distinct raw keyword with its term and classification."""
    kws = unpivoted.select("raw_keyword").distinct().withColumn("term", last_token(F.col("raw_keyword")))
    return classify(kws, taxonomy).select("raw_keyword", "term", "lang", "category", "concept")


def request_order(fetched_at: Column, fetch_id: Column) -> Column:
    """One number that orders requests by time, then by id; a missing time or id comes first.

    Spark groups by hash when all that it keeps for a group has a fixed width, as numbers do. For structs it sorts every row.
    """
    instant = F.coalesce(F.unix_micros(fetched_at.cast("timestamp")), F.lit(-(10**18))).cast("decimal(19,0)")
    return instant * F.lit(Decimal(1 << 64)) + F.coalesce(fetch_id, F.lit(-(1 << 63))).cast("decimal(19,0)")


def ingest_interest(unpivoted: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One value per company, geo, keyword and day from the latest request (then largest
    fetch id); a null value becomes 0. A grouped ``max_by`` combines map-side, so the
    hot company's repeated requests collapse before the shuffle."""
    order = request_order(F.col("fetched_at"), F.col("fetch_id"))
    latest = unpivoted.groupBy("company", "geo", "raw_keyword", "date").agg(
        F.max_by("value", order).alias("value"), F.max_by("fetch_id", order).alias("fetch_id"))
    out = latest.select("company", "geo", "raw_keyword", "date",
                        F.coalesce("value", F.lit(0)).cast("int").alias("value"),
                        last_token(F.col("raw_keyword")).alias("term"), "fetch_id")
    return classify(out, taxonomy).select("company", "geo", "raw_keyword", "date", "value", "term", "lang",
                                          "category", "concept", "fetch_id")


def requested_terms(spark) -> DataFrame:
    rows = [(lang, geo, term) for lang, geo, terms in REQUESTED_TERMS for term in terms]
    return spark.createDataFrame(rows, "lang string, geo string, term string")


def expand_keywords(publishers: DataFrame) -> DataFrame:
    """The keywords each company requests: '<brand> <term>' with language and region."""
    terms = F.broadcast(requested_terms(publishers.sparkSession))
    brands = publishers.select("company", strip_ws(F.col("en_brand")).alias("en"), strip_ws(F.col("ko_brand")).alias("ko"))
    joined = brands.crossJoin(terms)
    brand = F.when(F.col("lang") == "en", F.col("en")).otherwise(F.col("ko"))
    return joined.where(brand.isNotNull() & (brand != "")).select(
        "company", F.concat_ws(" ", brand, F.col("term")).alias("raw_keyword"), "term", "lang", "geo")


def complete_keywords(values: DataFrame, requested: DataFrame, start=None, end=None) -> DataFrame:
    """Every observed day of a company times each requested keyword; a gap is 0.

    Observed days are those with any value row of the company (within [start, end]
    when given). Unrequested keywords drop out.
    """
    vals = values
    if start is not None:
        vals = vals.where((F.col("date") >= start) & (F.col("date") <= end))
    days = vals.select("company", "date").distinct()
    grid = days.join(requested.select("company", "raw_keyword", "geo", "term"), "company")
    v = vals.select("company", "geo", "raw_keyword", "date", F.col("value").alias("_v"))
    return grid.join(v, ["company", "geo", "raw_keyword", "date"], "left").withColumn(
        "value", F.coalesce("_v", F.lit(0)).cast("int")).drop("_v")


def trend_summary(values: DataFrame, publishers: DataFrame, taxonomy: DataFrame, as_of,
                  lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """The trend table: requested keywords over observed days of [as_of - lookback, as_of]."""
    day = as_date(as_of)
    requested = expand_keywords(publishers)
    grid = complete_keywords(values, requested, F.date_sub(day, lookback), day)
    games = publishers.select("company", F.col("ko_brand").alias("game"))
    out = classify(grid.drop("lang"), taxonomy).join(games, "company", "left")
    return out.select(
        "company", "date", "game", F.lit(TREND_EVENT).alias("event"), day.alias("event_date"),
        F.datediff("date", day).cast("int").alias("days_from_event"), "lang", "category",
        F.col("concept").alias("keyword"), "raw_keyword", "value")


def daily_peak_interest(values: DataFrame, categories=NEGATIVE_CATEGORIES) -> DataFrame:
    """Maximum interest per company and day over negative keywords."""
    return values.where(F.col("category").isin(*categories)).groupBy("company", "date").agg(
        F.max("value").cast("int").alias("trend_value"))


def signal_correlation(daily_votes: DataFrame, peaks: DataFrame) -> DataFrame:
    """Pearson correlation of daily negativity (percent) and peak negative interest per company.

    Null with fewer than two shared days or a constant series.
    """
    both = daily_votes.select("company", "date", (F.col("negative_ratio") * 100).alias("x")).join(
        peaks.select("company", "date", F.col("trend_value").cast("double").alias("y")), ["company", "date"])
    stats = both.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    corr = F.when((F.col("n_days") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.col("cov") / (F.col("sx") * F.col("sy")))
    return stats.select("company", "n_days", corr.alias("correlation"))


def interest_rescaled_series(unpivoted: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Stitch separately scaled requests into comparable daily series per company, geo and keyword.

    Each request is scaled to its own peak of 100. Requests of one (company, geo) and
    keyword family (the least category among their known terms, so bug-term requests
    and sentiment-term requests form separate chains) are ordered by their first day.
    Each link's factor is the ratio of the previous request's values to this
    request's values, summed over the (keyword, day) cells both cover; partial days
    count for neither. Requests that share no positive cell can't be compared, so a new
    ``segment`` starts there: values are comparable within a segment only. The running
    product of the factors puts a segment on the scale of its first request; days covered
    by several of its requests average the rescaled values, and each segment is
    renormalised to a peak of 100. All steps are joins, grouped sums and windows.
    """
    cells = (unpivoted.where(F.col("value").isNotNull())
             .select("fetch_id", "company", "geo", "fetched_at", "date", "is_partial", "raw_keyword", "value")
             .dropDuplicates(["fetch_id", "date", "raw_keyword"]))
    cells = classify(cells.withColumn("term", last_token(F.col("raw_keyword"))), taxonomy)
    reqs = cells.groupBy("company", "geo", "fetch_id").agg(
        F.min("date").alias("first_day"), F.max("fetched_at").alias("fetched_at"),
        F.coalesce(F.min(F.when(F.col("category") != "?", F.col("category"))), F.lit("?")).alias("family"))
    chain = Window.partitionBy("company", "geo", "family").orderBy("first_day", "fetched_at", "fetch_id")
    reqs = reqs.withColumn("prev_id", F.lag("fetch_id").over(chain))
    whole = cells.where(~F.col("is_partial"))
    cur = whole.join(reqs.select("fetch_id", "prev_id"), "fetch_id").where(F.col("prev_id").isNotNull())
    prev = whole.select(F.col("fetch_id").alias("prev_id"), "company", "geo", "date", "raw_keyword",
                        F.col("value").alias("prev_value"))
    overlap = cur.join(prev, ["prev_id", "company", "geo", "date", "raw_keyword"]).groupBy("fetch_id").agg(
        F.sum("value").alias("cur_sum"), F.sum("prev_value").alias("prev_sum"))
    linked = (F.col("cur_sum") > 0) & (F.col("prev_sum") > 0)
    factors = reqs.join(overlap, "fetch_id", "left").withColumn(
        "factor", F.when(linked, F.col("prev_sum") / F.col("cur_sum")))
    running = chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = factors.withColumn("segment", F.count_if(F.col("factor").isNull()).over(running))
    in_segment = Window.partitionBy("company", "geo", "family", "segment").orderBy(
        "first_day", "fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scales = segments.select("fetch_id", "family", "segment", F.exp(
        F.sum(F.coalesce(F.log("factor"), F.lit(0.0))).over(in_segment)).alias("scale"))
    scaled = cells.join(scales, "fetch_id").withColumn("rescaled", F.col("value") * F.col("scale"))
    series = scaled.groupBy("company", "geo", "family", "segment", "raw_keyword", "date").agg(
        F.avg("rescaled").alias("level"), F.count(F.lit(1)).alias("n_requests"),
        F.first("term").alias("term"), F.first("lang").alias("lang"),
        F.first("category").alias("category"), F.first("concept").alias("concept"))
    peak = F.max("level").over(Window.partitionBy("company", "geo", "family", "segment"))
    out = series.withColumn("value", F.when(peak > 0, F.col("level") * 100 / peak).otherwise(F.lit(0.0)))
    return out.select("company", "geo", "raw_keyword", "date", "segment", "value", "n_requests", "family", "term",
                      "lang", "category", "concept")
