"""Landed review pages: JSON bodies flattened to reviews.

A page is good when its status is 200 and its body parses as a JSON object with a
``reviews`` array. Bodies are parsed once, into Spark's variant type, which takes any JSON.
The declared fields are then read from each element by itself, so an odd value, or an
element that isn't a review at all, gives nulls and costs no other review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("company", T.StringType()),
    T.StructField("app_id", T.StringType()), T.StructField("language", T.StringType()),
    T.StructField("request_cursor", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
])

AUTHOR = T.StructType([T.StructField("steamid", T.StringType()),
                       T.StructField("playtime_at_review", T.LongType())])

# The fields the vote counts need; the review text is left unparsed.
VOTE_REVIEW = T.StructType([
    T.StructField("recommendationid", T.StringType()), T.StructField("author", AUTHOR),
    T.StructField("timestamp_created", T.LongType()), T.StructField("voted_up", T.BooleanType()),
])

# Everything the reviews table keeps.
FULL_REVIEW = T.StructType([
    T.StructField("recommendationid", T.StringType()), T.StructField("author", AUTHOR),
    T.StructField("language", T.StringType()), T.StructField("review", T.StringType()),
    T.StructField("timestamp_created", T.LongType()), T.StructField("timestamp_updated", T.LongType()),
    T.StructField("voted_up", T.BooleanType()),
])


def _read(value: Column, kind: T.DataType, path: str = "$") -> Column:
    """What ``value`` holds at ``path``, with its declared types; what doesn't fit is null, and a fraction is cut off."""
    if isinstance(kind, T.StructType):
        return F.struct(*[_read(value, f.dataType, f"{path}.{f.name}").alias(f.name) for f in kind])
    found = F.try_variant_get(value, path, kind.simpleString())
    if isinstance(kind, T.LongType):
        return F.coalesce(found, F.try_variant_get(value, path, "double").try_cast("long"))  # a fraction given as text
    return found


def parse_pages(pages: DataFrame, review: T.StructType = VOTE_REVIEW) -> DataFrame:
    """Add ``reviews`` (null unless the page is good), their number ``n_reviews``, ``good``, ``bad_reason``, and the body's
    SHA-256 and length (pruned away by the optimizer where unused).

    Reasons for bad pages: 'status' (not 200), 'unparsable' (not a JSON object),
    'no_reviews' (no ``reviews`` array).
    """
    doc = F.try_parse_json(F.col("body"))
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    parsed = pages.withColumn("_listed", F.when(ok, F.try_variant_get(doc, "$.reviews", "array<variant>")))
    good = F.col("_listed").isNotNull()
    # Only bad pages are looked at once more, for the reason.
    reason = (F.when(good, None).when(~ok, "status")
              .when(F.try_variant_get(doc, "$", "map<string,variant>").isNull(), "unparsable").otherwise("no_reviews"))
    return parsed.select(
        *[c for c in pages.columns if c != "body"],
        F.transform("_listed", lambda r: _read(r, review)).alias("reviews"),
        F.size("_listed").alias("n_reviews"), good.alias("good"), reason.alias("bad_reason"),
        F.sha2(F.col("body"), 256).alias("body_hash"), F.length("body").alias("body_len"))


def flatten_review_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per review element of every good page; repeats and retried pages all count.

    ``keep`` names further columns of the pages that each of their reviews carries.
    """
    # Bad pages have no list. Dropping them after the explode parses each body once.
    listed = parse_pages(pages).select("fetch_id", "company", F.col("language").alias("page_language"), *keep,
                                       F.explode_outer("reviews").alias("r"))
    return listed.where("r is not null").select(
        "fetch_id", "company", "page_language", *keep,
        F.col("r.recommendationid").try_cast("long").alias("recommendation_id"),
        F.col("r.timestamp_created").alias("timestamp_created"),
        F.col("r.voted_up").alias("voted_up"),
        F.col("r.author.playtime_at_review").alias("playtime_at_review"))


def quarantine(pages: DataFrame) -> DataFrame:
    """Bad pages with the reason they were set aside."""
    return parse_pages(pages).where(~F.col("good")).select(
        "fetch_id", "company", "language", "request_cursor", "fetched_at", "http_status",
        F.col("bad_reason").alias("reason"))
