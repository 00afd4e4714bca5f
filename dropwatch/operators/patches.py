"""The merged patch table and what is derived from it: local dates and hotfix counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions.dates import instant_local_date, parse_mixed_dates, resolve_zone, utc_instant
from dropwatch.functions.text import is_hotfix, null_if_missing_title, strip_ws

PATCH_COLUMNS = ["company", "build_id", "date_text", "day", "time_text", "patch_title", "patch_link",
                 "patch_date", "patch_ts", "is_hotfix"]


def candidates(page_rows: DataFrame, export_rows: DataFrame) -> DataFrame:
    """The rows of both sources that have a build id."""
    pages = page_rows.select(
        "company", "build_text", "date_text", "day", "time_text", "title", "link",
        F.col("fetched_at").alias("seen_at"), F.col("page_id").alias("source_id"),
        F.lit(1).alias("from_page"))
    exports = export_rows.select(
        "company", "build_text", "date_text", "day", "time_text", "title", "link",
        F.col("uploaded_at").alias("seen_at"), F.col("export_id").alias("source_id"),
        F.lit(0).alias("from_page"))
    both = pages.unionByName(exports)
    # A number too long for a build id is none.
    return both.where(strip_ws(F.col("build_text")).rlike(r"^[0-9]+$")).withColumn(
        "build_id", strip_ws(F.col("build_text")).try_cast("long")).where("build_id is not null")


def ingest_patches(page_rows: DataFrame, export_rows: DataFrame) -> DataFrame:
    """One parsed row per company and build from page rows and export rows.

    The row seen last wins (latest fetch or upload, then the largest page or export
    id, pages before exports on a tie); a grouped ``max_by`` combines map-side.
    """
    cand = candidates(page_rows, export_rows)
    payload = F.struct("date_text", "day", "time_text", "title", "link")
    order = F.struct("seen_at", "source_id", "from_page")
    latest = cand.groupBy("company", "build_id").agg(F.max_by(payload, order).alias("p")).select(
        "company", "build_id", "p.*")
    title = null_if_missing_title(F.col("title"))
    link = F.when(strip_ws(F.col("link")) == "", F.lit(None).cast("string")).otherwise(F.col("link"))
    day = parse_mixed_dates(F.col("date_text"))
    return latest.select(
        "company", "build_id", "date_text", "day", "time_text", title.alias("patch_title"),
        link.alias("patch_link"), day.alias("patch_date")).select(
        "*", utc_instant(F.col("patch_date"), F.col("time_text")).alias("patch_ts"),
        is_hotfix(F.col("patch_title")).alias("is_hotfix")).select(*PATCH_COLUMNS)


def patch_date_texts(page_rows: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Every distinct date text of the patch rows, how often it occurs, and the date read from it or null."""
    texts = page_rows.select("date_text").unionByName(export_rows.select("date_text")).where("date_text is not null")
    return texts.groupBy("date_text").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "patch_date", parse_mixed_dates(F.col("date_text")))


def company_zones(publishers: DataFrame) -> DataFrame:
    return publishers.select("company", resolve_zone(F.col("tz")).alias("zone"))


def with_zone(df: DataFrame, publishers: DataFrame) -> DataFrame:
    """Attach each company's zone; a company unknown to ``publishers`` gets the default zone."""
    return df.join(company_zones(publishers), "company", "left").withColumn(
        "zone", F.coalesce(F.col("zone"), resolve_zone(F.lit(None).cast("string"))))


def patch_local_date(patches: DataFrame, publishers: DataFrame) -> DataFrame:
    """Local calendar date of every timed patch in its company's zone."""
    timed = patches.where(F.col("patch_ts").isNotNull()).select("company", "build_id", "patch_date", "patch_ts")
    return with_zone(timed, publishers).select(
        "company", "build_id", F.col("patch_date").alias("utc_date"),
        instant_local_date(F.col("patch_ts"), F.col("zone")).alias("local_date"), "zone")


def daily_hotfix_count(patches: DataFrame) -> DataFrame:
    """Hotfixes and builds per company on each unconverted patch date."""
    return patches.where(F.col("patch_date").isNotNull()).groupBy(
        "company", F.col("patch_date").alias("date")).agg(
        F.sum("is_hotfix").cast("long").alias("hotfix_count"),
        F.count(F.lit(1)).alias("n_patches"))


def monthly_hotfix_activity(patches: DataFrame) -> DataFrame:
    dated = patches.where(F.col("patch_date").isNotNull())
    return dated.groupBy("company", F.trunc("patch_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_patches"),
        F.sum("is_hotfix").cast("long").alias("n_hotfixes")).withColumn(
        "hotfix_share", F.col("n_hotfixes") / F.col("n_patches"))
