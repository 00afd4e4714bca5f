"""Publishing ingested tables to shared folders, with the counts each ingest reports.

There is one current table per source. Keyed tables are merged by key, so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.operators.entities import validate_entities
from dropwatch.operators.patches import candidates, ingest_patches
from dropwatch.operators.reviews import ingest_reviews
from dropwatch.operators.trends import ingest_interest
from dropwatch.sinks.tables import KeyedTable, materialise, write_counted
from dropwatch.sources.interest import unpivot_interest
from dropwatch.sources.patch_exports import scan_patch_exports
from dropwatch.sources.patch_pages import extract_patch_rows, short_rows
from dropwatch.sources.prices import ingest_price_bars
from dropwatch.sources.review_pages import parse_pages, quarantine
from dropwatch.sources.tables import Tables
from dropwatch.streaming.quarantine import QUARANTINE, bad_page_reason


def write_bars(raw_bars: DataFrame, publishers: DataFrame, path: str) -> dict:
    """Clean bars partitioned by trade month, with counts of dropped repeats and NaN prices."""
    tickers = publishers.where(F.col("ticker").isNotNull()).select("ticker")
    matched = raw_bars.join(tickers, "ticker", "left_semi")
    stats = matched.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.isnan("close") | F.isnan("adj_close")).alias("nan_prices")).first()
    clean = ingest_price_bars(raw_bars, publishers).withColumn("trade_month", F.date_format("trade_date", "yyyy-MM"))
    counts = write_counted(clean, path, ["trade_month"], dynamic=True)
    return {"rows": counts["rows"], "dropped_repeats": int(stats["n"]) - counts["rows"],
            "nan_prices": int(stats["nan_prices"])}


def merge_rows(rows: DataFrame, keys: list[str], path: str, replace: bool = False) -> DataFrame:
    """Merge ``rows`` into the keyed table at ``path`` and return them as written apart.

    A digest of the rows marks the merge, so the same rows again change nothing.
    """
    rows = materialise(rows, "ingested-rows")
    n, digest = rows.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64(*rows.columns)), F.lit(0))).first()
    KeyedTable(rows.sparkSession, path, keys, rows.schema).merge(rows, f"{n}-{digest:x}", replace=replace)
    return rows


def upsert_reviews(spark: SparkSession, reviews: DataFrame, pages: DataFrame, table_dir: str, tag: str) -> dict:
    """Merge reviews by (company, recommendation_id) and write bad pages to quarantine."""
    table = KeyedTable(spark, f"{table_dir}/reviews", ["company", "recommendation_id"], reviews.schema)
    table.merge(reviews, tag)
    bad = write_counted(quarantine(pages), f"{table_dir}/quarantine/{tag}")
    return {"rows": table.read().count(), "quarantined": bad["rows"]}


def upsert_interest(spark: SparkSession, values: DataFrame, fetched: DataFrame, table_dir: str, tag: str) -> dict:
    """Merge interest values by (company, geo, raw_keyword, date); a newer request replaces older values.

    ``fetched`` maps fetch_id to fetched_at, kept with each row to decide later merges.
    """
    rows = values.join(fetched.select("fetch_id", "fetched_at").distinct(), "fetch_id", "left")
    table = KeyedTable(spark, f"{table_dir}/interest", ["company", "geo", "raw_keyword", "date"], rows.schema)
    table.merge(rows, tag, prefer=["fetched_at", "fetch_id"])
    return {"rows": table.read().count()}


def ingest_run(t: Tables, out_dir: str) -> DataFrame:
    """Write the tables of every source to ``out_dir`` and account for each landed record: ``source, outcome, n_records``.

    ``bars``, ``reviews``, ``patches`` and ``interest`` hold what was kept; ``rejects`` the companies that can't be
    scored and ``quarantine`` the bad review pages, with reasons. The outcomes of one source add up to its records.
    Records are counted apart from what was kept, and the difference is what another copy replaced.
    """
    spark, found = t.publishers.sparkSession, []

    def account(source: str, records: int, **outcomes: int) -> None:
        kept = records - sum(outcomes.values())
        found.extend((source, outcome, n) for outcome, n in {**outcomes, "kept": kept}.items() if n)

    # One pass over the bodies for the pages' outcomes, their number of reviews and the quarantine.
    reason = bad_page_reason()
    marked = t.review_pages.withColumn("reason", reason).withColumn("bad_body", F.when(F.col("reason").isNotNull(), F.col("body")))
    pages = materialise(parse_pages(marked).select(*[c for c in marked.columns if c != "body"], "good", "n_reviews"), "judged-pages")
    bad = pages.where("reason is not null")
    set_aside = bad.select(F.lit("review_pages").alias("source"), *QUARANTINE.names[1:-1], F.col("bad_body").alias("body"))
    merge_rows(set_aside, ["source", "fetch_id"], f"{out_dir}/quarantine", replace=True)
    account("review_pages", pages.count(), **{r["reason"]: r["count"] for r in bad.groupBy("reason").count().collect()})

    rejects = merge_rows(validate_entities(
        t.publishers, t.price_bars.select("ticker").distinct(), pages.where("n_reviews > 0").select("company").distinct(),
        t.interest_responses.select("company").distinct()), ["company", "reason"], f"{out_dir}/rejects", replace=True)
    account("publishers", t.publishers.count(), rejected=t.publishers.join(rejects, "company", "left_semi").count())

    bars = merge_rows(ingest_price_bars(t.price_bars, t.publishers), ["company", "trade_date"], f"{out_dir}/bars")
    listed = t.price_bars.join(t.publishers.select("company", "ticker"), "ticker")
    latest = listed.groupBy("company", "trade_date").agg(F.max_by(F.isnan("close") | F.isnan("adj_close"), "fetched_at").alias("flawed"))
    n_bars, n_listed = t.price_bars.count(), listed.count()
    account("price_bars", n_bars, unknown_ticker=n_bars - n_listed, repeated=n_listed - bars.count(), flawed=latest.where("flawed").count())

    reviews = merge_rows(ingest_reviews(t.review_pages, t.publishers), ["company", "recommendation_id"], f"{out_dir}/reviews")
    n_reviews = pages.where("good").agg(F.coalesce(F.sum("n_reviews"), F.lit(0))).first()[0]
    account("reviews", n_reviews, repeated=n_reviews - reviews.count())

    page_rows, export_rows = extract_patch_rows(t.patch_pages), scan_patch_exports(t.patch_exports)
    patches = merge_rows(ingest_patches(page_rows, export_rows), ["company", "build_id"], f"{out_dir}/patches")
    short, long = short_rows(t.patch_pages).count(), page_rows.count() + export_rows.count()
    numbered = candidates(page_rows, export_rows).count()
    account("patch_rows", short + long, too_few_cells=short, bad_build=long - numbered, repeated=numbered - patches.count(),
            flawed=patches.where("patch_date is null").count())

    values = unpivot_interest(t.interest_responses)
    interest = merge_rows(ingest_interest(values, t.keyword_terms), ["company", "geo", "raw_keyword", "date"], f"{out_dir}/interest")
    n_values = values.count()
    account("interest_values", n_values, repeated=n_values - interest.count())
    return spark.createDataFrame(found, "source string, outcome string, n_records long")
