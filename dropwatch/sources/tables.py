"""Read the landed tables of the workload by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropwatch.session import prepare

# Landed tables and the columns the jobs read from them.
TABLES = {
    "publishers": ["company", "ticker", "app_id", "en_brand", "ko_brand", "tz", "launch_date",
                   "market_cap", "listed_at"],
    "price_bars": ["ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume",
                   "currency", "fetched_at"],
    "review_pages": ["fetch_id", "company", "app_id", "language", "request_cursor", "fetched_at",
                     "http_status", "body"],
    "patch_pages": ["page_id", "company", "url", "fetched_at", "html"],
    "patch_exports": ["export_id", "company", "file_name", "uploaded_at", "content"],
    "interest_responses": ["fetch_id", "company", "geo", "timeframe", "fetched_at", "date",
                           "is_partial", "keywords", "values"],
    "keyword_terms": ["term", "lang", "category", "concept"],
    "crisis_history": ["obs_id", "company", "date", "negative_ratio", "trend_value"],
    "hotfix_overrides": ["override_id", "company", "for_date", "hotfix_count", "entered_at"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes the columns and pushes filters into the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLES[name])


class Tables:
    """Lazy accessors for the landed tables in one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
