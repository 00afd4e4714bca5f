"""Patch-history web pages: build rows, game title and the latest fetch per company.

Parsing stays JVM-side with regular expressions over the one flat builds table
(``<tbody id="js-builds">``), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwatch.functions.text import html_text, path_slug, strip_ws

BUILDS_BODY = r'(?is)<tbody\b[^>]*\bid\s*=\s*"js-builds"[^>]*>(.*?)</tbody>'
TABLE_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
TABLE_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"
ANCHOR = r"(?is)<a\b[^>]*>(.*?)</a>"
ANCHOR_HREF = r'(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"'
NAME_HEADING = r'(?is)<h1\b[^>]*\bitemprop\s*=\s*"name"[^>]*>(.*?)</h1>'
DOC_TITLE = r"(?is)<title\b[^>]*>(.*?)</title>"
URL_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)"

MIN_CELLS = 7
PARSE_TASKS_A_CORE = 2


def resolve_link(href: Column, page_url: Column) -> Column:
    """Resolve an href against the page: '/path' takes the page's scheme and host,
    other relative paths its folder; absolute links and '' stay as they are."""
    origin = F.regexp_extract(page_url, URL_ORIGIN, 1)
    folder = F.regexp_replace(page_url, r"[^/]*$", "")
    return (F.when(href == "", href)
            .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*:)", 1), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .otherwise(F.concat(folder, href)))


def page_rows(pages: DataFrame) -> DataFrame:
    """Every <tr> of the builds table, with its cells; pages without the table give nothing.

    Pages compress well and take long to parse, so a file that is read by one task is dealt out to all cores first.
    """
    body = F.regexp_extract(F.col("html"), BUILDS_BODY, 1)
    tasks = PARSE_TASKS_A_CORE * pages.sparkSession.sparkContext.defaultParallelism
    rows = pages.repartition(tasks, "page_id").select("page_id", "company", "url", "fetched_at",
                        F.explode(F.regexp_extract_all(body, F.lit(TABLE_ROW), 1)).alias("tr"))
    return rows.withColumn("cells", F.regexp_extract_all(F.col("tr"), F.lit(TABLE_CELL), 1))


def extract_patch_rows(pages: DataFrame) -> DataFrame:
    """One row per builds-table row with at least 7 cells; a page fetched twice gives its rows twice."""
    rows = page_rows(pages).where(F.size("cells") >= MIN_CELLS)
    title_cell = F.get("cells", F.lit(3))
    has_anchor = title_cell.rlike(r"(?is)<a\b")
    href = html_text(F.regexp_extract(title_cell, ANCHOR_HREF, 1))
    return rows.select(
        "page_id", "company", "fetched_at",
        html_text(F.get("cells", F.lit(0))).alias("date_text"),
        html_text(F.get("cells", F.lit(1))).alias("day"),
        html_text(F.get("cells", F.lit(2))).alias("time_text"),
        F.when(has_anchor, html_text(F.regexp_extract(title_cell, ANCHOR, 1)))
        .otherwise(html_text(title_cell)).alias("title"),
        F.when(has_anchor, resolve_link(href, F.col("url"))).otherwise(F.lit("")).alias("link"),
        html_text(F.get("cells", F.lit(6))).alias("build_text"))


def short_rows(pages: DataFrame) -> DataFrame:
    """Builds-table rows skipped for having fewer than 7 cells."""
    return page_rows(pages).where(F.size("cells") < MIN_CELLS)


def extract_page_title(pages: DataFrame) -> DataFrame:
    """Game name from the name heading, else the document title before the first '·'."""
    html = F.col("html")
    heading = html_text(F.regexp_extract(html, NAME_HEADING, 1))
    title = strip_ws(F.substring_index(html_text(F.regexp_extract(html, DOC_TITLE, 1)), "·", 1))
    game = (F.when(html.rlike(NAME_HEADING), heading)
            .when(html.rlike(DOC_TITLE), title))
    return pages.select("page_id", "company", game.alias("game_title")).withColumn(
        "slug", path_slug(F.col("game_title")))


def latest_patch_page(pages: DataFrame) -> DataFrame:
    """Per company, the page with the latest fetch (ties: largest page_id), and the fetch count."""
    order = F.struct("fetched_at", "page_id")
    return pages.groupBy("company").agg(
        F.max_by(F.struct("page_id", "fetched_at"), order).alias("p"),
        F.count(F.lit(1)).alias("n_fetches")).select(
        "company", "p.page_id", "p.fetched_at", "n_fetches")
