"""CSV exports of patch histories, uploaded as whole-file text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header of an export, in file order, and the output names of its fields.
EXPORT_FIELDS = (("Date", "date_text"), ("Day", "day"), ("Time", "time_text"),
                 ("Patch_Title", "title"), ("Build_ID", "build_text"), ("Patch_Link", "link"))

# One CSV field with the comma before it: quoted (doubled quotes inside) or bare (quotes are text).
CSV_FIELD = r',("(?:[^"]|"")*"(?=,|$)|[^,]*)'


def csv_value(raw: Column) -> Column:
    """Decode one field: quotes removed and doubled quotes undone; an empty bare field is null."""
    quoted = raw.rlike(r'(?s)^".*"$')
    inner = F.replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    return (F.when(quoted, inner)
            .when(raw == "", F.lit(None).cast("string"))
            .otherwise(raw))


def scan_patch_exports(exports: DataFrame) -> DataFrame:
    """One row per non-empty data line of each export; a file uploaded twice gives its rows twice.

    The byte-order mark is dropped, LF and CRLF both end a line, the header line is
    skipped, missing trailing fields are null, values are kept untrimmed.
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    lines = exports.select("export_id", "company", "uploaded_at",
                           F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "line"))
    data = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    fields = data.select("export_id", "company", "uploaded_at",
                         F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(CSV_FIELD), 1).alias("fields"))
    cols = []
    for i, (_, name) in enumerate(EXPORT_FIELDS):
        cols.append(csv_value(F.try_element_at(F.col("fields"), F.lit(i + 1))).alias(name))
    out = fields.select("export_id", "company", "uploaded_at", *cols)
    return out.select("export_id", "company", "uploaded_at", "date_text", "day", "time_text",
                      "title", "build_text", "link")
