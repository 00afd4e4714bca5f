"""Text expressions: white-space trimming, HTML clean-up, keyword terms, slugs, flags."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of the named HTML entities, by "&name;".
NAMED_ENTITIES = {f"&{name}": char for name, char in html5.items() if name.endswith(";")}

# Titles that stand for a missing title.
MISSING_TITLES = ("", "N/A", "None")

# Characters that may not appear in a file name.
RESERVED_PATH_CHARS = r'[\\/*?"<>|]'


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space (including new lines) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def decode_entities(c: Column) -> Column:
    """Replace every named and numbered HTML entity once; unknown ones stay as they are."""
    named = F.from_json(F.lit(json.dumps(NAMED_ENTITIES)), "map<string,string>")

    def decoded(part: Column) -> Column:
        number = F.coalesce(F.conv(F.nullif(F.regexp_extract(part, r"^&#[xX]([0-9a-fA-F]{1,6});$", 1), F.lit("")), 16, 10),
                            F.nullif(F.regexp_extract(part, r"^&#([0-9]{1,7});$", 1), F.lit(""))).cast("int")
        valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))
        return F.coalesce(F.try_element_at(named, part), char, part)

    parts = F.regexp_extract_all(c, F.lit(r"&#?[0-9a-zA-Z]+;|[^&]+|&"), 0)
    return F.when(c.contains("&"), F.array_join(F.transform(parts, decoded), "")).otherwise(c)


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"<[^>]*>", "")


def html_text(c: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, trimmed."""
    return strip_ws(decode_entities(strip_tags(c)))


def last_token(c: Column) -> Column:
    """Last run of non-white-space characters; trailing white space is ignored."""
    return F.regexp_extract(c, r"(?U)(\S+)\s*$", 1)


def null_if_missing_title(c: Column) -> Column:
    """Trimmed title, with empty, 'N/A' and 'None' read as missing."""
    t = strip_ws(c)
    return F.when(t.isin(*MISSING_TITLES), F.lit(None).cast("string")).otherwise(t)


def is_hotfix(title: Column) -> Column:
    """1 when the title is missing, equals 'no title' or contains 'hotfix', case-insensitively."""
    low = F.lower(title)
    return F.when(title.isNull() | (low == "no title") | low.contains("hotfix"), 1).otherwise(0).cast("int")


def remove_spaces(c: Column) -> Column:
    """Remove every U+0020; other characters, case and accents are kept."""
    return F.replace(c, F.lit(" "), F.lit(""))


def path_slug(c: Column) -> Column:
    """File-safe name: reserved path characters removed, white-space runs turned into '_'."""
    return F.regexp_replace(F.regexp_replace(c, RESERVED_PATH_CHARS, ""), r"(?U)\s+", "_")
