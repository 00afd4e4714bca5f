"""Date, zone and calendar expressions. All assume a UTC session (see ``session.prepare``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropwatch.functions.text import strip_ws
from dropwatch.settings import DEFAULT_ZONE

# Launch dates as typed by analysts, tried in this order.
LAUNCH_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MMMM d, yyyy", "d MMM yyyy", "d MMMM yyyy")

# Patch dates as written by patch-history pages and their CSV exports, tried in this order.
PATCH_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy",
                      "MMMM d yyyy", "MMM d, yyyy", "MMM d yyyy")

# What all of these look like: the formats alone would also take days of three digits.
DATE_SHAPE = r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2} [A-Za-z]+ \d{4}|[A-Za-z]+ \d{1,2},? \d{4})$"

# Times of day on patch rows.
PATCH_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm")


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string or a column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def parse_dates(text: Column, formats=PATCH_DATE_FORMATS) -> Column:
    """First format in ``formats`` that reads the trimmed text; null when none does.

    Month names match in any case; impossible dates give null.
    """
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(DATE_SHAPE), F.coalesce(*[F.try_to_date(trimmed, fmt) for fmt in formats]))


def parse_launch_date(text: Column) -> Column:
    return parse_dates(text, LAUNCH_DATE_FORMATS)


def parse_mixed_dates(text: Column) -> Column:
    return parse_dates(text, PATCH_DATE_FORMATS)


def utc_instant(day: Column, time_text: Column) -> Column:
    """A UTC instant from a parsed date and an ``HH:mm[:ss]`` time; null if either is missing."""
    stamp = F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), strip_ws(time_text))
    parsed = F.coalesce(*[F.try_to_timestamp(stamp, F.lit(fmt)) for fmt in PATCH_TIME_FORMATS])
    return F.when(day.isNotNull() & (strip_ws(time_text) != ""), parsed)


def resolve_zone(tz: Column) -> Column:
    """The company's zone: ``tz`` trimmed, or the home-market default when null or empty."""
    trimmed = strip_ws(tz)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(DEFAULT_ZONE)).otherwise(trimmed)


def instant_local_date(ts: Column, zone: Column) -> Column:
    """Calendar date of a UTC instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def epoch_utc_date(seconds: Column) -> Column:
    return F.to_date(F.timestamp_seconds(seconds))


def epoch_local_date(seconds: Column, zone: Column) -> Column:
    """Calendar date of epoch seconds in ``zone``."""
    return instant_local_date(F.timestamp_seconds(seconds), zone)


def is_weekday(day: Column) -> Column:
    """Monday to Friday; no holiday calendar."""
    return F.weekday(day) < 5


def iso_weekday(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def _overlap(lo: Column, hi: Column, a: int, b: int) -> Column:
    return F.greatest(F.least(hi, F.lit(b)) - F.greatest(lo, F.lit(a)), F.lit(0))


def weekdays_between(start: Column, end: Column) -> Column:
    """Number of Monday-Friday dates in [start, end], computed without generating rows."""
    n = F.datediff(end, start) + 1
    weeks = F.floor(n / 7)
    rest = n - weeks * 7
    first = F.weekday(start)
    partial = _overlap(first, first + rest, 0, 5) + _overlap(first, first + rest, 7, 12)
    return F.when(n > 0, weeks * 5 + partial).otherwise(F.lit(0)).cast("long")
