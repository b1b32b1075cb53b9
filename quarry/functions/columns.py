"""Scalar column functions.

Time parts are computed from the instant itself (seconds since the Unix epoch), so they
are the UTC calendar values whatever the session time zone is, and they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (ISO order).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Three-letter English weekday abbreviations, Monday first.
WEEKDAY_SHORT_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

_SECONDS_PER_DAY = 86400
# 1970-01-01 was a Thursday, index 3 when Monday is 0.
_EPOCH_WEEKDAY = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_day_number(ts: Column | str) -> Column:
    return F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_utc_day_number(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def _weekday_index(ts: Column | str) -> Column:
    return F.pmod(_utc_day_number(ts) + _EPOCH_WEEKDAY, F.lit(7)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Full English weekday name of an instant in UTC ('Monday'..'Sunday')."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _weekday_index(ts) + 1)


def utc_weekday_short(ts: Column | str) -> Column:
    """Three-letter English weekday abbreviation of an instant in UTC ('Mon'..'Sun')."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_SHORT_NAMES]), _weekday_index(ts) + 1)


def hour_slot_label(hour: Column | str, width: int = 4) -> Column:
    """Label of the slot of ``width`` hours holding ``hour``, e.g. 'ts[12-15]'."""
    start = (F.floor(_col(hour) / width) * width).cast("long")
    return F.format_string("ts[%d-%d]", start, start + (width - 1))


def capped_band(value: Column | str, width: int = 100, last: int = 5) -> Column:
    """Band number floor(value / width), with every value from last * width up in band ``last``."""
    return F.least(F.floor(_col(value) / width), F.lit(last).cast("long"))


def band_label(band: Column | str) -> Column:
    """Text label of a band, e.g. 'Group 3'."""
    return F.concat(F.lit("Group "), _col(band).cast("string"))


def percent_range(hi: Column | str, lo: Column | str) -> Column:
    """100 * (hi - lo) / hi; null when hi is 0 instead of failing."""
    return F.try_divide((_col(hi) - _col(lo)) * 100.0, _col(hi))


def indicator(condition: Column) -> Column:
    """1 when the condition holds, else 0 (also 0 when it is null)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def contains_ignore_case(c: Column | str, text: str) -> Column:
    """Literal substring test after lower-casing both sides the same way (in Spark);
    no pattern characters."""
    return F.lower(_col(c)).contains(F.lower(F.lit(text)))


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def client_address(line: Column | str) -> Column:
    """Client of an access-log line: the text before the first '-', trimmed."""
    return strip_white_space(F.substring_index(_col(line), "-", 1))
