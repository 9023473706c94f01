"""Text-to-time parsing that reads wall times as UTC whatever the session
time zone is, and gives NULL (never an error) for text that is not a real
calendar time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(year, month, day, hour, minute, second) -> Column:
    """A UTC instant from integer parts; NULL unless every part is in range
    (seconds 0-59, real calendar days)."""
    sec = second.cast("int")
    return F.when((sec >= 0) & (sec < 60), F.try_make_timestamp(
        year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"),
        minute.cast("int"), sec.cast("decimal(8,6)"), F.lit("UTC")))


def _parts(text: Column, pattern: str, groups: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i) for i in range(1, groups + 1)]


COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})$"
SPACED = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
ISO_Z = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"
US_12H = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)$"


def compact_utc_time(text) -> Column:
    """``yyyyMMddHHmmss`` (exactly 14 digits) as a UTC instant, else NULL."""
    t = _col(text)
    y, mo, d, h, mi, s = _parts(t, COMPACT, 6)
    return F.when(t.rlike(COMPACT), utc_time(y, mo, d, h, mi, s))


def layout_utc_time(text) -> Column:
    """The first matching layout of 'yyyy-MM-dd HH:mm:ss',
    'yyyy-MM-ddTHH:mm:ssZ' or 'MM/dd/yyyy hh:mm:ss AM|PM', as a UTC instant."""
    t = _col(text)
    spaced = utc_time(*_parts(t, SPACED, 6))
    iso = utc_time(*_parts(t, ISO_Z, 6))
    mo, d, y, hh, mi, s, half = _parts(t, US_12H, 7)
    h12 = hh.cast("int")
    hour = F.when((h12 >= 1) & (h12 <= 12),
                  F.pmod(h12, F.lit(12)) + F.when(half == "PM", 12).otherwise(0))
    us = utc_time(y, mo, d, hour, mi, s)
    return F.coalesce(F.when(t.rlike(SPACED), spaced), F.when(t.rlike(ISO_Z), iso),
                      F.when(t.rlike(US_12H), us))
