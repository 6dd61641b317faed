"""Date parsing for the source's yyyymmdd strings and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: Column | str) -> Column:
    """Date of an eight-digit yyyymmdd string; NULL for anything else.

    '201407' (too short) and '20140231' (no such day) both give NULL.
    """
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _c(d)).cast("date")
