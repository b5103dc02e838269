"""Dates derived from epoch seconds and text dates, independent of the
session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_date(unix_seconds) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    days = F.floor(_col(unix_seconds) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000)).try_cast("int")
    return F.date_from_unix_date(days)


def days_since(date_col, as_of: dt.date | str | None = None) -> Column:
    """Whole days from ``date_col`` to ``as_of`` (default: today)."""
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.datediff(ref, _col(date_col))


def text_date(review_time) -> Column:
    """Date of a ``M d, yyyy`` text; one- or two-digit month and day.
    Invalid dates give null."""
    return F.try_to_date(_col(review_time), "M d, yyyy")


def review_month(review_time) -> Column:
    """Month of a text date as :func:`text_date` reads it."""
    return F.month(text_date(review_time))


def month_start(date_col) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(date_col), "month")


def days_since_review(unix_seconds, as_of: dt.date | str | None = None) -> Column:
    """Whole days from the review's UTC date to ``as_of``."""
    return days_since(review_date(unix_seconds), as_of)
