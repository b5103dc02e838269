"""Helpfulness votes stored as text such as ``[2, 4]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First "[helpful, total]" anywhere in the text: ASCII digits, a comma and
# exactly one space. "[2,4]" and "unknown" do not match.
VOTES_PATTERN = r"\[(\d+), (\d+)\]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def votes_matched(helpful) -> Column:
    """True when the text holds a ``[a, b]`` pair; false for null."""
    return F.coalesce(_col(helpful).rlike(VOTES_PATTERN), F.lit(False))


def helpful_votes(helpful) -> Column:
    """``a`` of the first ``[a, b]`` as bigint, or null without a match."""
    return F.regexp_extract(_col(helpful), VOTES_PATTERN, 1).try_cast("bigint")


def total_votes(helpful) -> Column:
    """``b`` of the first ``[a, b]`` as bigint, or null without a match."""
    return F.regexp_extract(_col(helpful), VOTES_PATTERN, 2).try_cast("bigint")


def helpful_ratio(helpful) -> Column:
    """a / b; 0.0 when there is no match or b is 0. Not capped at 1."""
    a = helpful_votes(helpful)
    b = total_votes(helpful)
    return (F.when(b.isNull() | (b == 0), F.lit(0.0))
            .otherwise(a.cast("double") / b.cast("double")))


def parse_votes(helpful) -> Column:
    """``struct<helpful_votes, total_votes>`` from the first ``[a, b]``;
    both null when nothing matches."""
    return F.struct(helpful_votes(helpful).alias("helpful_votes"), total_votes(helpful).alias("total_votes"))
