"""The enriched review table: vote ratio, dates, cleaned text, lengths and
per-item and per-reviewer averages on every raw review."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.dates import days_since, review_date
from folio.functions.ratings import valid_rating
from folio.functions.text import char_count, normalize_text
from folio.functions.votes import helpful_ratio, votes_matched
from folio.operators.group_stats import MAX_BROADCAST_ROWS, attach_by_key
from folio.operators.parallelism import spread

# Output columns of the enriched table, in order.
ENRICHED_COLUMNS = [
    "asin", "overall", "reviewText", "reviewTime", "reviewerID", "summary",
    "helpful_ratio", "review_timestamp", "days_since_review",
    "reviewText_clean", "reviewText_len", "summary_clean", "summary_len",
    "asin_overall_avg", "reviewerID_overall_avg", "asin_total_votes_count",
    "reviewerID_helpful_ratio_avg",
]

TEXT_COLUMNS = ["reviewText", "summary"]


def row_features(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw columns, vote ratio and review date per row.

    ``keep`` names extra input columns to pass through first, such as the
    source file and record number of landed rows.
    """
    return reviews.select(
        *(keep or []), "asin", "overall", "reviewText", "reviewTime", "reviewerID", "summary",
        helpful_ratio("helpful").alias("helpful_ratio"),
        votes_matched("helpful").alias("_votes_matched"),
        review_date("unixReviewTime").alias("review_timestamp"),
    )


def clean_texts(rows: DataFrame) -> DataFrame:
    """Cleaned text and raw length of the review and its summary."""
    return rows.withColumns(
        {f"{c}_clean": normalize_text(c) for c in TEXT_COLUMNS} | {f"{c}_len": char_count(c) for c in TEXT_COLUMNS})


def item_group_stats(rows: DataFrame) -> DataFrame:
    """Per ``asin`` (null as one group): mean valid rating and the number of
    rows whose votes parsed."""
    return rows.groupBy("asin").agg(
        F.avg(valid_rating("overall")).alias("asin_overall_avg"),
        F.count(F.when(F.col("_votes_matched"), F.lit(1))).alias("asin_total_votes_count"),
    )


def reviewer_group_stats(rows: DataFrame) -> DataFrame:
    """Per ``reviewerID`` (null as one group): mean valid rating and mean
    helpful ratio."""
    return rows.groupBy("reviewerID").agg(
        F.avg(valid_rating("overall")).alias("reviewerID_overall_avg"),
        F.avg("helpful_ratio").alias("reviewerID_helpful_ratio_avg"),
    )


def attach_group_stats(rows: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Item and reviewer averages on every row of :func:`row_features`.

    Null keys are one group. Statistics are computed by aggregation, then
    joined back on the key, broadcast when they are small enough.
    """
    out = attach_by_key(rows, item_group_stats(rows), "asin", max_broadcast_rows)
    return attach_by_key(out, reviewer_group_stats(rows), "reviewerID", max_broadcast_rows)


def enrich(reviews: DataFrame, as_of: dt.date | str | None = None,
           keep: list[str] | None = None,
           max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The enriched table: one row per input row, repeats kept.

    Raw columns are bound by name. Texts are cleaned after the joins, so a
    shuffled row carries each text once.
    """
    keep = list(keep or [])
    out = attach_group_stats(row_features(spread(reviews), keep), max_broadcast_rows)
    out = clean_texts(out).withColumn("days_since_review", days_since("review_timestamp", as_of))
    return out.select(*keep, *ENRICHED_COLUMNS)
