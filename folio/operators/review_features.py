"""Cleaned text features and recommender features of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folio.functions.dates import review_month
from folio.functions.ratings import filled_length, has_summary, is_extreme_rating, rating_label, sentiment_label
from folio.functions.text import char_count, strip_markup_text, symbol_count, word_count
from folio.operators.filters import filter_valid_reviews
from folio.operators.group_stats import MAX_BROADCAST_ROWS, attach_by_key, rating_stats
from folio.operators.parallelism import spread

TEXT_FEATURE_COLUMNS = ["rating", "clean_text", "text_length", "word_count",
                        "exclamation_count", "question_count", "review_month"]


def text_features(reviews: DataFrame) -> DataFrame:
    """Valid reviews with their rating label and cleaned-text features.

    Keeps rows with text over 10 characters and a rating; every input
    column passes through.
    """
    valid = filter_valid_reviews(spread(reviews))
    with_clean = valid.select("*", rating_label("overall").alias("rating"),
                              strip_markup_text("reviewText").alias("clean_text"))
    return with_clean.select(
        "*",
        char_count("clean_text").alias("text_length"),
        word_count("clean_text").alias("word_count"),
        symbol_count("reviewText", "!").alias("exclamation_count"),
        symbol_count("reviewText", "?").alias("question_count"),
        review_month("reviewTime").alias("review_month"),
    )


def recommendation_features(enriched: DataFrame,
                            max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Flags plus rounded per-reviewer and per-item rating statistics on
    every enriched row. A null key gets null statistics."""
    flagged = enriched.select(
        "*",
        sentiment_label("overall").alias("sentiment"),
        filled_length("reviewText").alias("review_length"),
        filled_length("summary").alias("summary_length"),
        has_summary("summary").alias("has_summary"),
        is_extreme_rating("overall").alias("is_extreme_rating"),
    )
    user = rating_stats(enriched, "reviewerID", "user")
    item = rating_stats(enriched, "asin", "item")
    out = attach_by_key(flagged, user, "reviewerID", max_broadcast_rows, null_key_matches=False)
    return attach_by_key(out, item, "asin", max_broadcast_rows, null_key_matches=False)
