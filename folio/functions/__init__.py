"""Column expressions shared by every job. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from folio.functions.dates import days_since, days_since_review, month_start, review_date, review_month, utc_date
from folio.functions.ratings import (
    class_index,
    filled_length,
    filled_text_lengths,
    has_summary,
    is_extreme_rating,
    rating_from_class,
    rating_label,
    round_half_even,
    sentiment_label,
    valid_rating,
)
from folio.functions.text import (
    blank_markup_text,
    char_count,
    clean_text_length,
    normalize_text,
    punctuation_counts,
    raw_text_length,
    strip_html_text,
    strip_markup_text,
    symbol_count,
    word_count,
)
from folio.functions.votes import helpful_ratio, helpful_votes, parse_votes, total_votes, votes_matched

__all__ = [
    "clean_text_length", "days_since_review", "filled_text_lengths", "parse_votes", "punctuation_counts",
    "raw_text_length", "strip_html_text",
    "blank_markup_text", "char_count", "class_index", "days_since", "filled_length",
    "has_summary", "helpful_ratio", "helpful_votes", "is_extreme_rating", "month_start",
    "normalize_text", "rating_from_class", "rating_label", "review_date", "review_month",
    "round_half_even", "sentiment_label", "strip_markup_text", "symbol_count", "total_votes",
    "utc_date", "valid_rating", "votes_matched", "word_count",
]
