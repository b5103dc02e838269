"""Row filters and request validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.ratings import valid_rating


def is_valid_review(text: str = "reviewText", overall: str = "overall",
                    min_chars: int = 10) -> Column:
    """Text present and longer than ``min_chars`` code points (white space
    and markup count), and a rating that is neither null nor NaN."""
    return (F.col(text).isNotNull() & (F.length(F.col(text)) > min_chars)
            & valid_rating(overall).isNotNull())


def filter_valid_reviews(df: DataFrame, min_chars: int = 10) -> DataFrame:
    """Reviews usable for training: see :func:`is_valid_review`."""
    return df.filter(is_valid_review(min_chars=min_chars))


def drop_null_text(df: DataFrame, text: str = "reviewText") -> DataFrame:
    """Drop rows without text; short texts and missing ratings stay."""
    return df.filter(F.col(text).isNotNull())


def reject_reason(text: str = "text", batch_id: str = "batch_id", allow_empty_in_batch: bool = True) -> Column:
    """Why a scoring request cannot be scored, or null when it can.

    'null_text' for a missing text; 'empty_text' for '' sent on its own
    (inside a batch '' is allowed). White space only is valid.
    """
    empty = F.col(text) == ""
    if allow_empty_in_batch:
        empty = empty & F.col(batch_id).isNull()
    return (F.when(F.col(text).isNull(), F.lit("null_text"))
            .when(empty, F.lit("empty_text")))


def validate_scoring_input(requests: DataFrame) -> DataFrame:
    """One row per request row with its reject reason (null when valid)."""
    return requests.select("request_id", "batch_id", reject_reason().alias("reject_reason"))
