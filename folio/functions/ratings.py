"""Rating labels and flags, and the rounding used for published statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_rating(overall) -> Column:
    """The rating with NaN turned into null, so averages ignore it."""
    return F.nanvl(_col(overall), F.lit(None).cast("double"))


def rating_label(overall) -> Column:
    """Whole-star rating: the value truncated toward zero (4.7 -> 4)."""
    return valid_rating(overall).try_cast("int")


def sentiment_label(overall) -> Column:
    """1 for four stars or more, else 0; missing ratings give 0."""
    return F.when(valid_rating(overall) >= 4, F.lit(1)).otherwise(F.lit(0))


def is_extreme_rating(overall) -> Column:
    """1 if the rating is exactly 1 or 5, else 0."""
    r = valid_rating(overall)
    return F.when((r == 1.0) | (r == 5.0), F.lit(1)).otherwise(F.lit(0))


def has_summary(summary) -> Column:
    """1 if the summary is present; '' counts as present."""
    return _col(summary).isNotNull().cast("int")


def filled_length(c) -> Column:
    """Characters of the value, 0 for null."""
    return F.coalesce(F.length(_col(c)), F.lit(0))


def class_index(rating) -> Column:
    """Rating 1-5 to the 0-based class index models are fitted on."""
    return (_col(rating) - F.lit(1)).cast("double")


def rating_from_class(prediction) -> Column:
    """0-based class index back to the rating 1-5."""
    return (_col(prediction) + F.lit(1)).cast("int")


def round_half_even(x, digits: int = 3) -> Column:
    """Round to ``digits`` places with exact halves to even.

    The scaled value is first rounded to 6 places so that the order in
    which a mean was summed cannot turn a tie into a non-tie.
    """
    scale = float(10 ** digits)
    scaled = F.round(_col(x) * F.lit(scale), 6)
    return F.bround(scaled, 0) / F.lit(scale)


def round_scaled(x, digits: int = 3) -> Column:
    """Round the double ``x`` times a power of ten to the nearest whole
    number, halves to even, and scale back: 2.0035 gives 2.003, as the
    product is just below 2003.5."""
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def filled_text_lengths(text="reviewText", summary="summary") -> list[Column]:
    """``review_length`` and ``summary_length``, 0 for null."""
    return [filled_length(text).alias("review_length"), filled_length(summary).alias("summary_length")]
