"""Text cleaners and counts.

Three cleaners exist because reviews are cleaned differently for different
outputs; each keeps its own definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, VT, FF, CR. Spelled out so the same class can
# be used by other engines whose \s differs.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Lower-case, then delete everything but a-z, 0-9 and white space.

    Null becomes ''. Markup is not removed: ``<b>`` leaves ``b``.
    """
    cleaned = F.regexp_replace(F.lower(_col(c)), f"[^a-z0-9{WHITESPACE_CLASS}]", "")
    return F.coalesce(cleaned, F.lit(""))


def strip_markup_text(c) -> Column:
    """Delete ``<...>`` spans, turn other non-alphanumerics into one space
    each, then lower-case. Not trimmed; null stays null."""
    no_tags = F.regexp_replace(_col(c), "<[^>]*>", "")
    spaced = F.regexp_replace(no_tags, f"[^a-zA-Z0-9{WHITESPACE_CLASS}]", " ")
    return F.lower(spaced)


def blank_markup_text(c) -> Column:
    """Lower-case, then replace each tag or non-word, non-space character
    with one space, scanning left to right. Keeps '_'; null stays null."""
    return F.regexp_replace(F.lower(_col(c)), f"<[^>]+>|[^a-z0-9_{WHITESPACE_CLASS}]", " ")


def char_count(c) -> Column:
    """Characters (code points); null stays null."""
    return F.length(_col(c))


def word_count(c) -> Column:
    """Pieces after splitting at each run of white space, empty end pieces
    included: ' a b ' gives 4 and '' gives 1."""
    return F.size(F.split(_col(c), f"[{WHITESPACE_CLASS}]+", -1))


def symbol_count(c, symbol: str) -> Column:
    """How often a single character occurs in the text."""
    col = _col(c)
    return F.length(col) - F.length(F.replace(col, F.lit(symbol), F.lit("")))


def strip_html_text(c) -> Column:
    """Alias of :func:`strip_markup_text`: tags removed, symbols spaced, lower-cased."""
    return strip_markup_text(c)


def raw_text_length(c) -> Column:
    """Characters of the raw value; null stays null."""
    return char_count(c)


def clean_text_length(c) -> Column:
    """Characters of the cleaned text."""
    return char_count(strip_markup_text(c))


def punctuation_counts(c) -> Column:
    """``struct<exclamation_count, question_count>`` of the raw text."""
    return F.struct(symbol_count(c, "!").alias("exclamation_count"), symbol_count(c, "?").alias("question_count"))
