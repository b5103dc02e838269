"""What is missing, blank or invalid in the raw review table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.dates import review_date, text_date
from folio.functions.votes import helpful_votes, total_votes


def review_rules() -> dict[str, Column]:
    """What a value must meet, by column; other columns take any value."""
    dated = text_date("reviewTime")
    return {
        "helpful": helpful_votes("helpful") <= total_votes("helpful"),
        "overall": F.col("overall").between(1, 5),
        "reviewText": F.length("reviewText") > 10,
        "reviewTime": dated.isNotNull(),
        "unixReviewTime": dated.isNull() | (review_date("unixReviewTime") == dated),
        "asin": ~F.col("asin").rlike("[^A-Z0-9]"),
        "reviewerID": ~F.col("reviewerID").rlike("[^A-Z0-9]"),
    }


def check_values(reviews: DataFrame) -> DataFrame:
    """One row per value of the table: ``_c0``, ``column_name``, the
    ``value`` as text, and whether it is ``missing`` (null or NaN), ``blank``
    (white space only) or ``invalid`` (neither, but against its rule)."""
    rules = review_rules()
    cells = []
    for name, kind in reviews.dtypes:
        value = F.col(name).cast("string")
        missing = F.col(name).isNull() | (F.isnan(name) if kind == "double" else F.lit(False))
        blank = F.coalesce(~F.col(name).rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False)) if kind == "string" else F.lit(False)
        invalid = ~missing & ~blank & ~F.coalesce(rules.get(name, F.lit(True)), F.lit(False))
        cells.append(F.struct(F.lit(name).alias("column_name"), value.alias("value"), missing.alias("missing"),
                              blank.alias("blank"), invalid.alias("invalid")))
    return reviews.select("_c0", F.inline(F.array(*cells)))


def audit_columns(reviews: DataFrame, values: DataFrame) -> DataFrame:
    """Counts over :func:`check_values` per column of ``reviews``, with the
    number of different values present. Values are compared by digest, so no
    text is shuffled, and combined before they move."""
    digest = F.struct(F.xxhash64("value").alias("a"), F.xxhash64(F.lit("second"), "value").alias("b"))
    per_value = values.groupBy("column_name", "missing", F.when(~F.col("missing"), digest).alias("digest")).agg(
        F.count_if("missing").alias("n_missing"), F.count_if("blank").alias("blank"), F.count_if("invalid").alias("invalid"))
    counts = per_value.groupBy("column_name").agg(
        F.sum("n_missing").alias("missing"), F.sum("blank").alias("blank"), F.sum("invalid").alias("invalid"),
        F.count_if(~F.col("missing")).alias("distinct_values"))
    names = reviews.sparkSession.createDataFrame([(name,) for name in reviews.columns], "column_name string")
    return names.join(counts, "column_name", "left").fillna(0)
