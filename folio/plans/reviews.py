"""Jobs over the raw review export: enrichment, cleaned features and
summary reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.dates import month_start, review_date
from folio.functions.ratings import rating_label, round_scaled, valid_rating
from folio.functions.text import blank_markup_text as blank_markup
from folio.functions.votes import VOTES_PATTERN, helpful_ratio, helpful_votes, total_votes, votes_matched
from folio.operators import audit, filters
from folio.operators.enrichment import enrich
from folio.operators.group_stats import attach_by_key, rating_stats
from folio.operators.ranking import top_k
from folio.operators.review_features import recommendation_features as add_recommendation_features
from folio.operators.review_features import text_features
from folio.session import output_path
from folio.sources.sinks import write_parquet
from folio.sources.tables import read_reviews, read_table

# Fixed as-of date for "days since review" in published tables, so reruns agree.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def enrich_reviews(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   output: str | None = None) -> DataFrame:
    """Enrich every raw review and write the table as Parquet, replacing
    earlier output. Returns the written table."""
    path = output or output_path(spark, "enriched_reviews")
    write_parquet(enrich(read_reviews(spark, tables_dir), as_of), path)
    return spark.read.parquet(path)


def review_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews with rating label, cleaned text and text counts."""
    return text_features(read_reviews(spark, tables_dir))


def recommendation_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                            output: str | None = None) -> DataFrame:
    """Enriched reviews plus flags and rounded reviewer and item statistics,
    written as Parquet. Reads the enriched table the flagship job writes."""
    enriched = enrich_reviews(spark, tables_dir, as_of)
    path = output or output_path(spark, "recommendation_features")
    write_parquet(add_recommendation_features(enriched), path)
    return spark.read.parquet(path)


def filter_valid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews usable for training: text longer than 10 characters and a
    rating that is neither null nor NaN; repeats kept."""
    return filters.filter_valid_reviews(read_reviews(spark, tables_dir))


def drop_null_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with text present; empty texts and missing ratings stay."""
    return filters.drop_null_text(read_reviews(spark, tables_dir))


def blank_markup_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented alternative cleaner applied to every review."""
    reviews = read_reviews(spark, tables_dir)
    return reviews.select("_c0", blank_markup("reviewText").alias("reviewText_clean"))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews per whole-star rating, ascending."""
    valid = filters.filter_valid_reviews(read_reviews(spark, tables_dir))
    return (valid.groupBy(rating_label("overall").alias("rating"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("rating"))


def text_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min, max and sample deviation of cleaned text length."""
    feats = review_text_features(spark, tables_dir)
    return feats.agg(
        F.avg("text_length").alias("avg_length"),
        F.min("text_length").alias("min_length"),
        F.max("text_length").alias("max_length"),
        F.stddev_samp("text_length").alias("std_length"),
    )


def length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average text features per whole-star rating over valid reviews."""
    feats = review_text_features(spark, tables_dir)
    return feats.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("text_length").alias("avg_text_length"),
        F.avg("word_count").alias("avg_word_count"),
        F.avg("exclamation_count").alias("avg_exclamations"),
        F.avg("question_count").alias("avg_questions"),
    )


def _with_ratio(reviews: DataFrame, key: str) -> DataFrame:
    return reviews.select(key, "overall", helpful_ratio("helpful").alias("helpful_ratio"))


def reviewer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded rating and helpfulness statistics per non-null reviewer."""
    return rating_stats(_with_ratio(read_reviews(spark, tables_dir), "reviewerID"), "reviewerID", "user", round_scaled)


def item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded rating and helpfulness statistics per non-null item."""
    return rating_stats(_with_ratio(read_reviews(spark, tables_dir), "asin"), "asin", "item")


def item_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item (null item as its own group): mean rating and row count."""
    reviews = read_reviews(spark, tables_dir)
    return reviews.groupBy("asin").agg(
        F.avg(valid_rating("overall")).alias("asin_overall_avg"),
        F.count(F.lit(1)).alias("asin_total_votes_count"),
    )


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per UTC calendar month with rated count, mean rating and the
    share of ratings of four stars or more."""
    reviews = read_reviews(spark, tables_dir).filter(F.col("unixReviewTime").isNotNull())
    r = valid_rating("overall")
    return (reviews.groupBy(month_start(review_date("unixReviewTime")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(r).alias("rated"),
                 F.avg(r).alias("avg_rating"),
                 F.avg(F.when(r.isNotNull(), (r >= 4).cast("double"))).alias("positive_share")))


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote counts and mean helpful ratio per whole-star rating (missing
    ratings form one group)."""
    reviews = read_reviews(spark, tables_dir)
    a, b = helpful_votes("helpful"), total_votes("helpful")
    voted = votes_matched("helpful") & (b > 0)
    return (reviews.groupBy(rating_label("overall").alias("rating"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(voted, F.lit(1))).alias("voted"),
                 F.coalesce(F.sum(a), F.lit(0)).cast("bigint").alias("helpful_votes"),
                 F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("total_votes"),
                 F.avg(helpful_ratio("helpful")).alias("avg_helpful_ratio")))


def _most_reviewed(reviews: DataFrame, key: str, k: int) -> DataFrame:
    counts = (reviews.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("review_count"),
                   F.avg(valid_rating("overall")).alias("avg_rating"),
                   F.avg(helpful_ratio("helpful")).alias("avg_helpful_ratio")))
    ranked = top_k(counts, k, [F.col("review_count").desc(), F.col(key).asc()])
    return ranked.select(F.col("position").cast("int"), key, "review_count", "avg_rating", "avg_helpful_ratio")


def top_reviewed_items(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` items with the most reviews, ties by asin."""
    return _most_reviewed(read_reviews(spark, tables_dir), "asin", k)


def most_active_reviewers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` reviewers with the most reviews, ties by reviewer id."""
    return _most_reviewed(read_reviews(spark, tables_dir), "reviewerID", k)


def item_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and UTC calendar quarter of review: reviews, mean rating and
    its change against the item's previous reviewed quarter.

    Rows are first aggregated per (item, quarter) with map-side combining,
    so the window that looks back one quarter sees at most one row per
    quarter of an item, however popular the item is.
    """
    reviews = read_reviews(spark, tables_dir).filter(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
    quarter = F.trunc(review_date("unixReviewTime"), "quarter")
    per_quarter = reviews.groupBy("asin", quarter.alias("quarter")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(valid_rating("overall")).alias("avg_rating"))
    w = Window.partitionBy("asin").orderBy("quarter")
    prev = F.lag("avg_rating").over(w)
    return per_quarter.select("asin", "quarter", "reviews", "avg_rating", prev.alias("prev_avg_rating"),
                              (F.col("avg_rating") - prev).alias("rating_change"))


def reviewer_activity_sessions(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """Runs of one reviewer's activity: consecutive review days no more than
    ``gap_days`` apart form a session, numbered from 1 per reviewer.

    Reviews are first collapsed to one row per (reviewer, day), so the
    session window handles at most one row per calendar day of a reviewer.
    """
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("reviewerID").isNotNull() & F.col("unixReviewTime").isNotNull())
    r = valid_rating("overall")
    days = reviews.groupBy("reviewerID", review_date("unixReviewTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("rating_sum"), F.count(r).alias("rated"))
    w = Window.partitionBy("reviewerID").orderBy("day")
    starts = F.when(F.datediff("day", F.lag("day").over(w)) <= gap_days, F.lit(0)).otherwise(F.lit(1))
    numbered = days.withColumn("session_no", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy("reviewerID", "session_no").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("n").cast("bigint").alias("reviews"),
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"))


def cross_edition_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews filed under more than one edition of a work (the same
    reviewer, time and text): one row per repeated review with its items, in
    ascending order, and its number of rows. Equal texts on different works,
    often stock phrases, are no repeats.

    Only reviews of works with several editions are grouped. The grouping
    key includes the text, so rows are combined on the map side before the
    shuffle.
    """
    reviews = read_reviews(spark, tables_dir).filter(
        F.col("reviewerID").isNotNull() & F.col("reviewText").isNotNull()
        & F.col("unixReviewTime").isNotNull() & F.col("asin").isNotNull())
    works = item_editions(spark, tables_dir).select("asin", "work_id")
    groups = (attach_by_key(reviews, works, "asin", null_key_matches=False).filter(F.col("work_id").isNotNull())
              .groupBy("work_id", "reviewerID", "unixReviewTime", "reviewText").agg(
                  F.array_sort(F.collect_set("asin")).alias("asins"), F.count(F.lit(1)).alias("rows")))
    return (groups.filter(F.size("asins") > 1)
            .select("reviewerID", "unixReviewTime", "reviewText", "asins",
                    F.size("asins").alias("editions"), "rows"))


def audit_raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check before enrichment: per column of the raw reviews, how many
    values are missing, blank, invalid and different. Every invalid value is
    written to the table ``review_audit_findings`` with its column and row."""
    reviews = read_reviews(spark, tables_dir)
    values = audit.check_values(reviews)
    write_parquet(values.filter("invalid").select("column_name", "_c0", "value"), output_path(spark, "review_audit_findings"))
    return audit.audit_columns(reviews, values)


def item_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued items whose work has several editions: each with the
    smallest asin of its work as ``work_id`` and the number of editions."""
    listed = read_table(spark, tables_dir, "book_editions").filter(F.col("work_id").isNotNull()).select("asin", "work_id").distinct()
    works = (listed.groupBy("work_id").agg(F.min("asin").alias("first"), F.count(F.lit(1)).alias("editions"))
             .filter(F.col("editions") > 1))
    return listed.join(works, "work_id").select("asin", F.col("first").alias("work_id"), "editions")


def reviewer_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each reviewer rates above or below the crowd: per reviewer,
    the mean over their rated reviews of (rating - mean rating of the same
    item without that review), for items with another rated review.

    Item sums and counts are aggregated once and joined back (broadcast
    under a checked size), so the leave-one-out mean needs no window.
    """
    r = valid_rating("overall")
    rows = read_reviews(spark, tables_dir).select("asin", "reviewerID", r.alias("r")).filter(
        F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & F.col("r").isNotNull())
    items = rows.groupBy("asin").agg(F.sum("r").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    joined = attach_by_key(rows, items, "asin", null_key_matches=False).filter(F.col("_n") > 1)
    others = (F.col("_sum") - F.col("r")) / (F.col("_n") - 1)
    return joined.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("r") - others).alias("avg_bias"))


def helpful_review_traits(spark: SparkSession, tables_dir: str, min_votes: int = 5) -> DataFrame:
    """What reviews readers found helpful look like: reviews with at least
    ``min_votes`` parsed votes, grouped by helpful share in quarter bands
    (band 4 holds shares of 1 and above), with their count, mean text
    length, mean word count of the cleaned text and share of extreme
    (1- or 5-star) ratings."""
    from folio.functions.ratings import is_extreme_rating
    from folio.functions.text import strip_markup_text, word_count

    reviews = read_reviews(spark, tables_dir)
    voted = reviews.filter(total_votes("helpful") >= min_votes)
    band = F.least(F.floor(helpful_ratio("helpful") * 4), F.lit(4)).cast("int")
    return voted.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.length("reviewText")).alias("avg_text_length"),
        F.avg(word_count(strip_markup_text("reviewText"))).alias("avg_word_count"),
        F.avg(is_extreme_rating("overall")).alias("extreme_share"))


def seasonal_rating_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean rating per calendar month of the year (UTC review
    date), pooled over all years, with the number of years contributing."""
    reviews = read_reviews(spark, tables_dir).filter(F.col("unixReviewTime").isNotNull())
    day = review_date("unixReviewTime")
    r = valid_rating("overall")
    return reviews.groupBy(F.month(day).alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count(r).alias("rated"), F.avg(r).alias("avg_rating"),
        F.count_distinct(F.year(day)).alias("years"))


def _work_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows with the work of their item (an item without other editions is
    its own work), valid rating ``r`` and helpful ratio ``hr``."""
    works = item_editions(spark, tables_dir).select("asin", "work_id")
    rows = read_reviews(spark, tables_dir).filter(F.col("asin").isNotNull()).select(
        "asin", "reviewerID", "unixReviewTime", "reviewText",
        valid_rating("overall").alias("r"), helpful_ratio("helpful").alias("hr"))
    keyed = attach_by_key(rows, works, "asin", null_key_matches=False)
    return keyed.withColumn("work_id", F.coalesce("work_id", "asin"))


def work_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work and UTC month of review: reviews counted once across the
    work's editions (same reviewer, time and text) and their mean rating."""
    keyed = _work_reviews(spark, tables_dir).filter(F.col("unixReviewTime").isNotNull())
    per_review = keyed.groupBy("work_id", "reviewerID", "unixReviewTime", "reviewText").agg(F.avg("r").alias("r"))
    month = month_start(review_date("unixReviewTime"))
    return per_review.groupBy("work_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("r").alias("avg_rating"))


def work_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work (editions grouped by :func:`item_editions`; an item with no
    linked edition is a work of its own): editions, rows, reviews counted
    once across editions (same reviewer, time and text), and the mean rating
    and helpful ratio over those reviews."""
    keyed = _work_reviews(spark, tables_dir)
    per_review = keyed.groupBy("work_id", "reviewerID", "unixReviewTime", "reviewText").agg(
        F.count(F.lit(1)).alias("n"), F.avg("r").alias("r"), F.avg("hr").alias("hr"))
    editions = keyed.groupBy("work_id").agg(F.count_distinct("asin").alias("editions"))
    summary = per_review.groupBy("work_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("reviews"),
        F.avg("r").alias("avg_rating"), F.avg("hr").alias("avg_helpful_ratio"))
    return summary.join(editions, "work_id").select("work_id", "editions", "rows", "reviews", "avg_rating",
                                                    "avg_helpful_ratio")


__all__ = [
    "DEFAULT_AS_OF", "VOTES_PATTERN", "blank_markup_text", "drop_null_text", "enrich_reviews",
    "cross_edition_repeats", "filter_valid_reviews", "helpful_review_traits", "item_editions", "reviewer_rating_bias", "seasonal_rating_pattern", "work_monthly_trend", "work_rating_summary", "helpfulness_by_rating", "item_rating_drift", "reviewer_activity_sessions", "item_rating_summary", "item_stats",
    "length_by_rating", "monthly_rating_trend", "most_active_reviewers", "rating_distribution",
    "recommendation_features", "review_text_features", "reviewer_stats", "text_length_stats",
    "top_reviewed_items",
]
