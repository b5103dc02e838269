"""Jobs on books and their readers, counted across editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.ratings import valid_rating
from folio.operators import books, recommendation
from folio.operators.group_stats import attach_by_key, materialize
from folio.session import output_path
from folio.sources.sinks import write_parquet
from folio.sources.tables import read_reviews, read_table


def reviewer_item_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer, the share of their reviews on books they reviewed more
    than once, under one edition or several."""
    return books.reviewer_item_affinity(read_reviews(spark, tables_dir), read_table(spark, tables_dir, "book_editions"))


def distinctive_words_by_book(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each book, the words that set its reviews apart from all others."""
    return books.distinctive_words(read_reviews(spark, tables_dir), read_table(spark, tables_dir, "book_editions"), k)


def recommend_books(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten books for every reviewer with a rating, none of which they
    reviewed in any edition, by predicted rating. The error on held-out
    ratings is written to the table ``recommendation_error``."""
    rows = books.reader_rows(read_reviews(spark, tables_dir), read_table(spark, tables_dir, "book_editions"))
    rating = valid_rating("overall")
    pairs = materialize(rows.filter(F.col("book").isNotNull()).groupBy("reviewerID", "book").agg(
        F.avg(rating).alias("rating"), F.min(F.when(rating.isNotNull(), F.col("asin"))).alias("asin")))
    ratings = pairs.filter(F.col("rating").isNotNull()).select("reviewerID", "book", "rating")
    write_parquet(recommendation.holdout_error(ratings), output_path(spark, "recommendation_error"))
    picks = recommendation.recommend(recommendation.fit_ratings(ratings), pairs.select("reviewerID", "book"), k)
    editions = pairs.groupBy("book").agg(F.min("asin").alias("asin"))
    return attach_by_key(picks, editions, "book").select("reviewerID", "position", "asin", "predicted_rating")
