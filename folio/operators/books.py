"""Books across their editions: which rows belong to one book, what readers
come back to, and the words that set a book's reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.filters import filter_valid_reviews
from folio.operators.group_stats import attach_by_key, materialize
from folio.operators.sampling import distinct_rows, row_digest
from folio.operators.text_features import WORD_TOKEN_PATTERN


def with_book(rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Add ``book``: the work of the row's ``asin``, or the exact ``asin``
    itself when it has none. Rows without ``asin`` have no book."""
    works = editions.filter(F.col("work_id").isNotNull()).groupBy("asin").agg(F.min("work_id").alias("_work"))
    known = attach_by_key(rows, works, "asin", null_key_matches=False)
    book = F.coalesce(F.concat(F.lit("work "), F.col("_work").cast("string")), F.concat(F.lit("asin "), F.col("asin")))
    return known.withColumn("book", book).drop("_work")


def reader_rows(reviews: DataFrame, editions: DataFrame) -> DataFrame:
    """``reviewerID``, ``asin``, ``book`` and ``overall`` of every different
    review with a reviewer. Only these columns and a digest are shuffled."""
    slim = reviews.filter(F.col("reviewerID").isNotNull()).select(
        row_digest(reviews.columns).alias("_digest"), "reviewerID", "asin", "overall")
    return with_book(slim.dropDuplicates(["_digest"]).drop("_digest"), editions)


def reviewer_item_affinity(reviews: DataFrame, editions: DataFrame) -> DataFrame:
    """Per reviewer: ``reviews``, ``repeat_reviews`` (those on a book they
    reviewed at least twice, in any edition) and their share ``affinity``."""
    per_book = reader_rows(reviews, editions).groupBy("reviewerID", "book").agg(F.count(F.lit(1)).alias("n"))
    repeated = F.when(F.col("book").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)
    return (per_book.groupBy("reviewerID").agg(F.sum("n").alias("reviews"), F.sum(repeated).alias("repeat_reviews"))
            .withColumn("affinity", F.col("repeat_reviews") / F.col("reviews")))


def distinctive_words(reviews: DataFrame, editions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each book's reviews apart.

    A word found in m of a book's R reviews and d of all n weighs
    m ln((m / R) / (d / n)). Words in one review of the book only, or no more
    common there than elsewhere, don't count. Reviews are reduced to
    (book, word) counts before anything is compared, so a bestseller's words
    are as many rows as its vocabulary.
    """
    usable = filter_valid_reviews(reviews.filter(F.col("asin").isNotNull()))
    valid = distinct_rows(usable)
    words = F.array_distinct(F.regexp_extract_all(F.lower("reviewText"), F.lit(WORD_TOKEN_PATTERN), F.lit(0)))
    rows = with_book(valid.select("asin", words.alias("words")), editions)
    # The empty word stands for the review itself, so one pass counts both.
    # Counting alone needs no sorted rows; a book's least asin is found apart.
    counts = materialize(rows.select("book", F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
                         .groupBy("book", "word").agg(F.count(F.lit(1)).alias("mentions")))
    names = with_book(usable.select("asin").distinct(), editions).groupBy("book").agg(F.min("asin").alias("asin"))
    books = counts.filter("word = ''").select("book", F.col("mentions").alias("reviews")).join(names, "book")
    n = books.agg(F.sum("reviews")).first()[0] or 0
    spread = counts.filter("word != ''").groupBy("word").agg(F.sum("mentions").alias("_everywhere"))
    found = counts.filter("word != '' and mentions > 1").select("book", "word", "mentions")
    found = attach_by_key(attach_by_key(found, books, "book"), spread, "word")
    share = (F.col("mentions") / F.col("reviews")) / (F.col("_everywhere") / F.lit(n))
    weighed = (found.filter(F.col("mentions") * F.lit(n) > F.col("_everywhere") * F.col("reviews"))
               .withColumn("weight", F.col("mentions") * F.log(share)))
    best = F.row_number().over(Window.partitionBy("book").orderBy(F.desc("weight"), "word"))
    return (weighed.withColumn("position", best).filter(F.col("position") <= k)
            .select("asin", "position", "word", "mentions", "reviews", "weight"))
