"""Jobs that tokenise reviews, fit vocabularies and build TF-IDF features,
and jobs that sample and split reviews."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.ratings import rating_label
from folio.operators import sampling
from folio.operators.filters import filter_valid_reviews
from folio.operators.parallelism import spread
from folio.operators.review_features import text_features
from folio.operators.text_features import (
    FALLBACK_PRESET,
    RATING_PRESET,
    SENTIMENT_PRESET,
    VocabularyPreset,
    fit_tfidf,
    fit_vocabulary as fit_vocab,
    hashed_tfidf_pipeline,
    hashed_token_stages,
    with_vector_entries,
    word_terms,
)
from folio.sources.tables import read_reviews, read_table
from folio.workers import ship_package

PRESETS = {"rating": RATING_PRESET, "sentiment": SENTIMENT_PRESET, "fallback": FALLBACK_PRESET}


def _valid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_valid_reviews(spread(read_reviews(spark, tables_dir)))


# Vocabulary TF-IDF ---------------------------------------------------------

def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens (two or more word characters) of each review
    with text, minus the English stop words."""
    reviews = read_reviews(spark, tables_dir).filter(F.col("reviewText").isNotNull())
    return word_terms(reviews, "reviewText", ngrams=1).select("_c0", "tokens")


def word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens followed by the bigrams of consecutive tokens."""
    reviews = read_reviews(spark, tables_dir).filter(F.col("reviewText").isNotNull())
    return word_terms(reviews, "reviewText", ngrams=2).select("_c0", "terms")


def fit_vocabulary(spark: SparkSession, tables_dir: str, preset: VocabularyPreset = RATING_PRESET) -> DataFrame:
    """The TF-IDF vocabulary of valid reviews for a preset."""
    docs = word_terms(_valid_reviews(spark, tables_dir), "reviewText", preset.ngrams)
    return fit_vocab(docs, preset.min_df, preset.max_features)


def _feature_entries(scored: DataFrame, key: str) -> DataFrame:
    ship_package(scored.sparkSession)
    return with_vector_entries(scored, "features", "features", "term_index", "weight", [key])


def tfidf_fit_transform(spark: SparkSession, tables_dir: str, preset: VocabularyPreset = RATING_PRESET) -> DataFrame:
    """Fit vocabulary and idf on valid reviews and return each review's
    L2-normalised TF-IDF entries."""
    valid = _valid_reviews(spark, tables_dir)
    model, _, _ = fit_tfidf(valid, preset)
    return _feature_entries(model.transform(valid), "_c0")


def tfidf_transform(spark: SparkSession, tables_dir: str, preset: VocabularyPreset = RATING_PRESET) -> DataFrame:
    """Apply the vocabulary and idf fitted on valid reviews to request texts;
    unseen terms are ignored."""
    model, _, _ = fit_tfidf(_valid_reviews(spark, tables_dir), preset)
    requests = (read_table(spark, tables_dir, "review_requests").filter(F.col("text").isNotNull())
                .select("request_id", F.col("text").alias("reviewText")))
    return _feature_entries(model.transform(requests), "request_id")


# Hashed TF-IDF --------------------------------------------------------------

def _text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_features(read_reviews(spark, tables_dir))


def hashed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text split at each white-space character, and the words left
    after removing Spark's English stop words."""
    rows = _text_rows(spark, tables_dir)
    return PipelineModel(stages=hashed_token_stages()).transform(rows).select("_c0", "words", "filtered_words")


def fit_hashed_features(rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the hashed TF-IDF model on ``rows`` and transform them."""
    model = hashed_tfidf_pipeline().fit(rows)
    return model, model.transform(rows)


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered words counted into 10,000 hashed buckets."""
    rows = _text_rows(spark, tables_dir)
    model = PipelineModel(stages=hashed_tfidf_pipeline().getStages()[:3])
    out = model.transform(rows)
    ship_package(spark)
    return with_vector_entries(out, "tf_features", "tf", "bucket", "count", ["_c0"])


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed counts weighted by ln((n+1)/(df+1)), not normalised."""
    _, out = fit_hashed_features(_text_rows(spark, tables_dir))
    ship_package(spark)
    return with_vector_entries(out, "tfidf_features", "tfidf", "bucket", "weight", ["_c0"])


def hashed_tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for the hashed rating model: label, hashed TF-IDF and
    four text counts."""
    _, out = fit_hashed_features(_text_rows(spark, tables_dir))
    ship_package(spark)
    keep = ["_c0", "rating", "text_length", "word_count", "exclamation_count", "question_count"]
    entries = with_vector_entries(out.filter(F.col("rating").isNotNull()), "tfidf_features", "tfidf",
                                  "bucket", "weight", keep)
    return entries.select("_c0", "rating", "tfidf", "text_length", "word_count", "exclamation_count",
                          "question_count")


# Sampling and splitting -------------------------------------------------------

def random_split(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Valid reviews, each marked 'train' with probability ``train_fraction``
    or 'test', repeatably and independently of partitioning."""
    return sampling.random_split(_valid_reviews(spark, tables_dir), train_fraction, seed)


def sample_capped(spark: SparkSession, tables_dir: str, cap: int = 100_000, seed: int = 42) -> DataFrame:
    """Valid reviews thinned to about ``cap`` by independent draws (all rows
    when there are at most ``cap``)."""
    return sampling.sample_capped(_valid_reviews(spark, tables_dir), cap, seed)


def sample_exact(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) reviews, uniformly without replacement."""
    return sampling.sample_exact(read_reviews(spark, tables_dir), n, seed)


def labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews with ``label`` = whole-star rating."""
    return _valid_reviews(spark, tables_dir).withColumn("label", rating_label("overall"))


def stratified_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Valid reviews split 80/20 with exact per-rating test quotas."""
    return sampling.stratified_split(labelled_reviews(spark, tables_dir), "label", test_fraction, seed)


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per whole-star rating of valid reviews: rows and the weight
    n / (ratings x rows) that balances ratings in training."""
    labels = labelled_reviews(spark, tables_dir).select(F.col("label").alias("rating"))
    return sampling.balanced_class_weights(labels, "rating")

