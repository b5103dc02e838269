"""Each query with reference SQL returns the same rows as that SQL."""

import pytest

from folio.plans import books, modeling, requests, reviews, runs, streams, text
from folio.plans.sql import load
from tests.oracle import assert_same

QUERIES = {
    "enrich_reviews": reviews.enrich_reviews,
    "review_text_features": reviews.review_text_features,
    "recommendation_features": reviews.recommendation_features,
    "filter_valid_reviews": reviews.filter_valid_reviews,
    "drop_null_text": reviews.drop_null_text,
    "blank_markup_text": reviews.blank_markup_text,
    "rating_distribution": reviews.rating_distribution,
    "text_length_stats": reviews.text_length_stats,
    "length_by_rating": reviews.length_by_rating,
    "reviewer_stats": reviews.reviewer_stats,
    "item_stats": reviews.item_stats,
    "item_rating_summary": reviews.item_rating_summary,
    "monthly_rating_trend": reviews.monthly_rating_trend,
    "helpfulness_by_rating": reviews.helpfulness_by_rating,
    "top_reviewed_items": reviews.top_reviewed_items,
    "most_active_reviewers": reviews.most_active_reviewers,
    "item_rating_drift": reviews.item_rating_drift,
    "reviewer_activity_sessions": reviews.reviewer_activity_sessions,
    "cross_edition_repeats": reviews.cross_edition_repeats,
    "item_editions": reviews.item_editions,
    "work_rating_summary": reviews.work_rating_summary,
    "work_monthly_trend": reviews.work_monthly_trend,
    "reviewer_rating_bias": reviews.reviewer_rating_bias,
    "helpful_review_traits": reviews.helpful_review_traits,
    "seasonal_rating_pattern": reviews.seasonal_rating_pattern,
    "reviewer_item_affinity": books.reviewer_item_affinity,
    "distinctive_words_by_book": books.distinctive_words_by_book,
    "validate_scoring_input": requests.validate_scoring_input,
    "request_validation_summary": requests.request_validation_summary,
    "run_leaderboard": runs.run_leaderboard,
    "best_run": runs.best_run,
    "model_versions": runs.model_versions,
    "promote_best_model": modeling.promote_best_model,
}


TEXT_QUERIES = {
    "tokenize_words": text.tokenize_words,
    "word_ngrams": text.word_ngrams,
    "fit_vocabulary": text.fit_vocabulary,
    "balanced_class_weights": text.balanced_class_weights,
    "tfidf_fit_transform": text.tfidf_fit_transform,
    "hashed_tokens": text.hashed_tokens,
    "validate_request_stream": streams.validate_request_stream,
}


@pytest.mark.parametrize("name", sorted(TEXT_QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_query_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same(TEXT_QUERIES[name](spark, tables), tables, load(name))


def test_group_positions_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from folio.operators.ranking import with_group_position

    # One hot group with most rows, several small ones.
    rows = [("hot", i) for i in range(500)] + [(f"g{i % 7}", i) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(9)
    got = {(r.g, r.v): r.pos for r in with_group_position(df, ["g"], [F.col("v").asc()], "pos").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g), start=1):
            expected[(g, v)] = i
    assert got == expected
