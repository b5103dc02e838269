"""Column functions on edge cases with known answers."""

import datetime as dt

import pytest
from folio import functions as fx
from folio.operators.filters import filter_valid_reviews


def one(spark, value, ddl, *cols):
    df = spark.createDataFrame([(value,)], ddl)
    return df.select(*cols).first()


@pytest.mark.parametrize("text,a,b,ratio", [
    ("[2, 4]", 2, 4, 0.5), ("[0, 0]", 0, 0, 0.0), ("[3, 2]", 3, 2, 1.5),
    ("[2,4]", None, None, 0.0), ("unknown", None, None, 0.0), (None, None, None, 0.0),
    ("x [1, 3] y [5, 6]", 1, 3, 1 / 3),
])
def test_votes(spark, text, a, b, ratio):
    r = one(spark, text, "h string", fx.parse_votes("h").alias("v"), fx.helpful_ratio("h").alias("r"))
    assert (r.v.helpful_votes, r.v.total_votes) == (a, b)
    assert r.r == pytest.approx(ratio)


def test_dates(spark):
    r = one(spark, 1399248000, "u long", fx.review_date("u").alias("d"),
            fx.days_since_review("u", "2025-01-01").alias("n"))
    assert r.d == dt.date(2014, 5, 5) and r.n == 3894


@pytest.mark.parametrize("text,month", [("05 5, 2014", 5), ("05 15, 2014", 5), ("02 30, 2014", None),
                                        ("2013-02-03", None), (None, None)])
def test_review_month(spark, text, month):
    assert one(spark, text, "t string", fx.review_month("t").alias("m")).m == month


def test_cleaners(spark):
    r = one(spark, "<b>Don't</b> stop!", "t string",
            fx.normalize_text("t").alias("n"), fx.strip_markup_text("t").alias("s"),
            fx.clean_text_length("t").alias("l"), fx.word_count(fx.strip_markup_text("t")).alias("w"),
            fx.blank_markup_text("t").alias("b"))
    assert (r.n, r.s, r.l, r.w, r.b) == ("bdontb stop", "don t stop ", 11, 4, " don t  stop ")


def test_nulls_and_counts(spark):
    r = one(spark, None, "t string", fx.normalize_text("t").alias("n"), fx.raw_text_length("t").alias("l"),
            fx.filled_length("t").alias("f"), fx.has_summary("t").alias("h"))
    assert (r.n, r.l, r.f, r.h) == ("", None, 0, 0)
    p = one(spark, "What?! No!!", "t string", fx.punctuation_counts("t").alias("p")).p
    assert (p.exclamation_count, p.question_count) == (3, 1)
    assert one(spark, " a b ", "t string", fx.word_count("t").alias("w")).w == 4
    assert one(spark, "", "t string", fx.word_count("t").alias("w")).w == 1


@pytest.mark.parametrize("overall,label,sentiment,extreme", [
    (4.7, 4, 1, 0), (3.0, 3, 0, 0), (4.0, 4, 1, 0), (5.0, 5, 1, 1), (1.0, 1, 0, 1),
    (None, None, 0, 0), (float("nan"), None, 0, 0),
])
def test_rating_flags(spark, overall, label, sentiment, extreme):
    r = one(spark, overall, "o double", fx.rating_label("o").alias("l"), fx.sentiment_label("o").alias("s"),
            fx.is_extreme_rating("o").alias("e"))
    assert (r.l, r.s, r.e) == (label, sentiment, extreme)


# Halves are judged on x * 1000 rounded to 6 places: 2.0035 * 1000 is 2003.5 there, so it goes to even.
@pytest.mark.parametrize("x,expected", [(0.0625, 0.062), (2.0035, 2.004), (0.0635, 0.064), (1.23456, 1.235)])
def test_round_half_even(spark, x, expected):
    assert one(spark, x, "x double", fx.round_half_even("x").alias("r")).r == pytest.approx(expected)


def test_valid_review_length_boundary(spark):
    df = spark.createDataFrame([("a" * 10, 5.0), ("a" * 11, 5.0), ("a" * 11, None), ("a" * 11, float("nan"))],
                               "reviewText string, overall double")
    assert [len(r.reviewText) for r in filter_valid_reviews(df).collect()] == [11]


def test_class_index_round_trip(spark):
    r = one(spark, 5, "r int", fx.class_index("r").alias("c"), fx.rating_from_class(fx.class_index("r")).alias("b"))
    assert (r.c, r.b) == (4.0, 5)
