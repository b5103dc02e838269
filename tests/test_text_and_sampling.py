"""Vectorisers, samplers and splits: edge cases, laws and brute force."""

import math
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from folio.operators import sampling
from folio.operators.stop_words import ENGLISH_STOP_WORDS_318
from folio.operators.text_features import (
    _counted_terms,
    fit_tfidf,
    fit_vocabulary,
    hashed_token_stages,
    term_statistics,
    VocabularyPreset,
    word_terms,
)
from folio.plans import text


def test_word_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("<b>Don't</b> stop! The café_x 4 is ok",)], "reviewText string")
    out = word_terms(df, ngrams=2).first()
    assert out.raw_tokens == ["don", "stop", "the", "café_x", "is", "ok"]
    assert out.tokens == ["don", "stop", "café_x", "ok"]
    assert out.terms == ["don", "stop", "café_x", "ok", "don stop", "stop café_x", "café_x ok"]
    assert len(ENGLISH_STOP_WORDS_318) == 318


def test_hashed_tokens_keep_leading_empty(spark):
    df = spark.createDataFrame([(" a  b ",), ("not the end",)], "clean_text string")
    rows = PipelineModel(stages=hashed_token_stages()).transform(df).collect()
    assert rows[0].words == ["", "a", "", "b"]
    assert rows[1].filtered_words == ["end"]


def test_term_statistics_by_group_against_brute_force(spark):
    docs = [(2001, ["a", "b", "a"]), (2001, ["a"]), (None, ["b", "b"]), (2002, []), (2002, None), (2002, ["é", "a", "é"])]
    expected = Counter()
    for year, terms in docs:
        expected.update((year, t, "total") for t in terms or [])
        expected.update((year, t, "docs") for t in set(terms or []))
    df = spark.createDataFrame(docs * 3, "year int, terms array<string>")
    got = term_statistics(df.coalesce(1), by=["year"]).collect()
    assert {(r.year, r.term): (r.doc_freq, r.total_count) for r in got} == {
        (y, t): (3 * expected[y, t, "docs"], 3 * expected[y, t, "total"]) for y, t, _ in expected}
    assert term_statistics(df.limit(0)).count() == 0


def test_terms_are_added_up_before_the_shuffle(spark):
    df = spark.range(20_000, numPartitions=1).select(F.array(F.lit("x"), F.lit("y")).alias("terms"))
    counted = df.mapInArrow(_counted_terms("terms", []), "term string, d long, n long").collect()
    assert sorted(tuple(r) for r in counted) == [("x", 20_000, 20_000), ("y", 20_000, 20_000)]


def test_vocabulary_and_tfidf_against_brute_force(spark):
    docs = ["red apple red", "green apple", "red pear", "green green pear apple", "kiwi"]
    df = spark.createDataFrame([(d,) for d in docs], "reviewText string")
    preset = VocabularyPreset(ngrams=1, min_df=2, max_features=3)
    model, vocab_df, vocab = fit_tfidf(df, preset)
    # Brute force: document frequency, total count, top-3 by count then term.
    tokens = [d.split() for d in docs]
    dfreq = Counter(t for toks in tokens for t in set(toks))
    total = Counter(t for toks in tokens for t in toks)
    kept = sorted((t for t in dfreq if dfreq[t] >= 2), key=lambda t: (-total[t], t))[:3]
    assert vocab.terms == sorted(kept)
    rows = {r.term: (r.term_index, r.doc_freq, r.total_count) for r in vocab_df.collect()}
    assert rows == {t: (sorted(kept).index(t), dfreq[t], total[t]) for t in kept}
    n = len(docs)
    for doc, row in zip(tokens, model.transform(df).collect()):
        raw = {t: doc.count(t) * (math.log((1 + n) / (1 + dfreq[t])) + 1) for t in sorted(kept) if t in doc}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        got = row.features.toArray()
        for t in sorted(kept):
            expected = raw.get(t, 0.0) / norm if norm else 0.0
            assert got[sorted(kept).index(t)] == pytest.approx(expected)


def test_term_in_every_document_has_idf_one(spark):
    df = spark.createDataFrame([("book one",), ("book two",), ("book three",)], "reviewText string")
    _, _, vocab = fit_tfidf(df, VocabularyPreset(ngrams=1, min_df=1, max_features=10))
    assert vocab.idf[vocab.terms.index("book")] == pytest.approx(1.0)


def test_fit_vocabulary_min_df(spark):
    docs = spark.createDataFrame([(["a", "a", "b"],), (["b"],), (["c"],)], "terms array<string>")
    got = {r.term: (r.term_index, r.doc_freq, r.total_count) for r in fit_vocabulary(docs, 2, 10).collect()}
    assert got == {"b": (0, 2, 2)}


def _rows(spark, n, copies=0):
    data = [(i, f"text {i % 7}", float(1 + i % 5)) for i in range(n)]
    data += [(0, "text 0", 1.0)] * copies  # exact repeats of one row
    return spark.createDataFrame(data, "id long, t string, overall double")


def test_occurrence_numbers_copies(spark):
    df = _rows(spark, 10, copies=5)
    got = sorted(tuple(r) for r in sampling.with_occurrence(df, chunk=2).filter("id = 0").collect())
    assert [g[-1] for g in got] == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("parts", [1, 7])
def test_random_split_repeatable_at_any_partitioning(spark, parts):
    df = _rows(spark, 2000, copies=30)
    a = sorted(tuple(r) for r in sampling.random_split(df.repartition(parts)).collect())
    b = sorted(tuple(r) for r in sampling.random_split(df.repartition(3)).collect())
    assert a == b
    n = len(a)
    test = sum(1 for r in a if r[-1] == "test")
    assert abs(test - 0.2 * n) <= 5 * math.sqrt(0.16 * n)


def test_sample_exact_and_capped(spark):
    df = _rows(spark, 1000, copies=10)
    got = sampling.sample_exact(df, 100, seed=1)
    assert got.count() == 100
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, sampling.sample_exact(df.repartition(5), 100, 1).collect()))
    assert sampling.sample_exact(df, 5000).count() == 1010
    capped = sampling.sample_capped(df, cap=300, seed=42).count()
    p = 300 / 1010
    assert abs(capped - 300) <= 5 * math.sqrt(300 * (1 - p))
    assert sampling.sample_capped(df, cap=2000).count() == 1010


def test_stratified_quotas():
    assert sampling.stratified_quotas({1: 5, 2: 5}, 0.2) == {1: 1, 2: 1}
    assert sampling.stratified_quotas({1: 3, 2: 7, 3: 10}, 0.2) == {1: 1, 2: 1, 3: 2}
    with pytest.raises(ValueError):
        sampling.stratified_quotas({1: 1, 2: 10})


def test_stratified_split_exact(spark):
    df = _rows(spark, 997, copies=3).withColumn("label", F.col("overall").cast("int"))
    out = sampling.stratified_split(df, "label", 0.2, 42)
    rows = out.collect()
    assert len(rows) == 1000
    counts = Counter(r.label for r in rows)
    quotas = sampling.stratified_quotas(dict(counts), 0.2)
    tests = Counter(r.label for r in rows if r.split == "test")
    assert dict(tests) == {k: v for k, v in quotas.items() if v}
    again = sampling.stratified_split(df.repartition(6), "label", 0.2, 42)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))


def test_balanced_weights_law(spark):
    labels = spark.createDataFrame([(5,), (5,), (5,), (1,)], "rating int")
    got = {r.rating: (r.rows, r.weight) for r in sampling.balanced_class_weights(labels, "rating").collect()}
    assert got[5][1] == pytest.approx(2 / 3) and got[1][1] == pytest.approx(2.0)


def test_hashing_tf_counts_sum(spark, sf001):
    tf = text.hashing_tf(spark, sf001)
    toks = text.hashed_tokens(spark, sf001)
    joined = tf.join(toks, "_c0").select(
        F.aggregate("tf", F.lit(0.0), lambda acc, x: acc + x["count"]).alias("s"),
        F.size("filtered_words").alias("n")).collect()
    assert all(r.s == r.n for r in joined)


def test_vector_entries_keep_explicit_zeros(spark):
    from pyspark.ml.linalg import Vectors

    from folio.operators.text_features import with_vector_entries

    df = spark.createDataFrame([(1, Vectors.sparse(6, [1, 4], [0.0, 2.5])), (2, Vectors.sparse(6, [], [])),
                                (3, Vectors.dense([0.0, 3.0, 0.0]))], ["k", "v"])
    got = {r.k: [tuple(e) for e in r.e] for r in with_vector_entries(df, "v", "e", "i", "x", ["k"]).collect()}
    assert got == {1: [(1, 0.0), (4, 2.5)], 2: [], 3: [(1, 3.0)]}
    sparse_only = df.filter("k < 3").repartition(1)
    assert {r.k: len(r.e) for r in with_vector_entries(sparse_only, "v", "e", "i", "x", ["k"]).collect()} == {1: 2, 2: 0}


def test_splitting_shuffles_only_text_that_has_copies(spark, sf01):
    from folio.operators.filters import filter_valid_reviews
    from tests.test_plans import plan_of

    reviews = filter_valid_reviews(spark.read.parquet(f"{sf01}/book_reviews.parquet")).withColumn("label", F.col("overall").cast("int"))
    for split in (sampling.stratified_split(reviews, "label"), sampling.random_split(reviews), sampling.sample_exact(reviews, 500)):
        plan = split._jdf.queryExecution().optimizedPlan().toString()
        # Whatever is grouped by all columns was first reduced to rows whose digest repeats.
        assert plan.count("Aggregate [_c0") == plan.count("LeftSemi") > 0
        assert "SortMergeJoin" not in plan_of(split)
