"""Models reach the intended minimum; metrics follow their definitions."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from folio.operators import evaluation
from folio.plans import modeling


def _softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def test_fallback_model_minimises_summed_loss_plus_half_norm(spark, sf001):
    seed = spark.read.parquet(f"{sf001}/seed_corpus.parquet")
    model, n_terms = modeling.fit_fallback(seed)
    lr = model.stages[-1]
    feats = model.transform(seed.withColumn("reviewText", F.col("text")))
    rows = feats.select(vector_to_array("features").alias("x"), "rating").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.rating - 1 for r in rows])
    w = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    p = _softmax(x @ w.T + b)
    onehot = np.eye(w.shape[0])[y]
    grad_w = (p - onehot).T @ x + w
    grad_b = (p - onehot).sum(axis=0)
    assert np.abs(grad_w).max() < 1e-3 and np.abs(grad_b).max() < 1e-3
    assert 0 < n_terms <= 1000


def test_fallback_predicts_its_seed_sentences(spark, sf001):
    out = modeling.train_fallback_model(spark, sf001).collect()
    assert len(out) == 10
    assert sum(r.rating == int(r.predicted) for r in out) >= 8
    assert all(0.2 <= r.confidence <= 1.0 for r in out)


def test_embedding_head_minimum(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    model, n, k = modeling.fit_embedding_head(emb)
    rows = modeling.valid_embeddings(emb).filter("label is not null and label >= 0").collect()
    x = np.array([r.embedding for r in rows], dtype=float)
    y = np.array([r.label for r in rows])
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    p = _softmax(x @ w.T + b)
    onehot = np.eye(k)[y]
    grad_w = (p - onehot).T @ x / len(y) + 0.001 * w
    assert n == len(y)
    assert np.abs(grad_w).max() < 1e-4


def test_class_report_example(spark):
    pred = spark.createDataFrame([(1, 1), (1, 1), (5, 1)], "label int, predicted int")
    got = {r.rating: (r.support, r.precision, r.recall, r.f1) for r in evaluation.class_report(pred).collect()}
    assert got[1] == pytest.approx((2, 2 / 3, 1.0, 0.8))
    assert got[5] == (1, 0.0, 0.0, 0.0)
    acc = evaluation.accuracy(pred).first()
    assert (acc.rows, acc.correct) == (3, 2)
    assert evaluation.accuracy(pred.limit(0)).first().accuracy is None


def test_cross_entropy_matches_numpy(spark, sf001):
    pred = modeling.fallback_predictions(spark, sf001)
    got = evaluation.cross_entropy(pred).first()
    rows = pred.select(vector_to_array("probability").alias("p"), "class_index").collect()
    losses = [-np.log(r.p[r.class_index]) for r in rows if 0 <= r.class_index < len(r.p)]
    assert got.rows == len(losses)
    assert got.mean_loss == pytest.approx(float(np.mean(losses)))


def test_hashed_model_beats_majority(spark, sf01):
    from folio.operators.review_features import text_features
    from folio.sources.tables import read_reviews

    rows = text_features(read_reviews(spark, sf01))
    _, pred, counts = modeling.train_hashed(rows)
    majority = pred.groupBy("rating").count().agg(F.max("count")).first()[0] / counts["test_rows"]
    assert counts["accuracy"] > majority


def test_fitting_gives_every_slot_as_many_partitions(spark):
    slots = spark.sparkContext.defaultParallelism
    rows = spark.range(1000, numPartitions=8 * slots)

    def partitions(n):
        return modeling.fit_partitions(rows, n).rdd.getNumPartitions()

    assert partitions(500) == 1
    assert partitions(50_000 * slots) == slots
    assert partitions(300_000 * slots) == 2 * slots
