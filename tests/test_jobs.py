"""End-to-end jobs: brute-force checks, laws and held-out accuracy."""

import math
import os
import tempfile
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T
from folio.plans import landing, modeling, pipelines
from folio.sources.tables import read_reviews


def _direct_state(ids, w):
    """The encoder position by position, in double precision."""
    def linear(name, x):
        return w[f"{name}.weight"] @ x + w[f"{name}.bias"]

    def norm(name, x):
        return (x - x.mean()) / x.std() * w[f"{name}.scale"] + w[f"{name}.shift"]

    xs = [norm("input_norm", w["word"][t] + w["position"][i]) for i, t in enumerate(ids)]
    for layer in ("layer1", "layer2"):
        q, k, v = ([linear(f"{layer}.{part}", x) for x in xs] for part in ("query", "key", "value"))
        after = []
        for i, x in enumerate(xs):
            heads = []
            for h in (slice(0, 8), slice(8, 16), slice(16, 24), slice(24, 32)):
                e = [math.exp(q[i][h] @ other[h] / math.sqrt(8)) for other in k]
                heads.append(sum(s * other[h] for s, other in zip(e, v)) / sum(e))
            x = norm(f"{layer}.norm1", x + linear(f"{layer}.out", np.concatenate(heads)))
            inner = np.array([z * (1 + math.erf(z / math.sqrt(2))) / 2 for z in linear(f"{layer}.inner", x)])
            after.append(norm(f"{layer}.norm2", x + linear(f"{layer}.outer", inner)))
        xs = after
    return xs[0]


def test_score_embeddings_is_argmax(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    model, _, _ = modeling.fit_embedding_head(emb)
    w, b = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    got = {r.vec_id: (r.predicted_class, r.rating) for r in modeling.score_embeddings(spark, sf001).collect()}
    for r in modeling.valid_embeddings(emb).collect():
        cls = int(np.argmax(w @ np.array(r.embedding, dtype=float) + b))
        assert got[r.vec_id] == (cls, cls + 1)


def test_round_trip_scores_identically(spark, sf001):
    out = pipelines.model_round_trip(spark, sf001)
    assert out.filter(~F.col("same")).count() == 0
    assert out.count() == read_reviews(spark, sf001).filter(F.col("reviewText").isNotNull()).count()


def test_profile_and_train_counts_and_accuracy(spark, sf01):
    r = pipelines.profile_and_train(spark, sf01).first()
    assert r.rows_train + r.rows_test == r.rows_sampled == r.rows_clean
    n = r.rows_sampled
    assert abs(r.rows_test - 0.2 * n) <= 5 * np.sqrt(0.16 * n)
    clean = pipelines.text_features(read_reviews(spark, sf01))
    majority = clean.groupBy("rating").count().agg(F.max("count")).first()[0] / clean.count()
    assert r.accuracy > majority


def test_inferred_types(spark):
    header = "asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime\n"
    # Made-up export where overall is numeric throughout and one time is not.
    data = (header + "B1,,4.5,x,,R1,,,10\nB2,,3,y,,R2,,,NA\n").encode()
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                           T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
    folder = tempfile.mkdtemp(prefix="inferred-")
    spark.createDataFrame([("/l/a.csv", datetime(2014, 8, 1), len(data), bytearray(data))], schema) \
        .write.parquet(os.path.join(folder, "review_files.parquet"))
    out = landing.csv_scan_inferred(spark, folder)
    types = dict(out.dtypes)
    assert types["overall"] == "double" and types["unixReviewTime"] == "string" and types["asin"] == "string"


def test_connected_components_against_union_find(spark):
    from folio.operators.graph import connected_components, star_edges

    groups = [["b", "a"], ["c", "b"], ["d", "c"], ["x", "y", "z"], ["q", "p"], ["z", "w"], ["m", "n"]]
    df = spark.createDataFrame([(g,) for g in groups], "asins array<string>")
    got = {r.node: r.component for r in connected_components(star_edges(df, "asins")).collect()}
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v

    for g in groups:
        for v in g[1:]:
            ra, rb = find(g[0]), find(v)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    expected = {v: min(u for u in parent if find(u) == find(v)) for v in parent}
    assert got == expected


def test_connected_components_long_chain(spark):
    from folio.operators.graph import connected_components

    n = 300
    # A path 0-1-2-...-299 given in scrambled order; one component.
    order = [(i * 7) % (n - 1) for i in range(n - 1)]
    edges = spark.createDataFrame([(f"v{k:03d}", f"v{k + 1:03d}") for k in order], "src string, dst string")
    got = connected_components(edges).collect()
    assert len(got) == n
    assert {r.component for r in got} == {"v000"}


def test_staged_tables_keep_size_estimates_small(spark):
    from folio.operators.group_stats import stage_table

    rows = spark.range(10)
    for _ in range(6):
        rows = stage_table(rows.join(rows.withColumnRenamed("id", "other"), F.col("id") == F.col("other")).select("id"))
    rows.createOrReplaceTempView("staged_rows")
    plan = spark.sql("EXPLAIN COST SELECT * FROM staged_rows").first()[0]
    assert rows.count() == 10
    assert not any(unit in plan for unit in ("GiB", "TiB", "PiB", "EiB", "E+"))
