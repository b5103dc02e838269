"""Recommendations: the blocked search against scoring every pair, and held-out error."""

import numpy as np
import pytest

from folio.operators import recommendation
from folio.plans import books
from folio.session import output_path


@pytest.mark.parametrize("block", [7, 1000])
def test_blocks_find_what_scoring_every_pair_finds(spark, block):
    rng = np.random.default_rng(3)
    names = [f"b{i}" for i in range(40)]
    bias, factors = rng.normal(size=40), rng.normal(size=(40, 2)) * 0.2
    own = rng.normal(size=(30, 2))
    read = {u: set(rng.choice(40, size=u + 9 if u > 20 else u, replace=False)) for u in range(30)}
    model = recommendation.RatingModel(
        4.0, spark.createDataFrame([(n, float(b), f.tolist()) for n, b, f in zip(names, bias, factors)], "book string, bias double, factors array<double>"),
        spark.createDataFrame([(f"r{u}", 0.1 * u, own[u].tolist()) for u in range(30)], "reviewerID string, bias double, factors array<double>"))
    reviewed = spark.createDataFrame([(f"r{u}", names[i]) for u in read for i in read[u]], "reviewerID string, book string")
    got: dict = {}
    for row in recommendation.recommend(model, reviewed, 5, block).orderBy("reviewerID", "position").collect():
        got.setdefault(row["reviewerID"], []).append((row["position"], row["book"], round(row["predicted_rating"], 9)))
    for u in range(30):
        scores = 4.0 + 0.1 * u + bias + factors @ own[u]
        best = sorted((i for i in range(40) if i not in read[u]), key=lambda i: -scores[i])[:5]
        assert got.get(f"r{u}", []) == [(at, names[i], round(float(scores[i]), 9)) for at, i in enumerate(best, 1)]


def test_recommended_books_are_new_to_the_reviewer(spark, sf01):
    picks = books.recommend_books(spark, sf01).toPandas()
    rows = spark.read.parquet(f"{sf01}/book_reviews.parquet").select("reviewerID", "asin", "overall").toPandas()
    works = spark.read.parquet(f"{sf01}/book_editions.parquet").toPandas().dropna().set_index("asin")["work_id"]
    rows["book"], picks["book"] = rows["asin"].map(works).fillna(rows["asin"]), picks["asin"].map(works).fillna(picks["asin"])
    rows = rows.dropna(subset=["reviewerID", "asin"])
    assert set(picks["reviewerID"]) == set(rows.dropna(subset=["overall"])["reviewerID"])
    assert not picks.duplicated(["reviewerID", "book"]).any() and not picks.duplicated(["reviewerID", "position"]).any()
    assert not len(picks.merge(rows, on=["reviewerID", "book"]))
    ordered = picks.sort_values(["reviewerID", "position"])
    assert (ordered.groupby("reviewerID")["predicted_rating"].diff().dropna() <= 0).all() and np.isfinite(picks["predicted_rating"]).all()
    error = spark.read.parquet(output_path(spark, "recommendation_error")).first()
    assert error["rmse"] < error["mean_rmse"]
