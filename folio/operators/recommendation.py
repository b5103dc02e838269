"""Book recommendations from everyone's ratings.

A rating is explained by the overall mean, how much better or worse readers
find the book, how generous the reviewer is, and a few factors on which
tastes differ, fitted by alternating least squares on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.group_stats import attach_by_key, materialize
from folio.operators.ranking import with_global_position
from folio.workers import ship_package

# A mean rests on this many made-up average ratings besides the real ones.
BOOK_PRIOR = 5.0
REVIEWER_PRIOR = 50.0
RANK = 8
# Books compared with all reviewers in one pass.
BLOCK = 1 << 16
# Reviewers and books whose scores are held at a time.
_READERS, _BOOKS = 128, 2048
# Books of a block are bounded together if their factors are about equally large.
_SIZES = 32


@dataclass
class RatingModel:
    """``books`` and ``reviewers`` have their key, ``bias`` and ``factors``."""

    mean: float
    books: DataFrame
    reviewers: DataFrame


def _biases(ratings: DataFrame, key: str, prior: float) -> DataFrame:
    return ratings.groupBy(key).agg((F.sum("rest") / (F.count("rest") + prior)).alias("bias"))


def fit_ratings(ratings: DataFrame, seed: int = 42) -> RatingModel:
    """Fit on one ``rating`` per ``reviewerID`` and ``book``."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    rest = ratings.select("reviewerID", "book", (F.col("rating") - mean).alias("rest"))
    books = materialize(with_global_position(_biases(rest, "book", BOOK_PRIOR), [F.col("book")], "id"))
    rest = attach_by_key(rest, books, "book").withColumnRenamed("id", "book_id").withColumn("rest", F.col("rest") - F.col("bias")).drop("bias")
    reviewers = materialize(with_global_position(_biases(rest, "reviewerID", REVIEWER_PRIOR), [F.col("reviewerID")], "id"))
    rest = materialize(attach_by_key(rest, reviewers, "reviewerID").select(
        F.col("id").alias("reviewer"), "book_id", (F.col("rest") - F.col("bias")).cast("float").alias("rest")))
    if rest.isEmpty():
        none = F.array().cast("array<double>")
        return RatingModel(mean, books.select("book", "bias", none.alias("factors")), reviewers.select("reviewerID", "bias", none.alias("factors")))
    model = ALS(rank=RANK, regParam=0.3, maxIter=6, seed=seed, userCol="reviewer", itemCol="book_id", ratingCol="rest").fit(rest)

    def with_factors(side: DataFrame, factors: DataFrame) -> DataFrame:
        doubles = F.col("features").cast("array<double>").alias("factors")
        return materialize(side.join(factors, "id").select(side.columns[0], "bias", doubles))

    return RatingModel(mean, with_factors(books.select("book", "bias", "id"), model.itemFactors),
                       with_factors(reviewers.select("reviewerID", "bias", "id"), model.userFactors))


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``predicted``; unknown books and reviewers count as average."""
    known = attach_by_key(pairs, model.books.withColumnsRenamed({"bias": "_book", "factors": "_q"}), "book")
    known = attach_by_key(known, model.reviewers.withColumnsRenamed({"bias": "_reviewer", "factors": "_p"}), "reviewerID")
    match = F.aggregate(F.zip_with("_p", "_q", lambda p, q: p * q), F.lit(0.0), lambda total, x: total + x)
    parts = [F.coalesce(part, F.lit(0.0)) for part in (F.col("_book"), F.col("_reviewer"), match)]
    return known.withColumn("predicted", sum(parts, F.lit(model.mean))).drop("_book", "_q", "_reviewer", "_p")


def holdout_error(ratings: DataFrame, seed: int = 42) -> DataFrame:
    """One row: root mean squared error on a random fifth of the ratings,
    fitted without them, beside that of always saying the mean (``mean_rmse``)."""
    fifth = F.pmod(F.xxhash64(F.lit(f"holdout:{seed}"), "reviewerID", "book"), F.lit(5)) == 0
    model = fit_ratings(ratings.filter(~fifth), seed)
    tested = predict_ratings(model, ratings.filter(fifth))

    def rmse(guess: Column) -> Column:
        return F.sqrt(F.avg((F.col("rating") - guess) ** 2))

    return tested.agg(F.count(F.lit(1)).alias("rows"), rmse(F.col("predicted")).alias("rmse"), rmse(F.lit(model.mean)).alias("mean_rmse"))


def best_books(own: np.ndarray, factors: np.ndarray, bias: np.ndarray, readers: np.ndarray, read: np.ndarray,
               scores: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores and their books' places, per reviewer in falling
    order: of those given (``scores``, ``places``; minus infinity where none
    is) and those of more books. ``readers`` and ``read`` pair reviewers with
    books they know. Of equal scores the one met first stays."""
    k = scores.shape[1]
    order = np.argsort(read, kind="stable")
    readers, read = readers[order], read[order]
    for low in range(0, len(bias), _BOOKS):
        tried = own @ factors[low:low + _BOOKS].T
        tried += bias[low:low + _BOOKS]
        known = slice(*np.searchsorted(read, [low, low + _BOOKS]))
        tried[readers[known], read[known] - low] = -np.inf
        better = tried > scores[:, -1:]
        if np.isneginf(scores[:, -1]).any() and tried.shape[1] > k:
            better &= tried >= np.partition(tried, -k, axis=1)[:, -k, None]
        row, column = np.divmod(np.flatnonzero(better), tried.shape[1])
        if not len(row):
            continue
        touched = np.unique(row)
        rows = np.concatenate([np.repeat(touched, k), row])
        both = np.concatenate([scores[touched].ravel(), tried[row, column]])
        where = np.concatenate([places[touched].ravel(), column + low])
        order = np.lexsort((-both, rows))
        top = order[np.searchsorted(rows[order], touched)[:, None] + np.arange(k)]
        scores[touched], places[touched] = both[top], where[top]
    return scores, places


def recommend(model: RatingModel, reviewed: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """Each reviewer's ``k`` books with the highest predicted rating among
    those not in ``reviewed`` (``reviewerID``, ``book``), with ``position``.

    Books are tried in blocks, the most promising first. A reviewer is done
    once no book of the later blocks can reach the k-th of those found: its
    prediction is at most its bias plus the size of its factors times that of
    the reviewer's own. So the result is that of trying every book.
    """
    spark = model.books.sparkSession
    ship_package(spark)
    size = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x))
    usual = model.reviewers.agg(F.avg(size)).first()[0] or 0.0
    promise = (F.col("bias") + usual * size).desc()
    books = materialize(with_global_position(model.books.withColumn("size", size), [promise, F.col("book")])
                        .withColumn("block", F.floor((F.col("position") - 1) / block).cast("int")))
    largest = books.agg(F.max("size")).first()[0] or 1.0
    most = np.array([tuple(r) for r in books.groupBy("block", F.floor(F.col("size") * (_SIZES / largest)).alias("alike"))
                     .agg(F.max("bias"), F.max("size").alias("size")).drop("alike").collect()]).reshape(-1, 3)
    found = "found array<struct<position: int, score: double>>"
    waiting = model.reviewers.selectExpr("reviewerID", "bias", "factors", f"cast(array() as {found.split(' ', 1)[1]}) as found")
    schema = f"reviewerID string, bias double, factors array<double>, {found}, done boolean"
    finished = []
    for number in np.unique(most[:, 0]).astype(int).tolist():
        here = books.filter(F.col("block") == number)
        rows = here.select("position", "bias", "factors").toArrow().sort_by("position")
        first = number * block + 1
        bias = rows["bias"].to_numpy()
        factors = rows["factors"].combine_chunks().flatten().to_numpy().reshape(len(bias), -1)
        later = most[most[:, 0] > number, 1:]
        # At most `block` places per reviewer, however many reviews they wrote.
        read = (reviewed.join(F.broadcast(here.select("book", "position")), "book")
                .groupBy("reviewerID").agg(F.collect_set(F.col("position") - first).alias("read")))

        def try_block(batches: Iterator[pa.RecordBatch], first=first, bias=bias, factors=factors, later=later) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in (whole.slice(at, _READERS) for at in range(0, whole.num_rows, _READERS)):
                    n = batch.num_rows
                    own = batch["factors"].flatten().to_numpy().reshape(n, -1)
                    scores, places = np.full((n, k), -np.inf), np.zeros((n, k), np.int64)
                    before = batch["found"].value_lengths().to_numpy()
                    filled = np.arange(k) < before[:, None]
                    scores[filled] = batch["found"].flatten().field("score").to_numpy()
                    places[filled] = batch["found"].flatten().field("position").to_numpy() - first
                    readers = np.repeat(np.arange(n), batch["read"].value_lengths().fill_null(0).to_numpy())
                    scores, places = best_books(own, factors, bias, readers, batch["read"].flatten().to_numpy(), scores, places)
                    limit = (later[:, 0] + np.linalg.norm(own, axis=1)[:, None] * later[:, 1]).max(axis=1, initial=-np.inf)
                    filled = scores > -np.inf
                    picks = pa.StructArray.from_arrays([pa.array((places + first)[filled].astype(np.int32)), pa.array(scores[filled])],
                                                       names=["position", "score"])
                    ends = np.append(0, np.cumsum(filled.sum(axis=1))).astype(np.int32)
                    done = (scores[:, -1] >= limit) | (len(later) == 0)
                    yield pa.RecordBatch.from_arrays(
                        [batch["reviewerID"], batch["bias"], batch["factors"], pa.ListArray.from_arrays(pa.array(ends), picks), pa.array(done)],
                        names=["reviewerID", "bias", "factors", "found", "done"])

        # The rows are few bytes but much work, so their number of tasks is fixed.
        tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        tried = materialize(waiting.join(read, "reviewerID", "left").select(*waiting.columns, "read")
                            .repartition(tasks).mapInArrow(try_block, schema))
        finished.append(tried.filter("done"))
        waiting = tried.filter("not done").drop("done")
        if waiting.isEmpty():
            break
    if not finished:
        return model.reviewers.selectExpr("reviewerID", "0 as position", "'' as book", "bias as predicted_rating").limit(0)
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    picks = result.select("reviewerID", "bias", F.posexplode("found").alias("place", "pick")).select(
        "reviewerID", "place", "pick.position", (F.lit(model.mean) + F.col("bias") + F.col("pick.score")).alias("predicted_rating"))
    return attach_by_key(picks, books.select("position", "book"), "position").select(
        "reviewerID", (F.col("place") + 1).alias("position"), "book", "predicted_rating")
