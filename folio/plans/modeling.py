"""Jobs that train, evaluate, log, promote and apply rating models."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.ratings import class_index, rating_label, sentiment_label
from folio.operators import evaluation, sampling
from folio.operators.filters import filter_valid_reviews, reject_reason
from folio.operators.model_store import current_path, current_version, load_first, promote
from folio.operators.models import SoftmaxSpec, fit_classifier, nonzero_weights, rating_scores, scoring_model
from folio.operators.review_features import text_features
from folio.operators.run_log import append_runs, new_run_id, report_metrics, run_name
from folio.operators.runs import DEFAULT_EXPERIMENT
from folio.operators.runs import promote_best_model as promotable_run
from folio.operators.text_features import (
    FALLBACK_PRESET,
    RATING_PRESET,
    SENTIMENT_PRESET,
    VocabularyPreset,
    fit_tfidf,
    hashed_tfidf_pipeline,
)
from folio.session import output_path
from folio.sources.tables import read_reviews, read_table

# The three rating classifiers compared by the experiment.
RATING_MODELS = {
    "logistic_regression": (SoftmaxSpec(), False,
                            {"max_iter": 1000, "solver": "lbfgs", "random_state": 42}),
    "logistic_regression_balanced": (SoftmaxSpec(), True,
                                     {"max_iter": 1000, "solver": "lbfgs", "class_weight": "balanced",
                                      "random_state": 42}),
    "logistic_regression_l1": (SoftmaxSpec(penalty="l1", one_vs_rest=True), False,
                               {"max_iter": 1000, "solver": "liblinear", "penalty": "l1", "random_state": 42}),
}


@dataclass
class TrainedModel:
    """A fitted text model with what it was fitted and measured on."""

    model: PipelineModel
    train_rows: int
    test_rows: int
    accuracy: float | None
    n_terms: int
    started: dt.datetime


# Shared preparation ------------------------------------------------------------

@dataclass
class RatingData:
    """Valid reviews with label, TF-IDF features and a stratified split,
    computed once and shared by every rating model."""

    vectoriser: PipelineModel
    n_terms: int
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    features: DataFrame | None = None

    def release(self) -> None:
        """Drop the persisted features once every fit and score is done."""
        if self.features is not None:
            self.features.unpersist()


def prepare_rating_data(reviews: DataFrame, preset: VocabularyPreset = RATING_PRESET,
                        label_fn=rating_label, seed: int = 42) -> RatingData:
    """Vectorise valid reviews (vocabulary fitted on all of them), split
    80/20 by label with exact quotas, and persist the features once."""
    valid = filter_valid_reviews(reviews) if label_fn is rating_label else reviews
    labelled = valid.withColumn("label_value", label_fn("overall"))
    vectoriser, _, vocab = fit_tfidf(labelled, preset)
    split = sampling.stratified_split(labelled, "label_value", 0.2, seed)
    offset = 1 if label_fn is rating_label else 0
    feats = (vectoriser.transform(split)
             .select("features", "split", F.col("label_value"),
                     (F.col("label_value") - F.lit(offset)).cast("double").alias("label"))
             .persist())
    train = feats.filter(F.col("split") == "train")
    test = feats.filter(F.col("split") == "test")
    train_rows, test_rows = train.count(), test.count()
    return RatingData(vectoriser, len(vocab.terms), fit_partitions(train, train_rows), test, train_rows, test_rows,
                      feats)


def fit_partitions(train: DataFrame, rows: int, least_rows: int = 10_000, most_rows: int = 200_000) -> DataFrame:
    """Fewer, larger partitions for iterative fitting: every optimiser step
    is a job over all partitions, so tiny partitions cost more in
    scheduling than in work. From ``least_rows`` per task slot on, every slot
    has the same number of partitions, so none waits for a few late ones.
    Coalescing does not shuffle."""
    slots = train.sparkSession.sparkContext.defaultParallelism
    rounds = min(-(-rows // (most_rows * slots)), 4)
    return train.coalesce(max(1, min(rows // least_rows, rounds * slots)))


def now_in_seconds() -> dt.datetime:
    """The time in UTC, in whole seconds as run logs hold it."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _predict(model: Transformer, rows: DataFrame, offset: int) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("predicted", (F.col("prediction") + F.lit(offset)).cast("int"))


def _fit_and_score(data: RatingData, spec: SoftmaxSpec, balanced: bool, offset: int = 1):
    train = data.train
    weight = None
    if balanced:
        weights = sampling.balanced_class_weights(train.select("label"), "label").select("label", "weight")
        train = train.join(F.broadcast(weights), "label")
        weight = "weight"
    classifier = fit_classifier(train, spec, "features", "label", weight)
    pred = _predict(classifier, data.test, offset)
    acc = evaluation.accuracy(pred, "label_value", "predicted").first()
    return classifier, pred, acc


def train_rating_models(reviews: DataFrame, names: list[str]) -> tuple[RatingData, dict]:
    """Fit the named rating models on one shared split. The fits are
    independent Spark jobs, submitted concurrently from driver threads. Each
    result is the classifier, its test predictions, its accuracy and when
    its fit began."""
    data = prepare_rating_data(reviews)

    def fit(name):
        spec, balanced, _ = RATING_MODELS[name]
        started = now_in_seconds()
        return name, (*_fit_and_score(data, spec, balanced), started)

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        results = dict(pool.map(fit, names))
    return data, results


def _rating_model_row(spark, tables_dir, name, with_sparsity=False) -> DataFrame:
    data, results = train_rating_models(read_reviews(spark, tables_dir), [name])
    classifier, _, acc, _ = results[name]
    row = [data.train_rows, data.test_rows, data.n_terms, acc["accuracy"]]
    schema = "train_rows bigint, test_rows bigint, n_terms int, accuracy double"
    if with_sparsity:
        row.append(nonzero_weights(classifier))
        schema += ", nonzero_weights bigint"
    data.release()
    scoring_model(data.vectoriser, classifier).write().overwrite().save(output_path(spark, f"models/{name}"))
    return spark.createDataFrame([tuple(row)], schema)


def train_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-class L2 softmax on TF-IDF uni- and bigrams, stratified split."""
    return _rating_model_row(spark, tables_dir, "logistic_regression")


def train_balanced_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`train_rating_model`, rows weighted to balance ratings."""
    return _rating_model_row(spark, tables_dir, "logistic_regression_balanced")


def train_l1_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest L1 logistic regressions, with their non-zero weights."""
    return _rating_model_row(spark, tables_dir, "logistic_regression_l1", with_sparsity=True)


# Sweep, log, promote ---------------------------------------------------------

def sweep(spark: SparkSession, reviews: DataFrame, log_path: str, experiment: str = DEFAULT_EXPERIMENT):
    """Fit the three rating models on one shared split, save each, append
    one run per model to the log. Returns (data, results, run records)."""
    names = list(RATING_MODELS)
    data, results = train_rating_models(reviews, names)
    records = []
    for name in names:
        classifier, pred, acc, start = results[name]
        run_id = new_run_id()
        path = output_path(spark, f"runs/{run_id}/model")
        scoring_model(data.vectoriser, classifier).write().overwrite().save(path)
        report = [r.asDict() for r in evaluation.class_report(pred, "label_value", "predicted").collect()]
        records.append({
            "run_id": run_id, "experiment": experiment, "run_name": run_name("sklearn", name, start),
            "model_name": f"sklearn_{name}_rating_predictor", "start_time": start,
            "params": RATING_MODELS[name][2], "metrics": report_metrics(report, acc["accuracy"], data.test_rows),
            "model_path": path, "model": name, "accuracy": acc["accuracy"],
        })
    append_runs(spark, log_path, records)
    data.release()
    return data, results, records


def model_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three rating models on one split and feature set; each logged."""
    data, _, records = sweep(spark, read_reviews(spark, tables_dir), output_path(spark, "run_log"))
    return spark.createDataFrame(
        [(r["model"], data.train_rows, data.test_rows, r["accuracy"]) for r in records],
        "model string, train_rows bigint, test_rows bigint, accuracy double")


def production_store(spark: SparkSession) -> str:
    """Where promoted models are kept and looked for first."""
    return output_path(spark, "models/production")


def fallback_store(spark: SparkSession) -> str:
    """Where fallback models are kept and looked for next."""
    return output_path(spark, "models/fallback")


def promote_best_model(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                       model_type: str = "sklearn") -> DataFrame:
    """The experiment's best run if its name holds the requested model type,
    else no row. The run's model becomes the production model: loaded from
    where the run saved it or, if it isn't there any more, fitted again with
    the run's settings on the reviews. A run already in production stays."""
    chosen = promotable_run(read_table(spark, tables_dir, "model_runs"), experiment, model_type)
    run = chosen.first()
    if run and current_version(spark, production_store(spark)) != run["run_id"]:
        saved = load_first(spark, [output_path(spark, f"runs/{run['run_id']}/model")])
        if saved:
            model = saved[0]
        else:
            name = next((name for name in RATING_MODELS if f"_{name}_{run['start_time']:%Y%m%d}" in run["run_name"]), None)
            if name is None:
                raise ValueError(f"the model of run {run['run_id']} is not saved and its type is not known: {run['run_name']}")
            data, results = train_rating_models(read_reviews(spark, tables_dir), [name])
            data.release()
            model = scoring_model(data.vectoriser, results[name][0])
        promote(spark, model, production_store(spark), run["run_id"])
    return chosen.drop("start_time")


def log_runs(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Copy the existing run log, append the sweep's three runs, and return
    the new rows as logged."""
    log_path = output_path(spark, "run_log_with_history")
    try:
        spark.read.parquet(log_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        read_table(spark, tables_dir, "model_runs").write.parquet(log_path)
    _, _, records = sweep(spark, read_reviews(spark, tables_dir), log_path, experiment)
    ids = [r["run_id"] for r in records]
    return spark.read.parquet(log_path).filter(F.col("run_id").isin(ids))


def rating_experiment(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                      sample_texts: list[str] | None = None, sample_rows: int | None = None) -> DataFrame:
    """Sweep, promote the most accurate model (ties: the later run) with its
    vectoriser as the production model, and score ``sample_texts`` (default:
    the first three requests). ``sample_rows`` limits the experiment to that
    many reviews, drawn before any is filtered out."""
    log_path = output_path(spark, "run_log")
    reviews = read_reviews(spark, tables_dir)
    if sample_rows is not None:
        reviews = sampling.sample_exact(reviews, sample_rows)
    data, results, records = sweep(spark, reviews, log_path, experiment)
    best = max(range(len(records)), key=lambda i: (records[i]["accuracy"], records[i]["start_time"], i))
    production = promote(spark, PipelineModel.load(records[best]["model_path"]), production_store(spark),
                         records[best]["run_id"])
    if sample_texts:
        smoke = spark.createDataFrame([(t,) for t in sample_texts], "reviewText string")
    else:
        smoke = (one_text_per_request(spark, tables_dir).orderBy("request_id").limit(3)
                 .select(F.col("text").alias("reviewText")))
    rating_scores(PipelineModel.load(production).transform(smoke)).select("reviewText", "rating", "confidence") \
        .write.mode("overwrite").parquet(output_path(spark, "experiment_sample_scores"))
    return spark.createDataFrame(
        [(r["model"], data.train_rows, data.test_rows, r["accuracy"], i == best) for i, r in enumerate(records)],
        "model string, train_rows bigint, test_rows bigint, accuracy double, promoted boolean")


# Sentiment and hashed models --------------------------------------------------

def train_sentiment(spark: SparkSession, reviews: DataFrame) -> TrainedModel:
    """Binary L2 logistic regression on TF-IDF unigrams of every review with
    text; label 1 for four stars or more."""
    started = now_in_seconds()
    with_text = reviews.filter(F.col("reviewText").isNotNull())
    data = prepare_rating_data(with_text, SENTIMENT_PRESET, label_fn=sentiment_label)
    classifier, _, acc = _fit_and_score(data, SoftmaxSpec(family="binomial"), False, offset=0)
    data.release()
    return TrainedModel(scoring_model(data.vectoriser, classifier), data.train_rows, data.test_rows,
                        acc["accuracy"], data.n_terms, started)


def save_sentiment_run(spark: SparkSession, trained: TrainedModel, log_path: str) -> None:
    run_id = new_run_id()
    path = output_path(spark, "models/sentiment")
    trained.model.write().overwrite().save(path)
    append_runs(spark, log_path, [{
        "run_id": run_id, "experiment": "review_sentiment", "run_name": "sentiment_baseline",
        "model_name": None, "start_time": trained.started,
        "params": {"model_type": "LogisticRegression", "max_features": 5000, "test_size": 0.2},
        "metrics": {"accuracy": float(trained.accuracy), "train_samples": float(trained.train_rows),
                    "test_samples": float(trained.test_rows)},
        "model_path": path,
    }])


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and log the binary sentiment model; report split sizes
    and hold-out accuracy."""
    trained = train_sentiment(spark, read_reviews(spark, tables_dir))
    save_sentiment_run(spark, trained, output_path(spark, "run_log"))
    return spark.createDataFrame([(trained.train_rows, trained.test_rows, trained.accuracy)],
                                 "train_rows bigint, test_rows bigint, accuracy double")


def train_hashed(rows: DataFrame, seed: int = 42) -> tuple[PipelineModel, DataFrame, dict]:
    """Hashed TF-IDF model fitted on all cleaned rows, 80/20 random split,
    five-class logistic regression (L2 0.01, 100 iterations) on train."""
    features = hashed_tfidf_pipeline().fit(rows)
    split = sampling.random_split(rows, 0.8, seed)
    data = (features.transform(split)
            .select(F.col("tfidf_features").alias("features"), "split", "rating",
                    class_index("rating").alias("label"))
            .persist())
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    train_rows = train.count()
    train = fit_partitions(train, train_rows)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            maxIter=100, regParam=0.01).fit(train)
    pred = _predict(lr, test, 1)
    acc = evaluation.accuracy(pred, "rating", "predicted").first()
    counts = {"train_rows": train_rows, "test_rows": test.count(), "accuracy": acc["accuracy"]}
    data.unpersist()
    return PipelineModel(stages=list(features.stages) + [lr]), pred, counts


def train_hashed_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the hashed TF-IDF rating model on cleaned reviews;
    report split sizes and hold-out accuracy."""
    rows = text_features(read_reviews(spark, tables_dir))
    model, _, c = train_hashed(rows)
    model.write().overwrite().save(output_path(spark, "models/hashed_rating"))
    return spark.createDataFrame([(c["train_rows"], c["test_rows"], c["accuracy"])],
                                 "train_rows bigint, test_rows bigint, accuracy double")


# Fallback model and its uses ---------------------------------------------------

def fit_fallback(seed_rows: DataFrame) -> tuple[PipelineModel, int]:
    """Softmax over the seed sentences' ratings on TF-IDF of at most 1,000
    unigrams; summed log loss plus half the squared weight norm."""
    labelled = seed_rows.select("text", F.col("text").alias("reviewText"),
                                "rating", class_index("rating").alias("label"))
    vectoriser, _, vocab = fit_tfidf(labelled, FALLBACK_PRESET)
    feats = vectoriser.transform(labelled)
    classifier = fit_classifier(feats, SoftmaxSpec(tol=1e-12, max_iter=2000), "features", "label")
    return scoring_model(vectoriser, classifier), len(vocab.terms)


def score_texts(model: PipelineModel, rows: DataFrame, text_col: str) -> DataFrame:
    """Most probable rating (ties to the lower) and its probability."""
    scored = model.transform(rows.withColumn("reviewText", F.col(text_col)) if text_col != "reviewText" else rows)
    return rating_scores(scored)


def train_fallback_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the fallback model on the seed sentences, save it where
    :func:`score_with_saved_model` looks, and report each distinct
    sentence's prediction."""
    seed_rows = read_table(spark, tables_dir, "seed_corpus")
    model, _ = fit_fallback(seed_rows)
    promote(spark, model, fallback_store(spark), "fallback")
    distinct = seed_rows.select("text", F.col("rating").alias("label_rating")).distinct()
    scored = score_texts(model, distinct, "text")
    return scored.select("text", F.col("label_rating").alias("rating"), F.col("rating").alias("predicted"),
                         "confidence")


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, feature cap, vocabulary size, classes and settings of the
    fallback model."""
    model, n_terms = fit_fallback(read_table(spark, tables_dir, "seed_corpus"))
    lr = model.stages[-1]
    classes = list(range(1, lr.numClasses + 1))
    params = {"max_features": "1000", "min_df": "1", "ngram_range": "(1, 1)", "C": "1.0",
              "max_iter": str(lr.getMaxIter()), "multi_class": "multinomial"}
    schema = T.StructType([
        T.StructField("model_type", T.StringType()), T.StructField("max_features", T.IntegerType()),
        T.StructField("n_features", T.IntegerType()), T.StructField("classes", T.ArrayType(T.IntegerType())),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ])
    return spark.createDataFrame([("logistic_regression", 1000, n_terms, classes, params)], schema)


def fallback_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fallback model's predictions on the cleaned review rows:
    ``label`` (rating), ``predicted`` and the probability vector."""
    model, _ = fit_fallback(read_table(spark, tables_dir, "seed_corpus"))
    rows = text_features(read_reviews(spark, tables_dir))
    scored = model.transform(rows.select(F.col("rating").alias("label_rating"), "reviewText"))
    return scored.select(F.col("label_rating").alias("label"),
                         (F.col("prediction") + 1).cast("int").alias("predicted"),
                         "probability", class_index("label_rating").cast("int").alias("class_index"))


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cleaned reviews whose rating the fallback model predicts."""
    return evaluation.accuracy(fallback_predictions(spark, tables_dir))


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rating precision, recall, F1 and support of the fallback model
    on cleaned reviews."""
    return evaluation.class_report(fallback_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews per (true rating, fallback prediction) pair."""
    return evaluation.confusion_matrix(fallback_predictions(spark, tables_dir))


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy of the fallback model on cleaned reviews."""
    return evaluation.cross_entropy(fallback_predictions(spark, tables_dir))


def one_text_per_request(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """One row per request id with non-null text (redeliveries are copies),
    with its text and the columns ``more``."""
    requests = read_table(spark, tables_dir, "review_requests").filter(F.col("text").isNotNull())
    return requests.groupBy("request_id").agg(*(F.first(c).alias(c) for c in ("text", *more)))


def score_requests_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and confidence for every distinct request text from the model
    fitted on the seed sentences (used when no trained model exists)."""
    model, _ = fit_fallback(read_table(spark, tables_dir, "seed_corpus"))
    scored = score_texts(model, one_text_per_request(spark, tables_dir), "text")
    return scored.select("request_id", "rating", "confidence")


def score_with_saved_model(spark: SparkSession, tables_dir: str, locations: list[str] | None = None) -> DataFrame:
    """Rating and confidence of every valid request from the first saved
    model among ``locations`` (default: the promoted model, then the saved
    fallback). Only if none loads is the fallback fitted, and saved for the
    next run; ``model_source`` is then 'trained', else 'loaded'.

    The table ``scoring_models`` records where each run's model came from.
    """
    found = load_first(spark, locations or [production_store(spark), fallback_store(spark)])
    if found:
        (model, path), source = found, "loaded"
    else:
        model, _ = fit_fallback(read_table(spark, tables_dir, "seed_corpus"))
        # Saved in the last place looked at, where the next run finds it.
        path, source = promote(spark, model, (locations or [fallback_store(spark)])[-1], "fallback"), "trained"
    spark.createDataFrame([(now_in_seconds(), path, source)], "scored_at timestamp, model_path string, model_source string") \
        .write.mode("append").parquet(output_path(spark, "scoring_models"))
    valid = read_table(spark, tables_dir, "review_requests").filter(reject_reason().isNull())
    requests = valid.groupBy("request_id").agg(F.first("text").alias("text"))
    return score_texts(model, requests, "text").select("request_id", "rating", "confidence", F.lit(source).alias("model_source"))


def score_reviews(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every distinct request text with a trained rating model
    (default: the five-class model trained on the reviews)."""
    if model_path is None:
        train_rating_model(spark, tables_dir)
        model_path = output_path(spark, "models/logistic_regression")
    model = PipelineModel.load(current_path(spark, model_path))
    scored = score_texts(model, one_text_per_request(spark, tables_dir), "text")
    return scored.select("request_id", "rating", "confidence")


# Embedding head ------------------------------------------------------------------

def valid_embeddings(rows: DataFrame, dim: int = 64) -> DataFrame:
    """Rows whose embedding is exactly ``dim`` non-null finite numbers."""
    e = F.col("embedding")
    ok = (e.isNotNull() & (F.size(e) == dim)
          & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    return rows.filter(ok)


def fit_embedding_head(embeddings: DataFrame, dim: int = 64, lam: float = 0.001, classes: int | None = None):
    """Softmax head: mean log loss + lam/2 * ||W||^2, intercepts free."""
    valid = valid_embeddings(embeddings, dim).filter(F.col("label").isNotNull() & (F.col("label") >= 0))
    if classes is None:
        classes = int(valid.agg(F.max("label")).first()[0]) + 1
    train = valid.filter(F.col("label") < classes).select(
        array_to_vector(F.col("embedding").cast("array<double>")).alias("features"),
        F.col("label").cast("double").alias("label"))
    lr = LogisticRegression(family="multinomial", regParam=lam, elasticNetParam=0.0, standardization=False,
                            maxIter=2000, tol=1e-12)
    model = lr.fit(train)
    return model, train.count(), classes


def train_embedding_head(spark: SparkSession, tables_dir: str, dim: int = 64, penalty: float = 0.001,
                         classes: int | None = None) -> DataFrame:
    """Fit and save the linear rating head on the embeddings table; one row
    per class with its weights and centred intercept."""
    model, n, _ = fit_embedding_head(read_table(spark, tables_dir, "embeddings"), dim, penalty, classes)
    model.write().overwrite().save(output_path(spark, "models/embedding_head"))
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    b = b - b.mean()
    rows = [(c, float(b[c]), [float(x) for x in w[c]], n) for c in range(w.shape[0])]
    return spark.createDataFrame(rows, "class int, intercept double, weights array<double>, rows_used bigint")


def score_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arg-max class of the trained head for each valid embedding, plus one."""
    model, _, _ = fit_embedding_head(read_table(spark, tables_dir, "embeddings"))
    rows = valid_embeddings(read_table(spark, tables_dir, "embeddings")).select(
        "vec_id", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    pred = model.transform(rows)
    return pred.select("vec_id", F.col("prediction").cast("int").alias("predicted_class"),
                       (F.col("prediction") + 1).cast("int").alias("rating"))
