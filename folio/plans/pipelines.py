"""Multi-stage jobs: profile-and-train over cleaned reviews, the scheduled
enrich -> train -> featurise chain, the CSV preview export and the model
save/load round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import sampling
from folio.operators.model_store import load_first
from folio.operators.review_features import recommendation_features, text_features
from folio.plans.modeling import save_sentiment_run, train_hashed, train_sentiment
from folio.plans.reviews import DEFAULT_AS_OF, enrich_reviews
from folio.session import output_path
from folio.sources.sinks import read_csv_preview, write_csv_preview, write_parquet, write_parquet_compact
from folio.sources.tables import read_reviews


def _preview_order(df: DataFrame) -> list:
    """A content-based order, so the preview picks the same rows on a rerun."""
    return [F.xxhash64(*[F.col(c) for c in df.columns]), *[F.col(c).asc_nulls_first() for c in df.columns]]


def export_preview(features: DataFrame, folder: str, n: int = 1000) -> str:
    """Write the feature table as Parquet in ``folder/features`` and up to
    ``n`` rows as CSV with header in the sibling ``folder/preview``."""
    write_parquet(features, f"{folder}/features")
    write_csv_preview(features, f"{folder}/preview", _preview_order(features), n)
    return f"{folder}/preview"


def csv_preview_export(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """A repeatable preview of the cleaned feature table, read back from CSV."""
    features = text_features(read_reviews(spark, tables_dir))
    preview = export_preview(features, output_path(spark, "review_features_export"), n)
    return read_csv_preview(spark, preview, features.schema)


def profile_and_train(spark: SparkSession, tables_dir: str, cap: int | None = None,
                      seed: int = 42) -> DataFrame:
    """Profile cleaned reviews, optionally cap them, train the hashed
    TF-IDF rating model on an 80/20 random split and report stage counts and
    hold-out accuracy. Writes the rating distribution, text length
    statistics, the full feature table (one file), a CSV preview beside it
    and the fitted model."""
    reviews = read_reviews(spark, tables_dir)
    folder = output_path(spark, "profile_and_train")
    clean = text_features(reviews)
    write_parquet_compact(clean, f"{folder}/features", files=1)
    clean = spark.read.parquet(f"{folder}/features")
    write_csv_preview(clean, f"{folder}/preview", _preview_order(clean), 1000)
    clean.groupBy("rating").count().orderBy("rating").write.mode("overwrite").parquet(f"{folder}/rating_distribution")
    clean.agg(F.avg("text_length").alias("avg_length"), F.min("text_length").alias("min_length"),
              F.max("text_length").alias("max_length"), F.stddev_samp("text_length").alias("std_length")) \
        .write.mode("overwrite").parquet(f"{folder}/text_length_stats")
    rows_loaded, rows_clean = reviews.count(), clean.count()
    sampled = sampling.sample_capped(clean, cap, seed) if cap else clean
    model, _, counts = train_hashed(sampled, seed)
    model.write().overwrite().save(f"{folder}/model")
    rows_sampled = counts["train_rows"] + counts["test_rows"]
    return spark.createDataFrame(
        [(rows_loaded, rows_clean, rows_sampled, counts["train_rows"], counts["test_rows"], counts["accuracy"])],
        "rows_loaded bigint, rows_clean bigint, rows_sampled bigint, rows_train bigint, rows_test bigint, "
        "accuracy double")


def enrich_train_and_featurize(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The scheduled chain, each stage starting after the previous one wrote
    its output: enrich and write; train, save and log the sentiment model on
    the enriched rows; write and return the recommendation features."""
    enriched = enrich_reviews(spark, tables_dir, as_of)
    trained = train_sentiment(spark, enriched)
    save_sentiment_run(spark, trained, output_path(spark, "run_log"))
    out = output_path(spark, "scheduled/recommendation_features")
    write_parquet(recommendation_features(enriched), out)
    return spark.read.parquet(out)


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the sentiment model, save it with its vectoriser, load it back
    from the first candidate path that exists and score every review with
    both; ``same`` tells whether the reloaded model agrees."""
    reviews = read_reviews(spark, tables_dir).filter(F.col("reviewText").isNotNull())
    trained = train_sentiment(spark, reviews)
    path = output_path(spark, "models/round_trip")
    trained.model.write().overwrite().save(path)
    loaded, source = load_first(spark, [output_path(spark, "models/absent_candidate"), path])
    before = trained.model.transform(reviews).select("_c0", "reviewText", F.col("prediction").alias("p0"),
                                                      F.col("probability").alias("v0"))
    after = loaded.transform(before).select(
        "_c0", F.col("p0").cast("int").alias("sentiment"),
        (F.col("p0") == F.col("prediction")).alias("same"),
        F.lit(source).alias("loaded_from"))
    return after

