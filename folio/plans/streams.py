"""Stream jobs over the request feed and the landed-file listing.

Each job streams the table's Parquet files, runs until everything available
is processed (``availableNow``) and returns the output table. Rerunning a
job resumes from its checkpoint: nothing is counted or written twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from folio.operators.model_store import current_path
from folio.plans.modeling import fit_fallback
from folio.plans.reviews import DEFAULT_AS_OF
from folio.session import state_path
from folio.sources.tables import read_table, stream_path
from folio.streaming import landing as landing_stream
from folio.streaming import requests as request_stream


def validate_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid requests from the request feed, once per request."""
    root = state_path(spark, "streams/validate_requests", tables_dir)
    stream = request_stream.request_stream(spark, stream_path(tables_dir, "review_requests"), "*")
    request_stream.validate_requests(stream, f"{root}/quarantine", f"{root}/_checkpoint").awaitTermination()
    return request_stream.read_result(spark, f"{root}/quarantine", request_stream.QUARANTINED)


def score_review_stream(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score valid requests from the feed with a loaded rating model
    (default: the fallback model fitted on the seed sentences). Progress is
    kept per fitted model, so a new one saved or promoted at the same place
    scores the feed anew."""
    if model_path:
        model = PipelineModel.load(current_path(spark, model_path))
        fitted = model.uid
    else:
        model, _ = fit_fallback(read_table(spark, tables_dir, "seed_corpus"))
        fitted = "fallback"
    root = state_path(spark, "streams/score_requests", f"{tables_dir.rstrip('/')} {fitted}")
    stream = request_stream.request_stream(spark, stream_path(tables_dir, "review_requests"), "*")
    request_stream.score_requests(stream, model, f"{root}/scored", f"{root}/quarantine",
                                  f"{root}/_checkpoint").awaitTermination()
    return request_stream.read_result(spark, f"{root}/scored", request_stream.SCORED)


def rating_distribution_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of landed reviews per star rating as files arrive."""
    root = state_path(spark, "streams/rating_counts", tables_dir)
    stream = landing_stream.landing_stream(spark, stream_path(tables_dir, "review_files"), binary_files=False)
    landing_stream.count_ratings(stream, f"{root}/counts", f"{root}/quarantine",
                                 f"{root}/_checkpoint").awaitTermination()
    return landing_stream.rating_totals(spark, f"{root}/counts")


def enrich_new_landed_files(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                            files_per_batch: int = 50) -> DataFrame:
    """Merge pending landed files into the enriched table, batch by batch."""
    root = state_path(spark, "incremental/landed_reviews", tables_dir)
    files = read_table(spark, tables_dir, "review_files")
    landing_stream.merge_new_files(spark, files, root, files_per_batch)
    return landing_stream.current_enriched(spark, root, as_of)
