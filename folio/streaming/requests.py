"""Streams of scoring requests: quarantine of invalid requests and scoring
of valid ones, once per request id however often it is delivered."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.functions.dates import utc_date
from folio.operators.filters import reject_reason
from folio.operators.models import rating_scores

REQUEST_SCHEMA = "request_id bigint, batch_id bigint, sent_at timestamp, received_at timestamp, text string"


def request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Request files in a folder as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


# Largest set of micro-batch request ids sent to every task of the check
# against earlier output; above it the check is a shuffle join.
MAX_BROADCAST_KEYS = 5_000_000

_KEYS = "request_id bigint, batch_id bigint, received_at timestamp"
QUARANTINED = f"{_KEYS}, reject_reason string"
SCORED = f"{_KEYS}, rating double, confidence double"
_DAY = "received_day"


def _new_rows(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """``rows`` without request ids that earlier micro-batches have written
    (this batch's own folder excluded, so a replayed batch rewrites the same
    rows). A redelivery repeats the time of receipt, so only the output of
    the days at hand is read."""
    spark = rows.sparkSession
    try:
        done = spark.read.schema(f"request_id bigint, {_DAY} date, batch_id_ bigint").parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    days = [row[0] for row in rows.select(utc_date("received_at")).distinct().collect()]
    keys = rows.select("request_id")
    small = keys.count() <= MAX_BROADCAST_KEYS
    earlier = (done.filter((F.col("batch_id_") != batch_id) & F.col(_DAY).isin(days)).select("request_id")
               .join(F.broadcast(keys) if small else keys, "request_id", "left_semi"))
    return rows.join(earlier, "request_id", "left_anti")


def _first_delivery(rows: DataFrame) -> DataFrame:
    """One row per request id within a micro-batch (deliveries are copies)."""
    return rows.groupBy("request_id").agg(*[F.first(c).alias(c) for c in rows.columns if c != "request_id"])


def _write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    (rows.withColumn(_DAY, utc_date("received_at")).write.mode("overwrite").partitionBy(_DAY)
     .parquet(f"{table}/batch_id_={batch_id}"))


def quarantine_batch(batch: DataFrame, batch_id: int, quarantine: str) -> None:
    """Append this batch's new invalid requests to the quarantine table."""
    bad = _first_delivery(batch.select("request_id", "batch_id", "received_at",
                                       reject_reason().alias("reject_reason"))
                          .filter(F.col("reject_reason").isNotNull()))
    new = _new_rows(bad, quarantine, batch_id)
    _write_batch(new.select("request_id", "batch_id", "received_at", "reject_reason"), quarantine, batch_id)


def validate_requests(requests: DataFrame, quarantine: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the quarantine stream."""
    writer = (requests.writeStream.foreachBatch(lambda df, i: quarantine_batch(df, i, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_batch(batch: DataFrame, batch_id: int, model: PipelineModel, output: str, quarantine: str) -> None:
    """Quarantine invalid requests; score new valid ones and append them."""
    batch = batch.persist()
    quarantine_batch(batch, batch_id, quarantine)
    valid = _first_delivery(batch.filter(reject_reason().isNull())
                            .select("request_id", "batch_id", "received_at", "text"))
    new = _new_rows(valid, output, batch_id)
    scored = rating_scores(model.transform(new.withColumn("reviewText", F.col("text"))))
    _write_batch(scored.select("request_id", "batch_id", "received_at", "rating", "confidence"), output, batch_id)
    batch.unpersist()


def score_requests(requests: DataFrame, model: PipelineModel, output: str, quarantine: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream. The model is loaded once by the caller and
    applied to every micro-batch."""
    writer = (requests.writeStream
              .foreachBatch(lambda df, i: score_batch(df, i, model, output, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_result(spark: SparkSession, table: str, columns: str) -> DataFrame:
    """A stream's output table, without the columns its folders are named for."""
    rows = spark.read.schema(columns).parquet(table)
    return rows.drop("batch_id_", _DAY)
