"""Jobs over the scoring request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.dates import utc_date
from folio.operators.filters import reject_reason
from folio.operators.filters import validate_scoring_input as validate
from folio.sources.tables import read_table


def validate_scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered request with the reason it cannot be scored, if any."""
    return validate(read_table(spark, tables_dir, "review_requests"))


def request_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivered and distinct requests per validation outcome.

    Deliveries of one request are collapsed first (partial aggregation keeps
    a much-redelivered request cheap), then counted per day and outcome.
    """
    requests = read_table(spark, tables_dir, "review_requests")
    per_request = (requests
                   .select("request_id", "batch_id", utc_date("received_at").alias("day"),
                           F.coalesce(reject_reason(), F.lit("valid")).alias("status"))
                   .groupBy("day", "status", "request_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.max(F.col("batch_id").isNull().cast("int")).alias("single")))
    return per_request.groupBy("day", "status").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("single") == 1, F.lit(1))).alias("single_requests"),
        F.count(F.when(F.col("n") > 1, F.lit(1))).alias("redelivered"),
    )
