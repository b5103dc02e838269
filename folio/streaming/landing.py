"""Landed export files as they arrive: a running count of reviews per star
rating, and the restartable merge of new files into the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.functions.dates import days_since
from folio.functions.ratings import rating_label
from folio.operators.enrichment import ENRICHED_COLUMNS, attach_group_stats, clean_texts, row_features
from folio.sources import landed

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(spark: SparkSession, folder: str, binary_files: bool = True, file_glob: str | None = None,
                   max_files_per_trigger: int = 50) -> DataFrame:
    """Arriving files as a stream: raw files of a landing folder
    (``binaryFile``), or Parquet listings with the same columns."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if binary_files:
        return reader.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return reader.schema(LISTING_SCHEMA).parquet(folder)


def count_batch(files: DataFrame, batch_id: int, counts: str, quarantine: str) -> None:
    """Parse one micro-batch of files; write its quarantine rows and its
    per-rating counts under the batch's own folder."""
    spark = files.sparkSession
    typed = landed.typed_records(landed.raw_records(files.select("path", "content"))).persist()
    landed.quarantine(typed).write.mode("overwrite").parquet(f"{quarantine}/batch_id_={batch_id}")
    rated = landed.landed_reviews(typed).select(rating_label("overall").alias("rating")).filter(F.col("rating").isNotNull())
    rated.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews")) \
        .write.mode("overwrite").parquet(f"{counts}/batch_id_={batch_id}")
    typed.unpersist()
    del spark


def count_ratings(files: DataFrame, counts: str, quarantine: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    writer = (files.writeStream.foreachBatch(lambda df, i: count_batch(df, i, counts, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rating_totals(spark: SparkSession, counts: str) -> DataFrame:
    """Running totals: the per-batch counts summed per rating."""
    return (spark.read.parquet(counts).groupBy("rating")
            .agg(F.sum("reviews").cast("bigint").alias("reviews")))


# Restartable merge of landed files -------------------------------------------------
#
# Every batch only adds its own folders:
#   planned/batch_no=<n>          the files of the batch, written first
#   quarantine/batch_no=<n>       records and archives that could not be landed
#   rows/batch_no=<n>             per-row enriched columns
#   processed_files/batch_no=<n>  the files again, written last
# A file that landed again is resolved when the table is read: the rows of its
# latest landing count. Group columns and ages are derived then, too.


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was committed there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        # No folder yet, or one without files.
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _plan_batch(listing: DataFrame, root: str, batch_no: int, files_per_batch: int) -> DataFrame | None:
    """The files of a batch, or None if none are pending. A batch planned
    before an interruption keeps its files, whatever has arrived since."""
    spark = listing.sparkSession
    folder = f"{root}/planned/batch_no={batch_no}"
    planned = _read_or_none(spark, folder)
    if planned is None or planned.isEmpty():
        done = _read_or_none(spark, f"{root}/processed_files")
        pending = listing if done is None else listing.join(done, ["path", "landed_at"], "left_anti")
        (pending.orderBy("landed_at", "path").limit(files_per_batch).coalesce(1)
         .write.mode("overwrite").parquet(folder))
        planned = spark.read.parquet(folder)
    return None if planned.isEmpty() else planned


def _contents(files: DataFrame, planned: DataFrame) -> DataFrame:
    """Path and content of a batch's files, the latest landing of each path.
    The bounds on time let the source skip the content of other files."""
    latest = planned.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    low, high = latest.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    in_time = F.col("modificationTime").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high)))
    if low == 0:
        in_time = in_time | F.col("modificationTime").isNull()
    return (files.filter(in_time).withColumn("landed_at", _landed_at())
            .join(F.broadcast(latest), ["path", "landed_at"], "left_semi")
            .dropDuplicates(["path"]).select("path", "content"))


def _landed_at():
    """When a file landed; files without a time come first."""
    return F.coalesce("modificationTime", F.timestamp_micros(F.lit(0)))


def merge_new_files(spark: SparkSession, files: DataFrame, root: str, files_per_batch: int = 50,
                    max_batches: int | None = None) -> int:
    """Add pending landed files, oldest first, ``files_per_batch`` at a time.

    A file is pending when its path and modification time are not among the
    processed files, so a restart skips what was done, and a file that landed
    again under the same path is read again. Each batch reads and writes only
    its own files; one that was interrupted is redone with the files it was
    planned with. Returns the number of batches added.
    """
    applied = 0
    listing = files.filter("path is not null").select("path", _landed_at().alias("landed_at")).distinct()
    done = _read_or_none(spark, f"{root}/processed_files")
    batch_no = 0 if done is None else done.agg(F.max("batch_no")).first()[0] + 1
    while max_batches is None or applied < max_batches:
        planned = _plan_batch(listing, root, batch_no, files_per_batch)
        if planned is None:
            break
        typed = landed.typed_records(landed.raw_records(_contents(files, planned))).persist()
        landed.quarantine(typed).write.mode("overwrite").parquet(f"{root}/quarantine/batch_no={batch_no}")
        (clean_texts(row_features(landed.landed_reviews(typed), keep=["source_path", "record_no"]))
         .write.mode("overwrite").parquet(f"{root}/rows/batch_no={batch_no}"))
        typed.unpersist()
        planned.write.mode("overwrite").parquet(f"{root}/processed_files/batch_no={batch_no}")
        applied += 1
        batch_no += 1
    return applied


def current_enriched(spark: SparkSession, root: str, as_of) -> DataFrame:
    """The merged enriched table: the rows of every file's latest landing,
    with group columns over all of them and ages as of ``as_of``."""
    done = _read_or_none(spark, f"{root}/processed_files")
    if done is None:
        raise ValueError(f"nothing merged under {root} yet")
    latest = done.groupBy(F.col("path").alias("source_path")).agg(F.max_by("batch_no", "landed_at").alias("batch_no"))
    rows = spark.read.parquet(f"{root}/rows").join(latest, ["source_path", "batch_no"], "left_semi")
    return (attach_group_stats(rows).withColumn("days_since_review", days_since("review_timestamp", as_of))
            .select("source_path", "record_no", *ENRICHED_COLUMNS))
