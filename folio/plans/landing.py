"""Jobs that turn landed CSV and ZIP review exports into review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.enrichment import enrich
from folio.operators.group_stats import stage_table
from folio.plans.reviews import DEFAULT_AS_OF
from folio.session import output_path, scratch_path
from folio.sources import landed
from folio.sources.sinks import write_parquet
from folio.sources.tables import REVIEW_COLUMNS, read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_files")


def stage_records(spark: SparkSession, files: DataFrame, kinds=("csv", "zip"),
                  na_tokens: list[str] | None = None) -> DataFrame:
    """Tokenise and type the files once, into a staged table under the
    checkpoint folder, so quarantine and output read the same records."""
    path = scratch_path(spark, "landed")
    typed = landed.typed_records(landed.raw_records(files, kinds), na_tokens)
    typed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def land_files(spark: SparkSession, files: DataFrame, output: str, quarantine_output: str) -> DataFrame:
    """Write well-formed records as typed Parquet and everything rejected to
    a quarantine table; return the landed rows. They are read from the staged
    records, so they stay readable when a later run replaces the tables."""
    staged = stage_records(spark, files)
    write_parquet(landed.quarantine(staged), quarantine_output)
    write_parquet(landed.landed_reviews(staged), output)
    return landed.landed_reviews(staged)


def land_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landed CSV and first CSV member of every ZIP into typed
    review rows; malformed records and archives without a CSV member go to
    the quarantine table."""
    return land_files(spark, _listing(spark, tables_dir),
                      output_path(spark, "landed_reviews"),
                      output_path(spark, "landed_quarantine"))


def check_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate before a scheduled run: a report on every landed file (see
    :func:`folio.sources.landed.check_files`), also written as a table.
    Fails if no file can be processed, so the run stops there."""
    report = output_path(spark, "landed_file_check")
    write_parquet(landed.check_files(_listing(spark, tables_dir)), report)
    checked = spark.read.parquet(report)
    if checked.filter(F.col("status") == "ok").isEmpty():
        raise ValueError(f"no landed file can be processed; see {report}")
    return checked


def enrich_landed_review_files(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Land the files, then enrich all landed rows together exactly as the
    flagship enrichment does, keeping file and record for traceability. The
    result is this run's own, whatever later runs write to the table."""
    rows = land_review_files(spark, tables_dir)
    enriched = stage_table(enrich(rows, as_of, keep=["source_path", "record_no"]))
    write_parquet(enriched, output_path(spark, "enriched_landed_reviews"))
    return enriched


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain CSV files with the nine typed columns bound by header name.
    Malformed records stay: missing fields are null, extra ones dropped."""
    staged = stage_records(spark, _listing(spark, tables_dir), kinds=("csv",))
    return staged.filter(F.col("error").isNull()).select(*landed.LANDED_COLUMNS)


def csv_scan_na_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`csv_scan_typed`, with common missing-value tokens read as
    null in every column."""
    staged = stage_records(spark, _listing(spark, tables_dir), kinds=("csv",), na_tokens=landed.NA_TOKENS)
    return staged.filter(F.col("error").isNull()).select(*landed.LANDED_COLUMNS)


def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the first CSV member of every ZIP archive. Archives without
    one (or unreadable ones) are written to an error table."""
    staged = stage_records(spark, _listing(spark, tables_dir), kinds=("zip",))
    errors = staged.filter(F.col("error").isNotNull()).select(
        F.col("source_path").alias("archive_path"), F.col("error").alias("reason"))
    write_parquet(errors, output_path(spark, "zip_scan_errors"))
    return staged.filter(F.col("error").isNull()).select(
        F.col("source_path").alias("archive_path"), "member_name", "record_no", *REVIEW_COLUMNS)


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain CSV files with each column's type inferred from its values:
    bigint if every present value is an integer, else double if every one
    is a decimal number, else string. Inference is one distributed
    aggregation over the staged records."""
    raw = landed.raw_records(_listing(spark, tables_dir), kinds=("csv",)).filter(F.col("error").isNull())
    path = scratch_path(spark, "inferred")
    raw.select("source_path", "record_no", *REVIEW_COLUMNS).write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    checks = []
    for c in REVIEW_COLUMNS:
        present = F.col(c).isNotNull() & (F.col(c) != "")
        checks += [
            F.bool_and(F.when(present, F.col(c).rlike(landed.INTEGER_PATTERN)
                              & F.col(c).try_cast("bigint").isNotNull())).alias(f"{c}__int"),
            F.bool_and(F.when(present, F.col(c).rlike(landed.DECIMAL_PATTERN))).alias(f"{c}__dec"),
        ]
    verdict = staged.agg(*checks).first()
    cols = []
    for c in REVIEW_COLUMNS:
        value = F.when(F.col(c) != "", F.col(c))
        if verdict[f"{c}__int"]:
            cols.append(value.try_cast("bigint").alias(c))
        elif verdict[f"{c}__dec"]:
            cols.append(value.try_cast("double").alias(c))
        else:
            cols.append(value.alias(c))
    return staged.select("source_path", "record_no", *cols)
