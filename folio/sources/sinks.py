"""Parquet and CSV sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# How a CSV preview writes null, to tell it from the empty text.
NULL_MARK = "\\N"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> str:
    """Write a Parquet dataset, replacing earlier output by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_parquet_compact(df: DataFrame, path: str, files: int = 1) -> str:
    """Write as ``files`` part files. A shuffle, not ``coalesce``, so the
    plan upstream keeps its parallelism and only the write is narrowed."""
    df.repartition(files).write.mode("overwrite").parquet(path)
    return path


def preview_rows(df: DataFrame, order_by: list, n: int = 1000) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a repeatable "any n rows"."""
    return df.orderBy(*order_by).limit(n)


def write_csv_preview(df: DataFrame, path: str, order_by: list[str], n: int = 1000) -> str:
    """Up to ``n`` rows as one CSV file with a header, in its own folder.

    Rows are the first ``n`` by ``order_by`` so a rerun picks the same ones.
    Quotes are doubled, and leading or trailing white space is kept, so text
    survives a read back unchanged.
    """
    preview = preview_rows(df, order_by, n)
    (preview.coalesce(1).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").option("nullValue", NULL_MARK)
     .csv(path))
    return path


def read_csv_preview(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a preview written by :func:`write_csv_preview`."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARK).csv(path))
