"""Reading the review tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine columns of a raw review export, in export order.
REVIEW_COLUMNS = [
    "asin", "helpful", "overall", "reviewText", "reviewTime",
    "reviewerID", "reviewerName", "summary", "unixReviewTime",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read lazily so Catalyst prunes its columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Where a stream finds a table, be it one file or a folder of files.
    A stream takes a single file only by a pattern, here one for its last letter."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review export (``_c0`` plus the nine review columns)."""
    return read_table(spark, tables_dir, "book_reviews")
