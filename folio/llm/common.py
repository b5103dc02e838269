"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.hashing import forget_powers
from folio.llm.tokens import forget_words
from folio.operators.group_stats import materialize
from folio.sources.tables import read_table

# White space that separates words: space and the control characters 9 to 13.
WORD_GAP = r"[\x20\x09-\x0D]+"

# A side of a join is sent to every executor only up to this many rows; every
# caller's rows are at most a few hundred bytes.
BROADCAST_ROWS = 200_000


Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Hand memory that this Python process no longer uses back to the system,
    and let Spark's driver forget frames that nothing refers to."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def lean(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work`` on Arrow batches that gives its memory back when the task
    ends. Spark keeps Python workers for later tasks, and what one operator
    leaves behind would add up over a chain of them."""

    def run(batches: Batches) -> Batches:
        yield from work(batches)
        forget_words()
        forget_powers()
        release_memory()

    return run


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def filled(text: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def settle(df: DataFrame) -> DataFrame:
    """Compute now and keep the rows in the shared checkpoint folder, so that
    later steps neither repeat the work nor depend on any one executor."""
    return materialize(df)


def join_settled(left: DataFrame, right: DataFrame, on: list[str] | str, how: str = "inner",
                 rows: int | None = None) -> DataFrame:
    """Join a large table with a settled one. The settled side is broadcast
    while its counted rows stay under a fixed bound; beyond it both sides
    are shuffled, where adaptive execution splits hot keys."""
    n = right.count() if rows is None else rows
    return left.join(F.broadcast(right) if n <= BROADCAST_ROWS else right.hint("merge"), on, how)
