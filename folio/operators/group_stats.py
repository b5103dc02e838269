"""Per-key statistics and attaching them to rows.

Statistics are aggregated first (partial aggregation collapses hot keys on
the map side) and then joined back to the rows, instead of running window
functions over full rows: a window would move every row, text included,
through one shuffle per key and put a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.ratings import round_half_even, valid_rating
from folio.session import ensure_checkpoint_dir, scratch_path

# Largest statistics table that is broadcast to every task. Above it the
# join is a sort-merge join, whose skewed partitions adaptive execution splits.
MAX_BROADCAST_ROWS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Plans made meanwhile delete their shuffle files once they have run."""
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing to the session's reliable checkpoint folder
    (the cluster's ``spark.checkpoint.dir``; a folder is set only if none is).
    Shuffle files of the step are deleted once its rows are stored."""
    ensure_checkpoint_dir(df.sparkSession)
    with _dropping_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def stage_table(df: DataFrame) -> DataFrame:
    """Cut lineage by writing a table beside the checkpoints and reading it.

    For results that a loop joins again and again: a checkpoint keeps the
    planner's size estimate, which every join multiplies until the number
    itself fills the driver's memory. A table has the size of its files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    with _dropping_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach_by_key(rows: DataFrame, stats: DataFrame, key: str,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                  null_key_matches: bool = True) -> DataFrame:
    """Left-join ``stats`` (one row per ``key``) onto ``rows``.

    With ``null_key_matches`` a null key joins the null group's row (window
    semantics); otherwise null keys get null statistics. The statistics are
    checkpointed and counted first; they are broadcast only when the count is
    within ``max_broadcast_rows``.
    """
    stats = materialize(stats.withColumnRenamed(key, "_stats_key"))
    n = stats.count()
    right = F.broadcast(stats) if n <= max_broadcast_rows else stats
    cond = (rows[key].eqNullSafe(right["_stats_key"]) if null_key_matches
            else rows[key] == right["_stats_key"])
    return rows.join(right, cond, "left").drop("_stats_key")


def rating_stats(df: DataFrame, key: str, prefix: str,
                 rounding: Callable[[str], Column] = round_half_even) -> DataFrame:
    """Mean, count and sample deviation of the rating (null and NaN
    ignored) and mean helpful ratio per non-null ``key``, rounded.

    Expects ``overall`` and ``helpful_ratio`` columns.
    """
    r = valid_rating("overall")
    stats = (df.filter(F.col(key).isNotNull())
             .groupBy(key)
             .agg(F.avg(r).alias(f"{prefix}_avg_rating"),
                  F.count(r).alias(f"{prefix}_review_count"),
                  F.stddev_samp(r).alias(f"{prefix}_rating_std"),
                  F.avg("helpful_ratio").alias(f"{prefix}_helpful_ratio")))
    return stats.select(key, *(F.col(c) if c.endswith("_review_count") else rounding(c).alias(c) for c in stats.columns[1:]))
