"""Keeping CPU-heavy row work spread over all task slots."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin when the input has fewer partitions than
    task slots (a small file with few row groups), so per-row text work
    uses every core. Large inputs already have many partitions and are
    returned unchanged. Column pruning still reaches below the exchange."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
