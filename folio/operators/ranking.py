"""Ordered positions without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.group_stats import materialize


def top_k(df: DataFrame, k: int, order: list[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with 1-based positions.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge, so
    only ``k`` rows per task ever meet; the position window then runs over
    at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def with_group_position(df: DataFrame, group_cols: list[str], order: list[Column],
                        position: str = "position", max_broadcast_rows: int = 2_000_000,
                        position_type: str = "int") -> DataFrame:
    """1-based position of every row within its group, in a total ``order``.

    Rows are sorted by group and order with range partitioning, so even a
    group holding most rows is spread over many tasks. Each (partition,
    group) segment is counted; a row's position is the size of its group's
    earlier segments plus its place inside its own. The segments table has
    at most partitions + groups rows; it is broadcast when that is small.
    ``order`` must end with a unique column for repeatable output, and
    group keys must be non-null. Positions beyond the range of an int need
    ``position_type`` "long".
    """
    # Checkpointed so every use below sees the same partitions and ids.
    ordered = materialize(df.orderBy(*[F.col(c) for c in group_cols], *order)
                          .withColumn("_mid", F.monotonically_increasing_id())
                          ).withColumn("_part", F.shiftright(F.col("_mid"), 33))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    segments = (ordered.groupBy("_part", *group_cols)
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
                .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                .drop("_n"))
    segments = materialize(segments)
    right = F.broadcast(segments) if segments.count() <= max_broadcast_rows else segments
    joined = ordered.join(right, ["_part", *group_cols])
    return (joined.withColumn(position, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast(position_type))
            .drop("_mid", "_part", "_first", "_before"))


def with_global_position(df: DataFrame, order: list[Column], position: str = "position",
                         position_type: str = "int") -> DataFrame:
    """1-based position of every row in a total ``order``, without
    funnelling the rows through one task (see :func:`with_group_position`)."""
    return with_group_position(df, [], order, position, position_type=position_type)
