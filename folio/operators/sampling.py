"""Repeatable sampling and splitting.

Every decision comes from a hash of the row's content, a purpose and a
seed, so the same input and seed give the same rows however the data is
partitioned. Exact copies of a row are told apart by an occurrence number
(1, 2, ... among identical rows): copies are found by digest and counted
with a map-side partial aggregation, and groups with very many copies are
expanded in chunks spread over tasks, so a row repeated billions of times is
never handled by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from folio.operators.group_stats import materialize
from folio.operators.ranking import with_global_position

OCCURRENCE = "_occurrence"
# Labels of a stratified split are brought to the driver and broadcast with
# their quotas, so their number is bounded.
MAX_STRATA = 100_000
# Copies expanded per task when a group of identical rows is large.
COPIES_PER_CHUNK = 100_000
_UNIT = float(1 << 53)


def row_digest(cols: list[str]) -> Column:
    """128 bits that tell different rows apart. Equal rows have equal
    digests; NaN equals NaN and null equals null."""
    content = [F.col(c).isNull() for c in cols] + [F.col(c) for c in cols]
    return F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit("second"), *content).alias("b"))


def with_occurrence(df: DataFrame, chunk: int = COPIES_PER_CHUNK, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """The same rows, each with its occurrence number among exact copies.

    Only digests are shuffled to find the rows that have copies. All others
    are number 1 where they are read; only rows with copies are grouped. If
    the digests with copies are too many to broadcast, the rows are joined
    to them by a shuffle.
    """
    cols = df.columns
    rows = df.withColumn("_digest", row_digest(cols))
    repeated = materialize(rows.groupBy("_digest").agg(F.count(F.lit(1)).alias("_copies"))
                           .filter(F.col("_copies") > 1))
    n_repeated, most = repeated.agg(F.count(F.lit(1)), F.max("_copies")).first()
    if not n_repeated:
        return df.withColumn(OCCURRENCE, F.lit(1).cast("long"))
    digests = repeated.select("_digest")
    side = F.broadcast(digests) if n_repeated <= max_broadcast_rows else digests.hint("merge")
    single = rows.join(side, "_digest", "left_anti").select(*cols, F.lit(1).cast("long").alias(OCCURRENCE))
    counted = (rows.join(side, "_digest", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
               .withColumn("_start", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"), F.lit(chunk).cast("long")))))
    if most > chunk:
        # Rows with very many copies are expanded in chunks spread over tasks.
        counted = counted.repartition(*cols, "_start")
    numbers = F.sequence(F.col("_start"), F.least(F.col("_copies"), F.col("_start") + (chunk - 1)))
    return single.unionByName(counted.select(*cols, F.explode(numbers).alias(OCCURRENCE)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every different row once, without shuffling rows that have no copies."""
    return with_occurrence(df).filter(F.col(OCCURRENCE) == 1).drop(OCCURRENCE)


def uniform(seed: int, purpose: str, cols: list[str]) -> Column:
    """A number in [0, 1) from the row's content, a purpose and a seed.

    Different purposes give independent draws for the same row, so a
    sample and a split made with the same seed do not line up.
    """
    h = F.xxhash64(F.lit(f"{purpose}:{seed}"), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42,
                 split_col: str = "split") -> DataFrame:
    """Each row independently 'train' with probability ``train_fraction``,
    else 'test'."""
    rows = with_occurrence(df)
    u = uniform(seed, "split", df.columns + [OCCURRENCE])
    return rows.select(*df.columns, F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test")).alias(split_col))


def sample_capped(df: DataFrame, cap: int = 100_000, seed: int = 42) -> DataFrame:
    """All rows when there are at most ``cap``; else each row kept
    independently with probability cap / rows."""
    n = df.count()
    if n <= cap:
        return df
    rows = with_occurrence(df)
    u = uniform(seed, "sample", df.columns + [OCCURRENCE])
    return rows.filter(u < F.lit(cap / n)).select(*df.columns)


def sample_exact(df: DataFrame, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement: the ``n``
    rows with the smallest draw.

    Rows whose draw is above a threshold that keeps comfortably more than
    ``n`` rows in expectation are dropped first, so few draws are sorted to
    find the ``n``-th smallest; if too few survive, the threshold is lifted
    and the step repeated.
    """
    total = df.count()
    if total <= n:
        return df
    rows = with_occurrence(df)
    u = uniform(seed, "exact", df.columns + [OCCURRENCE])
    tie = F.xxhash64(F.lit(f"exact-tie:{seed}"), *[F.col(c) for c in df.columns + [OCCURRENCE]])
    draw = F.struct(u.alias("u"), tie.alias("tie"), F.col(OCCURRENCE).alias("copy"))
    ranked = rows.withColumn("_draw", draw)
    fraction = min(1.0, (n + 10 * math.sqrt(n) + 100) / total)
    while True:
        survivors = ranked.filter(F.col("_draw.u") < F.lit(fraction)) if fraction < 1.0 else ranked
        if fraction >= 1.0 or survivors.count() >= n:
            break
        fraction = min(1.0, fraction * 2)
    # The n-th smallest draw is found on draws alone; rows stay where they are.
    last = with_global_position(survivors.select("_draw.*"), [F.col("u"), F.col("tie"), F.col("copy")], position_type="long")
    cut = last.filter(F.col("position") == n).first()
    return survivors.filter(F.col("_draw") <= _draw_literal(cut)).select(*df.columns)


def _draw_literal(draw: Row) -> Column:
    return F.struct(F.lit(draw["u"]).alias("u"), F.lit(draw["tie"]).cast("long").alias("tie"),
                    F.lit(draw["copy"]).cast("long").alias("copy"))


def stratified_quotas(counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Test rows per label: ceil(fraction * n) shared by largest remainder,
    ties to the smaller label. Fails if a label has fewer than 2 rows."""
    small = sorted(k for k, c in counts.items() if c < 2)
    if small:
        raise ValueError(f"labels with fewer than 2 rows cannot be stratified: {small}")
    n = sum(counts.values())
    t = math.ceil(test_fraction * n - 1e-9)
    exact = {k: c * t / n for k, c in counts.items()}
    quotas = {k: math.floor(v) for k, v in exact.items()}
    rest = t - sum(quotas.values())
    for k in sorted(counts, key=lambda k: (-(exact[k] - quotas[k]), k))[:rest]:
        quotas[k] += 1
    return quotas


def stratified_split(df: DataFrame, label_col: str, test_fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Exact per-label test quotas (:func:`stratified_quotas`); within a
    label, the rows with the smallest draw go to test.

    The cut is found without sorting a whole label in one task: draws are
    bucketed, bucket counts are accumulated per label to find the bucket
    holding each label's cut, and only draws of that bucket are ranked. The
    rows themselves are compared with the cut where they are read.
    """
    per_label = df.groupBy(label_col).count()
    if per_label.count() > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} labels to stratify by")
    counts = {r[0]: int(r[1]) for r in per_label.collect()}
    if None in counts:
        raise ValueError("null labels cannot be stratified")
    quotas = stratified_quotas(counts, test_fraction)
    n = sum(counts.values())
    buckets = int(min(max(n // 50_000, 1024), 1 << 20))

    cols = df.columns + [OCCURRENCE]
    u = uniform(seed, "stratify", cols)
    tie = F.xxhash64(F.lit(f"stratify-tie:{seed}"), *[F.col(c) for c in cols])
    drawn = with_occurrence(df).withColumn("_draw", F.struct(u.alias("u"), tie.alias("tie"), F.col(OCCURRENCE).alias("copy")))
    # Labels and draws are all that is stored, sorted or shuffled.
    draws = materialize(drawn.select(F.col(label_col).alias("label"), F.col("_draw").alias("draw"),
                                     F.floor(F.col("_draw.u") * buckets).cast("int").alias("bucket")))
    quota_df = df.sparkSession.createDataFrame(list(quotas.items()), f"label {df.schema[label_col].dataType.simpleString()}, quota long")
    through = F.sum("n").over(Window.partitionBy("label").orderBy("bucket"))
    cuts = (draws.groupBy("label", "bucket").agg(F.count(F.lit(1)).alias("n")).withColumn("through", through)
            .join(F.broadcast(quota_df), "label")
            .filter((F.col("through") - F.col("n") < F.col("quota")) & (F.col("through") >= F.col("quota")))
            .select("label", "bucket", (F.col("quota") - F.col("through") + F.col("n")).alias("take")))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    last = (draws.join(F.broadcast(cuts), ["label", "bucket"]).withColumn("rank", rank)
            .filter(F.col("rank") == F.col("take")).select(F.col("label").alias("_label"), F.col("draw").alias("_last")))
    tagged = drawn.join(F.broadcast(last), F.col(label_col) == F.col("_label"), "left")
    in_test = F.coalesce(F.col("_draw") <= F.col("_last"), F.lit(False))
    return tagged.select(*df.columns, F.when(in_test, F.lit("test")).otherwise(F.lit("train")).alias(split_col))


def balanced_class_weights(labels: DataFrame, label_col: str) -> DataFrame:
    """Per label: rows and weight n / (k * rows), which balances classes."""
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    return counts.select(
        label_col, "rows",
        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).cast("double").alias("weight"),
    )
