"""How text filters interact: what each removes at every place in every order.

Documents are first reduced to cells: how many fail exactly a given set of
filters. With few filters there are few cells, so the survivors of every
subset of filters follow from one walk over the subsets in Gray-code order,
where each step switches a single filter on or off. What a filter removes
after any others is then a difference of two stored states, and all orders
are reported without filtering a document again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import WORD_GAP, filled, settle
from folio.workers import ship_package

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Failure conditions over the columns `text` and `words`, by filter letter.
CONDITIONS = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": f"100 * (length(text) - length(translate(text, '{_CAPITALS}', ''))) > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
# The filter that fails on every later copy of a text.
COPY_FILTER = "E"

_COUNTS = ["n", "good", "toxic"]
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


def count_cells(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, str] = CONDITIONS,
                part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents per ``part`` and ``mask``, the set of filters they fail: bit
    i is the i-th condition, the last bit the copy filter. ``good`` and
    ``toxic`` count those labelled so.

    The first document of every text is found by an aggregation that
    combines before it shuffles; all others with that text are copies, so a
    text that fills a third of the table costs no more than any other.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(conditions.values())]
    text = filled(text_col)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("words"))
    masked = texts.select("id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
                          sum(bits, F.lit(0)).alias("mask"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = settle(masked.join(known, "id", "left").fillna(0, ["good", "toxic"])
                  .groupBy("id", "digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
                  .withColumns({"good": F.col("good") * F.col("n"), "toxic": F.col("toxic") * F.col("n")}))
    first = rows.groupBy("digest").agg(F.min(F.struct("id", "part", "mask", *_COUNTS)).alias("first")).select("first.*")

    def per_mask(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("part", "mask").agg(*(F.sum(c).alias(prefix + c) for c in _COUNTS))

    both = per_mask(rows, "").join(per_mask(first, "first_"), ["part", "mask"], "left").fillna(0)
    copy = 1 << len(conditions)
    cells = [F.struct(F.col("mask"), *(F.col("first_" + c).alias(c) for c in _COUNTS)),
             F.struct((F.col("mask") + copy).alias("mask"), *((F.col(c) - F.col("first_" + c)).alias(c) for c in _COUNTS))]
    return both.select("part", F.inline(F.array(*cells))).filter("n > 0")


def survivors_by_subset(cells: Mapping[int, np.ndarray], n_filters: int) -> list[np.ndarray]:
    """What is left under every subset of filters, by the subset's bits.

    Each step of the walk switches one filter. A cell keeps the number of
    active filters it fails, and joins or leaves the running total when that
    number reaches or leaves zero.
    """
    failing = dict.fromkeys(cells, 0)
    running = np.sum(list(cells.values()), axis=0)
    states = [running] * (1 << n_filters)
    subset = 0
    for step in range(1, 1 << n_filters):
        switched = step & -step
        subset ^= switched
        on = bool(subset & switched)
        for mask, counts in cells.items():
            if mask & switched:
                if on and not failing[mask]:
                    running = running - counts
                failing[mask] += 1 if on else -1
                if not on and not failing[mask]:
                    running = running + counts
        states[subset] = running
    return states


def report_orders(cells: Mapping[int, np.ndarray], names: str) -> Iterator[tuple]:
    """One row per order of the filters and step, as :func:`audit_filters` returns them."""
    states = survivors_by_subset(cells, len(names))
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, name, states[before | bit[name]], states[before] - states[before | bit[name]]))
            before |= bit[name]
    shares = dict.fromkeys(names, 0)
    for _, _, name, _, removed in steps:
        shares[name] += removed[0]
    for order, step, name, kept, removed in steps:
        fails = states[0][0] - states[bit[name]][0]
        alone = cells.get(bit[name], (0,))[0]
        yield order, step, kept[0], removed[0], fails - removed[0], alone, removed[1], removed[2], shares[name]


def audit_filters(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, str] = CONDITIONS,
                  part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per value of ``part_col`` (null as the empty string), order of
    the filters and step: documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what the filter
    removes summed over all orders.

    The filters are the ``conditions`` and, last, the copy filter, which
    drops a text that a smaller id also has. A null text counts as empty, so
    all null and empty texts are copies of one another. Rows repeated with
    their id are each counted and aren't copies of one another. Documents
    without labels are neither good nor toxic. No documents give no rows.
    """
    ship_package(docs.sparkSession)
    names = "".join(conditions) + COPY_FILTER

    def report(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cells = {mask: np.array(counts, "int64") for mask, *counts in group[["mask", *_COUNTS]].itertuples(index=False)}
        return pd.DataFrame([(key[0], *row) for row in report_orders(cells, names)],
                            columns=[field.split()[0] for field in _REPORT.split(", ")])

    return count_cells(docs, labels, conditions, part_col, id_col, text_col).groupBy("part").applyInPandas(report, _REPORT)
