"""Likelihood of texts under smoothed word frequencies, the yardstick for
other language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import settle
from folio.llm.hashing import word_hashes
from folio.workers import ship_package

# The end of a text, as a word hash.
_END = np.uint64(0)
# Words at least this frequent are looked up inside tasks: a million at most.
_FREQUENT = 1e-6


def _tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.append(own, _END) for own in word_hashes(batch["text"].to_pylist()))


def word_frequency_scores(docs: DataFrame) -> DataFrame:
    """For documents (doc_id, held_out, text): ``n_tokens`` (words, and one
    end), ``n_known`` (tokens that occur in the documents not held out),
    ``train_tokens`` (tokens of those documents, N) and ``base_score``, the
    sum over tokens of log10((c + 0.5) / (N + 0.5 (V + 1))), where c is a
    token's count and V the number of distinct tokens in those documents.

    A to Z are lower-cased. Counts of frequent words are broadcast; only the
    rare words of a document travel to meet their counts.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(np.concatenate([np.empty(0, np.uint64), *_tokens(batch)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = settle(docs.filter(~F.col("held_out")).select("text").mapInArrow(count, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("c")))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("word")).first()
    weight = total + 0.5 * (distinct + 1)
    frequent = counts.filter(F.col("c") >= _FREQUENT * total).toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy()[order], np.log10((frequent["c"].to_numpy()[order] + 0.5) / weight)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, scores = shared.value
        for batch in batches:
            rows = []
            for own in _tokens(batch):
                own, n = np.unique(own.view(np.int64), return_counts=True)
                at = np.searchsorted(words, own).clip(0, max(0, len(words) - 1))
                known = words[at] == own if len(words) else np.zeros(len(own), bool)
                rows.append((n.sum(), n[known].sum(), (scores[at[known]] * n[known]).sum(), own[~known], n[~known].astype(np.int32)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["doc_id", "held_out", "n_tokens", "met", "part", "words", "times"])

    looked = settle(docs.select("doc_id", "held_out", "text").mapInArrow(
        look_up, "doc_id long, held_out boolean, n_tokens long, met long, part double, words array<long>, times array<int>"))
    rare = (looked.select("doc_id", F.explode(F.arrays_zip("words", "times")).alias("token"))
            .select("doc_id", F.col("token.words").alias("word"), F.col("token.times").alias("n"))
            .join(counts.hint("merge"), "word", "left").groupBy("doc_id").agg(
                F.sum(F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("more"),
                F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / weight)).alias("rest")))
    return looked.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("met") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("part") + F.coalesce("rest", F.lit(0.0))).alias("base_score"))
