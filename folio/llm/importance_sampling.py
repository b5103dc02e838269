"""Drawing the documents that most resemble a collection of target texts.

Documents and target texts are described by hashed runs of one to three
words. A run's gain is the log ratio of its frequency in the target and in
the documents; a document's weight is the sum of its gains. Gumbel noise
added to the weights turns the highest scores into a weighted draw without
replacement (importance resampling).

Web text repeats many lines. A line break always separates words, so a
table's runs are those inside its lines, counted once per different line and
multiplied by how often it occurs, plus the few runs that cross line breaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import filled, settle
from folio.operators.ranking import with_global_position
from folio.workers import ship_package

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Letters, digits and all beyond ASCII make words. Line breaks stay, to part
# the lines; every other byte separates words.
_IN_WORDS = _CAPITALS.lower() + b"0123456789" + bytes(range(128, 256))
_PLAIN = bytes(b if b in _IN_WORDS + b"\n" else b + 32 if b in _CAPITALS else ord(" ") for b in range(256))


def plain_lines(text: str) -> list[bytes]:
    """The text's lines as UTF-8 with A to Z lower-cased and only spaces between words."""
    return text.encode("utf-8").translate(_PLAIN).split(b"\n")


def hash_runs(line: bytes) -> list[int]:
    """CRC-32 of every run of one to three words, words joined by a space."""
    words = line.split()
    later = [b" " + word for word in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, later, one))
    return one + two + list(map(crc32, later[1:], two))


def hash_crossing_runs(lines: list[bytes]) -> list[int]:
    """CRC-32 of the runs of two and three words that lie on more than one line."""
    runs = []
    before: list[bytes] = []
    for line in lines:
        head = line.split(None, 2)[:2]
        if head and before:
            pair = crc32(b" " + head[0], crc32(before[-1]))
            runs.append(pair)
            runs += [crc32(b" " + word, pair) for word in head[1:]]
            if len(before) == 2:
                runs.append(crc32(b" ".join([*before, head[0]])))
        before = (before + line.rsplit(None, 2)[-2:])[-2:]
    return runs


def count_buckets(texts: DataFrame, text_col: str = "text", buckets: int = 10_000) -> list[int]:
    """How many of the texts' runs fall into each bucket, over all rows.

    Equal lines meet after a partial aggregation, so a line that a third of
    the rows share is hashed once and moved a few times only.
    """
    ship_package(texts.sparkSession)
    text = filled(text_col)

    def tally(runs: Iterator[tuple[list[int], int]]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, "int64")
        for codes, times in runs:
            np.add.at(totals, np.array(codes, "int64") % buckets, times)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    def in_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tally((hash_runs(plain_lines(line.as_py())[0]), times.as_py())
                     for batch in batches for line, times in zip(batch["line"], batch["times"]))

    def across_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tally((hash_crossing_runs(plain_lines(text.as_py())), 1) for batch in batches for text in batch["text"])

    lines = texts.select(F.explode(F.split(text, "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    crossing = texts.select(text.alias("text")).filter(F.contains("text", F.lit("\n")))
    counted = (lines.mapInArrow(in_lines, "bucket long, n long")
               .unionByName(crossing.mapInArrow(across_lines, "bucket long, n long")))
    totals = [0] * buckets
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of target to source frequency per bucket,
    with one added to every count."""
    n, all_source, all_target = len(source), sum(source), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
            for s, t in zip(source, target)]


def weigh_documents(docs: DataFrame, gains: list[int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_words``, ``n_features`` (its runs, repeats
    counted) and ``weight``. A line that recurs within a batch is weighed once."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(np.array(gains, "int64"))

    def weigh(runs: list[int]) -> np.ndarray:
        return np.array([len(runs), shared.value[np.array(runs, "int64") % len(shared.value)].sum()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, np.ndarray] = {}
            rows = []
            for text in batch["text"]:
                lines = plain_lines(text.as_py())
                n_words, total = 0, weigh(hash_crossing_runs(lines))
                for line in lines:
                    if line not in known:
                        known[line] = np.array([len(line.split()), *weigh(hash_runs(line))])
                    n_words += known[line][0]
                    total = total + known[line][1:]
                rows.append((n_words, *total))
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, np.array(rows, "int64").reshape(-1, 3).T)],
                                             names=["id", "n_words", "n_features", "weight"])

    source = docs.select(F.col(id_col).alias("id"), filled(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                     buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score``
    and ``rank``, its place (from 1) among the ``percent`` of documents drawn
    from those with ``min_words`` words or more; null if not drawn.

    ``target`` holds the texts to resemble, in the column ``text_col``. Equal
    scores go to the smaller id. Null and empty texts have no runs, weigh 0
    and aren't drawn. Repeated rows are scored and drawn like any other. The
    noise depends on id and seed only, so a rerun draws the same documents.
    No documents give no rows; without target texts the rarest runs gain most.
    """
    gains = bucket_gains(count_buckets(docs, text_col, buckets), count_buckets(target, text_col, buckets))
    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digest, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = settle(weigh_documents(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.filter(long_enough).count() // 100
    ranked = with_global_position(scored, [F.when(long_enough, F.col("score")).desc_nulls_last(), F.col(id_col).asc()],
                                  "rank", "long")
    return ranked.select(id_col, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
