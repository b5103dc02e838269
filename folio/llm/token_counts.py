"""Token counts of documents, kept between runs by content.

Counts are stored under the digest of the text and of the tokenizer. A run
looks its documents up, encodes only texts that are not stored yet, each
distinct text once, and appends the new counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import filled, join_settled, settle
from folio.llm.tokens import count_ids, read_tokenizer, tokenizer_version
from folio.workers import ship_package

_STORED = "digest binary, n_tokens long, tokenizer string"


def _stored_counts(docs: DataFrame, store: str, version: str) -> DataFrame:
    """Counts stored for this tokenizer, one row per text even when two runs
    have stored the same text."""
    try:
        counts = docs.sparkSession.read.schema(_STORED).parquet(store)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        counts = docs.sparkSession.createDataFrame([], _STORED)
    return counts.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, store: str, by_word: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file and ``store`` the folder of
    stored counts, created when missing. A null text counts as empty: no
    bytes, no tokens. Repeated rows are returned as often as they occur.

    Texts stay where they are read: digests travel to find the first row of
    every distinct text, and only while the other rows are too many to
    broadcast do texts travel too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = read_tokenizer(tokenizer)
    version = tokenizer_version(definition)
    shared = spark.sparkContext.broadcast(definition)
    text = filled(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    digests = settle(rows.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))
    stored = _stored_counts(docs, store, version)

    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"))
    missing = firsts.join(stored, "digest", "left_anti")
    # The rows that need no encoding: later copies of a text, and stored texts.
    known = settle(digests.join(missing.withColumnRenamed("digest", "same"),
                                (F.col("digest") == F.col("same")) & F.col("id").eqNullSafe(F.col("first")), "left_anti")
                   .select("id", "digest").distinct())
    todo = join_settled(rows.select("id", "text", "digest"), known, ["id", "digest"], "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(count_ids(shared.value, batch["text"].to_pylist(), by_word), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["digest"], counts], names=["digest", "n_tokens"])

    (todo.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(store))
    return (digests.join(_stored_counts(docs, store, version), "digest")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens"))
