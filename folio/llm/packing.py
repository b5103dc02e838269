"""Packing documents into power-of-two training sequences.

A document of n tokens is cut along the binary digits of n: full-length
pieces first, then one piece for every remaining power of two. Each piece is
a training sequence of its own, so no sequence crosses documents and none
needs padding; pieces of equal length share a bucket, from which batches of
equal shape are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import filled
from folio.llm.tokens import pack_ids, read_tokenizer
from folio.workers import ship_package


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full-length pieces and falling powers of two below them."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096, by_word: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the document id, ``start`` and ``length`` of the
    piece within the document's ids, ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit numbers), its ``sequence_id``, its ``offset`` there
    (always 0) and its ``bucket``, the length's power of two.

    ``tokenizer`` is the path of a tokenizer file; ``end_id`` closes every
    document. A null or empty text becomes the single piece holding
    ``end_id``. Repeated rows are packed once each; a null id stays null.
    ``longest`` must be a power of two. Rows are cut where they are read,
    without a shuffle.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("at", "start", "length", "doc_tokens", "ids")}
            for at, packed in enumerate(pack_ids(definition.value, batch["text"].to_pylist(), by_word)):
                packed += end
                start, n = 0, len(packed) // 4
                for length in piece_lengths(n, longest):
                    for name, value in zip(rows, (at, start, length, n, packed[4 * start:4 * (start + length)])):
                        rows[name].append(value)
                    start += length
            at = pa.array(rows.pop("at"), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(at), *(pa.array(rows[c], pa.int64()) for c in ("start", "length", "doc_tokens")),
                 pa.array(rows["ids"], pa.binary())],
                names=["id", "start", "length", "doc_tokens", "ids"])

    source = docs.select(F.col(id_col).alias("id"), filled(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary"
    return source.mapInArrow(cut, schema).select(
        F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.round(F.log2("length")).cast("int").alias("bucket"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces as Parquet with one folder per bucket, so that a
    loader reads sequences of one length."""
    pieces.write.partitionBy("bucket").parquet(path)
