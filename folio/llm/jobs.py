"""Corpus jobs over a folder of tables: each takes the session and the
folder, runs one operator on a whole table and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import WORD_GAP, filled, read_documents
from folio.llm.decontamination import find_benchmark_items
from folio.llm.filter_audit import audit_filters
from folio.llm.importance_sampling import resample_towards
from folio.llm.jaccard_join import link_similar
from folio.llm.language_model import fit_partial_match, score_texts
from folio.llm.line_dedup import drop_boilerplate
from folio.llm.near_passages import find_near_passages
from folio.llm.packing import pack_documents
from folio.llm.personal_data import KINDS, find_personal_data, fit_mentions
from folio.llm.quality_classifier import NeighbourModel, fit_neighbours, labelled_documents, score_quality
from folio.llm.quality_rules import apply_rules
from folio.llm.repeated_strings import drop_repeated_strings
from folio.llm.token_counts import count_tokens
from folio.llm.word_frequencies import word_frequency_scores
from folio.session import state_path
from folio.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END = 2


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_share(parts: int) -> Column:
    """Stable part number, 0 to ``parts`` - 1, of a document by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def clean_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that over 3 % of their source's pages share."""
    return drop_boilerplate(read_documents(spark, tables_dir)).select("doc_id", "source", "text", "n_removed_lines")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into power-of-two sequences of at most 4096 tokens,
    with a checksum of each piece's ids."""
    pieces = pack_documents(read_documents(spark, tables_dir), tokenizer_path(PACKING_TOKENIZER), PACKING_END, by_word=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds 512 tokens.
    Counts are kept per folder of tables and reused when it is read again."""
    counts = count_tokens(read_documents(spark, tables_dir), tokenizer_path(COUNTING_TOKENIZER),
                          state_path(spark, "token_counts", tables_dir), by_word=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and the verdict of the quality rules."""
    return apply_rules(read_documents(spark, tables_dir))


def fit_quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> NeighbourModel:
    """The quality model, from at most 4000 labelled documents of the three
    quarters that are not held out."""
    labels = read_table(spark, tables_dir, "labels").filter(id_share(4) != 2)
    return fit_neighbours(labelled_documents(docs, labels, "quality", 4000))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = read_documents(spark, tables_dir)
    scored = score_quality(docs, fit_quality_model(spark, tables_dir, docs))
    return scored.select("doc_id", (id_share(4) == 2).alias("held_out"), "score", "predicted")


def find_leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents with at most 5 % of edits."""
    return find_benchmark_items(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under the byte model and under a smoothed
    word-frequency model, both learned from the documents not held out.

    Both models see the same text: words with A to Z lower-cased, one space
    between them, and the end.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", (id_share(5) == 1).alias("held_out"), filled("text").alias("text"))
    scored = score_texts(docs.withColumn("text", F.trim(F.regexp_replace("text", WORD_GAP, " "))),
                         fit_partial_match(docs.filter(~F.col("held_out")).withColumn(
                             "text", F.trim(F.regexp_replace("text", WORD_GAP, " "))), order=6))
    return word_frequency_scores(docs).join(scored, "doc_id")


def drop_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 100-byte strings that occurred
    before, as sizes and a checksum."""
    return drop_repeated_strings(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def link_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 on three-word shingles."""
    return link_similar(read_documents(spark, tables_dir), words=3, percent=90)


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat an earlier document's."""
    return find_near_passages(read_documents(spark, tables_dir))


def audit_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    return audit_filters(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents weighed by likeness to the benchmark texts, and the rank
    of the 5 % drawn by weight."""
    return resample_towards(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def locate_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: strict matches per kind with a
    checksum of their places, and the places of all finds."""
    docs = read_documents(spark, tables_dir)
    found = find_personal_data(docs, fit_mentions(docs))
    certain = F.filter("spans", lambda s: s["certain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, KINDS), F.sha2(places(certain).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
