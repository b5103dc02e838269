"""Text vectorisation: hashed TF-IDF over cleaned text, and vocabulary
TF-IDF (smoothed idf, L2-normalised) over raw text.

Every transformation is an MLlib stage (``SQLTransformer`` for plain
expressions), so a fitted vectoriser is a ``PipelineModel`` that scores
rows independently, with no shuffle, and saves with Spark ML persistence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    CountVectorizerModel,
    ElementwiseProduct,
    NGram,
    Normalizer,
    SQLTransformer,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators.parallelism import spread
from folio.operators.stop_words import ENGLISH_STOP_WORDS_318, spark_english_stop_words

NUM_HASH_BUCKETS = 10_000
# Word tokens: runs of two or more Unicode letters, digits or underscores.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Vocabularies are collected to the driver to build the model, so their
# size is bounded by this many terms.
MAX_VOCABULARY = 1_000_000
# Different terms whose counts a task holds.
_TERMS_HELD = 1_000_000


# Hashed features -----------------------------------------------------------

def hashed_token_stages(text_col: str = "clean_text", stop_words: list[str] | None = None) -> list[Transformer]:
    """Lower-case and split at each white-space character, then drop stop
    words (case-insensitive; '' is kept)."""
    return [
        Tokenizer(inputCol=text_col, outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filtered_words",
                         stopWords=stop_words or spark_english_stop_words(), caseSensitive=False),
    ]


def hashed_tfidf_pipeline(text_col: str = "clean_text", buckets: int = NUM_HASH_BUCKETS) -> Pipeline:
    """Tokenise, remove stop words, count into ``buckets`` with 32-bit
    MurmurHash3 (seed 42) and weight by ln((n+1)/(df+1))."""
    return Pipeline(stages=hashed_token_stages(text_col) + [
        HashingTF(inputCol="filtered_words", outputCol="tf_features", numFeatures=buckets),
        IDF(inputCol="tf_features", outputCol="tfidf_features"),
    ])


# Vocabulary features --------------------------------------------------------

@dataclass(frozen=True)
class VocabularyPreset:
    """How terms are formed and which are kept."""

    ngrams: int = 2
    min_df: int = 2
    max_features: int = 5000


RATING_PRESET = VocabularyPreset(ngrams=2, min_df=2, max_features=5000)
SENTIMENT_PRESET = VocabularyPreset(ngrams=1, min_df=1, max_features=5000)
FALLBACK_PRESET = VocabularyPreset(ngrams=1, min_df=1, max_features=1000)


def word_token_stages(text_col: str = "reviewText", ngrams: int = 2,
                      stop_words: list[str] | None = None) -> list[Transformer]:
    """Raw text -> ``terms``: lower-cased word tokens minus stop words, plus
    bigrams of the remaining tokens when ``ngrams`` is 2."""
    stop = stop_words or ENGLISH_STOP_WORDS_318
    stages: list[Transformer] = [
        SQLTransformer(statement=(
            "SELECT *, regexp_extract_all(lower(coalesce(`{c}`, '')), '{p}', 0) AS raw_tokens FROM __THIS__"
        ).format(c=text_col, p=WORD_TOKEN_PATTERN.replace("\\", "\\\\"))),
        StopWordsRemover(inputCol="raw_tokens", outputCol="tokens", stopWords=stop, caseSensitive=True),
    ]
    if ngrams >= 2:
        stages += [
            NGram(n=2, inputCol="tokens", outputCol="bigrams"),
            SQLTransformer(statement="SELECT *, concat(tokens, bigrams) AS terms FROM __THIS__"),
        ]
    else:
        stages.append(SQLTransformer(statement="SELECT *, tokens AS terms FROM __THIS__"))
    return stages


def word_terms(df: DataFrame, text_col: str = "reviewText", ngrams: int = 2,
               stop_words: list[str] | None = None) -> DataFrame:
    """Add ``raw_tokens``, ``tokens`` and ``terms`` columns."""
    return PipelineModel(stages=word_token_stages(text_col, ngrams, stop_words)).transform(df)


def _counted_terms(terms_col: str, by: Sequence[str]):
    """Counts the terms of Arrow batches: one row per term and ``by`` values
    for all that a task reads, or several if it meets very many terms."""
    keys = [*by, "term"]

    def count(batch: pa.RecordBatch) -> pa.Table:
        terms = batch[terms_col]
        found = terms.flatten().dictionary_encode(null_encoding="encode")
        group = np.zeros(len(terms), np.int64)
        for column in by:
            values = batch[column].dictionary_encode(null_encoding="encode")
            group = group * len(values.dictionary) + values.indices.to_numpy()
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        row = np.repeat(np.arange(len(terms)), terms.value_lengths().fill_null(0).to_numpy())
        # Sorted by group, term and row, equal terms of a row are neighbours.
        places = np.sort((group[row] * len(found.dictionary) + found.indices.to_numpy()) * len(terms) + row)
        cells = places // max(1, len(terms))
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        new = np.append(0, np.cumsum(np.diff(places, prepend=-1) != 0))
        ends = np.append(starts[1:], len(places))[:len(starts)]
        group, term = np.divmod(cells[starts], max(1, len(found.dictionary)))
        return pa.table([*(batch[column].take(pa.array(first[group])) for column in by), found.dictionary.take(pa.array(term)),
                         pa.array(new[ends] - new[starts]), pa.array(ends - starts)], names=[*keys, "d", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: list[pa.Table] = []
        for batch in batches:
            counted.append(count(batch))
            if sum(part.num_rows for part in counted) > 2 * _TERMS_HELD:
                counted = [_added(counted)]
                if counted[0].num_rows > _TERMS_HELD:
                    yield from counted.pop().to_batches()
        if counted:
            yield from _added(counted).to_batches()

    def _added(parts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([("d", "sum"), ("n", "sum")])
        return sums.select([*keys, "d_sum", "n_sum"]).rename_columns([*keys, "d", "n"])

    return run


def term_statistics(docs: DataFrame, terms_col: str = "terms", by: Sequence[str] = ()) -> DataFrame:
    """``doc_freq`` and ``total_count`` per term, and per value of the ``by``
    columns if given, in one pass.

    Tasks add up the terms they read before anything is shuffled, so what is
    shuffled grows with the different terms, not with the text.
    """
    schema = T.StructType([*(docs.schema[column] for column in by), T.StructField("term", T.StringType()),
                           T.StructField("d", T.LongType()), T.StructField("n", T.LongType())])
    return (docs.select(*by, terms_col).mapInArrow(_counted_terms(terms_col, by), schema)
            .groupBy(*by, "term").agg(F.sum("d").alias("doc_freq"), F.sum("n").alias("total_count")))


def fit_vocabulary(docs: DataFrame, min_df: int, max_features: int, terms_col: str = "terms") -> DataFrame:
    """Terms in at least ``min_df`` documents; of those the ``max_features``
    with the largest total count (ties by term), indexed alphabetically.

    Returns ``term, term_index, doc_freq, total_count``.
    """
    if max_features > MAX_VOCABULARY:
        raise ValueError(f"max_features above {MAX_VOCABULARY}")
    return choose_terms(term_statistics(docs, terms_col), min_df, max_features)


def choose_terms(stats: DataFrame, min_df: int, max_features: int) -> DataFrame:
    """The vocabulary for already counted terms; see :func:`fit_vocabulary`."""
    kept = stats.filter(F.col("doc_freq") >= min_df).orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(max_features)
    return kept.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        "doc_freq", "total_count",
    )


@dataclass
class FittedVocabulary:
    """A frozen vocabulary with document frequencies and document count."""

    terms: list[str]
    doc_freq: list[int]
    n_docs: int

    @property
    def idf(self) -> list[float]:
        """Smoothed idf: ln((1 + n) / (1 + df)) + 1."""
        return [math.log((1.0 + self.n_docs) / (1.0 + d)) + 1.0 for d in self.doc_freq]


def collect_vocabulary(vocab: DataFrame, n_docs: int) -> FittedVocabulary:
    """Bring a fitted vocabulary (at most ``MAX_VOCABULARY`` rows) to the driver."""
    rows = vocab.orderBy("term_index").select("term", "doc_freq").collect()
    return FittedVocabulary([r.term for r in rows], [int(r.doc_freq) for r in rows], n_docs)


def tfidf_stages(vocab: FittedVocabulary, terms_col: str = "terms",
                 output_col: str = "features") -> list[Transformer]:
    """Count vocabulary terms, multiply by idf, divide by the row's L2 norm.
    Terms outside the vocabulary are ignored; a row with none stays zero."""
    size = max(len(vocab.terms), 1)
    idf = vocab.idf if vocab.terms else [0.0]
    terms = vocab.terms if vocab.terms else ["\u0000"]
    return [
        CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="term_counts"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf[:size]), inputCol="term_counts", outputCol="raw_tfidf"),
        Normalizer(p=2.0, inputCol="raw_tfidf", outputCol=output_col),
    ]


def tfidf_vectoriser(vocab: FittedVocabulary, text_col: str = "reviewText", ngrams: int = 2,
                     stop_words: list[str] | None = None) -> PipelineModel:
    """Text -> L2-normalised TF-IDF ``features`` as one reusable model."""
    return PipelineModel(stages=word_token_stages(text_col, ngrams, stop_words) + tfidf_stages(vocab))


def fit_tfidf(docs: DataFrame, preset: VocabularyPreset = RATING_PRESET, text_col: str = "reviewText",
              stop_words: list[str] | None = None) -> tuple[PipelineModel, DataFrame, FittedVocabulary]:
    """Fit vocabulary and idf on ``docs`` (each row a document, repeats
    counted). Returns the vectoriser, the vocabulary table and its frozen
    form."""
    with_terms = word_terms(spread(docs.select(text_col)), text_col, preset.ngrams, stop_words)
    vocab_df = fit_vocabulary(with_terms, preset.min_df, preset.max_features)
    vocab = collect_vocabulary(vocab_df, docs.count())
    return tfidf_vectoriser(vocab, text_col, preset.ngrams, stop_words), vocab_df, vocab


# Vectors as arrays of (index, value) ------------------------------------------

def _entries_type(index_name: str, value_name: str) -> T.ArrayType:
    return T.ArrayType(T.StructType([
        T.StructField(index_name, T.IntegerType()),
        T.StructField(value_name, T.DoubleType()),
    ]))


def _entries_batches(vector_col: str, keep: list[str], index_name: str, value_name: str, out_col: str):
    import pyarrow.compute as pc

    entry_type = pa.struct([pa.field(index_name, pa.int32()), pa.field(value_name, pa.float64())])

    def convert(batches):
        for batch in batches:
            vec = batch.column(vector_col)
            kinds = vec.field("type")
            if vec.null_count == 0 and pc.all(pc.equal(kinds, 0)).as_py() is not False:
                # All sparse: rebuild the lists from the flattened children.
                idx = vec.field("indices")
                val = vec.field("values")
                lengths = pc.fill_null(pc.list_value_length(idx), 0)
                offsets = pa.concat_arrays([pa.array([0], pa.int32()),
                                            pc.cumulative_sum(lengths).cast(pa.int32())])
                entries = pa.StructArray.from_arrays(
                    [idx.flatten().cast(pa.int32()), val.flatten().cast(pa.float64())],
                    fields=list(entry_type))
                out = pa.ListArray.from_arrays(offsets, entries)
            else:
                rows = []
                for v in vec.to_pylist():
                    if v is None:
                        rows.append(None)
                    elif v["type"] == 0:
                        rows.append([{index_name: i, value_name: x} for i, x in zip(v["indices"], v["values"])])
                    else:
                        rows.append([{index_name: i, value_name: x} for i, x in enumerate(v["values"]) if x != 0.0])
                out = pa.array(rows, pa.list_(entry_type))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [out], keep + [out_col])

    return convert


def with_vector_entries(df: DataFrame, vector_col: str, out_col: str, index_name: str, value_name: str,
                        keep: list[str]) -> DataFrame:
    """``keep`` columns plus the vector as ``array<struct<index, value>>``
    sorted by index. Sparse entries are kept as stored (explicit zeros
    included); dense vectors list their non-zero entries. Built with Arrow
    compute on whole batches, not per row."""
    schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField(out_col, _entries_type(index_name, value_name))])
    return df.select(*keep, vector_col).mapInArrow(
        _entries_batches(vector_col, keep, index_name, value_name, out_col), schema)
