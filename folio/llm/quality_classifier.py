"""Quality scores from the most similar labelled documents.

A bounded sample of labelled documents is turned into character statistics,
reduced to latent vectors by truncated singular value decomposition, and
broadcast. Every document is projected the same way, compared with all
labelled vectors block by block, and scored by its neighbours' labels
weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import filled, lean, release_memory
from folio.workers import ship_package

# Hashed byte triples describe the wording, pairs of character kinds the form.
WORDING = 2048
_KINDS = 40
SIZE = WORDING + _KINDS * _KINDS


def _character_kinds() -> np.ndarray:
    """Kind of each byte: lower-case letters and bytes of other scripts 0,
    capitals 1, digits 2, line ends 3, other white space and control
    characters 4, then every punctuation mark its own kind."""
    kinds = np.zeros(256, np.int64)
    kinds[:33], kinds[10], kinds[127] = 4, 3, 4
    kinds[48:58], kinds[65:91] = 2, 1
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[marks] = np.arange(5, 5 + len(marks))
    return kinds


_KIND_OF = _character_kinds()


def text_statistics(texts: Iterable[str]) -> np.ndarray:
    """One row per text: square roots of its hashed byte triples and of its
    pairs of character kinds, each part scaled to length one."""
    rows = []
    for text in texts:
        codes = np.frombuffer(text.encode("utf-8"), np.uint8)
        wide, kinds = codes.astype(np.uint32), _KIND_OF[codes]
        triples = (wide[:-2] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA6B + wide[2:] * 0xC2B2AE35) >> np.uint32(21)
        parts = (np.bincount(triples, minlength=WORDING), np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS))
        rows.append(np.concatenate([np.sqrt(p / max(1, p.sum())) for p in parts]).astype(np.float32))
    return np.array(rows, np.float32).reshape(-1, SIZE)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Projection to latent space, labelled vectors there and their labels."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, statistics: np.ndarray) -> np.ndarray:
        return _unit((statistics - self.centre) @ self.projection)

    def scores(self, texts: Iterable[str], block: int = 256) -> Iterator[float]:
        """Share of label 1 among the nearest vectors, weighted by similarity."""
        texts = list(texts)
        k = min(self.neighbours, len(self.labels))
        if not k:
            yield from [1.0] * len(texts)
            return
        for start in range(0, len(texts), block):
            near = self.latent(text_statistics(texts[start:start + block])) @ self.vectors.T
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6)
            yield from ((weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1)).tolist()


def fit_neighbours(labelled: DataFrame, dimensions: int = 48, neighbours: int = 15,
                   text_col: str = "text", label_col: str = "label") -> NeighbourModel:
    """Fit on a bounded sample of labelled documents, as
    :func:`labelled_documents` picks it (label 0 or 1; rows without a label
    are ignored). Only their statistics reach the driver. Without any, there
    is nothing to hold against a document, and all score 1."""
    ship_package(labelled.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in text_statistics(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], names=["label", "row"])

    rows = (labelled.filter(F.col(label_col).isNotNull())
            .select(F.col(label_col).cast("double").alias("label"), filled(text_col).alias("text"))
            .mapInArrow(lean(measure), "label double, row binary").collect())
    if not rows:
        none = np.zeros((SIZE, 0), np.float32)
        return NeighbourModel(np.zeros(SIZE, np.float32), none, np.zeros((0, 0)), np.zeros(0), neighbours)
    labels = np.array([row["label"] for row in rows])
    seen = np.array([np.frombuffer(row["row"], np.float32) for row in rows])
    del rows
    centre = seen.mean(axis=0)
    seen -= centre
    # Subspace iteration towards the leading right singular vectors.
    basis = np.random.default_rng(0).standard_normal((SIZE, dimensions)).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(seen.T @ (seen @ basis))[0]
    vectors = _unit(seen @ basis)
    del seen
    release_memory()
    return NeighbourModel(centre, basis, vectors, labels, neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel, threshold: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1, higher: label 1
    likelier) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored like any text without characters.
    Equal texts get equal scores; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(shared.value.scores(batch["text"].to_pylist()), pa.float64())], names=["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), filled(text_col).alias("text"))
    return (source.mapInArrow(lean(score), f"id {source.schema['id'].dataType.simpleString()}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def labelled_documents(docs: DataFrame, labels: DataFrame, label_col: str, sample_rows: int,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and labels of ``sample_rows`` labelled documents, picked by a
    hash of the id, so that the same ones are picked wherever rows lie."""
    picked = (labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    return docs.select(id_col, text_col).join(F.broadcast(picked), id_col).select("label", F.col(text_col).alias("text"))
