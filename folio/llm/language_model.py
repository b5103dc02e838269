"""Text likelihood by prediction by partial matching (PPM).

The trie of byte contexts is counted over the training documents. A byte is
predicted from the longest known context; if it never followed there, the
model escapes to the next shorter context and leaves out the bytes already
ruled out (symbol exclusion). The negative logarithm is the text's code
length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import filled, settle
from folio.workers import ship_package

# Bytes that UTF-8 never uses mark the start and the end of a text.
START, END = 0xFE, 0xFF
_SYMBOLS = 257
# Bytes handled at a time inside a task.
_CHUNK = 1 << 18
# Bytes of text for each block of documents and each part of the trie.
_BLOCK = 1 << 23
# Spreads neighbouring contexts over the parts.
_SPREAD = 2654435761


def _grams(texts: Iterable[str], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of (row number, packed bytes): every byte and every end of each
    text together with the ``order`` bytes before it."""
    head = bytes([START]) * order
    rows, parts, size = [], [], 0

    def packed() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
        grams = codes[order:].copy()
        for back in range(1, order + 1):
            grams |= codes[order - back:len(codes) - back] << np.uint64(8 * back)
        lengths = np.array([len(part) for part in parts])
        predicted = np.ones(len(codes), bool)
        predicted[((np.cumsum(lengths) - lengths)[:, None] + np.arange(order)).ravel()] = False
        return np.repeat(np.array(rows), lengths)[predicted], grams[predicted[order:]]

    for row, text in enumerate(texts):
        data = head + text.encode("utf-8").lower() + bytes([END])
        for begin in range(0, len(data) - order, _CHUNK):
            parts.append(data[begin:begin + _CHUNK + order])
            rows.append(row)
            size += len(parts[-1])
            if size >= _CHUNK:
                yield packed()
                rows, parts, size = [], [], 0
    if parts:
        yield packed()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class _Table:
    """Unsigned 64-bit keys to numbers, looked up for whole arrays at once
    by open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys) + 1).bit_length())
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1))
        self.values = np.zeros((1 << self.bits, *values.shape[1:]), np.float32)
        left, at = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.keys[at] == np.uint64(2**64 - 1)
            slot, first = np.unique(at[free], return_index=True)
            placed = left[free][first]
            self.keys[slot], self.values[slot] = keys[placed], values[placed]
            waiting = ~np.isin(left, placed)
            left, at = left[waiting], (at[waiting] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1."""
        at = self._slots(keys)
        held = self.keys[at]
        found = np.where(held == keys, at, -1)
        left = np.flatnonzero((held != keys) & (held != np.uint64(2**64 - 1)))
        while len(left):
            at[left] = (at[left] + 1) & ((1 << self.bits) - 1)
            held = self.keys[at[left]]
            found[left[held == keys[left]]] = at[left[held == keys[left]]]
            left = left[(held != keys[left]) & (held != np.uint64(2**64 - 1))]
        return found


@dataclass
class PartialMatchModel:
    """``follows[j]``: log10 count of each byte after a context of j bytes.
    ``contexts[j]``: per context, log10 of its weight when entered directly,
    of the escape from there, of the next shorter context's weight without
    the bytes seen here, and of the escape from that one."""

    order: int
    follows: list[_Table]
    contexts: list[_Table]
    unseen: float

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the bytes before."""
        total = np.zeros(len(grams), np.float64)
        left, entered = np.arange(len(grams)), np.zeros(len(grams), bool)
        weight = np.zeros(len(grams), np.float32)
        escape = np.zeros(len(grams), np.float32)
        for j in range(self.order, -1, -1):
            keys = grams[left] & np.uint64(2 ** (8 * (j + 1)) - 1)
            context = self.contexts[j].find(keys >> np.uint64(8))
            known = context >= 0
            direct = known & ~entered
            own = self.contexts[j].values[context]
            weight, escape = np.where(direct, own[:, 0], weight), np.where(direct, own[:, 1], escape)
            byte = np.where(known, self.follows[j].find(keys), -1)
            hit = byte >= 0
            total[left[hit]] += self.follows[j].values[byte[hit]] - weight[hit]
            total[left[~hit & known]] += escape[~hit & known]
            left, entered = left[~hit], (entered | known)[~hit]
            weight, escape = own[~hit, 2], own[~hit, 3]
        total[left] += self.unseen
        return total


def _build(grams: list[tuple[np.ndarray, np.ndarray]], totals: list[tuple[np.ndarray, np.ndarray]]) -> PartialMatchModel:
    """Weights and escapes of every context. ``grams[j]`` holds the sorted
    grams of j + 1 bytes with their counts, ``totals[j]`` the contexts of j
    bytes with theirs; what rare grams add up to is part of the escape."""
    follows, contexts, shorter = [], [], None
    for j, ((keys, counts), (named, seen)) in enumerate(zip(grams, totals)):
        above, first = np.unique(keys >> np.uint64(8), return_index=True)
        kept = np.add.reduceat(counts, first).astype(np.float64)
        kinds = np.diff(np.append(first, len(keys))).astype(np.float64)
        leave = kinds + seen[np.searchsorted(named, above)] - kept
        values = np.zeros((len(above), 4))
        values[:, 0], values[:, 1] = np.log10(kept + leave), np.log10(leave / (kept + leave))
        if shorter:
            # After escaping from here, the bytes seen here are ruled out.
            known, known_counts, parents, parent_kept, parent_leave = shorter
            suffix = np.searchsorted(known, keys & np.uint64(2 ** (8 * j) - 1))
            ruled_out = np.add.reduceat(known_counts[suffix], first)
            parent = np.searchsorted(parents, above & np.uint64(2 ** (8 * (j - 1)) - 1))
            go_on = np.maximum(parent_leave[parent] - kinds, 1)
            rest = parent_kept[parent] - ruled_out + go_on
            values[:, 2], values[:, 3] = np.log10(rest), np.log10(go_on / rest)
        follows.append(_Table(keys, np.log10(counts)))
        contexts.append(_Table(above, values))
        shorter = keys, counts, above, kept, leave
    return PartialMatchModel(len(grams) - 1, follows, contexts, -float(np.log10(max(1, _SYMBOLS - len(grams[0][0])))))


def _distinct(texts: list[str], order: int) -> np.ndarray:
    met, size = [np.empty(0, np.uint64)], 0
    for _, grams in _grams(texts, order):
        met.append(np.unique(grams))
        size += len(met[-1])
        if size > len(met[0]) + 4_000_000:
            met, size = [np.unique(np.concatenate(met))], 0
    return np.unique(np.concatenate(met))


@dataclass
class PartialMatchTrie:
    """The counted trie as a table of grams (``gram``, ``n``, ``part``).

    All that a prediction looks up in contexts of ``near`` bytes or more lies
    in one part, found by the last ``near`` bytes of the context. ``levels``
    and ``totals`` are the grams and contexts shorter than that, whose number
    is bounded by the alphabet and not by the corpus.
    """

    order: int
    least: int
    near: int
    parts: int
    grams: DataFrame
    levels: list[tuple[np.ndarray, np.ndarray]]
    totals: list[tuple[np.ndarray, np.ndarray]]

    def wanted(self, grams: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Each part with the grams to look up there."""
        near = (grams >> np.uint64(8)) & np.uint64(2 ** (8 * self.near) - 1)
        part = ((near * np.uint64(_SPREAD)) >> np.uint64(24)) % np.uint64(self.parts)
        order = np.argsort(part, kind="stable")
        numbers, first = np.unique(part[order], return_index=True)
        for number, own in zip(numbers.tolist(), np.split(grams[order], first[1:])):
            yield number, own.tobytes()

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """``block``, ``grams`` and their ``scores`` (log10 probabilities as
        packed floats) for rows of ``block``, ``part`` and ``grams``."""
        order, least, near = self.order, self.least, self.near
        shared = wanted.sparkSession.sparkContext.broadcast((self.levels, self.totals))

        def predict(trie: pa.Table, asked: pa.Table) -> pa.Table:
            scores = []
            if asked.num_rows:
                keys, counts = trie["gram"].to_numpy().astype(np.uint64), trie["n"].to_numpy()
                levels, totals = (list(x) for x in shared.value)
                for j in range(near, order + 1):
                    part, n = _summed(keys & np.uint64(2 ** (8 * (j + 1)) - 1), counts)
                    if len(levels) < j or not (n >= least).any():
                        break
                    levels.append((part[n >= least], n[n >= least]))
                    totals.append(_summed((keys >> np.uint64(8)) & np.uint64(2 ** (8 * j) - 1), counts))
                model = _build(levels, totals)
                scores = [model.log10(np.frombuffer(g, np.uint64)).astype(np.float32).tobytes() for g in asked["grams"].to_pylist()]
            return pa.table({"block": asked["block"], "grams": asked["grams"], "scores": pa.array(scores, pa.binary())})

        return (self.grams.groupBy("part").cogroup(wanted.groupBy("part"))
                .applyInArrow(predict, "block long, grams binary, scores binary"))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the bytes before."""
        rows = [(0, part, bytearray(own)) for part, own in self.wanted(np.unique(grams))]
        found = self.look_up(self.grams.sparkSession.createDataFrame(rows, "block long, part long, grams binary")).collect()
        keys, scores = _joined([r["grams"] for r in found], [r["scores"] for r in found])
        return scores[np.searchsorted(keys, grams)]


def _joined(grams: list[bytes], scores: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    keys, values = np.frombuffer(b"".join(grams), np.uint64), np.frombuffer(b"".join(scores), np.float32)
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float64)


def fit_partial_match(docs: DataFrame, order: int = 4, least: int = 3, text_col: str = "text") -> PartialMatchTrie:
    """Count the trie over all texts of ``docs`` (null as empty), lower-casing
    A to Z. ``order`` (1 to 6) is the number of bytes a context holds.

    A gram of two bytes or more is kept if it occurs ``least`` times, whatever
    the size of the corpus. Counts are combined in every task before the
    shuffle; the trie stays a table.
    """
    if not 1 <= order <= 6:
        raise ValueError(f"order must be 1 to 6, not {order}")
    ship_package(docs.sparkSession)
    near = min(3, order)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, met = np.empty(0, np.uint64), np.empty(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _summed(np.concatenate([keys, *(k for k, _ in met)]), np.concatenate([counts, *(c for _, c in met)]))

        for batch in batches:
            for _, grams in _grams(batch["text"].to_pylist(), order):
                met.append(np.unique(grams, return_counts=True))
                if sum(len(k) for k, _ in met) > len(keys) + 1_000_000:
                    keys, counts = merged()
                    met = []
        keys, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["gram", "n"])

    grams = settle(docs.select(filled(text_col).alias("text")).mapInArrow(count, "gram long, n long")
                   .groupBy("gram").agg(F.sum("n").alias("n")))
    total = grams.agg(F.sum("n")).first()[0]
    if not total:
        # Nothing to learn from: all that is known is that texts end.
        end, one = np.array([END], np.uint64), np.array([1])
        return PartialMatchTrie(order, least, near, 1, grams.withColumn("part", F.lit(0).cast("long")),
                                [(end, one)], [(np.zeros(1, np.uint64), one)])

    def frequent(shift: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        part = F.shiftright("gram", shift).bitwiseAND(F.lit(2 ** (8 * size) - 1))
        rows = (grams.groupBy(part.alias("part")).agg(F.sum("n").alias("n"))
                .filter(F.col("n") >= (least if size > 1 else 1)).toArrow())
        return _summed(rows["part"].to_numpy().astype(np.uint64), rows["n"].to_numpy())

    levels = [level for j in range(near) if len((level := frequent(0, j + 1))[0])]
    parts = total // _BLOCK + 1
    context = F.shiftright("gram", 8).bitwiseAND(F.lit(2 ** (8 * near) - 1))
    part = F.shiftright(context * F.lit(_SPREAD), 24) % F.lit(parts)
    return PartialMatchTrie(order, least, near, parts, grams.withColumn("part", part), levels,
                            [frequent(8, j) for j in range(len(levels))])


def score_texts(docs: DataFrame, model: PartialMatchTrie, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the log10 probability of
    the whole text with A to Z lower-cased, its end included. The code length
    in bits is -score / log10(2).

    Documents are dealt into blocks of a few megabytes. The different grams of
    each block are looked up in the trie's parts and sent back to the block.
    Null and empty texts are scored as an immediate end. Repeated rows score
    alike; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), filled(text_col).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    source = source.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // _BLOCK + 1)))
    order, deal = model.order, replace(model, grams=None, levels=[], totals=[]).wanted

    def ask(block: pa.Table) -> pa.Table:
        rows = list(deal(_distinct(block["text"].to_pylist(), order)))
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(rows), pa.int64()),
                         "part": pa.array([part for part, _ in rows], pa.int64()), "grams": pa.array([g for _, g in rows], pa.binary())})

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        keys, values = _joined(found["grams"].to_pylist(), found["scores"].to_pylist())
        scores = np.zeros(block.num_rows)
        for owners, grams in _grams(block["text"].to_pylist(), order):
            scores += np.bincount(owners, values[np.searchsorted(keys, grams)], len(scores))
        return pa.table({"id": block["id"], "score": pa.array(scores)})

    wanted = source.groupBy("block").applyInArrow(ask, "block long, part long, grams binary")
    found = settle(model.look_up(wanted))
    return (source.groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double")
            .select(F.col("id").alias(id_col), "score"))
