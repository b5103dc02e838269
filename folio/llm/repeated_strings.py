"""Removing byte strings that occurred before, anywhere in the corpus.

Suffixes are ranked by growing prefixes and leave the ranking as soon as they
are unique, as in prefix doubling with discarding. Ranking every byte position
would move many times the corpus through each sort, so the ranking starts
from sampled positions: in every string of the wanted length the 32-byte
substring with the least hash is its anchor. Equal strings have equal anchors,
so a string can only occur twice if its anchor does.

1. Rank anchors by their 32 bytes; unique ones leave (nearly all do).
2. Rank the rest together with all text that shares the anchor. Where that
   agrees, every string around the later anchor has occurred before.
3. Where it differs, at the edges of repeated text, rank what 16 neighbouring
   strings share, and where that has occurred elsewhere, the single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import filled, join_settled, lean, release_memory, settle
from folio.llm.hashing import CHUNK, Buffer
from folio.workers import ship_package

_GRAM = 32
# Neighbouring strings ranked as one before they are ranked alone.
_STEP = 16
# Documents whose strings are hashed together.
_DOCS = 500
_PLACE = np.uint64(2 * CHUNK - 1)


def _segments(texts: list[str], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of about ``CHUNK`` bytes with, per part, its text's number,
    its place in the text and its place in the buffer. Longer texts are cut
    so that every string of ``length`` bytes lies whole in exactly one part."""
    parts, rows, places, size = [], [], [], 0
    for row, text in enumerate(texts):
        data = text.encode("utf-8")
        for begin in range(0, len(data) - length + 1, CHUNK // 2):
            part = data[begin:begin + CHUNK // 2 + length - 1]
            parts.append(part)
            rows.append(row)
            places.append(begin)
            size += len(part)
            if size >= CHUNK:
                yield b"".join(parts), np.array(rows), np.array(places), np.cumsum([0, *map(len, parts)])
                parts, rows, places, size = [], [], [], 0
    if parts:
        yield b"".join(parts), np.array(rows), np.array(places), np.cumsum([0, *map(len, parts)])


def anchors(texts: list[str], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per anchor: the text's number, the first string that has this anchor,
    how many strings in a row have it, how far the anchor lies behind the first
    string's start, the anchor's hash and the hash of all text these strings
    cover."""
    width = length - _GRAM + 1
    for data, rows, places, bounds in _segments(texts, length):
        buffer = Buffer(data)
        grams = buffer.grams(_GRAM)
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        chosen = (least & _PLACE).astype(np.int64)
        part = np.repeat(np.arange(len(rows)), np.diff(bounds))[:len(chosen)]
        inside = np.arange(len(chosen)) + length <= bounds[part + 1]
        starts = np.flatnonzero(inside)
        new = np.ones(len(starts), bool)
        new[1:] = (chosen[starts[1:]] != chosen[starts[:-1]]) | (part[starts[1:]] != part[starts[:-1]])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(starts)))
        begin = starts[first]
        around = buffer.hashes(begin, begin + count + length - 1) + ((chosen[begin] - begin) * 4096 + count).astype(np.uint64)
        owner = part[begin]
        yield rows[owner], begin - bounds[owner] + places[owner], count, chosen[begin] - begin, grams[chosen[begin]], around


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as maximal ones, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1]))) if len(starts) else order
    return starts[first], reach[np.append(first[1:] - 1, len(starts) - 1)] if len(starts) else ends


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, _DOCS) for batch in batches for row in range(0, batch.num_rows, _DOCS))


def _read_strings(source: DataFrame, edges: DataFrame, length: int, step: int) -> DataFrame:
    """Hashes of strings that start in ``edges`` (id, start, n, lead), read
    from the texts again: for every ``step`` strings in a row, counted from
    the anchor, the bytes that all of them hold. With a step of 1 these are
    the strings of ``length`` bytes themselves."""
    wanted = settle(edges.groupBy("id").agg(F.collect_list(F.struct("start", "n", "lead")).alias("edges")))
    size = length - step + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            own = part["edges"].flatten()
            start, n, lead = (own.field(c).to_numpy().astype(np.int64) for c in ("start", "n", "lead"))
            last = lead // step
            count = last - (lead - n + 1) // step + 1
            before = np.cumsum(np.append(0, count))
            edge = np.repeat(np.arange(len(count)), count)
            at = (start + lead - step * last - step * before[:-1])[edge] + step * np.arange(len(edge))
            bounds = part["edges"].offsets.to_numpy()
            bounds = before[bounds - bounds[0]]
            strings = np.empty(len(at), np.uint64)
            for text, a, b in zip(part["text"].to_pylist(), bounds[:-1], bounds[1:]):
                data = text.encode("utf-8")
                for low in range(0, len(data), CHUNK):
                    inside = a + np.flatnonzero((at[a:b] >= low) & (at[a:b] < low + CHUNK))
                    if len(inside):
                        places = at[inside] - low
                        strings[inside] = Buffer(data[low:low + CHUNK + size]).hashes(places, places + size)
            ids = np.repeat(part["id"].to_numpy(), np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start[edge]), pa.array(n[edge].astype(np.int32)), pa.array(at),
                 pa.array(strings.view(np.int64))], names=["id", "start", "n", "at", "string"])

    return join_settled(source, wanted, "id").select("id", "text", "edges").mapInArrow(
        lean(read), "id long, start long, n int, at long, string long")


def repeated_spans(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the maximal byte spans ``starts`` and ``ends`` covered by
    strings of ``length`` bytes that also start earlier: in a document with a
    smaller id, or further up in the same one. Documents without any are left
    out. Ids must be integers without nulls or repeats."""
    ship_package(docs.sparkSession)
    release_memory()
    source = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ids = part["id"].to_numpy()
            for row, start, count, lead, gram, around in anchors(part["text"].to_pylist(), length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(start), pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32)),
                     pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))],
                    names=["id", "start", "n", "lead", "gram", "around"])

    found = source.mapInArrow(lean(find), "id long, start long, n int, lead int, gram long, around long")
    again = settle(found.groupBy("gram").agg(F.count(F.lit(1)).alias("found")).filter("found > 1").select("gram"))
    ranked = settle(join_settled(found, again, "gram"))
    firsts = settle(ranked.groupBy("gram", "around").agg(F.min(F.struct("id", "start", "n", "lead")).alias("first")))
    later = (ranked.join(firsts.hint("merge"), ["gram", "around"])
             .filter((F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
             .select("id", "start", (F.col("start") + F.col("n") + length - 1).alias("end")))

    # Anchors found with different surroundings: rank what neighbouring strings
    # around them have in common, then single strings where that repeats.
    unlike = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("gram")
    edges = firsts.join(unlike, "gram").select("first.*")
    step = min(_STEP, length // 4)
    cores = settle(_read_strings(source, edges, length, step))
    common = cores.groupBy("string").agg(F.count(F.lit(1)).alias("found")).filter("found > 1").select("string")
    begin = F.greatest("start", F.col("at") - step + 1)
    edges = cores.join(common.hint("merge"), "string").select(
        "id", begin.alias("start"), (F.least(F.col("start") + F.col("n") - 1, "at") - begin + 1).alias("n"), F.lit(0).alias("lead"))
    single = _read_strings(source, edges, length, 1)
    twice = settle(single.groupBy("string").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("found"))
                   .filter("found > 1").select("string", "first"))
    alone = (single.join(twice.hint("merge"), "string")
             .filter((F.col("id") != F.col("first.id")) | (F.col("at") != F.col("first.at")))
             .select("id", F.col("at").alias("start"), (F.col("at") + length).alias("end")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [merge_spans(*(np.array([s[c] for s in row]) for c in ("start", "end"))) for row in batch["spans"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([s for s, _ in spans], pa.list_(pa.int64())),
                                              pa.array([e for _, e in spans], pa.list_(pa.int64()))], names=["id", "starts", "ends"])

    return (later.unionByName(alone).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
            .mapInArrow(lean(merge), "id long, starts array<long>, ends array<long>"))


def drop_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept``, the bytes left after removing every repeated span.

    Texts are UTF-8 bytes, null is empty; texts under ``length`` bytes stay
    whole. Strings are judged on the input, so the first occurrence always
    stays. Of equal texts all but the one with the smallest id are emptied.
    """
    spans = settle(repeated_spans(docs, length, id_col, text_col))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            rows = []
            for text, starts, ends in zip(*(batch[c].to_pylist() for c in ("text", "starts", "ends"))):
                data, starts, ends = text.encode("utf-8"), starts or [], ends or []
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
                rows.append((len(data), len(data) - len(kept), len(starts), kept))
            size, removed, count, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in (size, removed, count)), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text"))
    return (join_settled(source, spans, "id", "left").select("id", "text", "starts", "ends")
            .mapInArrow(lean(cut), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))
