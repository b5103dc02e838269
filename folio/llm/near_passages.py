"""Finding passages that nearly repeat a passage of an earlier document.

Under one hash function, a passage's signature is its least shingle hash. All
passages of a text that share a signature form a compact window: a start
range, the place of the least hash and an end range, read off the Cartesian
tree of the hashes. Passages whose windows meet under enough hash functions
are likely near-duplicates; their shingles are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.common import WORD_GAP, filled, join_settled, settle
from folio.llm.hashing import CHUNK, mix, shingles, word_hashes
from folio.workers import ship_package

_PLACE = np.uint64(4 * CHUNK - 1)
# Windows of one signature whose documents are put in order in one task.
_HOLDERS = 1000


def compact_windows(tokens: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (first start, place of the least value, last end) of every
    passage of at least ``shortest`` tokens. Zeros separate texts: no window
    holds one.

    Only the least values of some ``shortest`` tokens in a row are nodes of
    the tree with wide enough windows, and so are their ancestors; the tree
    is built from those alone.
    """
    keys = (tokens & ~_PLACE) | np.arange(len(tokens), dtype=np.uint64)
    least, covered = keys, 1
    while covered < shortest and len(least):
        step = min(covered, shortest - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    nodes = np.union1d((least & _PLACE).astype(np.int64), np.flatnonzero(tokens == 0))
    places, values = nodes.tolist(), np.where(tokens[nodes] == 0, 0, keys[nodes]).tolist()
    left, right, stack = [0] * len(places), [len(tokens) - 1] * len(places), []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] >= value:
            right[stack.pop()] = places[i] - 1
        left[i] = places[stack[-1]] + 1 if stack else 0
        stack.append(i)
    left, right = np.array(left, np.int64), np.array(right, np.int64)
    wide = (right - left + 1 >= shortest) & (tokens[nodes] != 0)
    return left[wide], nodes[wide], right[wide]


def meeting_passages(windows: list[dict], shortest: int, enough: int) -> list[tuple[int, int, int, int]]:
    """Passages of one text and their partners in another (first and last
    token each) on which windows of at least ``enough`` hash functions meet.
    Each window joins the passage of the widest window that it meets."""
    left = sorted(windows, key=lambda w: (w["l"] - w["r"], w["l"], w["hash"]))
    found = []
    while left:
        base, *others = left
        low, high, other_low, other_high = (base[c] for c in ("l", "r", "ol", "or"))
        places, met = [base["c"]], {base["hash"]}
        for w in others:
            if w["hash"] in met:
                continue
            a, b, oa, ob = max(low, w["l"]), min(high, w["r"]), max(other_low, w["ol"]), min(other_high, w["or"])
            if b - a + 1 >= shortest and ob - oa + 1 >= shortest and a <= min(*places, w["c"]) and max(*places, w["c"]) <= b:
                low, high, other_low, other_high = a, b, oa, ob
                places.append(w["c"])
                met.add(w["hash"])
        if len(met) >= enough:
            found.append((low, high, other_low, other_high))
            left = [w for w in others if not low <= w["c"] <= high]
        else:
            left = others
    return found


def _jaccard(own: np.ndarray, other: np.ndarray) -> float:
    x, y = np.unique(own), np.unique(other)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x) + len(y) - both)


def agreeing_passages(own: np.ndarray, other: np.ndarray, shortest: int,
                      similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of ``own`` and their partners in ``other`` (start and end each)
    with their Jaccard similarity, at least ``similarity``.

    If the passages aren't similar as a whole, runs of equal tokens are joined from left to right as long as what they
    span stays similar enough.
    """
    order = np.argsort(other, kind="stable")
    at = np.searchsorted(other[order], own).clip(0, len(other) - 1)
    place = np.where(other[order[at]] == own, order[at], -2)
    equal = np.flatnonzero(place >= 0)
    if not len(equal):
        return []
    breaks = np.flatnonzero((np.diff(equal) != 1) | (np.diff(place[equal]) != 1)) + 1
    a, b, c = int(equal[0]), int(equal[-1]) + 1, int(place[equal].min())
    if (alike := _jaccard(own[a:b], other[c:])) >= similarity:
        return [(a, b, c, len(other), alike)] if b - a >= shortest else []
    found: list[tuple[int, int, int, int, float]] = []
    for run in np.split(equal, breaks):
        a, b, c, d = int(run[0]), int(run[-1]) + 1, int(place[run[0]]), int(place[run[-1]]) + 1
        if found and c >= found[-1][3]:
            low, _, other_low, _, _ = found[-1]
            if (alike := _jaccard(own[low:b], other[other_low:d])) >= similarity:
                found[-1] = low, b, other_low, d, alike
                continue
        found.append((a, b, c, d, 1.0))
    return [passage for passage in found if passage[1] - passage[0] >= shortest]


def find_near_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, words: int = 5,
                       hashes: int = 5, enough: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of at least ``min_words`` words that nearly repeats
    a passage of a document with a smaller id: the id, ``start`` and ``end``
    (its words, end excluded), ``other_id``, ``other_start``, ``other_end``
    and ``similarity``, the Jaccard similarity of their ``words``-word
    shingles.

    Later copies of an equal text are reported as one whole passage each.
    A passage that many documents share is reported in each against the
    earliest, never for all pairs. What doesn't repeat the earliest holder of
    its signatures is compared with the nearest earlier one, and what is still
    left with every earlier one, and reported for each. Null, empty and
    shorter texts have no passages. Ids must be unique integers. Of ``hashes``
    hash functions ``enough`` must agree before passages are compared; in the
    last step one, if the least hash on one side of it agrees too.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text"))
    shortest = min_words - words + 1

    named = settle(texts.select("id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
                                F.size(F.array_remove(F.split("text", WORD_GAP), "")).cast("long").alias("n")))
    firsts = named.groupBy("digest").agg(F.min("id").alias("first"))
    copies = settle(named.join(firsts, "digest").filter("id != first").select("id", "first", "n"))
    source = join_settled(texts, copies.select("id"), "id", "left_anti")
    whole = copies.filter(F.col("n") >= min_words).select(
        "id", F.lit(0).cast("long").alias("start"), F.col("n").alias("end"), F.col("first").alias("other_id"),
        F.lit(0).cast("long").alias("other_start"), F.col("n").alias("other_end"), F.lit(1.0).alias("similarity"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cut(texts: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            starts = np.cumsum([1, *(len(t) + 1 for _, t in texts)])
            ids, lengths = np.array([i for i, _ in texts]), np.array([len(t) for _, t in texts])
            joined = np.zeros(starts[-1], np.uint64)
            for start, (_, tokens) in zip(starts, texts):
                joined[start:start + len(tokens)] = tokens
            for k in range(hashes):
                hashed = np.where(joined == 0, 0, mix(joined + np.uint64(k * 0x51ED2701)) | ~_PLACE & np.uint64(1 << 40))
                left, place, right = compact_windows(hashed, shortest)
                row = np.searchsorted(starts, place, "right") - 1
                signature = mix(hashed[place] + np.uint64(k))
                # Half a passage lies on one side of its least hash. The least one of that side, some way off, tells
                # near-duplicates from texts that have only a line in common.
                half = shortest // 2
                beside = np.lib.stride_tricks.sliding_window_view(hashed & ~_PLACE, half - half // 3).min(axis=1)
                sides = []
                for side, first, outside in ((0, place - half + 1, place - half + 1 < starts[row]),
                                             (1, place + half // 3, place + half > starts[row] + lengths[row])):
                    least = beside[np.where(outside, 0, first)]
                    sides.append(pa.array(mix(signature ^ mix(least + np.uint64(side))).view(np.int64), mask=outside))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(np.full(len(row), k, np.int8)), pa.array(signature.view(np.int64)), *sides,
                     *(pa.array((x - starts[row]).astype(np.int32)) for x in (left, place, right))],
                    names=["id", "hash", "signature", "before", "after", "l", "c", "r"])

        for batch in batches:
            waiting, size = [], 0
            for i, own in zip(batch["id"].to_pylist(), word_hashes(batch["text"].to_pylist())):
                if len(own) < min_words:
                    continue
                tokens = shingles(own, words)
                # Windows of very long texts are found in halves that overlap by a half.
                for begin in range(0, max(1, len(tokens) - CHUNK // 2), CHUNK // 2):
                    waiting.append((i, begin, tokens[begin:begin + CHUNK]))
                    size += len(waiting[-1][2])
                if size >= CHUNK // 2:
                    yield from shifted(waiting, cut)
                    waiting, size = [], 0
            if waiting:
                yield from shifted(waiting, cut)

    def shifted(waiting, cut):
        whole = [(i, t) for i, begin, t in waiting if not begin]
        if whole:
            yield from cut(whole)
        for i, begin, tokens in waiting:
            if begin:
                for batch in cut([(i, tokens)]):
                    moved = [pa.array(batch[c].to_numpy() + np.int32(begin)) for c in ("l", "c", "r")]
                    yield pa.RecordBatch.from_arrays([*batch.columns[:5], *moved], names=batch.schema.names)

    found = source.mapInArrow(windows, "id long, hash byte, signature long, before long, after long, l int, c int, r int")
    again = settle(found.groupBy("signature").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count(F.lit(1)).alias("holders"))
                   .filter("least < most").select("signature", F.col("least").alias("other"), "holders"))
    shared = settle(join_settled(found, again, "signature"))
    widest = F.min(F.struct((F.col("l") - F.col("r")).alias("narrow"), "l", "c", "r"))

    def paired(met: DataFrame) -> DataFrame:
        return met.groupBy("id", "other").agg(F.collect_list(F.struct(
            "hash", "l", "c", "r", F.col("partner.l").alias("ol"), F.col("partner.r").alias("or"))).alias("windows"))

    firsts = settle(shared.filter("id = other").groupBy("signature").agg(widest.alias("partner")))
    earliest = paired(shared.filter("id != other").join(firsts.hint("merge"), "signature"))

    def meet(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, other, *spans) for i, other, own in zip(*(batch[c].to_pylist() for c in ("id", "other", "windows")))
                    for spans in meeting_passages(own, shortest, enough)]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["id", "other", "l", "r", "ol", "or"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own, wanted in zip(batch["id"].to_pylist(), word_hashes(batch["text"].to_pylist()), batch["spans"].to_pylist()):
                tokens = (shingles(own, words) >> np.uint64(33)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(wanted), pa.int64()), *(pa.array([w[c] for w in wanted], pa.int64()) for c in ("l", "r")),
                     pa.array([tokens[w["l"]:w["r"] + 1] for w in wanted], pa.list_(pa.int32()))], names=["id", "l", "r", "tokens"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                i, other, low, other_low = (batch[c][k].as_py() for c in ("id", "other", "l", "ol"))
                own, partner = (batch[x][k].values.to_numpy() for x in ("tokens", "others"))
                rows += [(i, low + a, low + b + words - 1, other, other_low + c, other_low + d + words - 1, alike)
                         for a, b, c, d, alike in agreeing_passages(own, partner, shortest, similarity)]
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.float64())],
                                             names=["id", "start", "end", "other_id", "other_start", "other_end", "similarity"])

    def compared(pairs: DataFrame, enough: int = enough) -> DataFrame:
        likely = settle(pairs.mapInArrow(lambda batches: meet(batches, enough), "id long, other long, l long, r long, ol long, or long"))
        spans = settle(likely.select("id", "l", "r").union(likely.select("other", "ol", "or")).distinct()
                       .groupBy("id").agg(F.collect_list(F.struct("l", "r")).alias("spans")))
        passages = settle(join_settled(source, spans, "id").select("id", "text", "spans")
                          .mapInArrow(read, "id long, l long, r long, tokens array<int>"))
        others = passages.select(F.col("id").alias("other"), F.col("l").alias("ol"), F.col("r").alias("or"), F.col("tokens").alias("others"))
        return settle(likely.join(passages, ["id", "l", "r"]).join(others, ["other", "ol", "or"])
                      .select("id", "other", "l", "ol", "tokens", "others")
                      .mapInArrow(verify, "id long, start long, end long, other_id long, other_start long, other_end long, similarity double"))

    def uncovered(repeats: DataFrame) -> DataFrame:
        """Windows of later holders outside the passages found."""
        covered = repeats.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("covered"))
        inside = F.exists("covered", lambda p: (p["start"] <= F.col("c")) & (F.col("c") < p["end"]))
        return shared.filter("id != other").join(covered, "id", "left").filter(~F.coalesce(inside, F.lit(False))).drop("covered")

    repeats = compared(earliest)
    # Most of what is left repeats the nearest earlier holder of its signature.
    # Signatures with many holders are dealt out.
    near = Window.partitionBy("signature", F.pmod(F.xxhash64("id"), F.ceil(F.col("holders") / _HOLDERS))).orderBy("id")
    previous = (shared.groupBy("signature", "holders", "id").agg(widest.alias("own"))
                .select("signature", "id", F.lag("id").over(near).alias("nearest"), F.lag("own").over(near).alias("partner")))
    left = (uncovered(repeats).join(previous.filter("nearest is not null"), ["signature", "id"]).filter("nearest != other")
            .select("id", F.col("nearest").alias("other"), "hash", "l", "c", "r", "partner"))
    nearest = compared(paired(left))
    # The rest meets every earlier holder that also agrees beside the shared
    # shingle; as these are two hashes, one such window is enough.
    sides = F.explode(F.array_compact(F.array("before", "after"))).alias("beside")
    holders = shared.select(sides, F.col("id").alias("earlier"), "l", "c", "r").groupBy("beside", "earlier").agg(widest.alias("partner"))
    own = (uncovered(repeats.unionByName(nearest)).select(sides, "id", "other", "hash", "l", "c", "r")
           .groupBy("beside", "id", "other", "hash").agg(widest.alias("own")).select("beside", "id", "other", "hash", "own.l", "own.c", "own.r"))
    rest = (own.join(holders.hint("merge"), "beside")
            .filter("earlier < id and earlier != other").select("id", F.col("earlier").alias("other"), "hash", "l", "c", "r", "partner"))
    others = compared(paired(rest), 1)
    return repeats.unionByName(nearest.unionByName(others).distinct()).unionByName(whole).withColumnRenamed("id", id_col)
