"""Finding benchmark items inside documents, allowing for small edits.

If an item occurs with at most k edits, then of any k + 1 pieces it is cut
into, one occurs unchanged. One automaton finds the pieces of all items in a
single pass over a text; around each hit the whole item is compared by
bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from folio.llm.common import filled, lean
from folio.workers import ship_package

# Items sent to the tasks at a time; more items mean more passes.
ITEMS_PER_PASS = 50_000


def plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def cut_pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any substring of
    ``text``, and where the first such substring ends. Columns of the
    distance matrix are kept as bits of two numbers (Myers 1999)."""
    m = len(item)
    if not m:
        return 0, 0
    full, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    plus, minus, distance = full, 0, m
    best, end = m, 0
    for at, char in enumerate(text, 1):
        same = where.get(char, 0)
        across = same | minus
        down = (((same & plus) + plus) ^ plus) | same
        up_plus, up_minus = minus | ~(down | plus) & full, plus & down
        distance += bool(up_plus & top) - bool(up_minus & top)
        up_plus, up_minus = up_plus << 1 & full, up_minus << 1 & full
        plus, minus = up_minus | ~(across | up_plus) & full, up_plus & across
        if distance < best:
            best, end = distance, at
    return best, end


class Matcher:
    """Items prepared for one pass over many texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        import ahocorasick

        self.min_chars = min_chars
        self.items = [(number, text, int(len(text) * error_rate) if len(text) >= min_chars else 0) for number, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, errors) in enumerate(self.items):
            for offset, piece in cut_pieces(text, errors):
                pieces.setdefault(piece, []).append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Item number, distance and end of the first match of each item."""
        text = plain(text)
        done: set[int] = set()
        tried: dict[int, int] = {}
        for last, (length, uses) in self.automaton.iter(text):
            for i, offset in uses:
                number, item, errors = self.items[i]
                start = last + 1 - length - offset
                if i in done or tried.get(i) == start:
                    continue
                if len(item) < self.min_chars and (text[max(0, start - 1):start].isalnum() or text[last + 1:last + 2].isalnum()):
                    continue
                tried[i] = start
                begin = max(0, start - errors)
                distance, end = closest(item, text[begin:start + len(item) + errors])
                if distance <= errors:
                    done.add(i)
                    yield number, distance, begin + end


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 30,
                         id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: the two ids, the
    edit ``distance`` (at most ``error_rate`` of the item's characters) and
    ``end``, where the match ends in the plain text.

    Case and white space do not count. Null and empty texts hold nothing.
    Items under ``min_chars`` plain characters must occur unchanged, not
    inside a longer word; those of one or two words are everyday phrases and
    aren't looked for. Repeated documents and items are each reported. Items
    go to the tasks in blocks of a fixed number, documents are never shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_id_col).alias("item"), filled(item_text_col).alias("text"))
    blocks = -(-items.count() // ITEMS_PER_PASS)
    source = docs.select(F.col(id_col).alias("id"), filled(text_col).alias("text"))
    kind, item_kind = (f.schema[0].dataType.simpleString() for f in (source, items))
    item_type = to_arrow_type(items.schema["item"].dataType)
    schema = f"id {kind}, item {item_kind}, distance int, end long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        wanted = [(row["item"], text) for row in rows if len((text := plain(row["text"])).split()) > 2 or len(text) >= min_chars]
        if wanted:
            shared = spark.sparkContext.broadcast(wanted)

            def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                matcher = Matcher([(i, text) for i, (_, text) in enumerate(shared.value)], error_rate, min_chars)
                for batch in batches:
                    hits = [(at, shared.value[i][0], distance, end) for at, text in enumerate(batch["text"].to_pylist())
                            for i, distance, end in matcher.matches(text)]
                    at, item, distance, end = zip(*hits) if hits else ((), (), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array(at, pa.int64())), pa.array(item, item_type),
                         pa.array(distance, pa.int32()), pa.array(end, pa.int64())], names=["id", "item", "distance", "end"])

            found = found.unionByName(source.mapInArrow(lean(search), schema))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "distance", "end")
