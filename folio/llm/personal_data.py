"""Finding e-mail addresses, IP addresses, card and phone numbers in texts.

Strict patterns find what is certain. A skip-chain random field then judges
the other numbers and addresses of each document: one that is laid out like
a kind of personal data, or looks like a certain match elsewhere in the same
document (a phone number repeated without its country code, a card number
with a typing error), gets that kind too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import filled
from folio.llm.skip_chain import CHAIN, SKIP, FieldModel, fit_field, label_chances
from folio.workers import ship_package

KINDS = ("email", "ip", "card", "phone")
# Label 0 is for mentions that are no personal data.
LABELS = ("", *KINDS)

# The first group of a match is the find. A run of address characters that no
# domain follows is passed over whole, so long runs cost no more than short ones.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Numbers written in groups, and anything around an @.
_NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9])*+")
_ADDRESS = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]++")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LAST_WORD = re.compile(r"(\w+)\W*\Z")

# Shorter numbers can't be any of the kinds.
_LEAST_DIGITS = 4


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def certain_matches(text: str) -> list[tuple[int, int, int]]:
    """(start, label, end) of every strict match, by start, then kind."""
    found = []
    if "@" in text:
        found += [(m.start(), 1, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        found += [(m.start(), 2, m.end()) for m in _IP.finditer(text)
                  if m[1] and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = _NOT_DIGIT.sub("", m[0])
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 3, m.end()))
        if "+" in text:
            found += [(m.start(), 4, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def other_mentions(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans of numbers and addresses that touch no certain match."""
    spans = [m.span() for m in _ADDRESS.finditer(text)] if "@" in text else []
    for m in _NUMBER.finditer(text):
        start, end = m.span()
        inside_word = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
        if end - start >= _LEAST_DIGITS and not inside_word and len(_NOT_DIGIT.sub("", m[0])) >= _LEAST_DIGITS:
            spans.append((start, end))
    # Ends never fall while starts rise, once longer matches at one place are merged.
    taken: list[list[int]] = []
    for start, _, end in certain:
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], end)
        else:
            taken.append([start, end])
    free, last = [], 0
    for start, end in sorted(spans):
        after = bisect_left(taken, [end])
        if start >= last and not (after and taken[after - 1][1] > start):
            free.append((start, end))
            last = end
    return free


def describe(text: str, start: int, end: int) -> list[str]:
    """Features of a mention: its layout, digits, check digit and the word before it."""
    mention = text[start:end]
    digits = _NOT_DIGIT.sub("", mention)
    marks = "".join(sorted(set(re.sub(r"\w", "", mention))))[:8]
    before = _LAST_WORD.search(text[max(0, start - 40):start])
    kind = "@" if "@" in mention else "9"
    check = f"check {passes_luhn(digits)}" if 12 <= len(digits) <= 19 and kind == "9" else "check none"
    return [f"marks {kind} {marks}", f"digits {kind} {min(len(digits), 20)}", f"{check} {marks}",
            f"after {before[1].lower() if before else ''}"]


def likeness_keys(mention: str) -> list[str]:
    """Mentions of a document that share a key look alike: the same name
    before the @, or the same first eight or last seven digits."""
    if "@" in mention:
        return ["@" + mention.split("@")[0].strip("<>()[]\"',;:").lower()]
    digits = _NOT_DIGIT.sub("", mention)
    return [f"first {digits[:8]}"] * (len(digits) >= 12) + [f"last {digits[-7:]}"] * (len(digits) >= 7)


@dataclass
class Mentions:
    """The mentions of some texts as one graph; ``label`` is -1 where open."""

    spans: list[tuple[int, int, int]] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    links: list[tuple[int, int, int]] = field(default_factory=list)

    def add(self, row: int, text: str, certain: list[tuple[int, int, int]], others: list[tuple[int, int]]) -> None:
        """Add a text's mentions. Neighbours have no letter between them; each
        look-alike is linked to the first of its likes, so links stay few."""
        first: dict[str, int] = {}
        previous = None
        for start, label, end in sorted(certain + [(start, -1, end) for start, end in others]):
            at = len(self.spans)
            self.spans.append((row, start, end))
            self.label.append(label)
            self.features.append(describe(text, start, end))
            if previous and 0 <= start - previous[1] <= 3 and not any(map(str.isalnum, text[previous[1]:start])):
                self.links.append((previous[0], at, CHAIN))
            for like in {first.setdefault(key, at) for key in likeness_keys(text[start:end])} - {at}:
                self.links.append((like, at, SKIP))
            previous = (at, end)


def training_patterns(mentions: Mentions) -> Iterator[tuple[list[str], list[float], int]]:
    """Features, neighbours' labels and label of each mention. An open mention
    counts as no personal data, unless a look-alike is certain: then its label
    is unknown and it is left out."""
    n = len(LABELS)
    label = [max(0, known) for known in mentions.label]
    near = np.zeros((len(label), 2 * n))
    unknown = set()
    for a, b, kind in mentions.links:
        near[a, kind * n + label[b]] += 1
        near[b, kind * n + label[a]] += 1
        if kind == SKIP and (label[a] == 0) != (label[b] == 0):
            unknown.add(a if label[a] == 0 else b)
    for at in set(range(len(label))) - unknown:
        yield mentions.features[at], near[at].tolist(), label[at]


def fit_mentions(docs: DataFrame, sample_docs: int = 20_000, max_patterns: int = 50_000,
                 id_col: str = "doc_id", text_col: str = "text") -> FieldModel:
    """Learn the field from the certain matches in about ``sample_docs``
    documents, chosen by a hash of their text. Equal patterns are counted by
    Spark; the ``max_patterns`` most frequent are fitted."""
    ship_package(docs.sparkSession)
    texts = docs.select(filled(text_col).alias("text"))
    every = max(1, texts.count() // sample_docs)
    schema = "features array<string>, near array<double>, label int"

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mentions = Mentions()
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                certain = certain_matches(text)
                mentions.add(row, text, certain, other_mentions(text, certain))
            features, near, label = zip(*rows) if (rows := list(training_patterns(mentions))) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.list_(pa.string())), pa.array(near, pa.list_(pa.float64())), pa.array(label, pa.int32())],
                names=["features", "near", "label"])

    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    patterns = (sample.mapInArrow(observe, schema).groupBy("features", "near", "label").agg(F.count("*").alias("times"))
                .orderBy(F.desc("times"), "features", "near", "label").limit(max_patterns))
    return fit_field([(r["features"], np.reshape(r["near"], (2, -1)), r["label"], r["times"]) for r in patterns.collect()],
                     len(LABELS))


def find_personal_data(docs: DataFrame, model: FieldModel, certainty: float = 0.9,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start,
    end, certain) by start, then kind. Offsets are code points, ends
    exclusive. ``certain`` marks strict matches, which always stay; the others
    have a probability of at least ``certainty`` and overlap none of them.

    Null and empty texts have no spans; repeated rows are each returned.
    Every text is judged whole and on its own, where it is read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[tuple[int, int, int, bool]]] = []
            mentions = Mentions()
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                certain = certain_matches(text)
                found.append([(start, label, end, True) for start, label, end in certain])
                if others := other_mentions(text, certain):
                    mentions.add(row, text, certain, others)
            if mentions.spans:
                known = np.array(mentions.label)
                own = np.array([shared.value.own(features) for features in mentions.features])
                own[known > 0] = np.where(np.arange(len(LABELS)) == known[known > 0, None], 0.0, -1e3)
                chances = label_chances(shared.value, own, mentions.links)
                best = chances.argmax(axis=1)
                for at in np.flatnonzero((known < 0) & (best > 0) & (chances.max(axis=1) >= certainty)):
                    row, start, end = mentions.spans[at]
                    found[row].append((start, int(best[at]), end, False))
            spans = [[{"kind": LABELS[label], "start": start, "end": end, "certain": certain}
                      for start, label, end, certain in sorted(row)] for row in found]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, pa.list_(span))], names=["id", "spans"])

    source = docs.select(F.col(id_col).alias("id"), filled(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: int, end: int, certain: boolean>>"
    return source.mapInArrow(find, schema).withColumnRenamed("id", id_col)
