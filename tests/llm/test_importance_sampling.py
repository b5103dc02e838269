"""Importance resampling against counting every run of every document."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from folio.llm.importance_sampling import count_buckets, resample_towards
from tests.llm.odd_texts import LONG, TEXTS

TARGET = [None, "w1x1 w2x4 w3x9", "one two three\nfour", LONG[:300]]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def draw(docs, target, percent):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    s, t = source.total() + 10_000, wanted.total() + 10_000
    rows = {}
    for i, text in docs:
        n, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n >= 20, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))]
    able = sorted((i for i in rows if rows[i][0]), key=lambda i: (-rows[i][3], i))
    place = {i: at for at, i in enumerate(able[:percent * len(able) // 100], 1)}
    return {i: (*row[1:], place.get(i)) for i, row in rows.items()}


def test_draw_matches_plain_counting(spark):
    docs = list(enumerate(TEXTS))
    # `bucket` and `n_words` are also names that the operator uses.
    table = spark.createDataFrame([(i, text, 1, 2) for i, text in docs], "doc_id long, text string, bucket int, n_words int")
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    for percent in (5, 60):
        rows = resample_towards(table, target, percent).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in rows} == draw(docs, TARGET, percent)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (None, LONG)], "doc_id long, text string")
    rows = resample_towards(docs, docs, 100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
    assert resample_towards(docs.filter("false"), docs).count() == 0
    assert resample_towards(docs, docs.filter("false")).count() == 3


def test_lines_are_counted_as_often_as_they_occur(spark):
    texts = ["x y\nz", "x y\nz", "z\n\n x  y z\nx"]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = Counter(b for text in texts for b in runs(text)[1])
    assert {b: n for b, n in enumerate(count_buckets(table)) if n} == expected
