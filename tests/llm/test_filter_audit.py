"""The filter audit against filtering the documents in every order."""

import re
from collections import Counter
from itertools import permutations

import pytest

from folio.llm.filter_audit import audit_filters
from tests.llm.odd_texts import TEXTS


def fails(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": smaller}


def filter_in_every_order(docs, labels):
    rows = []
    for i, text, lang in docs:
        smaller = any(j < i and (other or "") == (text or "") for j, other, _ in docs)
        rows.append((lang or "", fails(text or "", smaller), labels.get(i, (0, 0))))
    expected = {}
    for part in {lang for lang, *_ in rows}:
        here, total = [row[1:] for row in rows if row[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [row for row in left if row[0][name]]
                left = [row for row in left if not row[0][name]]
                total[name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(f[name] for f, _ in here) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for f, _ in here),
                    sum(label[0] == 1 for _, label in gone), sum(label[1] == 1 for _, label in gone))
        for key in [key for key in expected if key[0] == part]:
            expected[key] += (total[key[1][key[2] - 1]],)
    return expected


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(0, 20, 2)] + [(4, None, None), (None, 1, 1)],
                                 "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("repeat", [1, 2])
def test_every_order_matches_plain_filtering(spark, labels, repeat):
    # `words`, `mask` and `digest` are also names that the operator uses.
    docs = [(i, text, ["en", "de", None, ""][i % 4]) for i, text in enumerate(TEXTS)] * repeat
    table = spark.createDataFrame([(*row, 1, 2, 3) for row in docs],
                                  "doc_id long, text string, lang string, words int, mask int, digest int")
    rows = audit_filters(table, labels).collect()
    known = {i: (i % 2, i % 3 // 2) for i in range(0, 20, 2)}
    assert len(rows) == 3 * 120 * 5
    assert {tuple(row[:3]): tuple(row[3:]) for row in rows} == filter_in_every_order(docs, known)


def test_no_documents_give_no_rows(spark, labels):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, labels).count() == 0
