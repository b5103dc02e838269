"""Personal data: strict matches against plain patterns, look-alikes against
planted cases, message passing against summing over all labellings. All
addresses and numbers here are made up for the tests."""

import re
from itertools import product

import numpy as np
import pytest

from folio.llm.personal_data import certain_matches, find_personal_data, fit_mentions, passes_luhn
from folio.llm.skip_chain import FieldModel, fit_field, label_chances

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
ODD = ["", "a@b.c_d@e.f", "a@b@c.d x@y", "1.2.3.4.5.6.7.8.9", "256.1.1.1 0000255.1.1.1", "9" * 5000 + ".1.1.1", "4111 1111-1111 1111 2",
       "4111111111111111", "+1 (499) 555-6503, +12 3", "+4111111111111111 .a.@b-.c-", "é@x.yz ü1.1.1.1", "...@a.b+c@d.e", "0" * 15]


def plain_matches(text):
    found = []
    for label, pattern in enumerate(PLAIN, 1):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (label == 1 or label == 2 and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))
                    or label == 3 and 12 <= len(digits) <= 19 and passes_luhn(digits) or label == 4 and 9 <= len(digits) <= 15):
                found.append((m.start(), label, m.end()))
    return sorted(found)


@pytest.mark.parametrize("text", ODD + [" ".join(ODD)])
def test_strict_matches(text):
    assert certain_matches(text) == plain_matches(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000 + " @", "1" * 2_000_000 + "@", "1." * 500_000, "+" * 500_000 + "@"):
        certain_matches(text)


def test_check_digit():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_messages_are_exact_without_loops():
    rng = np.random.default_rng(0)
    model = FieldModel({}, (lambda a: a + a.transpose(0, 2, 1))(rng.normal(size=(2, 3, 3))))
    own, links = rng.normal(size=(5, 3)), [(0, 1, 0), (1, 2, 1), (1, 3, 0)]
    total = np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        total[np.arange(5), labels] += np.exp(own[np.arange(5), labels].sum() + sum(model.links[k, labels[a], labels[b]] for a, b, k in links))
    assert np.allclose(label_chances(model, own, links, 60), total / total.sum(axis=1, keepdims=True), atol=1e-6)


def test_fit_separates_features():
    nothing = [[0, 0], [0, 0]]
    model = fit_field([(["x"], nothing, 0, 50), (["y"], nothing, 1, 50)], 2)
    assert label_chances(model, np.array([model.own(["x"]), model.own(["y"])]), []).argmax(axis=1).tolist() == [0, 1]


@pytest.fixture(scope="module")
def letters(spark):
    """Texts with phone and card numbers, and as many plain ones of the same length."""
    rows = []
    for i in range(300):
        card = next(n for n in range(4000123412340000 + 7919 * i, 10 ** 17) if passes_luhn(str(n)))
        rows.append(f"call +1 (499) 555-{1000 + 17 * i} or pay {card} from {i % 200}.7.8.9 by anna.{i}@mail.example.com")
        rows.append(f"order {card + 1} of {2000 + i} parts, release 4.{i}.1")
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_look_alikes_take_the_label_of_certain_matches(spark, letters):
    model = fit_mentions(letters)
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(letters, model).collect()}
    assert len(found) == 600 and all(len(spans) == (0 if i % 2 else 4) for i, spans in found.items())
    planted = {1: "call +1 (499) 555-1234 again. Then he said: 499 555-1234 is mine",
               2: "he said: 499 555-1234 is mine", 3: None, 4: "", 5: "write to anna.5@mail.example.com, that is anna.5@mail of course"}
    docs = spark.createDataFrame([(i, text, 0) for i, text in planted.items()] * 2, "doc_id long, text string, spans int")
    rows = find_personal_data(docs, model).collect()
    got = {r["doc_id"]: [(s["kind"], planted[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"] if not s["certain"]] for r in rows}
    assert len(rows) == 10
    assert got == {1: [("phone", "499 555-1234")], 2: [], 3: [], 4: [], 5: [("email", "anna.5@mail")]}


def test_no_documents(letters):
    empty = letters.filter("doc_id < 0")
    assert find_personal_data(empty, fit_mentions(empty)).count() == 0
