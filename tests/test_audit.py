"""The raw review audit against checking every value in Python."""

import math
import re
from datetime import datetime, timedelta

from folio.plans import reviews
from folio.session import output_path


def _date(text):
    try:
        return datetime.strptime(text, "%m %d, %Y").date() if re.fullmatch(r"\d{1,2} \d{1,2}, \d{4}", text or "") else None
    except ValueError:
        return None


def _obeys(name, row):
    value = row[name]
    if name == "helpful":
        pair = re.search(r"\[(\d+), (\d+)\]", value)
        return bool(pair) and int(pair[1]) <= int(pair[2])
    if name == "overall":
        return 1 <= value <= 5
    if name == "reviewText":
        return len(value) > 10
    if name == "reviewTime":
        return _date(value) is not None
    if name == "unixReviewTime":
        day = (datetime(1970, 1, 1) + timedelta(seconds=value)).date()
        return _date(row["reviewTime"]) in (None, day)
    return name not in ("asin", "reviewerID") or re.fullmatch("[A-Z0-9]+", value) is not None


def test_audit_counts_every_value(spark, data_root):
    for folder in ("sf0.01", "odd"):
        got = {r["column_name"]: tuple(r)[1:] for r in reviews.audit_raw_reviews(spark, f"{data_root}/{folder}").collect()}
        table = spark.read.parquet(f"{data_root}/{folder}/book_reviews.parquet")
        rows, expected = table.collect(), {}
        for name in table.columns:
            present = [r for r in rows if r[name] is not None and not (isinstance(r[name], float) and math.isnan(r[name]))]
            filled = [r for r in present if not isinstance(r[name], str) or r[name].strip(" \t\n\v\f\r")]
            expected[name] = (len(rows) - len(present), len(present) - len(filled), sum(not _obeys(name, r) for r in filled),
                              len({r[name] for r in present}))
        assert got == expected
        findings = spark.read.parquet(output_path(spark, "review_audit_findings"))
        assert findings.count() == sum(counts[2] for counts in expected.values())


def test_audit_of_an_empty_table(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/book_reviews.parquet").limit(0)
    table.write.parquet(str(tmp_path / "book_reviews.parquet"))
    assert {tuple(r)[1:] for r in reviews.audit_raw_reviews(spark, str(tmp_path)).collect()} == {(0, 0, 0, 0)}
