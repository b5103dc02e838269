"""Landed CSV/ZIP parsing, checked against a straightforward per-file
parse and against small hand-built files with awkward formatting."""

import io
import zipfile
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from folio.plans import landing
from folio.sources import landed
from folio.sources.tables import REVIEW_COLUMNS

LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

HEADER = ",asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime"


def listing(spark, files):
    rows = [(p, datetime(2014, 8, 1), len(b), bytearray(b)) for p, b in files]
    return spark.createDataFrame(rows, LISTING)


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_odd_files(spark):
    # Made-up review exports exercising the CSV dialect.
    plain = ("﻿" + HEADER + "\r\n"
             '0,B1,"[1, 2]",4.0,"Line one\r\nline ""two""",05 5 2014,A1,"Doe, J",Nice,1399248000\r\n'
             "1,B2,,five,short,,A2,,,NA\r\n"
             "2,B3,[0, 0],3,too,few\r\n"
             "3,B4,[0, 0],2,a,b,c,d,e,f,extra\r\n").encode("utf-8")
    reordered = ("summary,overall,asin,reviewText,helpful,reviewerID,reviewerName,reviewTime,unixReviewTime\n"
                 "Ok,1e0,B5, padded ,\"[3, 4]\",A5,,\"01 2, 2013\",-12\n").encode("utf-8")
    files = [
        ("/landing/d/a.csv", plain),
        ("/landing/d/b.CSV", reordered),
        ("/landing/d/c.zip", zipped([("readme.txt", "hi"), ("x.Csv", reordered), ("y.csv", plain)])),
        ("/landing/d/empty.zip", zipped([("readme.txt", "hi")])),
        ("/landing/d/notes.txt", b"ignored"),
    ]
    staged = landing.stage_records(spark, listing(spark, files))
    good = {(r.source_path, r.record_no): r for r in landed.landed_reviews(staged).collect()}
    bad = {(r.source_path, r.record_no): r.reason for r in landed.quarantine(staged).collect()}

    first = good[("/landing/d/a.csv", 1)]
    assert first.reviewText == 'Line one\r\nline "two"'
    assert first.reviewerName == "Doe, J"
    assert first.overall == 4.0 and first.unixReviewTime == 1399248000
    second = good[("/landing/d/a.csv", 2)]
    assert second.helpful is None and second.overall is None and second.unixReviewTime is None
    assert bad[("/landing/d/a.csv", 3)] == "missing_fields"
    assert bad[("/landing/d/a.csv", 4)] == "extra_fields"
    moved = good[("/landing/d/b.CSV", 1)]
    assert (moved.asin, moved.overall, moved.reviewText, moved.unixReviewTime) == ("B5", 1.0, " padded ", -12)
    assert moved.reviewerName is None
    assert good[("/landing/d/c.zip", 1)].asin == "B5"
    assert bad[("/landing/d/empty.zip", None)] == "no_csv_member"
    assert not any(k[0].endswith(".txt") for k in list(good) + list(bad))


def test_typed_scan_keeps_malformed_and_na_tokens(spark):
    data = (HEADER + "\n"
            "0,NA,\"[1, 2]\",NaN,null,N/A,A1,None,na,12\n"
            "1,B2,\"[1, 2]\",2.5,text\n").encode()
    files = listing(spark, [("/l/a.csv", data)])
    plain = landing.stage_records(spark, files, kinds=("csv",)).orderBy("record_no").collect()
    assert plain[0].asin == "NA" and plain[0].overall is None and plain[0].reviewText == "null"
    assert plain[1].reviewTime is None and plain[1].overall == 2.5
    nulls = landing.stage_records(spark, files, kinds=("csv",), na_tokens=landed.NA_TOKENS)
    row = nulls.orderBy("record_no").first()
    assert row.asin is None and row.reviewText is None and row.reviewerName is None
    assert row.summary == "na" and row.unixReviewTime == 12


def _brute_force(path, content):
    """Parse one file with pandas, all fields as text, no NA handling."""
    if path.lower().endswith(".zip"):
        zf = zipfile.ZipFile(io.BytesIO(content))
        member = next((m for m in zf.infolist() if m.filename.lower().endswith(".csv")), None)
        if member is None:
            return []
        content = zf.read(member)
    text = content.decode("utf-8-sig")
    frame = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, on_bad_lines="skip",
                        engine="python")
    out = []
    for i, rec in enumerate(frame.to_dict("records")):
        out.append(tuple(rec.get(c) or None for c in ["asin", "reviewText", "reviewerID"]))
    return out


def _sort_key(t):
    return tuple((x is None, x or "") for x in t)


def test_matches_brute_force_on_table(spark, sf01):
    files = spark.read.parquet(f"{sf01}/review_files.parquet")
    got = sorted(
        ((r.asin, r.reviewText, r.reviewerID)
         for r in landed.landed_reviews(landing.stage_records(spark, files)).collect()),
        key=_sort_key,
    )
    expected = []
    for r in files.collect():
        expected += _brute_force(r.path, bytes(r.content))
    assert got == sorted(expected, key=_sort_key)


def test_landed_plus_quarantined_cover_every_record(spark, sf01):
    import csv

    files = spark.read.parquet(f"{sf01}/review_files.parquet")
    staged = landing.stage_records(spark, files)
    landed_n = {}
    for r in landed.landed_reviews(staged).groupBy("source_path").count().collect():
        landed_n[r.source_path] = r["count"]
    bad = {}
    for r in landed.quarantine(staged).collect():
        bad.setdefault(r.source_path, []).append(r.reason)
    for r in files.collect():
        content = bytes(r.content)
        if r.path.lower().endswith(".zip"):
            zf = zipfile.ZipFile(io.BytesIO(content))
            member = next((m for m in zf.infolist() if m.filename.lower().endswith(".csv")), None)
            if member is None:
                assert bad.get(r.path) == ["no_csv_member"] and r.path not in landed_n
                continue
            content = zf.read(member)
        elif not r.path.lower().endswith(".csv"):
            continue
        records = [rec for rec in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")) if rec]
        header, body = records[0], records[1:]
        well_formed = sum(1 for rec in body if len(rec) == len(header))
        assert landed_n.get(r.path, 0) == well_formed
        assert len(bad.get(r.path, [])) == len(body) - well_formed


def test_only_line_feeds_end_records():
    # U+FDD0 is the character that hides a lone carriage return while parsing.
    lines = ["a,b\n", 'x\ry,"q\rr\n', "s\r\n", 't"\r\n', "\r\n", "\ufdd0,\ufdd0\r\n", "last,\r"]
    assert list(landed.read_records(lines)) == [["a", "b"], ["x\ry", "q\rr\ns\r\nt"], ["\ufdd0", "\ufdd0"], ["last", "\r"]]


def test_records_leave_in_chunks(monkeypatch):
    monkeypatch.setattr(landed, "CHUNK_RECORDS", 10)
    content = ",".join(REVIEW_COLUMNS) + "\n" + "B1,,5,some text,,,,,\n" * 95
    batch = pa.RecordBatch.from_pydict({"path": ["a.csv"], "kind": ["csv"], "content": [content.encode()]})
    sizes = [chunk.num_rows for chunk in landed._tokenise(iter([batch]))]
    assert sizes == [10] * 9 + [6]


def test_file_check(spark):
    # Made-up files, one per status.
    head = ",".join(REVIEW_COLUMNS)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("readme.txt", "no table here")
    files = {"/ok.CSV": f"﻿{head}\nB1,,5,a text,,,,,\nB2,,five,,,,,,\nB3,too few\n", "/ignored.txt": "x", "/none.zip": archive.getvalue(),
             "/broken.zip": b"PK", "/bare.csv": "﻿", "/few.csv": ",asin,overall,ReviewText\n0,B1,4,x\n", "/empty.csv": head + "\r\n"}
    table = listing(spark, [(path, c if isinstance(c, bytes) else c.encode()) for path, c in files.items()])
    got = {r[0]: tuple(r)[1:] for r in landed.check_files(table).collect()}
    lacking = [c for c in REVIEW_COLUMNS if c not in ("asin", "overall")]
    assert got == {"/ok.CSV": ("ok", [], 2, 1, 1, 1), "/ignored.txt": ("ignored", None, 0, 0, 0, 0), "/none.zip": ("no_csv", None, 0, 0, 0, 0),
                   "/broken.zip": ("no_csv", None, 0, 0, 0, 0), "/bare.csv": ("no_header", None, 0, 0, 0, 0),
                   "/few.csv": ("missing_columns", lacking, 1, 0, 0, 1), "/empty.csv": ("no_records", [], 0, 0, 0, 0)}


def test_file_check_agrees_with_landing_and_stops_without_usable_files(spark, sf01, tmp_path):
    checked = landing.check_landed_files(spark, sf01).collect()
    assert sum(r["records"] for r in checked) == landing.land_review_files(spark, sf01).count()
    listing(spark, [("/note.txt", b"x")]).write.parquet(str(tmp_path / "review_files.parquet"))
    with pytest.raises(ValueError, match="no landed file"):
        landing.check_landed_files(spark, str(tmp_path))


def test_results_outlive_a_later_run(spark, tmp_path):
    def folder(name, rating):
        rows = [(f"{name}.csv", None, 20, f"overall,asin\n{rating},a\n".encode())]
        spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary").write.parquet(f"{tmp_path}/{name}/review_files.parquet")
        return f"{tmp_path}/{name}"

    first, second = folder("first", 1.0), folder("second", 2.0)
    landed_rows, enriched = landing.land_review_files(spark, first), landing.enrich_landed_review_files(spark, first)
    landing.enrich_landed_review_files(spark, second)
    assert [r["overall"] for r in landed_rows.collect()] == [r["overall"] for r in enriched.collect()] == [1.0]
