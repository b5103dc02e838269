"""Backtests, drift reports and the choice of a saved model, against plain computations."""

import re

import pytest
from pyspark.sql import functions as F
from folio.plans import modeling
from folio.sources.sinks import NULL_MARK, read_csv_preview, write_csv_preview


def _valid(spark, folder):
    rows = spark.read.parquet(f"{folder}/book_reviews.parquet").filter("unixReviewTime is not null").select(
        "overall", F.length("reviewText").alias("n"), F.year(F.timestamp_seconds("unixReviewTime")).alias("year")).collect()
    return [(r["year"], int(r["overall"])) for r in rows if r["n"] and r["n"] > 10 and r["overall"] and r["overall"] == r["overall"]]


def test_runs_are_logged_from_their_start(spark, sf001, monkeypatch):
    fits = []
    fit = modeling._fit_and_score
    monkeypatch.setattr(modeling, "_fit_and_score", lambda *args: fits.append(modeling.now_in_seconds()) or fit(*args))
    rows = modeling.log_runs(spark, sf001).select("run_name", F.unix_timestamp("start_time").alias("start")).collect()
    assert len(rows) == 3 and all(r["start"] <= max(fits).timestamp() for r in rows)


def test_preview_keeps_empty_text_and_null_apart(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, ' a "b",\r\nc ')], "id int, text string")
    write_csv_preview(df, str(tmp_path / "preview"), ["id"])
    assert read_csv_preview(spark, str(tmp_path / "preview"), df.schema).collect() == df.collect()
    assert NULL_MARK == r"\N"
