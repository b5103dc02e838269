"""Streams equal their batch counterparts and survive restarts."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from folio.plans import landing, modeling, streams
from folio.sources.tables import read_table
from folio.streaming import landing as landing_stream


def _rows(df, cols):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_score_stream_equals_batch_and_restarts(spark, sf001):
    first = streams.score_review_stream(spark, sf001)
    again = streams.score_review_stream(spark, sf001)
    batch = modeling.score_requests_with_fallback(spark, sf001)
    requests = read_table(spark, sf001, "review_requests")
    valid = requests.filter(F.col("text").isNotNull() & ~((F.col("text") == "") & F.col("batch_id").isNull()))
    assert first.count() == valid.select("request_id").distinct().count()
    assert _rows(first, ["request_id", "rating"]) == _rows(again, ["request_id", "rating"])
    joined = first.join(batch.withColumnRenamed("rating", "b_rating")
                        .withColumnRenamed("confidence", "b_conf"), "request_id")
    assert joined.filter(F.col("rating") != F.col("b_rating")).count() == 0


def test_validate_stream_once_per_request(spark, sf001):
    out = streams.validate_request_stream(spark, sf001)
    assert out.count() == out.select("request_id").distinct().count()
    assert set(r.reject_reason for r in out.collect()) <= {"null_text", "empty_text"}


def test_rating_stream_equals_batch(spark, sf001):
    stream = {r.rating: r.reviews for r in streams.rating_distribution_stream(spark, sf001).collect()}
    landed = landing.land_review_files(spark, sf001)
    batch = {r.rating: r["count"] for r in landed.filter(F.col("overall").isNotNull())
             .groupBy(F.col("overall").cast("int").alias("rating")).count().collect()}
    assert stream == batch


def test_incremental_merge_equals_full_enrichment(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="merge-"), "state")
    files = read_table(spark, sf001, "review_files")
    assert landing_stream.merge_new_files(spark, files, root, files_per_batch=1, max_batches=1) == 1
    # A restart picks up where the first run stopped.
    landing_stream.merge_new_files(spark, files, root, files_per_batch=2)
    merged = landing_stream.current_enriched(spark, root, "2025-01-01")
    full = landing.enrich_landed_review_files(spark, sf001, "2025-01-01")
    cols = ["source_path", "record_no", "asin", "asin_overall_avg", "reviewerID_overall_avg",
            "asin_total_votes_count", "reviewerID_helpful_ratio_avg"]
    assert _rows(merged, cols) == _rows(full, cols)
    assert landing_stream.merge_new_files(spark, files, root) == 0


HEADER = "asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime\n"


def _landed(spark, *files):
    """A listing of (path, day of August 2014, CSV lines)."""
    rows = [(path, datetime(2014, 8, day), 0, bytearray((HEADER + lines).encode())) for path, day, lines in files]
    return spark.createDataFrame(rows, landing_stream.LISTING_SCHEMA)


# Made-up review exports.
FIRST = ("/l/a.csv", 1, 'B1,"[1, 2]",5.0,great,,R1,,,1\nB2,,1.0,bad,,R2,,,2\n')
OTHER = ("/l/b.csv", 2, 'B1,"[3, 3]",4.0,fine,,R2,,,4\n')
AGAIN = ("/l/a.csv", 9, 'B1,"[0, 4]",2.0,meh,,R1,,,3\n')
BROKEN = ("/l/a.csv", 10, "too,few\n")


def _merged(spark, root):
    return {(r.source_path, r.asin): (r.overall, r.asin_overall_avg, r.asin_total_votes_count, r.reviewerID_overall_avg)
            for r in landing_stream.current_enriched(spark, root, "2025-01-01").collect()}


@pytest.mark.parametrize("per_batch", [1, 50])
def test_relanded_file_replaces_its_rows(spark, tmp_path, per_batch):
    root = str(tmp_path / "state")
    landing_stream.merge_new_files(spark, _landed(spark, FIRST, OTHER), root, per_batch)
    assert landing_stream.merge_new_files(spark, _landed(spark, FIRST, OTHER, AGAIN), root) == 1
    both = {("/l/a.csv", "B1"): (2.0, 3.0, 2, 2.0), ("/l/b.csv", "B1"): (4.0, 3.0, 2, 4.0)}
    assert _merged(spark, root) == both

    # Two landings of one path in the same batch.
    at_once = str(tmp_path / "at_once")
    landing_stream.merge_new_files(spark, _landed(spark, FIRST, OTHER, AGAIN), at_once, per_batch)
    assert _merged(spark, at_once) == both

    # A landing without a single good record takes the earlier rows away.
    landing_stream.merge_new_files(spark, _landed(spark, FIRST, OTHER, AGAIN, BROKEN), root, per_batch)
    assert _merged(spark, root) == {("/l/b.csv", "B1"): (4.0, 4.0, 1, 4.0)}


def test_age_follows_the_date_asked_for(spark, tmp_path):
    root = str(tmp_path / "state")
    landing_stream.merge_new_files(spark, _landed(spark, OTHER), root)
    ages = [landing_stream.current_enriched(spark, root, day).first().days_since_review for day in ("2025-01-01", "2025-01-11")]
    assert ages[1] - ages[0] == 10


def test_file_arriving_after_an_interruption_is_kept(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "state")

    def lost(rows):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as broken:
        broken.setattr(landing_stream, "clean_texts", lost)
        with pytest.raises(RuntimeError):
            landing_stream.merge_new_files(spark, _landed(spark, OTHER), root)
    # The new file is older than the one whose batch was interrupted.
    assert landing_stream.merge_new_files(spark, _landed(spark, FIRST, OTHER), root) == 2
    assert set(_merged(spark, root)) == {("/l/a.csv", "B1"), ("/l/a.csv", "B2"), ("/l/b.csv", "B1")}
    assert landing_stream.merge_new_files(spark, _landed(spark, FIRST, OTHER), root) == 0
    assert landing_stream.merge_new_files(spark, _landed(spark, FIRST, OTHER, AGAIN), root) == 1


def test_score_stream_across_files_and_restart(spark, sf001):
    from folio.streaming import requests as request_stream

    requests = read_table(spark, sf001, "review_requests")
    model, _ = modeling.fit_fallback(read_table(spark, sf001, "seed_corpus"))
    base = tempfile.mkdtemp(prefix="reqstream-")
    parts = requests.randomSplit([1.0, 1.0, 1.0], seed=3)
    # Redeliver some requests of the first file in the last one.
    parts[2] = parts[2].unionByName(parts[0].limit(20))

    def run(inbox, out):
        stream = request_stream.request_stream(spark, inbox)
        request_stream.score_requests(stream, model, f"{out}/scored", f"{out}/quarantine",
                                      f"{out}/_checkpoint").awaitTermination()
        return request_stream.read_result(spark, f"{out}/scored", request_stream.SCORED)

    staged_inbox, staged_out = f"{base}/inbox_a", f"{base}/out_a"
    parts[0].coalesce(1).write.parquet(f"{staged_inbox}/f0")
    run(f"{staged_inbox}/*", staged_out)
    for i in (1, 2):
        parts[i].coalesce(1).write.parquet(f"{staged_inbox}/f{i}")
    restarted = run(f"{staged_inbox}/*", staged_out)

    whole_inbox = f"{base}/inbox_b"
    for i in (0, 1, 2):
        parts[i].coalesce(1).write.parquet(f"{whole_inbox}/f{i}")
    whole = run(f"{whole_inbox}/*", f"{base}/out_b")

    cols = ["request_id", "rating", "confidence"]
    assert restarted.count() == restarted.select("request_id").distinct().count()
    assert _rows(restarted, cols) == _rows(whole, cols)
    batch = modeling.score_requests_with_fallback(spark, sf001)
    valid_ids = {r.request_id for r in whole.collect()}
    assert _rows(batch.filter(F.col("request_id").isin(list(valid_ids))), cols) == _rows(whole, cols)


def _request_folder(spark, folder):
    """Three requests, made up for the test, in a table of three files."""
    rows = [(n, 1, datetime(2025, 1, 1), datetime(2025, 1, 1), text) for n, text in enumerate(["A great book", None, "Too long"])]
    (spark.createDataFrame(rows, "request_id long, batch_id long, sent_at timestamp, received_at timestamp, text string")
     .repartition(3, "request_id").write.option("maxRecordsPerFile", 1).parquet(f"{folder}/review_requests.parquet"))


def test_rating_stream_reads_a_table_of_several_files(spark, tmp_path):
    rows = [(f"{n}.csv", datetime(2025, 1, 1), 20, b"overall,asin\n%d.0,a\n5.0,b\n" % n) for n in (1, 2)]
    (spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
     .write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/review_files.parquet"))
    assert _rows(streams.rating_distribution_stream(spark, str(tmp_path)), ["rating", "reviews"]) == [(1, 1), (2, 1), (5, 2)]


def test_validation_stream_reads_a_table_of_several_files(spark, tmp_path):
    _request_folder(spark, tmp_path)
    assert _rows(streams.validate_request_stream(spark, str(tmp_path)), ["request_id", "reject_reason"]) == [(1, "null_text")]


def test_scoring_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    _request_folder(spark, tmp_path)
    read_table(spark, sf001, "seed_corpus").write.parquet(f"{tmp_path}/seed_corpus.parquet")
    assert _rows(streams.score_review_stream(spark, str(tmp_path)), ["request_id"]) == [(0,), (2,)]
