"""Physical plans: no window over full rows, no Python in JVM-only jobs,
column pruning reaches the scan."""

import contextlib
import io
import re

from folio.operators.enrichment import enrich
from folio.operators.review_features import text_features
from folio.plans import reviews
from folio.sources.tables import read_reviews


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_enrichment_plan(spark, sf01):
    plan = plan_of(enrich(read_reviews(spark, sf01), "2025-01-01"))
    assert "Window" not in plan
    assert "Python" not in plan
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "reviewerName" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_text_features_stay_in_jvm(spark, sf01):
    plan = plan_of(text_features(read_reviews(spark, sf01)))
    assert "Python" not in plan and "Window" not in plan


def test_report_scans_only_needed_columns(spark, sf01):
    plan = plan_of(reviews.item_stats(spark, sf01))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "reviewText" not in schema and "asin" in schema and "helpful" in schema


def test_recommendation_features_plan(spark, sf01):
    from folio.operators.review_features import recommendation_features

    enriched = reviews.enrich_reviews(spark, sf01)
    plan = plan_of(recommendation_features(enriched))
    assert "Window" not in plan and "Python" not in plan
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2


def test_request_summary_plan(spark, sf01):
    from folio.plans import requests

    plan = plan_of(requests.request_validation_summary(spark, sf01))
    assert "Python" not in plan and "Window" not in plan
    assert "HashAggregate" in plan
