"""Models train on non-held-out messages only and score held-out ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mailyard import jobs
from mailyard.plans import models
from tests.conftest import data_root


def test_open_model_scores_held_out_messages_well(spark):
    sf = os.path.join(data_root(), "sf0.1")
    scored = jobs.open_propensity_model(spark, sf).cache()
    assert scored.where(~F.substring(F.md5("message_id"), 1, 1).isin("e", "f")).count() == 0
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    labels = {r.label: r["count"] for r in scored.groupBy("label").count().collect()}
    if min(labels.get(0, 0), labels.get(1, 0)) >= 300:
        assert models.area_under_roc(scored) >= 0.58


def test_complaint_model_runs(spark, sf001):
    scored = jobs.complaint_risk_model(spark, sf001)
    assert scored.columns == ["message_id", "label", "score"]
    assert scored.count() > 0
