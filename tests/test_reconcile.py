"""Reconciliation and recovery of stored events, on made-up rows and on the tables."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from mailyard import jobs
from mailyard.operators.conform import conform
from mailyard.plans.reconcile import differing_events
from mailyard.sources import recovery, tables
from tests.rows import golden_events

SLOTS = ("send", "delivery", "open", "click", "bounce", "complaint", "reject")


def test_each_lost_added_or_changed_event_is_listed_once(spark):
    expected = conform(golden_events(spark)).withColumn("n", F.monotonically_increasing_id()).cache()
    change = F.when(F.col("message_id") == "m3", F.lit("Dig")).otherwise(F.col("subject"))
    copies = F.when(F.col("message_id") == "m6", 3).when(F.col("message_id") == "m5", 0).otherwise(1)
    stored = expected.withColumn("subject", change).withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies)))
    found = {(r.message_id, r.finding, r.expected_rows, r.stored_rows) for r in differing_events(expected, stored).collect()}
    assert found == {("m3", "changed", 1, 1), ("m5", "lost", 1, 0), ("m6", "added", 1, 3)}
    assert differing_events(expected, expected.withColumn("etl_time", F.lit(None).cast("timestamp")).orderBy(F.desc("n"))).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_events_are_recovered_once(spark, folder, request):
    root = tempfile.mkdtemp(prefix="run-recover-", dir="/tmp")
    lines = tables.mail_event_lines(spark, request.getfixturevalue(folder))
    recovery.load_lines(lines, root)
    want = {}
    for r in spark.read.parquet(f"{root}/quarantine/load=0").where(F.col("reason").isin("no_event_type", "no_payload")).collect():
        event = json.loads(r.line)
        filled = [s for s in SLOTS if event.get(s) is not None]
        kind = (event.get("eventType") or (filled or [""])[0]).lower()
        if len(filled) == 1 and kind in SLOTS:
            want[(r.source_uri, r.line_no)] = (r.reason, kind, json.dumps(event[filled[0]]))
    got = recovery.recover(spark, root, 1).collect()
    assert {(r.source_uri, r.line_no): (r.reason, r.event_class, json.dumps(json.loads(r.event_data))) for r in got} == want
    assert len(got) == len(want) > 3
    assert recovery.recover(spark, root, 2).count() == 0
    held = spark.read.parquet(f"{root}/conformed").count() + spark.read.parquet(f"{root}/quarantine/load=2").count()
    assert held == lines.count()


def test_recovery_job_returns_conformed_columns(spark, sf0001):
    assert jobs.recover_quarantined_events(spark, sf0001).columns[:3] == ["source_uri", "line_no", "reason"]
