"""Every table job keeps its work in the JVM: no Python UDF in any plan."""

from __future__ import annotations

import inspect

import pytest

from mailyard import jobs

WRITES = {"sink_json_roundtrip", "etl_all_classes", "processed_counts", "daily_partition_rewrite",
          "save_requests_if_absent", "message_thread_components", "thread_depth", "open_propensity_model",
          "complaint_risk_model"}
READ_ONLY = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == "mailyard.jobs" and n not in WRITES and n != "conformed_events")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.duplicate_requests(spark, sf0001))
    read_schema = plan.split("ReadSchema: ")[1].split(",")[0:4]
    assert "recipient" not in ",".join(read_schema) and "request_id" not in ",".join(read_schema)
    assert "IsNotNull(message_id)" in plan


def test_journey_pre_aggregates_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.message_journey(spark, sf0001))
    assert "partial_max" in plan and "partial_count" in plan
