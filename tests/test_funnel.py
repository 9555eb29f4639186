"""Journeys, stand-in requests and funnels on the golden messages, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailyard import jobs
from mailyard.operators.conform import conform
from mailyard.operators.journey import message_journey
from mailyard.operators.requests import derive_requests
from mailyard.plans.funnel import opened_not_clicked, region_funnel
from tests.rows import golden_events

REQUESTS = [(1, "m1", "EU"), (2, "m2", "EU"), (3, "m3", "NA"), (4, "m4", "NA"), (5, "m5", "NA"),
            (6, "m6", "APAC"), (7, "m7", "LATAM")]


@pytest.fixture(scope="module")
def journeys(spark):
    return message_journey(conform(golden_events(spark)))


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        [(i, m, [f"{m}@example.com"], dt.datetime(2024, 1, 1, 9, 59), r) for i, m, r in REQUESTS],
        "request_id bigint, message_id string, recipient array<string>, request_time timestamp, region string")


def test_journey(journeys):
    j = {r.message_id: r for r in journeys.collect()}
    assert j["m1"].opened == 2 and j["m1"].sent == 1 and j["m1"].delivered == 1
    assert j["m1"].completion_time == dt.datetime(2024, 1, 1, 10, 6)
    # No payload time: the send time stands in.
    assert j["m6"].completion_time == dt.datetime(2024, 1, 1, 10, 0)


def test_region_funnel(requests, journeys):
    got = {r.region: tuple(r)[1:] for r in region_funnel(requests, journeys).collect()}
    assert got == {
        "APAC": (1, 0, 0, 0, 0, 0, 0),
        "EU": (0, 2, 0, 1, 0, 3, 1),
        "LATAM": (None,) * 7,
        "NA": (0, 0, 1, 0, 2, 0, 0),
    }


def test_opened_not_clicked(requests, journeys):
    rows = opened_not_clicked(requests, journeys).collect()
    assert [r.message_id for r in rows] == ["m1"]


def test_derived_request_draws(spark):
    conformed = conform(golden_events(spark))
    reqs = {r.message_id: r for r in derive_requests(conformed, "message").collect()}
    assert set(reqs) == {"m1", "m2", "m3", "m4", "m5", "m6"}
    assert reqs["m6"].request_time is None
    delay = (dt.datetime(2024, 1, 1, 10, 0, 2) - reqs["m1"].request_time).total_seconds()
    assert delay in (0, 1, 2, 3, 4)
    assert derive_requests(conformed, "event").count() == 11


def test_funnel_laws(spark, sf001):
    conformed = jobs.conformed_events(spark, sf001)
    total = conformed.count()
    counts = ["rejected", "sent", "delivered", "bounced", "opened", "clicked", "complained"]
    j = jobs.message_journey(spark, sf001).agg(*[F.sum(c) for c in counts]).collect()[0]
    assert sum(j) == total
    derived = jobs.region_funnel_derived(spark, sf001).agg(*[F.sum(c) for c in counts]).collect()[0]
    assert sum(derived) == conformed.where(F.col("message_id").isNotNull()).count()
    rollup = jobs.send_volume_rollup(spark, sf001).groupBy("level").agg(F.sum("events").alias("e")).collect()
    assert {r.e for r in rollup} == {total}


def test_derived_funnels_equal_the_joins(spark, sf001):
    from mailyard.plans import funnel
    conformed = jobs.conformed_events(spark, sf001)
    journeys = message_journey(conformed)
    for grain, direct in (("message", funnel.derived_region_funnel), ("event", funnel.per_event_region_funnel)):
        joined = funnel.region_funnel(derive_requests(conformed, grain), journeys)
        assert sorted(map(tuple, direct(conformed).collect()), key=str) == sorted(
            map(tuple, joined.collect()), key=str)
