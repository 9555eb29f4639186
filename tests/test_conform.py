"""Conforming raw events: the golden messages and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailyard.operators.conform import conform
from mailyard.schema import CONFORMED_COLUMNS
from tests.rows import event, golden_events, rows_frame


@pytest.fixture(scope="module")
def golden(spark):
    return conform(golden_events(spark), carry=("line_no",)).orderBy("line_no").collect()


def test_columns_and_row_count(spark, golden):
    assert tuple(conform(golden_events(spark)).columns) == CONFORMED_COLUMNS
    assert len(golden) == 11


def test_golden_payload_fields(golden):
    got = [(r.message_id, r.event_class, r.event_type, r.event_subclass, r.event_recipients) for r in golden]
    assert got[7] == ("m3", "bounce", "permanent", "general", '[{"emailAddress":"m3@example.com"}]')
    assert got[8] == ("m4", "complaint", "none", "abuse", '[{"emailAddress":"m4@example.com"}]')
    # No complaintSubType key: the complaint branch is not taken.
    assert got[9] == ("m5", "complaint", "", "", "[]")
    assert got[10] == ("m6", "reject", "", "", "[]")


def test_golden_times(golden):
    times = [r.completion_time for r in golden]
    assert times[0] is None and golden[0].event_time == ""
    assert times[1] == dt.datetime(2024, 1, 1, 10, 0, 2)
    # The same instant written with an offset.
    assert times[3] == dt.datetime(2024, 1, 1, 10, 6, 0)
    assert times[10] is None


@pytest.mark.parametrize("uri, bucket, filename", [
    ("s3a://b/k/x.json", "b", "k/x.json"),
    ("s3n://b/k/x.json", "b", "k/x.json"),
    ("s3://b/k/x.json", "b", "k/x.json"),
    ("file:/d/x.json", "not-supported", "file:/d/x.json"),
])
def test_file_lineage(spark, uri, bucket, filename):
    r = conform(rows_frame(spark, [event("Send", "{}", "m1", uri=uri)])).collect()[0]
    assert (r.bucket, r.filename) == (bucket, filename)


def test_odd_payloads(spark):
    rows = [
        event("Bounce", '{"bounceType":"Transient","complaintSubType":"OnAccountSuppressionList",'
                        '"complaintFeedbackType":null,"bouncedRecipients":[]}', "both", line_no=1),
        event("Bounce", '{"timestamp":null,"bounceType":"Transient"}', "nosub", line_no=2),
        event("Open", '{"timestamp":"2024-02-30 25:61:00"}', "junk", line_no=3),
        event("open", '{"timestamp": "2024-01-01T10:00:00.000Z",  "userAgent" : "x"}', "spaced", line_no=4),
        event("Open", None, "empty", line_no=5),
        event("Open", '{"timestamp":"2024-01-01T10:00:00.000Z"}', "wrong", slot="click", line_no=6),
        event("DeliveryDelay", '{}', "unknown", slot="delivery", line_no=7),
        event(None, '{}', "untyped", slot="send", line_no=8),
        event("Send", "{}", None, line_no=9),
    ]
    got = {r.line_no: r for r in conform(rows_frame(spark, rows), carry=("line_no",)).collect()}
    assert set(got) == {1, 2, 3, 4, 9}
    assert (got[1].event_type, got[1].event_subclass, got[1].event_recipients) == (
        "onaccountsuppressionlist", "none", "[]")
    assert got[2].event_time is None and got[2].event_subclass == "none" and got[2].completion_time is None
    assert got[3].event_time == "2024-02-30 25:61:00" and got[3].completion_time is None
    assert got[4].event_class == "open" and "  " in got[4].event_data
    assert got[9].message_id is None and got[9].timestamp is None


def test_fixed_slot_follows_the_folder(spark):
    rows = [event("Open", '{"timestamp":"2024-01-01T10:00:00.000Z","bounceType":"Permanent"}', "m1",
                  slot="bounce")]
    r = conform(rows_frame(spark, rows), slot="bounce").collect()[0]
    assert (r.event_class, r.event_type) == ("open", "permanent")


def test_fail_on_bad_record(spark):
    df = conform(rows_frame(spark, [event("Open", None, "m1")]), on_bad_record="fail")
    with pytest.raises(Exception):
        df.collect()


def test_conform_keeps_row_count_on_tables(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/mail_events.parquet")
    kept = raw.where(F.coalesce(*[F.when(F.lower("eventType") == c, F.col(c)) for c in
                                  ("send", "delivery", "open", "click", "bounce", "complaint", "reject")])
                     .isNotNull()).count()
    assert conform(raw).count() == kept


def test_tags_and_processing_time(spark):
    fixed = F.to_timestamp(F.lit("2024-02-03 04:05:06"))
    r = conform(golden_events(spark), include_tags=True, etl_time=fixed).collect()[0]
    assert r.tags == {"campaign": ["c1"]}
    assert r.etl_time == dt.datetime(2024, 2, 3, 4, 5, 6)


def test_hour_partitions_are_utc_and_zero_padded(spark):
    from mailyard.sinks.files import with_hour_partitions

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 7, 0, tzinfo=dt.timezone.utc),)], "etl_time timestamp")
        r = with_hour_partitions(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (r.year, r.month, r.day, r.hour) == ("2024", "03", "05", "07")
