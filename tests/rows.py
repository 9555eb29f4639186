"""Hand-made raw events for tests: the golden messages m1 to m6 and odd rows.

Every record here is made up for the tests; addresses use example domains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SLOTS = ("send", "delivery", "open", "click", "bounce", "complaint", "reject")

MAIL_EVENTS = T.StructType([
    T.StructField("source_uri", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("eventType", T.StringType()),
    *[T.StructField(s, T.StringType()) for s in SLOTS],
    T.StructField("mail", T.StructType([
        T.StructField("timestamp", T.StringType()), T.StructField("source", T.StringType()),
        T.StructField("sendingAccountId", T.StringType()), T.StructField("messageId", T.StringType()),
        T.StructField("destination", T.ArrayType(T.StringType())),
        T.StructField("headersTruncated", T.BooleanType()),
        T.StructField("tags", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()), T.StructField("values", T.ArrayType(T.StringType()))]))),
        T.StructField("headers", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
        T.StructField("commonHeaders", T.StructType([
            T.StructField("from", T.ArrayType(T.StringType())), T.StructField("to", T.ArrayType(T.StringType())),
            T.StructField("messageId", T.StringType()), T.StructField("subject", T.StringType())])),
    ])),
])

SEND_TIME = "2024-01-01T10:00:00.000Z"

# (message, eventType, payload JSON) of the golden case.
GOLDEN = [
    ("m1", "Send", "{}"),
    ("m1", "Delivery", '{"timestamp":"2024-01-01T10:00:02.000Z"}'),
    ("m1", "Open", '{"timestamp":"2024-01-01T10:05:00.000Z"}'),
    ("m1", "Open", '{"timestamp":"2024-01-01T12:06:00.000+02:00"}'),
    ("m2", "Send", "{}"),
    ("m2", "Open", '{"timestamp":"2024-01-01T10:08:00.000Z"}'),
    ("m2", "Click", '{"timestamp":"2024-01-01T10:07:00.000Z"}'),
    ("m3", "Bounce", '{"timestamp":"2024-01-01T10:00:03.000Z","bounceType":"Permanent","bounceSubType":"General",'
                     '"bouncedRecipients":[{"emailAddress":"m3@example.com"}]}'),
    ("m4", "Complaint", '{"timestamp":"2024-01-01T11:00:00.000Z","complaintSubType":null,'
                        '"complaintFeedbackType":"Abuse","complainedRecipients":[{"emailAddress":"m4@example.com"}]}'),
    ("m5", "Complaint", '{"timestamp":"2024-01-01T11:30:00.000Z","complaintFeedbackType":"Abuse",'
                        '"complainedRecipients":[{"emailAddress":"m5@example.com"}]}'),
    ("m6", "Reject", '{"reason":"blocked"}'),
]


def mail(message_id, send_time=SEND_TIME, to=None, tags=(("campaign", ("c1",)),), headers=()):
    to = to if to is not None else [f"{message_id}@example.com"]
    return {"timestamp": send_time, "source": "news@example.com", "sendingAccountId": "111122223333",
            "messageId": message_id, "destination": to, "headersTruncated": False,
            "tags": [{"name": n, "values": list(v)} for n, v in tags],
            "headers": [{"name": n, "value": v} for n, v in headers],
            "commonHeaders": {"from": ["news@example.com"], "to": to, "messageId": f"<h-{message_id}>",
                              "subject": "Digest"}}


def event(event_type, payload, message_id, *, slot=None, uri="s3a://bucket/landing/x/part.json",
          line_no=1, arrived=dt.datetime(2024, 1, 1, 12, 0), **mail_kwargs):
    row = {"source_uri": uri, "line_no": line_no, "arrived_at": arrived, "eventType": event_type,
           **{s: None for s in SLOTS}, "mail": mail(message_id, **mail_kwargs) if message_id is not None
           else None}
    target = slot if slot is not None else (event_type or "").lower()
    if target in SLOTS:
        row[target] = payload
    return row


def golden_events(spark: SparkSession) -> DataFrame:
    rows = [event(t, p, m, uri=f"s3a://bucket/landing/{t.lower()}/part.json", line_no=i + 1)
            for i, (m, t, p) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, MAIL_EVENTS)


def rows_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), MAIL_EVENTS)
