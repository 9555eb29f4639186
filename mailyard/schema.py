"""Schemas of the raw email events, the conformed event table and derived tables.

The raw schema is fixed and fully nullable: nothing is inferred when reading.
Payloads stay JSON text and are inspected by key, because their shape differs
per event class.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven event classes, in the order the class folders are processed.
EVENT_CLASSES = ("open", "delivery", "complaint", "send", "reject", "bounce", "click")

# Payload slots in the order used when a row's filled slots are listed.
SLOT_ORDER = ("send", "delivery", "open", "click", "bounce", "complaint", "reject")

# Event types as the mail service writes them.
CANONICAL_EVENT_TYPES = ("Send", "Delivery", "Open", "Click", "Bounce", "Complaint", "Reject")

# Classes whose payload carries a "timestamp" key.
TIMED_CLASSES = ("delivery", "open", "click", "bounce", "complaint")

_S = T.StringType()

COMMON_HEADERS = T.StructType([
    T.StructField("from", T.ArrayType(_S)),
    T.StructField("to", T.ArrayType(_S)),
    T.StructField("messageId", _S),
    T.StructField("subject", _S),
])

HEADERS = T.ArrayType(T.StructType([T.StructField("name", _S), T.StructField("value", _S)]))


def mail_envelope(tags_type: T.DataType) -> T.StructType:
    """The `mail` envelope struct; tags are a map in JSON files, entries in tables."""
    return T.StructType([
        T.StructField("timestamp", _S),
        T.StructField("source", _S),
        T.StructField("sendingAccountId", _S),
        T.StructField("messageId", _S),
        T.StructField("destination", T.ArrayType(_S)),
        T.StructField("headersTruncated", T.BooleanType()),
        T.StructField("tags", tags_type),
        T.StructField("headers", HEADERS),
        T.StructField("commonHeaders", COMMON_HEADERS),
    ])


TAGS_MAP = T.MapType(_S, T.ArrayType(_S))
TAGS_ENTRIES = T.ArrayType(T.StructType([
    T.StructField("name", _S), T.StructField("values", T.ArrayType(_S))]))

# One raw event as a JSON object: a type tag, seven payload slots and the envelope.
RAW_EVENT = T.StructType(
    [T.StructField("eventType", _S)]
    + [T.StructField(c, _S) for c in ("delivery", "send", "reject", "open", "bounce", "click", "complaint")]
    + [T.StructField("mail", mail_envelope(TAGS_MAP))]
)

# Column holding the text of a line the JSON reader could not parse.
CORRUPT_COLUMN = "_corrupt_record"

RAW_EVENT_WITH_CORRUPT = T.StructType(RAW_EVENT.fields + [T.StructField(CORRUPT_COLUMN, _S)])

# The 18-column conformed event table.
CONFORMED = T.StructType([
    T.StructField("event_class", _S),
    T.StructField("etl_time", T.TimestampType(), False),
    T.StructField("timestamp", _S),
    T.StructField("source", _S),
    T.StructField("account", _S),
    T.StructField("message_id", _S),
    T.StructField("from", T.ArrayType(_S)),
    T.StructField("to", T.ArrayType(_S)),
    T.StructField("messageId", _S),
    T.StructField("subject", _S),
    T.StructField("event_time", _S),
    T.StructField("event_type", _S),
    T.StructField("event_subclass", _S),
    T.StructField("event_recipients", _S),
    T.StructField("event_data", _S),
    T.StructField("bucket", _S),
    T.StructField("filename", _S),
    T.StructField("completion_time", T.TimestampType()),
])

CONFORMED_COLUMNS = tuple(f.name for f in CONFORMED.fields)

# Hour partition columns of written conformed files, zero-padded UTC fields of etl_time.
HOUR_PARTITIONS = ("year", "month", "day", "hour")

CONFORMED_PARTITIONED = T.StructType(
    CONFORMED.fields + [T.StructField(c, _S) for c in HOUR_PARTITIONS])

# The conformed table as stored in a relational database: arrays become JSON text.
CONFORMED_RELATIONAL = T.StructType([
    T.StructField(f.name, _S) if f.name in ("from", "to") else f for f in CONFORMED.fields
])

REQUESTS = T.StructType([
    T.StructField("message_id", _S),
    T.StructField("recipient", T.ArrayType(_S)),
    T.StructField("request_time", T.TimestampType()),
    T.StructField("region", _S),
])

# Journey counts in the order of the message-journey table.
JOURNEY_COUNTS = ("rejected", "sent", "delivered", "bounced", "opened", "clicked", "complained")

# Count column of each class.
COUNT_OF_CLASS = {
    "reject": "rejected", "send": "sent", "delivery": "delivered", "bounce": "bounced",
    "open": "opened", "complaint": "complained", "click": "clicked",
}
