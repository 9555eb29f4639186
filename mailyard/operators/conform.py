"""Conform raw email events to the flat 18-column event table.

The same transform serves batch and streaming inputs: it is projections and one
filter only, so it keeps whole-stage codegen and never shuffles. Each payload is
parsed once (see `mailyard.functions.payload`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.functions import payload as P
from mailyard.functions import times, uri
from mailyard.schema import CONFORMED_COLUMNS, EVENT_CLASSES

_PAYLOAD = "__payload"
_PARSED = "__parsed"
_CLASS = "__class"


def with_payload(raw: DataFrame, slot: str | None = None) -> DataFrame:
    """Add the lower-cased class and the payload it selects (or the fixed `slot`)."""
    if slot is not None and slot not in EVENT_CLASSES:
        raise ValueError(f"unknown event class {slot!r}")
    event_class = F.lower(F.col("eventType"))
    payload = F.col(slot) if slot else P.slot_of_class(event_class)
    return raw.select("*", event_class.alias(_CLASS), payload.alias(_PAYLOAD))


def conform(
    raw: DataFrame,
    *,
    slot: str | None = None,
    etl_time: Column | None = None,
    carry: Sequence[str] = (),
    include_tags: bool = False,
    on_bad_record: str = "skip",
) -> DataFrame:
    """Raw events (raw event columns plus `source_uri`) to conformed events.

    slot: take every payload from this class's slot, as a class folder dictates;
        by default each row's payload is the slot named by its lower-cased eventType.
    etl_time: processing-time column; the query's current timestamp by default.
    carry: raw columns to append after the conformed columns (lineage, arrival time).
    include_tags: also append the message tags as a `tags` map column.
    on_bad_record: 'skip' leaves out rows without a payload; 'fail' raises on the first.
    """
    if on_bad_record not in ("skip", "fail"):
        raise ValueError("on_bad_record must be 'skip' or 'fail'")
    if slot is not None and slot not in EVENT_CLASSES:
        raise ValueError(f"unknown event class {slot!r}")
    event_class = F.lower(F.col("eventType"))
    payload = F.col(slot) if slot else P.slot_of_class(event_class)
    # Envelope fields become flat columns in the first projection, so the scan reads
    # only these nested fields whatever the later steps use.
    extra = [F.col(c) for c in carry]
    if include_tags:
        extra.append(tags_map(raw).alias("tags"))
    base = raw.select(
        event_class.alias("event_class"),
        F.col("mail.timestamp").alias("timestamp"),
        F.col("mail.source").alias("source"),
        F.col("mail.sendingAccountId").alias("account"),
        F.col("mail.messageId").alias("message_id"),
        F.col("mail.commonHeaders.from").alias("from"),
        F.col("mail.commonHeaders.to").alias("to"),
        F.col("mail.commonHeaders.messageId").alias("messageId"),
        F.col("mail.commonHeaders.subject").alias("subject"),
        payload.alias(_PAYLOAD),
        F.col("source_uri").alias("__source_uri"),
        *extra)
    has_payload = F.col(_PAYLOAD).isNotNull()
    if on_bad_record == "fail":
        has_payload = F.when(has_payload, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("event without payload in "),
                                   F.coalesce(F.col("__source_uri"), F.lit("?")))))
    parsed = base.where(has_payload).select("*", P.payload_map(F.col(_PAYLOAD)).alias(_PARSED))
    fields = P.event_fields(F.col(_PARSED))
    src = F.col("__source_uri")
    cols = [
        F.col("event_class"),
        (etl_time if etl_time is not None else F.current_timestamp()).alias("etl_time"),
        "timestamp", "source", "account", "message_id", "from", "to", "messageId", "subject",
        fields["event_time"].alias("event_time"),
        fields["event_type"].alias("event_type"),
        fields["event_subclass"].alias("event_subclass"),
        fields["event_recipients"].alias("event_recipients"),
        F.col(_PAYLOAD).alias("event_data"),
        uri.bucket(src).alias("bucket"),
        uri.object_key(src).alias("filename"),
        times.instant(fields["event_time"]).alias("completion_time"),
    ]
    tail = [F.col(c) for c in carry] + ([F.col("tags")] if include_tags else [])
    out = parsed.select(*cols, *tail)
    assert tuple(out.columns[: len(CONFORMED_COLUMNS)]) == CONFORMED_COLUMNS
    return out


def tags_map(raw: DataFrame) -> Column:
    """Message tags as map<name, values>, whether stored as a map or as a list of entries."""
    tags = F.col("mail.tags")
    if isinstance(raw.schema["mail"].dataType["tags"].dataType, T.MapType):
        return tags
    return F.map_from_entries(F.transform(tags, lambda e: F.struct(e["name"], e["values"])))


def conformed_with_lineage(raw: DataFrame, **kwargs) -> DataFrame:
    """Conformed events carrying source_uri, line_no and arrived_at of their raw row."""
    return conform(raw, carry=("source_uri", "line_no", "arrived_at"), **kwargs)


def effective_time() -> Column:
    """completion_time, else the envelope send time (mail timestamp) as an instant."""
    return F.coalesce(F.col("completion_time"), times.instant(F.col("timestamp")))
