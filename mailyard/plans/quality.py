"""Data-quality reports over landed events and send requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions import payload as P
from mailyard.functions import times, uri
from mailyard.operators.conform import conform, effective_time, with_payload
from mailyard.schema import CANONICAL_EVENT_TYPES, EVENT_CLASSES, JOURNEY_COUNTS, SLOT_ORDER, TIMED_CLASSES

# Validation rules in report order.
RULES = ("type_null", "type_unknown", "type_case", "payload_missing", "payload_wrong_slot",
         "message_id_null", "time_absent", "time_null", "time_junk", "subtype_absent")


def is_iso_instant(text):
    return times.instant(text).isNotNull()


def validation_report(raw: DataFrame) -> DataFrame:
    """Number of landed rows breaking each rule of the raw event schema (all rules listed)."""
    df = with_payload(raw).withColumn("__m", P.payload_map(F.col("__payload")))
    cls = F.col("__class")
    known = cls.isin(*EVENT_CLASSES)
    any_slot = F.coalesce(*[F.col(c) for c in SLOT_ORDER]).isNotNull()
    m = F.col("__m")
    timed = known & cls.isin(*TIMED_CLASSES) & F.col("__payload").isNotNull()
    ts = m["timestamp"]
    has_ts = P.has_key(m, "timestamp")
    conds = {
        "type_null": F.col("eventType").isNull(),
        "type_unknown": F.col("eventType").isNotNull() & ~known,
        "type_case": known & ~F.col("eventType").isin(*CANONICAL_EVENT_TYPES),
        "payload_missing": ~any_slot,
        "payload_wrong_slot": known & any_slot & F.col("__payload").isNull(),
        "message_id_null": F.col("mail.messageId").isNull(),
        "time_absent": timed & ~has_ts,
        "time_null": timed & has_ts & ts.isNull(),
        "time_junk": timed & ts.isNotNull() & ~is_iso_instant(ts),
        "subtype_absent": ((cls == "bounce") & F.col("__payload").isNotNull()
                           & P.has_key(m, "bounceType") & ~P.has_key(m, "bounceSubType")),
    }
    counts = df.agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conds.items()])
    stacked = ", ".join(f"'{n}', `{n}`" for n in RULES)
    return counts.selectExpr(f"stack({len(RULES)}, {stacked}) as (rule, rows)")


def unknown_event_types(raw: DataFrame) -> DataFrame:
    """Event types outside the seven classes, per class folder, with arrival range."""
    return (raw.where(~F.coalesce(F.lower("eventType").isin(*EVENT_CLASSES), F.lit(False)))
            .groupBy(F.col("eventType").alias("event_type"),
                     uri.class_folder(F.col("source_uri")).alias("folder"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival")))


def payload_slot_mismatch(raw: DataFrame) -> DataFrame:
    """Rows of a known class whose own payload slot is empty, with the slots that are filled."""
    df = with_payload(raw)
    return (df.where(F.col("__class").isin(*EVENT_CLASSES) & F.col("__payload").isNull())
            .select("source_uri", "line_no", F.col("eventType").alias("event_type"),
                    P.filled_slots().alias("filled_slots")))


def late_arrivals(raw: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Conformed events that landed more than `threshold_s` seconds after they happened."""
    c = conform(raw, carry=("source_uri", "line_no", "arrived_at"))
    t = effective_time()
    lateness_us = F.unix_micros("arrived_at") - F.unix_micros(t)
    return (c.select("source_uri", "line_no", "event_class", t.alias("event_time"), "arrived_at",
                     lateness_us.alias("__l"))
            .where(F.col("__l") > F.lit(threshold_s * 1_000_000))
            .select("source_uri", "line_no", "event_class", "event_time", "arrived_at",
                    F.floor(F.col("__l") / F.lit(1_000_000)).cast("bigint").alias("lateness_s")))


def unparseable_times(raw: DataFrame) -> DataFrame:
    """Conformed events whose payload time text is present but not readable as a time."""
    c = conform(raw, carry=("source_uri", "line_no"))
    return (c.where(F.col("event_time").isNotNull() & (F.col("event_time") != "")
                    & F.col("completion_time").isNull())
            .select("source_uri", "line_no", "event_class", "message_id", "event_time"))


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Messages requested more than once."""
    return (requests.where(F.col("message_id").isNotNull())
            .groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("requests"), F.min("request_time").alias("first_request"),
                 F.max("request_time").alias("last_request"),
                 F.count_distinct("region").alias("regions"))
            .where(F.col("requests") >= 2))


def null_message_ids(raw: DataFrame) -> DataFrame:
    """Rows without a message id, per class folder and event type as written."""
    return (raw.where(F.col("mail.messageId").isNull())
            .groupBy(uri.class_folder(F.col("source_uri")).alias("folder"),
                     F.col("eventType").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("rows")))


def journey_gaps(journeys: DataFrame) -> DataFrame:
    """Steps that a message must have taken but no event reports: a sign of lost event files."""
    others = [F.col(c) for c in JOURNEY_COUNTS if c != "sent"]
    gaps = F.array_compact(F.array(
        F.when(F.col("sent") == 0, "send"),
        F.when((F.col("delivered") == 0) & (F.col("opened") + F.col("clicked") > 0), "delivery"),
        F.when((F.col("sent") > 0) & (sum(others[1:], others[0]) == 0), "outcome")))
    return (journeys.where(F.col("message_id").isNotNull())
            .select("message_id", F.explode(gaps).alias("missing"), F.col("completion_time").alias("last_event")))
