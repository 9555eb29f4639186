"""Event identity and deduplication of re-delivered events.

Two landed rows are the same event when they are equal in every column except
their file lineage (source_uri, line_no, arrived_at). The identity is a 128-bit hash
of those columns, so the shuffle carries a short key instead of the whole row, and partial aggregation collapses copies before the shuffle: a
group of copies however large costs one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.hashing import row_digest

LINEAGE = ("source_uri", "line_no", "arrived_at")


def identity_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in LINEAGE]


def event_identity(raw: DataFrame) -> Column:
    """Digest of every column except the lineage columns (NULL equal to NULL)."""
    return row_digest(*[F.col(c) for c in identity_columns(raw)])


def with_identity(raw: DataFrame, name: str = "event_key") -> DataFrame:
    return raw.withColumn(name, event_identity(raw))


def _first_landed() -> Column:
    return F.struct(F.col("arrived_at"), F.col("source_uri"), F.col("line_no"))


def dedup_report(raw: DataFrame) -> DataFrame:
    """One row per distinct event: the earliest-landed copy's lineage and the number of copies."""
    keyed = with_identity(raw)
    first = F.min(F.struct(_first_landed().alias("o"), F.col("mail.messageId").alias("message_id"),
                           F.col("eventType").alias("event_type")))
    return (keyed.groupBy("event_key")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("f.o.source_uri").alias("source_uri"), F.col("f.o.line_no").alias("line_no"),
                    F.col("f.o.arrived_at").alias("arrived_at"), F.col("f.message_id").alias("message_id"),
                    F.col("f.event_type").alias("event_type"), "copies"))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per lower-cased event type: rows, distinct events, exact repeats and re-delivered events."""
    keyed = with_identity(raw).withColumn("event_class", F.lower("eventType"))
    per_event = (keyed.groupBy("event_class", "event_key")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count_distinct("source_uri", "line_no").alias("positions"),
                      F.count_distinct("source_uri").alias("files")))
    return (per_event.groupBy("event_class")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("events"),
                 (F.sum("n") - F.sum("positions")).alias("exact_repeats"),
                 F.count_if(F.col("files") > 1).alias("redelivered")))


def distinct_conformed(raw: DataFrame, columns: list[str], *, where: Column | None = None,
                       extra: dict[str, Column] | None = None) -> DataFrame:
    """`columns` of the conformed events, one row per distinct event (its earliest-landed
    copy).

    Only those columns pass through the deduplicating aggregation, and `where` (a
    condition on conformed columns, equal on all copies of an event) is applied before
    it. `extra` adds columns computed from the raw row, available to `columns`.
    """
    from mailyard.operators.conform import conform

    keyed = with_identity(raw)
    extra = extra or {}
    if extra:
        keyed = keyed.withColumns(extra)
    conformed = conform(keyed, carry=("event_key", *LINEAGE, *extra))
    if where is not None:
        conformed = conformed.where(where)
    first = F.min(F.struct(_first_landed().alias("__o"), *[F.col(c) for c in columns]))
    return (conformed.groupBy("event_key").agg(first.alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in columns]))
