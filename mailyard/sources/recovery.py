"""Bring quarantined lines that still hold a whole event back into the conformed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions import payload as P
from mailyard.operators.conform import conform
from mailyard.schema import CONFORMED_COLUMNS, SLOT_ORDER
from mailyard.sources.lines import quarantine_lines, raw_events

LINE_KEY = ("source_uri", "line_no")
RECOVERABLE = ("no_event_type", "no_payload")


def recovered_events(quarantine: DataFrame) -> DataFrame:
    """The quarantined lines that hold one payload and no unknown event type, as conformed events.

    The payload is the one filled slot, whatever its name. The class is the event type, or the
    slot's name where the type is missing.
    """
    raw = raw_events(quarantine.where(F.col("reason").isin(*RECOVERABLE)))
    raw = raw.withColumn("__slots", P.filled_slots()).withColumn("__payload_text", P.first_filled_slot())
    event_class = F.coalesce(F.lower("eventType"), F.get("__slots", F.lit(0)))
    whole = raw.where((F.size("__slots") == 1) & event_class.isin(*SLOT_ORDER)).withColumn("eventType", event_class)
    placed = whole.withColumns({slot: F.when(F.col("eventType") == slot, F.col("__payload_text")) for slot in SLOT_ORDER})
    return conform(placed, carry=(*LINE_KEY, "reason")).select(*LINE_KEY, "reason", *CONFORMED_COLUMNS)


def load_lines(lines: DataFrame, root: str) -> None:
    """Store raw lines as load 0: conformed events, and quarantined lines beside them."""
    conform(raw_events(lines), carry=LINE_KEY).write.mode("overwrite").parquet(f"{root}/conformed/load=0")
    quarantine_lines(lines).write.mode("overwrite").parquet(f"{root}/quarantine/load=0")


def recover(spark: SparkSession, root: str, load: int) -> DataFrame:
    """Add the recovered lines of the quarantine before `load` to the conformed table; return them.

    The quarantine after a load is its own folder, without the recovered lines. A repeated load
    replaces what it wrote before, so a run that died halfway adds nothing twice.
    """
    before = spark.read.parquet(f"{root}/quarantine/load={load - 1}")
    recovered_events(before).write.mode("overwrite").parquet(f"{root}/conformed/load={load}")
    added = spark.read.parquet(f"{root}/conformed/load={load}")
    before.join(added, list(LINE_KEY), "left_anti").write.mode("overwrite").parquet(f"{root}/quarantine/load={load}")
    return added
