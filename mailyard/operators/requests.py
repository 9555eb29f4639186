"""Stand-in send requests derived from the events themselves.

A deterministic hash of the key replaces a random draw, so reruns reproduce the
table: region LATAM, APAC and EU at 5% each and NA at 85%; a request time 0 to 4
seconds before the first completion time, weighted 1:2:2:2:1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.hashing import md5_prefix_int

# Regions drawn for hash residues 1, 2 and 3 of 20; every other residue is NA.
DRAWN_REGIONS = ("LATAM", "APAC", "EU")
DEFAULT_REGION = "NA"


def region_of(key: Column) -> Column:
    """Weighted region drawn from the key."""
    r = md5_prefix_int(F.concat(key, F.lit(":region"))) % 20
    expr = F.when(r == 1, F.lit(DRAWN_REGIONS[0]))
    for i, name in enumerate(DRAWN_REGIONS[1:], start=2):
        expr = expr.when(r == i, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_REGION))


def delay_seconds(key: Column) -> Column:
    """Request delay of 0 to 4 seconds drawn from the key."""
    return F.floor((md5_prefix_int(F.concat(key, F.lit(":delay"))) % 8 + 1) / 2).cast("int")


def minus_seconds(ts: Column, secs: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - secs.cast("bigint") * F.lit(1_000_000))


def derive_requests(conformed: DataFrame, grain: str = "message") -> DataFrame:
    """Requests at message grain (one per message_id) or event grain (one per event).

    Message grain keys on message_id, takes the greatest `to` list and the earliest
    completion time. Event grain keys on message_id, class and event time, keeps the
    row's own `to` and completion time, and keeps NULL message ids.
    """
    if grain == "message":
        base = (conformed.where(F.col("message_id").isNotNull())
                .groupBy("message_id")
                .agg(F.max("to").alias("recipient"), F.min("completion_time").alias("t"))
                .withColumn("k", F.col("message_id")))
    elif grain == "event":
        base = conformed.select(
            "message_id", F.col("to").alias("recipient"), F.col("completion_time").alias("t"),
            F.concat_ws(":", "message_id", "event_class", "event_time").alias("k"))
    else:
        raise ValueError("grain must be 'message' or 'event'")
    return base.select(
        "message_id", "recipient",
        minus_seconds(F.col("t"), delay_seconds(F.col("k"))).alias("request_time"),
        region_of(F.col("k")).alias("region"))
