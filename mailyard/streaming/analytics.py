"""Streaming analytics over raw landed events.

Every function takes raw events (the landed-events columns) as a streaming or a
batch DataFrame and gives the same result for either, so a backfill can run as a batch.
Event time is the effective time: payload time, else the envelope send time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.functions import payload as P
from mailyard.functions import times
from mailyard.operators.conform import conform, effective_time
from mailyard.operators.dedup import event_identity
from mailyard.operators.journey import CLASS_OF_COUNT
from mailyard.operators.sequence import sequence_within
from mailyard.plans.engagement import STATUS_PRIORITY, _rank
from mailyard.schema import JOURNEY_COUNTS

WATERMARK = "7 days"


def drop_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key: within the watermark on a stream (bounded state), outright
    on a batch."""
    return df.dropDuplicatesWithinWatermark(keys) if df.isStreaming else df.dropDuplicates(keys)


def timed_events(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Conformed events with their effective time as `event_time`; rows without one dropped."""
    c = conform(raw, carry=carry)
    return (c.withColumn("event_time", effective_time())
            .where(F.col("event_time").isNotNull()))


def hourly_class_counts(raw: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Events per class in tumbling one-hour event-time windows aligned to UTC hours."""
    ev = timed_events(raw).select("event_class", "event_time").withWatermark("event_time", watermark)
    return (ev.groupBy(F.window("event_time", "1 hour").alias("w"), "event_class")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_class", "events"))


def sliding_bounce_rate(raw: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Per account: deliveries, bounces and bounce rate in one-hour windows every 15 minutes."""
    ev = (timed_events(raw).where(F.col("event_class").isin("delivery", "bounce"))
          .select("account", "event_class", "event_time").withWatermark("event_time", watermark))
    agg = (ev.groupBy("account", F.window("event_time", "1 hour", "15 minutes").alias("w"))
           .agg(F.count_if(F.col("event_class") == "delivery").alias("deliveries"),
                F.count_if(F.col("event_class") == "bounce").alias("bounces")))
    return agg.select("account", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "deliveries", "bounces",
                      (F.col("bounces") / (F.col("deliveries") + F.col("bounces"))).alias("bounce_rate"))


# Events further apart than this start a new engagement session. Session windows
# close a gap of exactly this length, so the window gap is one microsecond more.
SESSION_GAP_MINUTES = 30
_SESSION_WINDOW_GAP = f"{SESSION_GAP_MINUTES} minutes 1 microsecond"


def engagement_sessions(raw: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Per message: opens and clicks grouped into sessions split by 30 minutes of inactivity.

    A stream uses event-time session windows with state. A batch finds the same
    sessions as gaps and islands over each message's ordered events, split into
    per-minute buckets so that a message with a large share of all events is never
    one task (a batch plan with merging session windows must not have filters pushed
    below its aggregation, which a later join on the session start would do).
    """
    ev = (conform(raw).where(F.col("event_class").isin("open", "click")
                             & F.col("message_id").isNotNull() & F.col("completion_time").isNotNull())
          .select("message_id", "event_class", F.col("completion_time").alias("t")))
    if not raw.isStreaming:
        return _sessions_batch(ev)
    agg = (ev.withWatermark("t", watermark)
           .groupBy("message_id", F.session_window("t", _SESSION_WINDOW_GAP).alias("s"))
           .agg(F.count_if(F.col("event_class") == "open").alias("opens"),
                F.count_if(F.col("event_class") == "click").alias("clicks")))
    end = F.timestamp_micros(F.unix_micros(F.col("s.end")) - F.lit(1))
    return agg.select("message_id", F.col("s.start").alias("session_start"), end.alias("session_end"),
                      "opens", "clicks")


def _sessions_batch(ev: DataFrame) -> DataFrame:
    minute = F.floor(F.unix_micros("t") / F.lit(60_000_000))
    with_prev = sequence_within(ev, ["message_id"], [F.col("t")], minute, carry=["t"])
    gap_us = F.unix_micros("t") - F.unix_micros("prev_t")
    flagged = with_prev.withColumn("starts", F.when(
        F.col("prev_t").isNull() | (gap_us > F.lit(SESSION_GAP_MINUTES * 60_000_000)), 1).otherwise(0))
    numbered = sequence_within(flagged.select("message_id", "event_class", "t", "starts"), ["message_id"],
                               [F.col("t"), F.col("starts").desc()], minute, running=["starts"])
    per = numbered.groupBy("message_id", "run_starts").agg(
        F.min("t").alias("session_start"), F.max("t").alias("last"),
        F.count_if(F.col("event_class") == "open").alias("opens"),
        F.count_if(F.col("event_class") == "click").alias("clicks"))
    return per.select("message_id", "session_start",
                      (F.col("last") + F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")).alias("session_end"),
                      "opens", "clicks")


def first_seen_events(raw: DataFrame, retention: str = "7 days", watermark: str = "1 hour") -> DataFrame:
    """One row per distinct event, with the arrival time of its first copy.

    Copies that land within `retention` of each other fall into one session window of
    arrival time, whose state is one row per event. The row comes out when no further copy
    can join it, `retention` after the last one; files may land `watermark` out of order.
    """
    keyed = raw.select(event_identity(raw).alias("event_key"), F.col("mail.messageId").alias("message_id"),
                       F.col("eventType").alias("event_type"), P.first_filled_slot().alias("event_data"),
                       "arrived_at").withWatermark("arrived_at", watermark)
    first = F.min(F.struct("arrived_at", "message_id", "event_type", "event_data"))
    return (keyed.groupBy("event_key", F.session_window("arrived_at", retention)).agg(first.alias("f"))
            .select("f.message_id", "f.event_type", "f.event_data", F.col("f.arrived_at").alias("first_arrival")))


# Thresholds of the account health alerts.
MIN_VOLUME = 100
BOUNCE_LIMIT = 0.05
COMPLAINT_LIMIT = 0.001


def daily_account_rates(raw: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Per account and one-day event-time window of distinct events: deliveries, bounces,
    complaints and their rates."""
    keyed = raw.withColumn("event_key", event_identity(raw))
    ev = (timed_events(keyed, carry=("event_key",))
          .select("event_key", "account", "event_class", "event_time")
          .withWatermark("event_time", watermark))
    ev = drop_copies(ev, ["event_key"])
    daily = (ev.groupBy("account", F.window("event_time", "1 day").alias("w"))
             .agg(F.count_if(F.col("event_class") == "delivery").alias("deliveries"),
                  F.count_if(F.col("event_class") == "bounce").alias("bounces"),
                  F.count_if(F.col("event_class") == "complaint").alias("complaints")))
    return daily.select(
        "account", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        times.utc_date(F.col("w.start")).alias("day"), "deliveries", "bounces", "complaints",
        F.when(F.col("deliveries") + F.col("bounces") > 0,
               F.col("bounces") / (F.col("deliveries") + F.col("bounces"))).alias("bounce_rate"),
        F.when(F.col("deliveries") > 0, F.col("complaints") / F.col("deliveries")).alias("complaint_rate"))


def health_alerts(rates: DataFrame, min_volume: int = MIN_VOLUME, bounce_limit: float = BOUNCE_LIMIT,
                  complaint_limit: float = COMPLAINT_LIMIT) -> DataFrame:
    """One alert per (account, day, kind) whose bounce or complaint rate crosses its limit."""
    bounce = (F.col("deliveries") + F.col("bounces") >= min_volume) & (F.col("bounce_rate") > bounce_limit)
    complaint = (F.col("deliveries") >= min_volume) & (F.col("complaint_rate") > complaint_limit)
    kinds = F.filter(F.array(
        F.when(bounce, F.struct(F.lit("bounce").alias("kind"), F.col("bounce_rate").alias("rate"))),
        F.when(complaint, F.struct(F.lit("complaint").alias("kind"), F.col("complaint_rate").alias("rate")))),
        lambda k: k.isNotNull())
    return (rates.select("account", "day", F.explode(kinds).alias("a"))
            .select("account", "day", F.col("a.kind").alias("kind"), F.col("a.rate").alias("rate")))


def journey_partials(raw: DataFrame) -> DataFrame:
    """Journey of each message over the given events alone."""
    c = conform(raw).select("message_id", "to", "event_class", effective_time().alias("t"))
    counts = [F.count_if(F.col("event_class") == CLASS_OF_COUNT[n]).alias(n) for n in JOURNEY_COUNTS]
    return c.groupBy("message_id").agg(F.max("to").alias("recipient"), F.max("t").alias("completion_time"),
                                       *counts)


def journeys_combined(partials: DataFrame) -> DataFrame:
    """Partial journeys of the same message added up."""
    return partials.groupBy("message_id").agg(
        F.max("recipient").alias("recipient"), F.max("completion_time").alias("completion_time"),
        *[F.sum(n).alias(n) for n in JOURNEY_COUNTS])


def status_partials(raw: DataFrame) -> DataFrame:
    """Latest event of each message over the given events alone; ties go by priority."""
    c = conform(raw).where(F.col("message_id").isNotNull())
    prio = F.lit(len(STATUS_PRIORITY)) - _rank(F.col("event_class"), STATUS_PRIORITY)
    rows = c.select("message_id", F.struct(effective_time().alias("t"), prio.alias("prio"), "event_class").alias("e"))
    return (rows.where(F.col("e.t").isNotNull()).groupBy("message_id")
            .agg(F.max("e").alias("latest"), F.count(F.lit(1)).alias("events")))


def statuses_combined(partials: DataFrame) -> DataFrame:
    """The latest event and the number of events of each message among its partial statuses."""
    return partials.groupBy("message_id").agg(F.max("latest").alias("latest"), F.sum("events").alias("events"))


def message_statuses(combined: DataFrame) -> DataFrame:
    """Each message's status: the class of its latest event."""
    return combined.select("message_id", F.col("latest.event_class").alias("status"), F.col("latest.t").alias("status_time"), "events")


def _distinct_timed(raw: DataFrame, event_class: str, time_name: str, watermark: str) -> DataFrame:
    keyed = raw.withColumn("event_key", event_identity(raw))
    c = conform(keyed, carry=("event_key",))
    return (c.where((F.col("event_class") == event_class) & F.col("message_id").isNotNull()
                    & F.col("completion_time").isNotNull())
            .select("event_key", "message_id", F.col("completion_time").alias(time_name))
            .withWatermark(time_name, watermark)
            .transform(lambda df: drop_copies(df, ["event_key"])))


def click_open_attribution(raw: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Per distinct click: distinct opens of the same message in the hour up to the click,
    and the latest of them.

    Neither form builds click-open pairs. A stream collects the distinct clicks and opens of
    each message in two-hour windows, one starting every hour. A click goes only to the window
    that also holds the whole hour before its own, so every open it can count is beside it, and
    the state of a message with very many events stays that of two hours. Clicks come out once
    the watermark passes the end of their window (no earlier open can arrive any more), their
    opens found by a sorted search (see _opens_before). A batch counts with running sums over
    each message's ordered events (see _attribution_by_counting).
    """
    if not raw.isStreaming:
        return _attribution_by_counting(raw)
    keyed = conform(raw.withColumn("event_key", event_identity(raw)), carry=("event_key",))
    is_click = F.col("event_class") == "click"
    events = (keyed.where(F.col("event_class").isin("open", "click") & F.col("message_id").isNotNull()
                          & F.col("completion_time").isNotNull())
              .withWatermark("completion_time", watermark)
              .select("message_id", "event_class", F.window("completion_time", "2 hours", "1 hour").alias("w"),
                      F.struct(F.unix_micros("completion_time").alias("t"), "event_key").alias("e"))
              .where(~is_click | (F.col("e.t") >= F.unix_micros("w.start") + F.lit(_HOUR_US))))
    # Copies of an event are equal in time and key, so a set keeps one of them.
    sides = (events.groupBy("message_id", "w")
             .agg(F.collect_set(F.when(is_click, F.col("e"))).alias("clicks"),
                  F.collect_set(F.when(~is_click, F.col("e"))).alias("opens"))
             .where(F.size("clicks") > 0))
    found = sides.select("message_id", "clicks", _opens_before(F.col("clicks.t"), F.col("opens.t")).alias("found"))
    per_click = found.select("message_id", F.explode(F.arrays_zip(
        F.col("clicks").alias("click"), F.col("found.opens").alias("opens"), F.col("found.last").alias("last"))).alias("c"))
    return per_click.select(
        F.col("c.click.event_key").alias("click_key"), "message_id", F.timestamp_micros("c.click.t").alias("click_time"),
        F.col("c.opens").alias("opens_in_hour"), F.when(F.col("c.opens") > 0, F.timestamp_micros("c.last")).alias("last_open"))


_HOUR_US = 3_600_000_000


@F.pandas_udf(T.StructType([T.StructField("opens", T.ArrayType(T.LongType())), T.StructField("last", T.ArrayType(T.LongType()))]))
def _opens_before(clicks: pd.Series, opens: pd.Series) -> pd.DataFrame:
    """For each click time, the number of opens in the hour up to it and the latest open up to it (0 if none)."""
    counts, latest = [], []
    for click, times_of_opens in zip(clicks, opens, strict=True):
        ordered = np.sort(times_of_opens)
        upto = np.searchsorted(ordered, click, side="right")
        counts.append(upto - np.searchsorted(ordered, click - _HOUR_US, side="left"))
        latest.append(np.append(0, ordered)[upto])
    return pd.DataFrame({"opens": counts, "last": latest})


def _attribution_by_counting(raw: DataFrame) -> DataFrame:
    """Opens in the hour up to each click, from running counts over each message's events.

    Opens, clicks and one probe per click at click time minus one hour are ordered per
    message by time, and at equal times probe, then opens, then clicks. The running
    number of opens at a click minus the number at its probe is the count of opens in
    [click - 1 hour, click]; the running latest open time at the click is the last of them.
    """
    clicks = _distinct_timed(raw, "click", "click_time", WATERMARK).withColumnRenamed("event_key", "click_key")
    opens = _distinct_timed(raw, "open", "open_time", WATERMARK)
    key_type = clicks.schema["click_key"].dataType
    hour_us = F.lit(3_600_000_000)
    rows = (
        opens.select("message_id", F.col("open_time").alias("t"), F.lit(1).alias("kind"),
                     F.lit(None).cast(key_type).alias("click_key"), F.lit(1).alias("is_open"),
                     F.col("open_time").alias("open_t"))
        .unionByName(clicks.select(
            "message_id", F.timestamp_micros(F.unix_micros("click_time") - hour_us).alias("t"),
            F.lit(0).alias("kind"), "click_key", F.lit(0).alias("is_open"),
            F.lit(None).cast("timestamp").alias("open_t")))
        .unionByName(clicks.select(
            "message_id", F.col("click_time").alias("t"), F.lit(2).alias("kind"), "click_key",
            F.lit(0).alias("is_open"), F.lit(None).cast("timestamp").alias("open_t"))))
    minute = F.floor(F.unix_micros("t") / F.lit(60_000_000))
    counted = sequence_within(rows, ["message_id"], [F.col("t"), F.col("kind")], minute,
                              running=["is_open"], running_max=["open_t"])
    at_click = counted.where(F.col("kind") == 2).select(
        "click_key", "message_id", F.col("t").alias("click_time"),
        F.col("run_is_open").alias("upto"), F.col("max_open_t").alias("latest"))
    at_probe = counted.where(F.col("kind") == 0).select("click_key", F.col("run_is_open").alias("before"))
    n = F.col("upto") - F.col("before")
    return at_click.join(at_probe, "click_key").select(
        "click_key", "message_id", "click_time", n.cast("bigint").alias("opens_in_hour"),
        F.when(n > 0, F.col("latest")).alias("last_open"))


def events_in_time(raw: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """File and line of every event that an hourly aggregate with this watermark counts.

    On a stream, an event whose hour the watermark has passed is dropped and never comes out.
    """
    ev = (timed_events(raw, carry=("source_uri", "line_no")).select("source_uri", "line_no", "event_time")
          .withWatermark("event_time", watermark))
    return (ev.groupBy(F.window("event_time", "1 hour"), "source_uri", "line_no").agg(F.count(F.lit(1)).alias("n"))
            .select("source_uri", "line_no"))


def events_dropped(raw: DataFrame, in_time: DataFrame) -> DataFrame:
    """Events with an event time that `in_time`, the output of a finished stream, lacks."""
    ev = timed_events(raw, carry=("source_uri", "line_no", "arrived_at"))
    return (ev.join(in_time, ["source_uri", "line_no"], "left_anti")
            .select("source_uri", "line_no", "event_class", "message_id", "event_time", "arrived_at"))
