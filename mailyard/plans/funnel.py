"""Funnels that join send requests to message journeys.

Journeys are aggregated to one row per message before the join, so the join is
many-to-one on message_id and both sides shuffle on that key; neither side is
broadcast because both grow with the data (AQE may still pick a broadcast at run
time when a side turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.conform import effective_time
from mailyard.operators.journey import CLASS_OF_COUNT, message_journey
from mailyard.operators.requests import DEFAULT_REGION, DRAWN_REGIONS, region_of

# Sums of the region funnel, in their order.
FUNNEL_COUNTS = ("rejected", "sent", "bounced", "delivered", "complained", "opened", "clicked")


def region_funnel(requests: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per region of the requests: the sum of each journey count over matched requests.

    Every request is kept (left join); a region whose requests match nothing sums to
    NULL. A message with two requests counts twice.
    """
    j = journeys.select("message_id", *FUNNEL_COUNTS)
    return (requests.select("message_id", "region")
            .join(j, "message_id", "left")
            .groupBy("region")
            .agg(*[F.sum(c).alias(c) for c in FUNNEL_COUNTS]))


def opened_not_clicked(requests: DataFrame, journeys: DataFrame) -> DataFrame:
    """Requests whose message was opened at least once and never clicked."""
    j = journeys.where((F.col("opened") > 0) & (F.col("clicked") == 0)).select(
        "message_id", F.col("recipient").alias("journey_recipient"), "completion_time",
        "rejected", "sent", "delivered", "bounced", "opened", "clicked", "complained")
    return (requests.select("request_id", "message_id", "recipient", "request_time", "region")
            .join(j, "message_id", "inner")
            .select("request_id", "message_id", "recipient", "request_time", "region",
                    "journey_recipient", "completion_time", "rejected", "sent", "delivered",
                    "bounced", "opened", "clicked", "complained"))


def unmatched_requests(requests: DataFrame, conformed: DataFrame) -> DataFrame:
    """Requests whose message_id appears in no conformed event (NULL ids never match).

    The event ids are made distinct before the anti join, so a message holding a large
    share of all events is one row on the join's right side, not a hot partition.
    """
    ids = conformed.select("message_id").where(F.col("message_id").isNotNull()).distinct()
    return (requests.join(ids, "message_id", "left_anti")
            .select("request_id", "message_id", "request_time", "region"))


def orphan_events(requests: DataFrame, conformed: DataFrame) -> DataFrame:
    """Messages with conformed events but no send request."""
    per_message = (conformed.where(F.col("message_id").isNotNull())
                   .select("message_id", "account", effective_time().alias("t"))
                   .groupBy("message_id")
                   .agg(F.max("account").alias("account"), F.count(F.lit(1)).alias("events"),
                        F.min("t").alias("first_time"), F.max("t").alias("last_time")))
    ids = requests.select("message_id").where(F.col("message_id").isNotNull())
    return per_message.join(ids, "message_id", "left_anti").select(
        "message_id", "account", "events", "first_time", "last_time")


def funnel_rates_by_region(requests: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per trimmed, upper-cased region: requested messages with a journey, and the
    delivery, open and click rates among them."""
    req = (requests.select(F.upper(F.trim("region")).alias("region"), "message_id")
           .distinct())
    j = journeys.where(F.col("message_id").isNotNull()).select(
        "message_id",
        (F.col("delivered") > 0).alias("d"), (F.col("opened") > 0).alias("o"),
        (F.col("clicked") > 0).alias("c"))
    matched = req.join(j, "message_id", "left")
    per_region = matched.groupBy("region").agg(
        F.count("d").alias("messages"),
        F.count_if(F.col("d")).alias("delivered"),
        F.count_if(F.col("o")).alias("opened"),
        F.count_if(F.col("c")).alias("clicked"))

    def rate(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    return per_region.select(
        "region", "messages", "delivered", "opened", "clicked",
        rate("delivered", "messages").alias("delivery_rate"),
        rate("opened", "delivered").alias("open_rate"),
        rate("clicked", "opened").alias("click_rate"))


def derived_region_funnel(conformed: DataFrame) -> DataFrame:
    """The region funnel of the message-grain stand-in requests, without a join.

    Each message with an id has exactly one stand-in request, whose region is drawn
    from the id, and one journey; so the funnel is the journeys summed per drawn region.
    """
    journeys = message_journey(conformed.where(F.col("message_id").isNotNull()))
    return (journeys.withColumn("region", region_of(F.col("message_id")))
            .groupBy("region").agg(*[F.sum(c).alias(c) for c in FUNNEL_COUNTS]))


def per_event_region_funnel(conformed: DataFrame) -> DataFrame:
    """The region funnel of the event-grain stand-in requests (one per event), without a join.

    One aggregation per message counts its events by class and its requests by drawn
    region; a message's counts then enter each region once per request there. Requests
    without a message id match no journey: their regions appear with NULL sums unless
    other requests fill them.
    """
    key = F.concat_ws(":", "message_id", "event_class", "event_time")
    counts = [F.count_if(F.col("event_class") == CLASS_OF_COUNT[n]).alias(n) for n in FUNNEL_COUNTS]
    regions = (*DRAWN_REGIONS, DEFAULT_REGION)
    per_message = (conformed.select("message_id", "event_class", region_of(key).alias("region"))
                   .groupBy("message_id")
                   .agg(*counts, *[F.count_if(F.col("region") == r).alias(f"n_{r}") for r in regions]))
    requests = F.explode(F.array(*[F.struct(F.lit(r).alias("region"), F.col(f"n_{r}").alias("n"))
                                   for r in regions])).alias("q")
    rows = per_message.select("message_id", *FUNNEL_COUNTS, requests).where(F.col("q.n") > 0)
    matched = F.col("message_id").isNotNull()
    return rows.groupBy(F.col("q.region").alias("region")).agg(
        *[F.sum(F.when(matched, F.col("q.n") * F.col(c))).alias(c) for c in FUNNEL_COUNTS])
