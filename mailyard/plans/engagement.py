"""Engagement reports: per message, recipient, domain, campaign and cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions import addresses, times
from mailyard.functions import payload as P
from mailyard.operators.conform import conform, effective_time
from mailyard.operators.dedup import distinct_conformed
from mailyard.operators.journey import message_journey
from mailyard.operators.sequence import sequence_within
from mailyard.schema import JOURNEY_COUNTS

# Classes in the order used to break ties of equal times in a message timeline.
TIMELINE_CLASS_ORDER = ("send", "reject", "delivery", "bounce", "open", "click", "complaint")

# Classes in priority order when a message's latest events share one time.
STATUS_PRIORITY = ("complaint", "bounce", "click", "open", "delivery", "reject", "send")


def _rank(col: Column, order: tuple[str, ...]) -> Column:
    expr = None
    for i, c in enumerate(order):
        expr = F.when(col == c, F.lit(i)) if expr is None else expr.when(col == c, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def campaign_tag(tags: Column) -> Column:
    """First value of the tag entry named 'campaign' (tags as a list of entries or a map)."""
    entry = F.filter(tags, lambda e: e["name"] == "campaign")
    return F.try_element_at(F.try_element_at(entry, F.lit(1))["values"], F.lit(1))


def recipient_domain_stats(journeys: DataFrame) -> DataFrame:
    """Per recipient domain: messages to it and how many were delivered, bounced, opened, clicked."""
    rows = journeys.where(F.col("message_id").isNotNull()).select(
        "delivered", "bounced", "opened", "clicked",
        F.explode(F.array_distinct(F.transform("recipient", addresses.domain))).alias("domain"))
    return rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col(c) > 0).alias(c) for c in ("delivered", "bounced", "opened", "clicked")])


def campaign_funnel(raw: DataFrame) -> DataFrame:
    """Per campaign tag: messages, and how many were sent, delivered, bounced, opened, clicked,
    complained."""
    c = conform(raw.withColumn("campaign", campaign_tag(F.col("mail.tags"))), carry=("campaign",))
    per_message = (c.where(F.col("message_id").isNotNull()).groupBy("message_id")
                   .agg(F.max("campaign").alias("campaign"),
                        *[F.count_if(F.col("event_class") == k).alias(n) for k, n in (
                            ("send", "sent"), ("delivery", "delivered"), ("bounce", "bounced"),
                            ("open", "opened"), ("click", "clicked"), ("complaint", "complained"))]))
    cols = ("sent", "delivered", "bounced", "opened", "clicked", "complained")
    return per_message.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col(x) > 0).alias(x) for x in cols])


def top_clicked_links(raw: DataFrame, top: int = 5) -> DataFrame:
    """The `top` most clicked links of each campaign, over distinct click events."""
    c = distinct_conformed(raw, ["campaign", "event_data"], where=F.col("event_class") == "click",
                           extra={"campaign": campaign_tag(F.col("mail.tags"))})
    link = P.payload_map(F.col("event_data"))["link"]
    clicks = (c.select("campaign", F.substring_index(link, "?", 1).alias("link"))
              .where(F.col("link").isNotNull())
              .groupBy("campaign", "link").agg(F.count(F.lit(1)).alias("clicks")))
    w = Window.partitionBy("campaign").orderBy(F.desc("clicks"), F.asc("link"))
    return (clicks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("campaign", F.col("rank").cast("int").alias("rank"), "link", "clicks"))


def message_status_latest(conformed: DataFrame) -> DataFrame:
    """Each message's status: the class of its latest event, with class priority on ties."""
    t = effective_time()
    prio = F.lit(len(STATUS_PRIORITY)) - _rank(F.col("event_class"), STATUS_PRIORITY)
    rows = (conformed.where(F.col("message_id").isNotNull())
            .select("message_id", "event_class", t.alias("t"), prio.alias("prio"))
            .where(F.col("t").isNotNull()))
    return rows.groupBy("message_id").agg(
        F.max_by("event_class", F.struct("t", "prio")).alias("status"),
        F.max("t").alias("status_time"), F.count(F.lit(1)).alias("events"))


def time_to_first_open(conformed: DataFrame) -> DataFrame:
    """Per message: first delivery, first open, and the seconds between them."""
    rows = conformed.where(F.col("message_id").isNotNull() & F.col("completion_time").isNotNull())
    per = rows.groupBy("message_id").agg(
        F.min(F.when(F.col("event_class") == "delivery", F.col("completion_time"))).alias("first_delivery"),
        F.min(F.when(F.col("event_class") == "open", F.col("completion_time"))).alias("first_open"))
    return (per.where(F.col("first_delivery").isNotNull() & F.col("first_open").isNotNull())
            .withColumn("seconds", times.seconds_between(F.col("first_open"), F.col("first_delivery"))))


def recipient_engagement(journeys: DataFrame) -> DataFrame:
    """Per recipient address: messages, delivered, opened, clicked, opens, clicks, last activity."""
    rows = journeys.where(F.col("message_id").isNotNull()).select(
        "delivered", "opened", "clicked", "completion_time",
        F.explode(addresses.normalized_set(F.col("recipient"))).alias("recipient"))
    return rows.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col(c) > 0).alias(c) for c in ("delivered", "opened", "clicked")],
        F.sum("opened").alias("opens"), F.sum("clicked").alias("clicks"),
        F.max("completion_time").alias("last_activity"))


def funnel_by_send_hour(conformed: DataFrame) -> DataFrame:
    """Per UTC hour of a message's send time: messages, delivered, opened, clicked, open rate."""
    send = times.instant(F.col("timestamp"))
    per = (conformed.where(F.col("message_id").isNotNull())
           .groupBy("message_id")
           .agg(F.min(send).alias("send_time"),
                *[F.count_if(F.col("event_class") == k).alias(n) for k, n in (
                    ("delivery", "delivered"), ("open", "opened"), ("click", "clicked"))])
           .where(F.col("send_time").isNotNull()))
    hourly = per.groupBy(times.utc_hour(F.col("send_time")).alias("send_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col(c) > 0).alias(c) for c in ("delivered", "opened", "clicked")])
    return hourly.withColumn("open_rate", F.when(F.col("delivered") > 0,
                                                 F.col("opened") / F.col("delivered")))


def weekly_cohort_engagement(conformed: DataFrame) -> DataFrame:
    """Per cohort of first-delivery week (Monday, UTC) and week offset: recipients still opening.

    One pass gives each address its first delivery week and the set of weeks it opened in,
    which holds no more than one date per week of history.
    """
    week = times.utc_week(F.col("completion_time"))
    rows = (conformed.where(F.col("event_class").isin("delivery", "open")
                            & F.col("completion_time").isNotNull())
            .select("event_class", week.alias("week"),
                    F.explode(addresses.normalized_set(F.col("to"))).alias("addr")))
    people = (rows.groupBy("addr")
              .agg(F.min(F.when(F.col("event_class") == "delivery", F.col("week"))).alias("cohort_week"),
                   F.collect_set(F.when(F.col("event_class") == "open", F.col("week"))).alias("opened"))
              .where(F.col("cohort_week").isNotNull()))
    since = F.transform("opened", lambda w: (F.datediff(w, "cohort_week") / 7).cast("int"))
    # Every address counts once for its cohort (no offset) and once for each week it opened in.
    counted = (people.select("cohort_week", F.explode(F.concat(F.array(F.lit(None).cast("int")),
                                                               F.filter(since, lambda n: n >= 0))).alias("weeks_since"))
               .groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("weeks_since").isNull(), F.col("active"))).over(Window.partitionBy("cohort_week"))
    return (counted.select("cohort_week", "weeks_since", size.alias("cohort_size"), "active")
            .where(F.col("weeks_since").isNotNull()))


def message_timeline(conformed: DataFrame) -> DataFrame:
    """Each message's events in time order with the previous event's class and the gap to it."""
    # Exploding an array of one keeps the optimizer from copying the payload parsing into every filter on the time.
    t = F.explode(F.array(effective_time()))
    rows = (conformed.where(F.col("message_id").isNotNull())
            .select("message_id", "event_class", t.alias("event_time"), "source_uri", "line_no")
            .where(F.col("event_time").isNotNull()))
    order = [F.col("event_time"), _rank(F.col("event_class"), TIMELINE_CLASS_ORDER),
             F.col("source_uri"), F.col("line_no")]
    minute = F.floor(F.unix_micros("event_time") / F.lit(60_000_000))
    seq = sequence_within(rows, ["message_id"], order, minute, carry=["event_class", "event_time"], one_pass=True)
    return seq.select(
        "message_id", "seq", "event_class", "event_time",
        F.col("prev_event_class").alias("prev_class"),
        times.seconds_between(F.col("event_time"), F.col("prev_event_time")).alias("gap_s"))


def soft_bounce_streaks(raw: DataFrame) -> DataFrame:
    """Recipients with two or more transient bounces in a row and no other delivery or bounce
    between them: the longest run and the time it ended."""
    c = distinct_conformed(raw, ["completion_time", "event_class", "source_uri", "line_no", "event_data"],
                           where=F.col("event_class").isin("delivery", "bounce"))
    m = P.payload_map(F.col("event_data"))
    delivered_to = F.transform(P.string_array(m["recipients"]), addresses.normalize)
    bounced_to = F.transform(P.recipient_elements(m["bouncedRecipients"]),
                             lambda r: addresses.normalize(r["emailAddress"]))
    rows = (c.where(F.col("completion_time").isNotNull() & F.col("event_class").isin("delivery", "bounce"))
            .select("completion_time", "event_class", "source_uri", "line_no",
                    F.coalesce((F.col("event_class") == "bounce") & (F.lower(m["bounceType"]) == "transient"),
                               F.lit(False)).alias("soft"),
                    F.explode(F.array_distinct(F.when(F.col("event_class") == "delivery", delivered_to)
                                               .otherwise(bounced_to))).alias("recipient"))
            .where(F.col("recipient").isNotNull())
            .withColumn("brk", F.when(F.col("soft"), 0).otherwise(1)))
    order = [F.col("completion_time"), F.when(F.col("event_class") == "delivery", 0).otherwise(1),
             F.col("source_uri"), F.col("line_no")]
    minute = F.floor(F.unix_micros("completion_time") / F.lit(60_000_000))
    seq = sequence_within(rows, ["recipient"], order, minute, running=["brk"])
    runs = (seq.where(F.col("soft")).groupBy("recipient", "run_brk")
            .agg(F.count(F.lit(1)).alias("len"), F.max("completion_time").alias("end")))
    best = runs.groupBy("recipient").agg(
        F.max("len").alias("longest"), F.max_by("end", F.struct("len", "end")).alias("streak_end"))
    return best.where(F.col("longest") >= 2).select("recipient", "longest", "streak_end")


def subject_line_performance(conformed: DataFrame) -> DataFrame:
    """Per sending account and subject line: delivered messages, how many were opened and
    clicked, and the open rate."""
    per_message = (conformed.where(F.col("message_id").isNotNull()).groupBy("message_id")
                   .agg(F.max("account").alias("account"), F.max("subject").alias("subject"),
                        *[F.count_if(F.col("event_class") == k).alias(n) for k, n in (
                            ("delivery", "d"), ("open", "o"), ("click", "c"))])
                   .where(F.col("d") > 0))
    per = per_message.groupBy("account", "subject").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("o") > 0).alias("opened"),
        F.count_if(F.col("c") > 0).alias("clicked"))
    return per.withColumn("open_rate", F.col("opened") / F.col("delivered"))
