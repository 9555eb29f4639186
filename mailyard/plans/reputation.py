"""Sender-reputation reports: bounce and complaint rates, suppression, latency."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions import addresses, times
from mailyard.functions import payload as P
from mailyard.operators.conform import conform, effective_time
from mailyard.operators.dedup import distinct_conformed
from mailyard.operators.percentiles import nearest_rank


def _rate(num, den):
    return F.when(den > 0, num / den)


def classify(conformed: DataFrame, event_class: str) -> DataFrame:
    """Events of one class per account, type and subclass, with distinct affected addresses.

    One aggregation over the events with their recipients exploded: the first element
    (or the lone NULL of an empty list) stands for the event itself when counting events.
    """
    rows = (conformed.where(F.col("event_class") == event_class)
            .select("account", "event_type", "event_subclass",
                    F.posexplode_outer(P.recipient_elements(F.col("event_recipients")))))
    return rows.groupBy("account", "event_type", "event_subclass").agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("events"),
        F.count_distinct(F.lower(F.col("col.emailAddress"))).alias("recipients"))


def account_daily_rates(raw: DataFrame) -> DataFrame:
    """Per sending account and UTC day of distinct events: deliveries, bounces, complaints, rates."""
    c = distinct_conformed(raw, ["account", "event_class", "completion_time", "timestamp"])
    t = effective_time()
    daily = (c.where(t.isNotNull())
             .groupBy("account", times.utc_date(t).alias("day"))
             .agg(F.count_if(F.col("event_class") == "delivery").alias("deliveries"),
                  F.count_if(F.col("event_class") == "bounce").alias("bounces"),
                  F.count_if(F.col("event_class") == "complaint").alias("complaints")))
    return daily.select(
        "account", "day", "deliveries", "bounces", "complaints",
        _rate(F.col("bounces"), F.col("deliveries") + F.col("bounces")).alias("bounce_rate"),
        _rate(F.col("complaints"), F.col("deliveries")).alias("complaint_rate"))


def suppression_list(conformed: DataFrame) -> DataFrame:
    """Addresses never to mail again: recipients of permanent bounces and of complaints."""
    m = P.payload_map(F.col("event_data"))
    hard = (F.col("event_class") == "bounce") & (F.lower(m["bounceType"]) == "permanent")
    complaint = F.col("event_class") == "complaint"
    listed = F.when(complaint, m["complainedRecipients"]).when(hard, m["bouncedRecipients"])
    rows = (conformed.select("account", "completion_time", complaint.alias("is_complaint"),
                             listed.alias("listed"))
            .where(F.col("listed").isNotNull())
            .select("account", "completion_time", "is_complaint",
                    F.explode(P.recipient_elements(F.col("listed"))).alias("r"))
            .select("account", "completion_time", "is_complaint",
                    addresses.normalize(F.col("r.emailAddress")).alias("recipient"))
            .where(F.col("recipient").isNotNull() & (F.col("recipient") != "")))
    per = rows.groupBy("recipient").agg(
        F.max(F.col("is_complaint").cast("int")).alias("c"),
        F.min(F.col("is_complaint").cast("int")).alias("lo"),
        F.min("completion_time").alias("first_time"),
        F.count_distinct("account").alias("accounts"))
    reason = (F.when((F.col("c") == 1) & (F.col("lo") == 0), F.lit("both"))
              .when(F.col("c") == 1, F.lit("complaint")).otherwise(F.lit("bounce")))
    return per.select("recipient", reason.alias("reason"), "first_time", "accounts")


def _delivery_latency(raw: DataFrame) -> DataFrame:
    c = distinct_conformed(raw, ["account", "completion_time", "timestamp"],
                           where=F.col("event_class") == "delivery")
    send = times.instant(F.col("timestamp"))
    return (c.where(F.col("completion_time").isNotNull() & send.isNotNull())
            .select("account", times.millis_between(F.col("completion_time"), send).alias("latency_ms")))


def delivery_latency_by_account(raw: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of send-to-delivery time per account."""
    lat = _delivery_latency(raw)
    out = nearest_rank(lat, ["account"], "latency_ms",
                       {"p50_ms": Fraction(1, 2), "p95_ms": Fraction(95, 100)})
    return out.select("account", F.col("n").alias("deliveries"), "p50_ms", "p95_ms",
                      F.col("max").alias("max_ms"))


def approx_delivery_latency_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of send-to-delivery time per account.

    A bounded quantile sketch per account keeps the rank error below 1/accuracy.
    """
    lat = _delivery_latency(raw)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    per = lat.groupBy("account").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
    return per.select("account", "deliveries", *[F.col("q")[i].cast("double").alias(n)
                                                 for i, n in enumerate(("q50_ms", "q95_ms", "q99_ms"))])


def request_to_delivery_latency(requests: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per region of a message's earliest request: nearest-rank p50 and p90 of request-to-delivery."""
    first_req = (requests.where(F.col("message_id").isNotNull())
                 .groupBy("message_id")
                 .agg(F.min(F.struct("request_time", "request_id", "region")).alias("r"))
                 .select("message_id", F.col("r.request_time").alias("request_time"),
                         F.col("r.region").alias("region")))
    delivered = (conformed.where((F.col("event_class") == "delivery") & F.col("message_id").isNotNull()
                                 & F.col("completion_time").isNotNull())
                 .groupBy("message_id").agg(F.min("completion_time").alias("delivered")))
    lat = first_req.join(delivered, "message_id", "inner").select(
        "region", times.millis_between(F.col("delivered"), F.col("request_time")).alias("latency_ms"))
    out = nearest_rank(lat, ["region"], "latency_ms",
                       {"p50_ms": Fraction(1, 2), "p90_ms": Fraction(9, 10)})
    return out.select("region", F.col("n").alias("messages"), "p50_ms", "p90_ms")


def anomalous_bounce_hours(raw: DataFrame, min_bounces: int = 5, min_z: float = 3.0) -> DataFrame:
    """Hours in which an account's bounces are at least `min_z` standard deviations above
    its mean hourly count, over every hour from its first to its last bounce hour."""
    c = distinct_conformed(raw, ["account", "completion_time", "timestamp"],
                           where=F.col("event_class") == "bounce")
    t = effective_time()
    hourly = (c.where(F.col("account").isNotNull() & t.isNotNull())
              .groupBy("account", times.utc_hour_start(t).alias("hour"))
              .agg(F.count(F.lit(1)).alias("bounces")))
    span = hourly.groupBy("account").agg(
        F.sum("bounces").alias("total"), F.sum(F.col("bounces") * F.col("bounces")).alias("sq"),
        ((F.unix_seconds(F.max("hour")) - F.unix_seconds(F.min("hour"))) / 3600 + 1).alias("hours"))
    # Mean and population deviation over all hours in the span, empty hours counting 0.
    stats = span.select(
        "account", (F.col("total") / F.col("hours")).alias("mean"),
        F.sqrt(F.greatest(F.col("sq") / F.col("hours") - F.pow(F.col("total") / F.col("hours"), 2),
                          F.lit(0.0))).alias("std"))
    z = (F.col("bounces") - F.col("mean")) / F.col("std")
    return (hourly.join(stats, "account")
            .where((F.col("bounces") >= min_bounces) & (F.col("std") > 0))
            .select("account", "hour", "bounces", "mean", "std", z.alias("z"))
            .where(F.col("z") >= min_z))


def repeat_bouncers(raw: DataFrame, min_messages: int = 2) -> DataFrame:
    """Addresses that hard-bounced for `min_messages` or more distinct messages, over
    distinct events: addresses a sender keeps mailing after a permanent bounce."""
    c = distinct_conformed(raw, ["message_id", "account", "completion_time", "event_data"],
                           where=F.col("event_class") == "bounce")
    m = P.payload_map(F.col("event_data"))
    rows = (c.where(F.lower(m["bounceType"]) == "permanent")
            .select("message_id", "account", "completion_time",
                    F.explode(P.recipient_elements(m["bouncedRecipients"])).alias("r"))
            .select("message_id", "account", "completion_time",
                    addresses.normalize(F.col("r.emailAddress")).alias("recipient"))
            .where(F.col("recipient").isNotNull() & (F.col("recipient") != "")))
    per = rows.groupBy("recipient").agg(
        F.count_distinct("message_id").alias("messages"), F.count(F.lit(1)).alias("bounces"),
        F.count_distinct("account").alias("accounts"), F.min("completion_time").alias("first_bounce"),
        F.max("completion_time").alias("last_bounce"))
    return per.where(F.col("messages") >= min_messages)
